"""Tests for warehouse loads with explicit and inferred schemas."""

import json
from datetime import date, datetime

import pytest

from sluiceway.errors import ConfigurationError
from sluiceway.operators.typed_records import Field, report_field_conversions
from sluiceway.plans.warehouse import warehouse_autodetect_load
from sluiceway.sinks.table import Table
from sluiceway.sinks.warehouse import append_typed, load_with_inferred_schema
from tests import brute_force
from tests.support import at, make_df, rows_of, collect_tuples


def records(spark, payloads):
    return make_df(spark, "n int, text string", enumerate(payloads))


def to_epoch_micros(iso_timestamp):
    return round(datetime.fromisoformat(iso_timestamp).timestamp() * 1e6)


CASES = {
    "DATE": {
        '"2026-01-02"': 20455,
        str(2**62): 2**62,
        **dict.fromkeys(
            [
                '"2025-02-29"',
                '"2025-1-02"',
                '"0000-01-01"',
                '"2026-01-02T00:00:00"',
                "1.0",
                "true",
            ]
        ),
    },
    "TIMESTAMP": {
        '"1969-12-31"': -86_400_000_000,
        '"2025-03-08 01:02:03.5"': to_epoch_micros("2025-03-08T01:02:03.5Z"),
        '"2025-03-08T01:02:03-23:59"': to_epoch_micros("2025-03-08T01:02:03-23:59"),
        '"2025-03-08T01:02:03.000001-00:30"': to_epoch_micros(
            "2025-03-08T01:32:03.000001Z"
        ),
        **dict.fromkeys(
            f'"2025-03-08{suffix}"'
            for suffix in (
                "Z",
                "T24:00:00",
                "T01:02",
                "T01:02:60",
                "T01:02:03.1234567",
                "\\n",
            )
        ),
    },
    "NUMERIC": {
        "9" * 60: "9" * 60,
        '"-.5E+3"': "-.5E+3",
        '"5."': "5.",
        **dict.fromkeys(["1.0", "1e2", '"."', '" 1"', '"1e"', '"NaN"', "[1]", "true"]),
    },
    "JSON": {
        '"[1] "': "[1] ",
        '{"b": 1.10, "a": null}': '{"b":1.10,"a":null}',
        "false": "false",
        '""': None,
        '"[1] x"': None,
    },
    "GEOGRAPHY": {'""': "", "[1, 2]": "[1,2]", "4": None, "true": None},
    "STRING": {
        '"a"': "a",
        "17": "17",
        '{"z": [true], "a": "é"}': '{"z":[true],"a":"é"}',
    },
}


@pytest.mark.parametrize("field_type", CASES)
def test_field_conversion_accepts_only_well_formed_values(spark, field_type):
    payloads = [f'{{"v":{value}}}' for value in CASES[field_type]] + [
        '{"v":null}',
        "{}",
    ]
    report_rows = collect_tuples(
        report_field_conversions(
            records(spark, payloads), "text", [Field("v", field_type)], ["n"]
        )
    )
    expected = [
        ("rejected", None) if value is None else ("ok", value)
        for value in CASES[field_type].values()
    ]
    actual = [
        (status, next((value for value in values if value is not None), None))
        for _, _, status, *values in report_rows
    ]
    assert actual == [*expected, ("null", None), ("null", None)]


def test_nested_record_fields_are_rejected():
    with pytest.raises(ConfigurationError, match="nested record"):
        Field("address", "RECORD")


def test_retried_append_writes_only_missing_rows(spark, tmp_path):
    fields = [
        Field("id", "INT64", "REQUIRED"),
        Field("days", "DATE", "REPEATED"),
        Field("seen", "TIMESTAMP"),
    ]
    payloads = [
        '{"id":1,"days":["2025-03-08",1],"seen":"2025-03-08"}',
        '{"id":2,"days":null}',
        '{"id":null,"days":4}',
        '{"id":3,"days":[null]}',
        f'{{"id":4,"seen":{2**62}}}',
        "[]",
    ]
    table = Table(spark, str(tmp_path / "table"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    metrics = [
        append_typed(
            records(spark, batch),
            "text",
            table=table,
            fields=fields,
            quarantine=quarantine,
            identity=["n"],
        )
        for batch in (payloads[:1], payloads)
    ]
    assert metrics == [
        {"appended": 1, "quarantined": 0},
        {"appended": 1, "quarantined": 4},
    ]
    assert collect_tuples(table.read()) == [
        (0, 1, [date(2025, 3, 8), date(1970, 1, 2)], at(0)),
        (1, 2, [], None),
    ]
    assert collect_tuples(quarantine.read(), "n", "bad_field") == [
        (2, "id"),
        (3, "days"),
        (4, "seen"),
        (5, "*"),
    ]


def test_schema_inference_uses_majority_type_and_rescues_mismatched_values(
    spark, tmp_path
):
    valid_record = {
        "id": 1,
        "km": 1,
        "on": "2025-03-08",
        "at": "2025-03-08T00:00:00Z",
        "tags": ["a"],
        "geo": {"x": 1},
        "void": None,
    }
    documents = (
        [valid_record] * 10
        + [{**valid_record, "km": 0.5, "tags": []}] * 10
        + [
            {"id": "7", "ID": True, "a.`b": 1, "n": 5},
            [1],
        ]
    )
    table = Table(spark, str(tmp_path / "table"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    metrics = load_with_inferred_schema(
        records(spark, map(json.dumps, documents)),
        "text",
        table=table,
        quarantine=quarantine,
        identity=["n"],
    )

    assert (metrics["loaded"], metrics["quarantined"]) == (21, 1)
    assert dict(table.read().drop("n", "misfits").dtypes) == {
        "a__b": "bigint",
        "at": "timestamp",
        "geo": "string",
        "id": "bigint",
        "id_": "boolean",
        "km": "double",
        "n_": "bigint",
        "on": "date",
        "tags": "array<string>",
        "void": "string",
    }
    assert collect_tuples(
        table.read().where("size(misfits) > 0"), "id", "id_", "a__b", "misfits"
    ) == [(None, True, 1, [("id", '"7"')])]


def test_autodetect_load_preserves_values_of_all_sample_trip_objects(spark, sample_dir):
    rows_by_offset = {
        (row["partition_no"], row["log_offset"]): row
        for row in rows_of(warehouse_autodetect_load(spark, sample_dir))
    }
    for message in brute_force.messages(sample_dir, "trips"):
        try:
            trip = dict(json.loads(message["msg_value"]).items())
        except (AttributeError, TypeError, ValueError):
            continue
        row = rows_by_offset.pop((message["partition_no"], message["log_offset"]))
        for name in ("id", "paid", "km"):
            rescued_value = dict(row["misfits"]).get(name)
            assert (
                json.loads(rescued_value) if rescued_value else row[name]
            ) == trip.get(name)
    assert not rows_by_offset


def test_schema_inference_rescues_rare_keys_beyond_column_limit(spark, tmp_path):
    wide_record = {"id": 2, **{f"key{i}": [i] for i in range(10_001)}}
    df = make_df(
        spark,
        "n int, value string",
        enumerate(map(json.dumps, [{"id": 1, "key7": [0]}, wide_record])),
    )
    table = Table(spark, str(tmp_path / "table"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    metrics = load_with_inferred_schema(
        df, "value", table=table, quarantine=quarantine, identity=["n"], most_columns=2
    )
    assert (metrics["loaded"], metrics["without_column"]) == (2, 10_000)
    assert collect_tuples(
        table.read().selectExpr("id", "key7", "misfits['$.key9']")
    ) == [(1, [0], None), (2, [7], "[9]")]
