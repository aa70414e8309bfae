"""Tests for loading from object storage and exporting datasets."""

import csv
import io
import random
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, struct, to_json

from sluiceway.errors import (
    CheckpointError,
    ConfigurationError,
    RecordFailure,
    WriteRefused,
)
from sluiceway.execution import materialize
from sluiceway.plans.objects import partitioned_dataset_export
from sluiceway.sinks.dataset import FORMATS, Dataset
from sluiceway.sinks.table import KeyedTable, Table
from sluiceway.sources.bucket import Bucket
from sluiceway.sources.objects import ObjectSource
from sluiceway.streaming.table_delivery import upsert_objects_to_table
from tests.support import at, make_data_dir, make_df, message, collect_tuples

FIELDS = {"id": "bigint", "name": "string"}


@pytest.fixture
def bucket(spark, tmp_path):
    return Bucket(spark, str(tmp_path / "my bucket"))


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "target"))


def put(bucket, bodies_by_key):
    bucket.put(
        make_df(bucket.spark, "object_key string, body binary", bodies_by_key.items())
    )


def make_jsonl_source(bucket, prefix="in/"):
    return ObjectSource(bucket, prefix, "jsonl", FIELDS, required=["id"])


def test_special_object_keys_round_trip(bucket, target):
    keys = [
        "in/_SUCCESS",
        "in/.a/../b",
        "in//x=1/%20+ é",
        "in/a:b*?[c]{d,e}\\",
        "in/a",
        "in/a/b",
        "in/",
        "in/x.gz",
        "in/y._COPYING_",
    ]
    put(bucket, dict.fromkeys([*keys, "inside/other"], b'{"id":1}'))
    objects_df, _ = make_jsonl_source(bucket).load(target)
    assert (
        collect_tuples(target.read(), "object_key")
        == collect_tuples(objects_df, "object_key")
        == [(key,) for key in sorted(keys)]
    )


def test_malformed_lines_are_counted_without_affecting_valid_lines(bucket, target):
    # Lines are corrupted on purpose.
    body = b'{"id":1,\r"name":7}\r\n \t\r\n\n{"id":2\n{"id":3,"name":"\xff"}\n[]\n\x0c\n{"id":4,"name":"z"}'
    put(bucket, {"in/a": body, "in/empty": b""})
    _, totals = make_jsonl_source(bucket).load(target, on_error="log_and_continue")
    assert collect_tuples(target.read(), "id", "name") == [(1, None), (4, "z")]
    assert [
        totals[name] for name in ("objects_completed", "rows_emitted", "rows_dropped")
    ] == [2, 2, 4]


def test_resume_rereads_failed_object_and_skips_completed_objects(
    bucket, target, tmp_path
):
    source = make_jsonl_source(bucket)
    checkpoint = source.checkpoint(str(tmp_path / "checkpoint"))
    put(bucket, {"in/1": b'{"id":1}', "in/2": b'{"id":2}\nbroken', "in/3": b'{"id":4}'})
    with pytest.raises(RecordFailure) as exc_info:
        source.load(target, checkpoint=checkpoint)
    assert (exc_info.value.record, exc_info.value.checkpoint) == (
        {"object_key": "in/2"},
        {"object_key": "in/1"},
    )

    put(bucket, {"in/2": b'{"id":2}\n{"id":3}'})
    assert [
        source.load(target, checkpoint=checkpoint)[1]["objects_completed"]
        for _ in range(2)
    ] == [2, 0]
    assert collect_tuples(target.read(), "id") == [(1,), (2,), (3,), (4,)]
    for other_source in (
        make_jsonl_source(bucket, "in/1"),
        ObjectSource(bucket, "in/", "csv", FIELDS),
    ):
        with pytest.raises(CheckpointError):
            other_source.load(
                target, checkpoint=other_source.checkpoint(str(tmp_path / "checkpoint"))
            )


def test_load_with_malformed_lines_writes_valid_rows_once(
    bucket, target, tmp_path, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "sluiceway.sources.objects.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    put(bucket, {"in/a": b'{"id":1}\n[]\n\n[]', "in/b": b'{"id":2}', "in/c": b"[]"})
    objects_df, _ = make_jsonl_source(bucket).load(target, on_error="log_and_continue")
    assert collect_tuples(objects_df, "object_key", "good_rows", "bad_rows") == [
        ("in/a", 1, 2),
        ("in/b", 1, 0),
        ("in/c", 0, 1),
    ]
    assert len(list(tmp_path.glob("target/data/*"))) == 1 and not any(
        "payload" in df.columns for df in materialized_dfs
    )


def test_object_modified_during_load_is_rejected(bucket, target, monkeypatch):
    def fix_object_and_read_staged(staged):
        put(bucket, {"in/a": b'{"id":1}\n  '})
        return Table.read_staged(target, staged)

    put(bucket, {"in/a": b'{"id":1}\n[]'})
    monkeypatch.setattr(target, "read_staged", fix_object_and_read_staged)
    with pytest.raises(WriteRefused, match="changed"):
        make_jsonl_source(bucket).load(target)
    assert not target.exists()


@pytest.mark.parametrize(
    ("encoding", "field_names"), [("UTF-8", None), ("ISO-8859-1", ["name", "id"])]
)
def test_chunked_csv_read_does_not_split_quoted_fields(
    spark, bucket, target, encoding, field_names
):
    rng = random.Random(0)
    buffer = io.StringIO()
    fragments = ['"', "\n", "\r\n", "x,7\n", ","]
    rows = [("é" + "".join(rng.choices(fragments, k=i % 9)), i) for i in range(400)]
    rows += [("x,7\n" * 200, 400), ("long" * 200, 401), ("last", 402)]
    csv.writer(buffer).writerows(rows if field_names else [(), ("name", "id"), *rows])
    put(
        bucket,
        {
            "in/large": buffer.getvalue().rstrip().encode(encoding),
            "in/small": b"name,id\nsmall,403",
        },
    )
    source = ObjectSource(
        bucket, "in/", "csv", FIELDS, ["id"], ",", encoding, field_names, piece_bytes=64
    )
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 64)
    try:
        source.load(target, on_error="log_and_continue")
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert collect_tuples(target.read(), "name", "id") == sorted(
        [*rows, ("small", 403)]
    )


@pytest.mark.parametrize("piece_bytes", [3, 17])
def test_chunked_read_matches_full_read_with_malformed_quoting(bucket, piece_bytes):
    # The objects are random and deliberately malformed.
    rng = random.Random(1)
    fragments = [b'"', b'""', b"\n", b"\r\n", b",", b"\n1,", b'\n2,"', b"x"]
    headers = [b"id,name\n", b'\n\n\n\nid,"name"\r\n', b'"id,name\n']
    put(
        bucket,
        {
            f"in/{i}": headers[i % 3] + b"".join(rng.choices(fragments, k=60))
            for i in range(30)
        },
    )
    source = ObjectSource(bucket, "in/", "csv", FIELDS)
    row_json = to_json(struct("*"))
    assert collect_tuples(
        replace(source, piece_bytes=piece_bytes).records(), row_json
    ) == collect_tuples(source.records(), row_json)


def test_unreadable_parquet_object_is_skipped_and_reported(bucket, target):
    def make_parquet_bytes(**columns):
        sink = pa.BufferOutputStream()
        parquet.write_table(pa.table(columns), sink)
        return sink.getvalue().to_pybytes()

    readable = {
        "in/old": make_parquet_bytes(id=[1, None]),
        "in/new": make_parquet_bytes(extra=[0], name=["n"], id=[2]),
        "in/none": make_parquet_bytes(id=pa.array([], "int64")),
    }
    unreadable = {
        "in/text id": make_parquet_bytes(id=["1"]),
        "in/cut": make_parquet_bytes(id=[3])[:-9],
        "in/empty": b"",
    }
    put(bucket, readable | unreadable)
    objects_df, _ = ObjectSource(bucket, "in/", "parquet", FIELDS).load(
        target, on_error="log_and_continue"
    )
    assert collect_tuples(target.read()) == [
        ("in/new", 2, "n"),
        ("in/old", None, None),
        ("in/old", 1, None),
    ]
    assert collect_tuples(objects_df.where("NOT readable"), "object_key") == [
        (key,) for key in sorted(unreadable)
    ]


def test_late_file_is_loaded_without_overwriting_rows_from_higher_object_key(
    spark, bucket, tmp_path
):
    records = KeyedTable(spark, str(tmp_path / "records"), ["id"])
    objects = Table(spark, str(tmp_path / "objects"))
    job = upsert_objects_to_table(
        make_jsonl_source(bucket),
        target=records,
        objects=objects,
        checkpoint=str(tmp_path / "checkpoint"),
    )
    put(bucket, {"in/b/1": b'{"id":1,"name":"z"}\n{"id":1,"name":"last"}\nbroken'})
    job.drain_with_restart()
    put(bucket, {"in/a": b'{"id":1,"name":"late"}\n{"id":2,"name":"new"}'})
    job.drain()
    assert collect_tuples(records.read(), "id", "name") == [(1, "last"), (2, "new")]
    assert collect_tuples(objects.read()) == [("in/a", 2, 0), ("in/b/1", 2, 1)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_edge_case_values(spark, tmp_path, file_format):
    texts = [
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "null",
        "#",
        "\x00",
        "\ufeff",
        "\\N",
        "🙂",
        "",
        None,
    ]
    rows = [
        (text, i, Decimal("-0.10"), at(0.000001)) for i, text in enumerate(texts)
    ] + [(None,) * 4]
    dataset = Dataset(spark, str(tmp_path), file_format)
    schema = dataset.export(
        make_df(
            spark, "text string, n int, amount decimal(12,2), moment timestamp", rows
        ),
        "r1",
    )
    if file_format == "csv":
        rows = [(text or None, *rest) for text, *rest in rows]
    assert (
        sorted(
            collect_tuples(dataset.read("r1", schema)),
            key=lambda row: 99 if row[1] is None else row[1],
        )
        == rows
    )


def test_partitioned_export_handles_special_topic_names(spark, tmp_path):
    topics = ["", "\x00", "001", "a/b=%2F+ é"]
    data_dir = make_data_dir(
        tmp_path,
        log_messages=[message(0, None, topic=topic, msg_ts=None) for topic in topics],
    )
    result_df = partitioned_dataset_export(spark, data_dir, run_ids=["r1"])
    assert collect_tuples(result_df, "topic", "month_key", "file_count") == [
        (topic, "unknown", 1) for topic in topics
    ]


def test_export_partitions_output_limits_records_per_file_and_rejects_overwrite(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path), "jsonl", max_records_per_file=2)
    dataset.export(spark.range(9), "r1", {"parity": col("id") % 2})
    contents_by_path = {
        path: path.read_text() for path in tmp_path.glob("run_id=r1/parity=[01]/*.json")
    }
    assert sorted(text.count("\n") for text in contents_by_path.values()) == [
        1,
        2,
        2,
        2,
        2,
    ]

    with pytest.raises(WriteRefused):
        dataset.export(spark.range(1), "r1")
    assert {
        path: path.read_text() for path in tmp_path.rglob("*.json")
    } == contents_by_path
    for run_id in ("", "a/b"):
        with pytest.raises(ConfigurationError):
            dataset.export(spark.range(1), run_id)


def write_parquet_file(directory, name, /, **columns):
    directory.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.table(columns), directory / name)


def test_parquet_column_matching_is_case_sensitive(bucket, target, tmp_path):
    write_parquet_file(tmp_path / "my bucket/in", "a.parquet", id=[1], NAME=["other"])
    write_parquet_file(
        tmp_path / "my bucket/in", "b.parquet", id=[2], Name=["other"], name=["right"]
    )
    ObjectSource(bucket, "in/", "parquet", FIELDS).load(target)
    assert collect_tuples(target.read(), "id", "name") == [(1, None), (2, "right")]


def test_transient_storage_error_fails_load_without_advancing_checkpoint(
    bucket, target, tmp_path, monkeypatch
):
    write_parquet_file(tmp_path / "my bucket/in", "a.parquet", id=[1])
    source = ObjectSource(bucket, "in/", "parquet", FIELDS)
    checkpoint = source.checkpoint(str(tmp_path / "checkpoint"))
    original_scan = ObjectSource._parquet_rows
    # Simulate a transient read failure: Spark skips the file just as it would skip a corrupt one.
    monkeypatch.setattr(
        ObjectSource, "_parquet_rows", lambda *args: original_scan(*args).limit(0)
    )
    with pytest.raises(Exception, match="is intact"):
        source.load(target, on_error="log_and_continue", checkpoint=checkpoint)
    assert checkpoint.load() is None
