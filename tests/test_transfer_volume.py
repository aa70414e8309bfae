"""Tests that a transfer stages a single compressed copy of its records and deletes it on completion."""

import json

import pytest

from sluiceway.sinks.log import StoredLog
from sluiceway.sinks.stores import KeyValueStore
from sluiceway.transfer import transfer
from tests.support import collect_tuples


def test_transfer_writes_full_records_without_uncompressed_copies(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(30).selectExpr("id", "id % 3 AS owner", "-id AS log_offset")
    source_df.write.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(
        type(source_df),
        "checkpoint",
        lambda _: pytest.fail("the records were copied uncompressed"),
    )
    monkeypatch.setattr(
        "sluiceway.execution.shared_folder", lambda _: str(tmp_path / "shared")
    )
    source = {
        "name": "table",
        "path": str(tmp_path / "rows"),
        "key": "owner",
        "order_by": ["id"],
    }
    log_sink = {"name": "log", "path": str(tmp_path / "log"), "topic": "rows"}
    store_sink = {"name": "keyed_store", "path": str(tmp_path / "store")}

    summary_df = transfer(
        spark,
        {"source": source, "sink": log_sink},
        {"source": source, "sink": store_sink},
    )

    expected_records = [{"id": n, "owner": n % 3, "log_offset": -n} for n in range(30)]
    messages = collect_tuples(
        StoredLog(spark, log_sink["path"]).read(), "log_offset", "msg_value"
    )
    store_rows = collect_tuples(
        KeyValueStore(spark, store_sink["path"]).read(), "store_value", "writes"
    )
    assert collect_tuples(summary_df, "sink_name", "written", "stored") == [
        ("keyed_store", 30, 3),
        ("log", 30, 30),
    ]
    assert {offset: json.loads(value) for offset, value in messages} == dict(
        enumerate(expected_records)
    )
    assert [(json.loads(value), writes) for value, writes in store_rows] == [
        (record, 10) for record in expected_records[-3:]
    ]
    assert not list((tmp_path / "shared" / "sluiceway").iterdir())
