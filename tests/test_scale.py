"""Scalability tests for operators: skew handling, pushdown and distributed execution."""

import pkgutil
import subprocess
import sys
import tracemalloc
from importlib import import_module
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

import sluiceway
from sluiceway.errors import ConfigurationError
from sluiceway.execution import collect_bounded, shared_folder
from sluiceway.operators import ordering
from sluiceway.operators.chains import assign_spans
from sluiceway.operators.keyed import join_per_key, last_per_key, top_per_key
from sluiceway.sinks.stores import CappedListStore
from tests.support import collect_tuples

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share one key, a third have a null key, and half tie on `time`."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN X'FF00' WHEN 1 THEN binary(string(id % 500)) END AS key",
        "timestamp_micros(if(id % 2 = 0, 1, hash(id))) AS time",
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "overall"])
def test_preceding_aggregates_match_window_function(skewed, key):
    aggregations = {
        "total": (F.sum, "id"),
        "least": (F.min, F.hash("id")),
        "last": (F.max, struct("time", "id")),
    }
    actual_df = ordering.with_preceding_aggregates(
        skewed, key, ["time", "id"], **aggregations
    )
    window = (
        Window.partitionBy(*key)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregations.items()}
    )
    assert "_block" in get_executed_plan(
        actual_df
    ) and "SinglePartition" not in get_executed_plan(actual_df)
    assert actual_df.count() == NUM_ROWS and actual_df.exceptAll(expected_df).isEmpty()


def test_block_size_is_bounded_with_skewed_keys_and_timestamps(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", NUM_ROWS // 100)
    block_sizes_df = (
        ordering.Blocks.cut(skewed, ["key"], ["time", "id"])
        .rows.groupBy("_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 2.5 * ordering.ROWS_PER_BLOCK


def test_hot_key_is_detected_only_above_block_size(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", NUM_ROWS // 4)
    assert ordering.has_hot_key(skewed, ["key"])
    assert not ordering.has_hot_key(skewed, ["key", "id"])


def test_last_and_top_per_key_reduce_rows_before_shuffle(skewed):
    assert "partial_max_by" in get_executed_plan(last_per_key(skewed, ["key"], ["id"]))
    assert "5, Partial" in get_executed_plan(
        top_per_key(skewed, ["key"], ["id"], 5, "rank")
    )


def test_top_per_key_uses_salting_above_window_group_limit_threshold(skewed):
    top_df = top_per_key(skewed, ["key"], [desc("id")], 2_000, "rank")
    assert "xxhash64" in get_executed_plan(top_df)
    assert collect_tuples(top_df.where("key IS NULL"), "rank", "id") == [
        (rank, NUM_ROWS + 2 - 3 * rank) for rank in range(1, 2_001)
    ]


def test_join_per_key_uses_skew_join_when_broadcast_is_disabled(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    for name, value in skew_join_conf.items():
        spark.conf.set(name, value)
    try:
        joined_df = join_per_key(skewed, skewed.groupBy("key").count(), ["key"])
        assert (
            sum(row["count"] == NUM_ROWS // 3 for row in joined_df.collect())
            == 2 * NUM_ROWS // 3
        )
        assert "skew=true" in get_executed_plan(joined_df)
    finally:
        for name in skew_join_conf:
            spark.conf.unset(name)


def test_capped_list_store_applies_limit_before_single_shuffle(spark, skewed, tmp_path):
    latest_df = CappedListStore(spark, str(tmp_path), 5).newest(
        skewed.withColumnRenamed("key", "store_key"), ["id"]
    )
    assert (
        get_executed_plan(latest_df).count("Exchange") == 1
        and "5, Partial" in get_executed_plan(latest_df).partition("Exchange")[2]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ConfigurationError, match="more than 3"):
        collect_bounded(spark.range(4), 3, "rows")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master, **conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
            shared_folder(make_stub_session(master))


def test_all_modules_unpickle_without_package_installed(tmp_path):
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.walk_packages(sluiceway.__path__, "sluiceway.")
    ]
    callables = [
        [value for value in vars(module).values() if callable(value)]
        for module in modules
    ]
    unpickle_script = "import pickle, sys; sys.modules['sluiceway'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(callables),
        cwd=tmp_path,
        check=True,
    )


def test_spans_continue_across_arrow_batches(spark):
    df = spark.range(120).selectExpr("id % 2 AS key", "id div 4 AS place", "id")
    position = F.col("place")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        spans_df = assign_spans(
            df,
            ["key"],
            ["id"],
            position=position,
            end=position + 9,
            label=F.col("id"),
            longest=9,
        )
        assert collect_tuples(spans_df, "id", "opens_span", "span") == [
            (n, n % 36 < 2, n // 36 * 36 + n % 2) for n in range(120)
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
