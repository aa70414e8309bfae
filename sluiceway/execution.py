"""Helpers for running Spark actions: shared scratch space, lineage truncation and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from sluiceway import files
from sluiceway.errors import ConfigurationError
from sluiceway.session import is_local

MAX_CONCURRENT_ACTIONS = 8
# A scan cannot split a Parquet row group, which can be far larger than the minimum useful input for a task.
ROW_GROUP_BYTES = 16 * 2**20
LEAST_TASK_BYTES = 128 * 2**10
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sluiceway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return files.qualify_path(
        spark, f"{shared_folder(spark)}/sluiceway/{name}-{uuid.uuid4().hex}"
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed by the next action on `rows`.

    The metrics are exact under task retries as long as there is no downstream shuffle.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without running an extra job."""
    rows, observation = observe_metrics(rows, rows=count("*"))
    return materialize(rows), observation.get["rows"]


@contextmanager
def scratch_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a compressed Parquet table in the shared directory and delete it on exit."""
    spark = rows.sparkSession
    with files.temporary_folder(
        spark, f"{shared_folder(spark)}/sluiceway/{name}"
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of a file-backed DataFrame from plan statistics, without running a job."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are never shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // LEAST_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * ROW_GROUP_BYTES
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a metadata table to the driver, raising `ConfigurationError` if it exceeds `limit` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ConfigurationError(f"more than {limit} {description}")
    return collected_rows


def evaluate_constants(spark: SparkSession, expressions: Mapping[str, Column]) -> dict:
    """Evaluate expressions that reference no table and return their Python values."""
    result_df = spark.sql("VALUES 1").select(
        *[expr.alias(name) for name, expr in expressions.items()]
    )
    return result_df.toArrow().to_pylist()[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
