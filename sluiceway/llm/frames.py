"""DataFrame helpers shared by the corpus operators.

Operators select only the columns they need and return narrow results, so extra input columns cannot
cause name collisions. Results identify documents by the composite key (`doc_id`, `text_hash`), which
distinguishes rows even when their ids are null or duplicated.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)

from sluiceway import session
from sluiceway.errors import require_one_of
from sluiceway.execution import new_scratch_path, observe_metrics
from sluiceway.functions.columns import sort_key
from sluiceway.llm import marks

# Broadcast a table of ids and hashes if it has at most this many rows (tens of megabytes).
BROADCAST_ROWS = 500_000
# Tokenization is more efficient in large tasks, where most words occur repeatedly.
TEXT_BYTES_PER_TASK = 256 * 2**20
LEAST_TEXT_BYTES = 2**20
# Both the executor and its Python worker buffer a few batches, each up to 64 MB by default.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

IDENTITY_SCHEMA = "doc_id bigint, text_hash bigint"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return session.prepare(spark)


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def identity() -> list[Column]:
    """Return the document key columns, `doc_id` and `text_hash`."""
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows in shared scratch storage, truncating lineage in a way that survives executor loss.

    Unlike a checkpoint, the Parquet table is compressed, is columnar and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def store_with_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize rows like `stored`, and also return the row count without an extra pass."""
    rows, observation = observe_metrics(rows, rows=F.count("*"))
    return stored(rows, name), observation.get["rows"]


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `count` is at most `BROADCAST_ROWS`; larger ones use a shuffle join."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def join_on_identity(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table on `doc_id` and `text_hash`, using an inner, left_semi or left_anti join.

    If `other` is small, it is broadcast. Otherwise documents are filtered in their existing partitions, so only
    the texts returned by an inner join are shuffled. In that case, documents not read directly from Parquet
    files fall back to a single shuffle.
    """
    require_one_of("join", how, ("inner", "left_semi", "left_anti"))
    other, count = store_with_count(other, "identities")
    if count > BROADCAST_ROWS and marks.has_row_positions(documents):
        has_match = marks.is_in_keys(
            documents,
            sort_key(identity()),
            other.select(sort_key(["doc_id", "text_hash"])),
        )
        documents = documents.where(~has_match if how == "left_anti" else has_match)
        if how != "inner":
            return documents
    other = broadcast_if_small(other, count)
    condition = documents["doc_id"].eqNullSafe(other["doc_id"]) & (
        xxhash64(documents["text"]) == other["text_hash"]
    )
    return documents.join(other, condition, how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key appears in `rejected`, preserving all columns."""
    return join_on_identity(
        documents, rejected.select("doc_id", "text_hash"), "left_anti"
    )


def measure_text_volume(documents: DataFrame) -> tuple[int, int]:
    """Return the document count and total text size in bytes."""
    return tuple(
        documents.agg(F.count("*"), zeroifnull(F.sum(octet_length("text")))).first()
    )


def estimate_task_count(documents: DataFrame, text_bytes: int) -> int:
    """Estimate the task count for `text_bytes` of text, rounded up to full waves unless tasks would be too small."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(text_bytes / TEXT_BYTES_PER_TASK / cores)
    return max(1, min(waves * cores, text_bytes // LEAST_TEXT_BYTES))
