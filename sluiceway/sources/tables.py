"""Batch and streaming readers for stored tables."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from sluiceway import files
from sluiceway.errors import ConfigurationError
from sluiceway.functions.columns import all_of
from sluiceway.sinks.table import Table

# Maximum input size of a micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 512 * 2**20
# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
COMMITS_PER_BATCH = 8


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the Sluiceway table or plain Parquet data at `path`."""
    table = Table(spark, path)
    if table.exists():
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, including files added later."""
    if Table(spark, path).exists():
        raise ConfigurationError(
            f"{path} is a table with commits; follow it with TableStream"
        )
    if files.is_file(spark, path):
        # Spark only streams from directories and globs, so express a single file as a glob.
        path = re.sub("([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes(spark), maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path)


def batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch input size in bytes for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class TableStream:
    """A `StreamJob` source that reads the rows added by each commit to a table, stored log or dead-letter store.

    Spark streams the commit files, and each micro-batch reads the directories they reference, so staged writes,
    aborted writes and compaction rewrites are never read. The table does not need to exist yet.
    """

    table: Table
    conditions: tuple[Column, ...] = ()

    def where(self, condition: Column) -> "TableStream":
        return TableStream(self.table, (*self.conditions, condition))

    def commits(self) -> DataFrame:
        reader = self.table.spark.readStream.options(
            maxFilesPerTrigger=COMMITS_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema("added STRING").json(f"{self.table.path}/commits/*.json")

    def rows_of(self, commits_df: DataFrame) -> DataFrame:
        """Read the rows added by a micro-batch of commits, filtered by `conditions`."""
        return self.table.read_added(
            [row.added for row in commits_df.dropna().collect()]
        ).where(all_of(self.conditions))
