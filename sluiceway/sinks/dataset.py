"""Export DataFrames as partitioned JSON Lines, CSV or Parquet datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway import files
from sluiceway.errors import ConfigurationError, WriteRefused, require_one_of
from sluiceway.functions.columns import ColumnOrName, column
from sluiceway.functions.json_values import LOSSLESS_JSON_OPTIONS

# RFC 4180 quoting and no trimming. A fixed line separator preserves line breaks inside fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Maps each file format to its Spark data source name and the options that preserve values on a round trip.
FORMATS = {
    "jsonl": ("json", LOSSLESS_JSON_OPTIONS),
    "csv": ("csv", {**LOSSLESS_JSON_OPTIONS, **_CSV_OPTIONS}),
    "parquet": ("parquet", {}),
}


@dataclass(frozen=True)
class Dataset:
    """A dataset of export runs stored under `prefix/run_id=.../`. Runs are immutable once written.

    CSV does not distinguish empty strings from nulls and reads both as null.
    """

    spark: SparkSession
    prefix: str
    file_format: str = "parquet"
    max_records_per_file: int = 10_000

    def __post_init__(self) -> None:
        require_one_of("file format", self.file_format, FORMATS)
        if self.max_records_per_file < 1:
            raise ConfigurationError("a file holds at least one record")

    def export(
        self,
        df: DataFrame,
        run_id: str,
        partition_by: Mapping[str, ColumnOrName] | None = None,
        *,
        gather: bool = True,
    ) -> StructType:
        """Write a run with one partition directory level per entry in `partition_by`, and return its schema.

        `gather` adds a rebalance shuffle to reduce the file count when there are many small partitions.
        Large partitions are still split across tasks. It is unnecessary with only a few partitions.
        """
        run_dir = self._folder(run_id)
        if files.exists(self.spark, run_dir):
            raise WriteRefused(f"run {run_id!r} already has files under {self.prefix}")
        partition_columns = {
            name: column(value) for name, value in (partition_by or {}).items()
        }
        df = df.withColumns(partition_columns)
        if partition_columns and gather:
            df = df.hint("rebalance", *partition_columns)
        spark_format, options = FORMATS[self.file_format]
        writer = df.write.format(spark_format).options(
            maxRecordsPerFile=self.max_records_per_file, **options
        )
        writer.partitionBy(*partition_columns).mode("errorifexists").save(run_dir)
        return df.schema

    def is_complete(self, run_id: str) -> bool:
        """Return whether the export of this run has finished."""
        return files.exists(self.spark, f"{self._folder(run_id)}/_SUCCESS")

    def read(self, run_id: str, schema: StructType | str) -> DataFrame:
        """Read a run using the schema returned by `export`."""
        spark_format, options = FORMATS[self.file_format]
        return (
            self.spark.read.format(spark_format)
            .options(**options)
            .schema(schema)
            .load(self._folder(run_id))
        )

    def _folder(self, run_id: str) -> str:
        if not run_id.strip() or "/" in run_id:
            raise ConfigurationError(
                f"a run id is one non-empty folder name, not {run_id!r}"
            )
        return f"{self.prefix}/run_id={run_id}"
