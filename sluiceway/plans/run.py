"""Run context that provides the built-in jobs with their input tables and output location."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sluiceway import files, schemas
from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.execution import new_scratch_path
from sluiceway.session import prepare
from sluiceway.sinks.table import KeyedTable, Table
from sluiceway.sources.tables import stream_parquet

logger = logging.getLogger(__name__)

# Input table schemas. Each table is a Parquet file or directory named `<name>.parquet` in the data directory.
TABLE_SCHEMAS = {
    "log_messages": schemas.LOG_SCHEMA,
    "schema_versions": schemas.REGISTRY_SCHEMA,
    "stream_entries": schemas.ENTRY_SCHEMA,
    "stream_deliveries": schemas.ENTRY_EVENT_SCHEMA,
    "accounts": """
        account_id BIGINT, tenant STRING, display_name STRING, email STRING, plan_name STRING, seats INT,
        balance DECIMAL(12,2), prefs STRING, updated_at TIMESTAMP""",
    "account_writes": """
        seq BIGINT, flush_id BIGINT, account_id BIGINT, tenant STRING, display_name STRING, email STRING,
        plan_name STRING, seats INT, sales_area STRING, score DOUBLE, sent_columns ARRAY<STRING>""",
    "bucket_objects": schemas.STORED_OBJECT_SCHEMA,
    "dead_letters": f"letter_id BIGINT, storage_key STRING, {schemas.DEAD_LETTER_SCHEMA}",
    "state_ops": schemas.STATE_CALL_SCHEMA,
    "job_runs": schemas.RUN_REPORT_SCHEMA,
    "prompts": schemas.PROMPT_SCHEMA,
    "completions": schemas.COMPLETION_SCHEMA,
    "sealed_log": "partition_no INT, log_offset BIGINT, msg_key BINARY, msg_value BINARY, msg_ts TIMESTAMP",
}


class Run:
    """Context for a single job run. `data_dir` is treated as read-only.

    Output goes to `state_dir`, which also holds the tables and checkpoints of previous runs. If `state_dir`
    is not set, output goes to a new directory under the cluster's shared scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_name: str,
        state_dir: str | None = None,
    ):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.job_name = job_name
        self.state_dir = state_dir

    @cached_property
    def folder(self) -> str:
        output_dir = (
            f"{self.state_dir}/{self.job_name}"
            if self.state_dir
            else new_scratch_path(self.spark, self.job_name)
        )
        logger.info("%s writes to %s", self.job_name, output_dir)
        return output_dir

    def source_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.source_path(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_parquet(self.spark, self.source_path(table), TABLE_SCHEMAS[table])

    def path(self, name: str) -> str:
        """Return a path under the run's output directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return an output table for this run."""
        return Table(self.spark, self.path(name))

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key)

    def inbox(self, name: str = "dead_letters") -> DeadLetterInbox:
        """Return the run's dead-letter inbox."""
        return DeadLetterInbox(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with `df` and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def report(self, name: str, figures: dict) -> None:
        """Log metrics and persist them alongside the run's tables."""
        logger.info("%s, %s: %s", self.job_name, name, figures)
        files.Journal(self.spark, self.path(f"reports/{name}")).append(figures)
