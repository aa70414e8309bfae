"""Load rows into tables, enforcing constraints and routing rejected rows to a dead-letter store."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from sluiceway.deadletters.records import build_rejected_row_dead_letters
from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.errors import ConfigurationError, require_one_of
from sluiceway.execution import materialize, run_concurrently
from sluiceway.functions.columns import any_null
from sluiceway.functions.failures import write_error_reason
from sluiceway.operators.alignment import (
    TargetSchema,
    align_to_target,
    drift,
    merge_sent_columns,
)
from sluiceway.operators.constraints import (
    NOT_NULL,
    RowConstraints,
    check_flushes,
    check_inserts,
    check_rows,
)
from sluiceway.sinks.table import Batch, KeyedTable, Table

WRITE_MODES = ("upsert", "insert_absent", "bulk_append")


@dataclass(frozen=True)
class TableLoad:
    """Writes rows to `target`. `order` names a unique column that defines their arrival order.

    `upsert` keeps the last row per key and `insert_absent` keeps the first. Both require a
    `KeyedTable`, whose key is the conflict key. `bulk_append` does no conflict handling. Only `columns`
    are written, but dead-letter records retain the full row.
    """

    target: Table
    mode: str
    columns: Sequence[str]
    order: str
    constraints: RowConstraints = RowConstraints()
    inbox: DeadLetterInbox | None = None
    job_name: str = "table-load"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        require_one_of("write mode", self.mode, WRITE_MODES)
        if self.mode == "bulk_append" and isinstance(self.target, KeyedTable):
            raise ConfigurationError(
                "a bulk append handles no conflicts and cannot be combined with an upsert key"
            )
        if self.mode != "bulk_append" and not isinstance(self.target, KeyedTable):
            raise ConfigurationError(
                f"write mode {self.mode} needs a table with a conflict key"
            )
        if self.constraints != RowConstraints() and self.inbox is None:
            raise ConfigurationError(
                "a load with constraints needs a dead-letter store"
            )

    def write(self, df: DataFrame, batch: Batch | None = None) -> dict:
        """Write valid rows, reject invalid rows individually, and return the write metrics."""
        return self._route(check_rows(df, self.constraints), df.columns, batch)

    def write_flushes(self, df: DataFrame, flush_column: str) -> DataFrame:
        """Write or reject each flush atomically. Return the rows with their flush's validation result."""
        checked_df = check_flushes(
            df, self.constraints, flush=flush_column, order=self.order
        )
        self._route(checked_df, df.columns)
        return checked_df

    def insert_checked(
        self, df: DataFrame, *, unique: str, parents: DataFrame
    ) -> DataFrame:
        """Insert with additional unique and foreign key constraints. Return the rows with their `outcome`."""
        if self.mode != "insert_absent" or len(self.target.key) != 1:
            raise ConfigurationError(
                "checked inserts need write mode insert_absent and a key of one column"
            )
        checked_df = check_inserts(
            df,
            self.target.read(),
            self.constraints,
            key=self.target.key[0],
            unique=unique,
            parents=parents,
            order=self.order,
        )
        checked_df = materialize(checked_df)
        attempted_df = checked_df.where(col("outcome") != "skipped")
        self._route(
            attempted_df.withColumn("reason", write_error_reason("sqlstate")),
            df.columns,
        )
        return checked_df

    def upsert_aligned(
        self, df: DataFrame, schema: TargetSchema, sent_columns: str
    ) -> DataFrame:
        """Upsert rows with varying column sets in one commit. Return the schema drift (dropped column names)."""
        if (
            self.mode != "upsert"
            or list(schema.key) != self.target.key
            or self.inbox is None
        ):
            raise ConfigurationError(
                "aligned rows are upserted by the table's key and need a dead-letter store"
            )
        self.target.require_unique_key()
        aligned_df = align_to_target(df, schema, sent_columns)
        violates_not_null = col("reason").isNull() & any_null(
            [*schema.key, *schema.required]
        )
        checked_df = aligned_df.withColumn(
            "sqlstate", when(violates_not_null, NOT_NULL)
        )
        checked_df = checked_df.withColumn(
            "reason", coalesce("reason", write_error_reason("sqlstate"))
        )

        valid_df = checked_df.where(col("reason").isNull())
        merged_df = merge_sent_columns(
            self.target.read_keys(valid_df.select(*schema.key)),
            valid_df,
            schema,
            [self.order],
        )
        self.target.add_columns([merged_df.schema.toNullable()["writes_applied"]])
        run_concurrently(
            df.sparkSession,
            lambda: self.target.replace(merged_df, schema.key),
            lambda: self._refuse(checked_df, df.columns),
        )
        return drift(aligned_df)

    def _route(
        self,
        checked_df: DataFrame,
        row_columns: Sequence[str],
        batch: Batch | None = None,
    ) -> dict:
        write_metrics, rejected_count = run_concurrently(
            checked_df.sparkSession,
            lambda: self._accept(checked_df.where(col("reason").isNull()), batch),
            lambda: self._refuse(checked_df, row_columns, batch),
        )
        return {**write_metrics, "dead_lettered": rejected_count}

    def _accept(self, df: DataFrame, batch: Batch | None) -> dict:
        if self.mode == "bulk_append":
            return self.target.append(df.select(*self.columns), batch)
        write = (
            self.target.upsert if self.mode == "upsert" else self.target.insert_absent
        )
        return write(df, [self.order], batch, columns=self.columns)

    def _refuse(
        self,
        checked_df: DataFrame,
        row_columns: Sequence[str],
        batch: Batch | None = None,
    ) -> int:
        if self.inbox is None:
            return 0
        rejected_df = checked_df.where(col("reason").isNotNull())
        dead_letters_df = build_rejected_row_dead_letters(
            rejected_df,
            row_columns,
            self.target.path,
            identity=[self.order],
            job_name=self.job_name,
            run_id=self.run_id,
        )
        return self.inbox.put(dead_letters_df, batch)["rows"]
