"""Validate table constraints in Spark so invalid rows can be quarantined without failing the job."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from sluiceway.execution import materialize, materialize_with_count
from sluiceway.functions.arrow import iter_rows
from sluiceway.functions.columns import any_null, any_of, first_match, record
from sluiceway.functions.failures import write_error_reason
from sluiceway.operators.keyed import first_per_key, join_per_key, union_by_name
from sluiceway.operators.ordering import limit_to_single_partition

NOT_NULL = "23502"
FOREIGN_KEY = "23503"
UNIQUE = "23505"
CHECK = "23514"

# Maximum number of conflicting rows that a single task resolves per iteration, earliest first.
MAX_CONFLICTS_PER_ITERATION = 200_000


@dataclass(frozen=True)
class RowConstraints:
    """Row-level NOT NULL and CHECK constraints. `checks` are SQL conditions; a null result passes."""

    not_null: Sequence[str] = ()
    checks: Sequence[str] = ()

    def violation(self) -> Column:
        """Return the SQLSTATE of the first violated constraint, or null if the row is valid."""
        failed_check = any_of(~expr(check) for check in self.checks)
        return first_match([(any_null(self.not_null), NOT_NULL), (failed_check, CHECK)])


def check_rows(df: DataFrame, constraints: RowConstraints) -> DataFrame:
    """Validate each row, adding `sqlstate` and `reason` columns that are null for valid rows."""
    return df.withColumn("sqlstate", constraints.violation()).withColumn(
        "reason", write_error_reason("sqlstate")
    )


def check_flushes(
    df: DataFrame, constraints: RowConstraints, *, flush: str, order: str
) -> DataFrame:
    """Like `check_rows`, but for atomic flushes: each row gets the error of its flush's first invalid row.

    `offending_<order>` identifies that row.
    """
    offending_column = f"offending_{order}"
    invalid_rows = df.withColumn("sqlstate", constraints.violation()).where(
        col("sqlstate").isNotNull()
    )
    first_violations = invalid_rows.groupBy(flush).agg(
        F.min(record(**{offending_column: order}, sqlstate="sqlstate")).alias("_first")
    )
    validated = join_per_key(df, first_violations.select(flush, "_first.*"), [flush])
    return validated.withColumn("reason", write_error_reason("sqlstate"))


def check_inserts(
    df: DataFrame,
    existing: DataFrame,
    constraints: RowConstraints,
    *,
    key: str,
    unique: str,
    parents: DataFrame,
    order: str,
) -> DataFrame:
    """Simulate row-by-row inserts sorted by `order`, adding each row's `outcome` and `sqlstate`.

    A row whose `key` already exists is skipped. A duplicate non-null `unique` value violates the
    unique constraint, and a row with no match in `parents` (joined on all of its columns) violates
    the foreign key. Only inserted rows reserve their key and unique value.
    """
    joined = join_per_key(
        df, parents.distinct().withColumn("_has_parent", lit(True)), parents.columns
    )
    is_orphan = col("_has_parent").isNull() & ~any_null(parents.columns)
    candidates = (
        joined.where(constraints.violation().isNull() & ~is_orphan)
        .groupBy(key, unique)
        .agg(F.min(order).alias(order))
        .join(existing.select(key), key, "left_anti")
    )
    candidates = join_per_key(
        candidates, existing.select(unique).dropna().distinct(), [unique], "left_anti"
    )
    reserved_keys = union_by_name(
        [
            existing.select(key, unique),
            _resolve_unique_conflicts(candidates, key, unique, order),
        ]
    )

    for name in (key, unique):
        reserved_since = F.min(struct(order)).alias(f"_{name}_since")
        joined = join_per_key(
            joined,
            reserved_keys.where(col(name).isNotNull())
            .groupBy(name)
            .agg(reserved_since),
            [name],
        )

    def is_duplicate(name: str) -> Column:
        return col(f"_{name}_since") < struct(order)

    conflict = first_match(
        [
            (is_duplicate(key), None),
            (is_duplicate(unique), UNIQUE),
            (is_orphan, FOREIGN_KEY),
        ]
    )
    validated = joined.withColumn(
        "sqlstate", coalesce(constraints.violation(), conflict)
    )
    outcome = coalesce(
        write_error_reason("sqlstate"),
        when(is_duplicate(key), "skipped"),
        lit("inserted"),
    )
    return validated.select(*df.columns, outcome.alias("outcome"), "sqlstate")


def _resolve_unique_conflicts(
    candidates: DataFrame, key: str, unique: str, order: str
) -> DataFrame:
    """Return the candidates that conflict on neither `key` nor `unique` when inserted in order.

    A candidate that is the earliest for both its key and its unique value is always accepted, which
    resolves nearly all rows in one pass. The few remaining conflicts depend on each other and are
    resolved sequentially in bounded batches.
    """

    def drop_conflicting(
        pending: DataFrame, accepted: DataFrame
    ) -> tuple[DataFrame, int]:
        accepted_values = accepted.select(unique).where(col(unique).isNotNull())
        return materialize_with_count(
            pending.join(accepted.select(key), key, "left_anti").join(
                accepted_values, unique, "left_anti"
            )
        )

    def resolve_sequentially(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accepted_keys, accepted_values = set(), set()
        for batch in batches:
            mask = []
            for row_key, value in iter_rows(batch, key, unique):
                mask.append(
                    row_key not in accepted_keys
                    and (value is None or value not in accepted_values)
                )
                if mask[-1]:
                    accepted_keys.add(row_key)
                    accepted_values.add(value)
            yield batch.filter(pa.array(mask, pa.bool_()))

    accepted_dfs = []
    pending = materialize(candidates)
    while True:
        earliest_per_value = pending.groupBy(unique).agg(
            F.min(order).alias("_earliest")
        )
        earliest_per_key = join_per_key(
            first_per_key(pending, [key], [order]), earliest_per_value, [unique]
        )
        conflict_free = earliest_per_key.where(
            col(unique).isNull() | (col(order) == col("_earliest"))
        )
        accepted_dfs.append(materialize(conflict_free.drop("_earliest")))
        pending, pending_count = drop_conflicting(pending, accepted_dfs[-1])
        if pending_count:
            next_batch = limit_to_single_partition(
                pending, pending_count, [order], MAX_CONFLICTS_PER_ITERATION
            )
            accepted_dfs.append(
                materialize(
                    next_batch.mapInArrow(resolve_sequentially, next_batch.schema)
                )
            )
        if pending_count <= MAX_CONFLICTS_PER_ITERATION:
            return union_by_name(accepted_dfs)
        pending, _ = drop_conflicting(pending, accepted_dfs[-1])
