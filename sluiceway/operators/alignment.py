"""Align rows with varying column sets to a target table's schema.

A DataFrame cannot distinguish a missing column from a null value, so each row includes an array of the
column names that were sent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from sluiceway.functions.columns import (
    first_match,
    non_null_elements,
    sort_key,
    integer_divide,
    with_computed,
)
from sluiceway.operators.keyed import join_per_key
from sluiceway.operators.ordering import number_rows

MAX_STATEMENT_PARAMETERS = 32_000


@dataclass(frozen=True)
class TargetSchema:
    """A target table's writable columns (in table order), key columns, required columns and defaults."""

    writable: Sequence[str]
    key: Sequence[str]
    required: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    def in_order(self, names: Sequence[str]) -> Column:
        """Return an array literal of the writable columns in `names`, in table order."""
        return lit([name for name in self.writable if name in names]).cast(
            "array<string>"
        )

    def kept(self, sent_names: Column) -> Column:
        """Return the writable columns in the `sent_names` array, in table order."""
        return array_intersect(self.in_order(self.writable), sent_names)


def align_to_target(
    df: DataFrame, target: TargetSchema, sent_columns: str
) -> DataFrame:
    """Add `kept_columns`, `dropped_columns`, a rejection `reason`, and the `missing_columns` that caused it.

    Only column presence is validated: a column sent as null counts as present.
    """
    sent_names = non_null_elements(sent_columns)
    aligned = with_computed(
        df,
        kept_columns=target.kept(sent_names),
        dropped_columns=sort_array(
            array_except(sent_names, target.in_order(target.writable))
        ),
        _no_key=array_except(target.in_order(target.key), sent_names),
        _no_required=array_except(target.in_order(target.required), sent_names),
    )
    is_missing_key = size("_no_key") > 0
    reason = first_match(
        [
            (is_missing_key, "missing_conflict_keys"),
            (size("_no_required") > 0, "missing_required_columns"),
            (size("kept_columns") == 0, "no_writable_columns"),
        ]
    )
    missing = when(is_missing_key, col("_no_key")).otherwise(col("_no_required"))
    return aligned.withColumns({"reason": reason, "missing_columns": missing}).drop(
        "_no_key", "_no_required"
    )


def drift(aligned: DataFrame) -> DataFrame:
    """Summarize schema drift as `drifted_rows` per `dropped_column`. The null-named row counts all drifted rows."""
    drifted = aligned.where(size("dropped_columns") > 0)
    names = explode(array_append("dropped_columns", lit(None).cast("string"))).alias(
        "dropped_column"
    )
    return (
        drifted.select(names)
        .groupBy("dropped_column")
        .agg(count("*").alias("drifted_rows"))
    )


def merge_sent_columns(
    existing: DataFrame,
    aligned: DataFrame,
    target: TargetSchema,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows for the written keys after a partial upsert, where each write sets only the columns it sent.

    `writes_applied` is the number of writes per key.
    """
    value_cols = [name for name in target.writable if name not in target.key]

    def get_latest_value(name: str) -> Column:
        return max_by(
            struct(name), when(array_contains("kept_columns", name), sort_key(order_by))
        )

    changes = aligned.groupBy(*target.key).agg(
        struct(*[get_latest_value(name).alias(name) for name in value_cols]).alias(
            "_sent"
        ),
        count("*").alias("_writes"),
    )

    def merge_column(name: str) -> Column:
        if name in target.key:
            return col(name)
        fallback = when(col("_stored"), col(name)).otherwise(target.defaults.get(name))
        if name not in value_cols:
            return fallback
        update = col("_sent")[name]
        return when(update.isNotNull(), update[name]).otherwise(fallback)

    joined = changes.join(
        existing.withColumn("_stored", lit(True)), list(target.key), "left"
    )
    columns = [
        merge_column(name).alias(name)
        for name in existing.columns
        if name != "writes_applied"
    ]
    return joined.select(*columns, col("_writes").alias("writes_applied"))


def plan_statements(
    df: DataFrame,
    target: TargetSchema,
    sent_columns: str,
    *,
    flush: str,
    order: str,
    max_rows: int,
    max_parameters: int = MAX_STATEMENT_PARAMETERS,
) -> DataFrame:
    """Split each flush by column set into multi-row statements bounded by `max_rows` and `max_parameters`.

    Groups are numbered in order of their first row. `strict_ok` is true if all rows in the flush have
    the same column names, as required by a writer without schema alignment.
    """
    sent_names = non_null_elements(sent_columns)
    projected = df.select(
        flush,
        order,
        target.kept(sent_names).alias("_columns"),
        sort_array(array_distinct(sent_names)).alias("_names"),
    ).withColumn("column_set", array_join("_columns", ","))
    group_cols = [flush, "column_set"]

    # There is one row per column set, so the window size is bounded by the table's columns, not the flush size.
    flush_window = Window.partitionBy(flush)
    groups = (
        projected.groupBy(*group_cols)
        .agg(
            F.min(order).alias("_first"),
            F.min("_names").alias("_least"),
            F.max("_names").alias("_greatest"),
        )
        .select(
            *group_cols,
            (row_number().over(flush_window.orderBy("_first")) - 1).alias("group_no"),
            (
                F.min("_least").over(flush_window)
                == F.max("_greatest").over(flush_window)
            ).alias("strict_ok"),
        )
    )

    num_columns = size("_columns")
    row_limit = least(lit(max_rows), integer_divide(lit(max_parameters), num_columns))
    capacity = when(num_columns > 0, greatest(row_limit, lit(1))).otherwise(1)
    numbered = number_rows(
        projected.select(*group_cols, order, capacity.alias("_capacity")),
        group_cols,
        [order],
        "_index",
        start=0,
    )
    statements = numbered.groupBy(
        *group_cols, integer_divide("_index", col("_capacity")).alias("statement_no")
    ).agg(
        count("*").alias("row_count"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
    )
    return join_per_key(statements, groups, group_cols, "inner")
