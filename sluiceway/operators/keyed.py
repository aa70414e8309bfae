"""Skew-tolerant operators for per-key row selection and joins."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluiceway.functions.columns import ColumnOrName, any_null, sort_key

# Number of salt buckets to spread a hot key over when Spark cannot apply the limit before the shuffle.
NUM_SALT_BUCKETS = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_one_per_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    selected_row = agg_func(struct(*value_columns), sort_key(order_by)).alias("_chosen")
    aggregated = rows.groupBy(*key).agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated.select(*key, "_chosen.*", *aggregates)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key, with `aggregates` computed over all of the key's rows."""
    return _select_one_per_key(max_by, rows, key, order_by, aggregates)


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key, with `aggregates` computed over all of the key's rows."""
    return _select_one_per_key(min_by, rows, key, order_by, aggregates)


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each key's rows with a 1-based dense rank of at most `limit`. Ties share a rank.

    For small limits, Spark applies the limit within each task before the shuffle. For larger ones,
    each key is salted and the limit is first applied per salt bucket to mitigate skew.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *key, pmod(xxhash64(*rows.columns), lit(NUM_SALT_BUCKETS))
        ).orderBy(*order_by)
        rows = rows.withColumn(rank_column, dense_rank().over(salted_window)).where(
            col(rank_column) <= limit
        )
    key_window = Window.partitionBy(*key).orderBy(*order_by)
    return rows.withColumn(rank_column, dense_rank().over(key_window)).where(
        col(rank_column) <= limit
    )


def join_per_key(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a summary that has one row per key, using null-safe key equality.

    A summary just grouped by the key would reuse its partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Using a struct as the join key forces a separate
    exchange for the summary, so AQE can broadcast it if small or apply a skew join otherwise.
    """
    value_columns = [name for name in summary.columns if name not in key]
    summary = summary.select(sort_key(key).alias("_key"), *value_columns)
    return rows.join(summary, sort_key(key) == col("_key"), how).drop("_key")


def check_key_uniqueness(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether `key` satisfies a unique constraint. Keys with nulls never conflict."""
    has_null_key = any_null(key)
    counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    stats = counts.agg(
        zeroifnull(F.sum(when(has_null_key, col("_rows")))).alias("null_rows"),
        count_if(~has_null_key).alias("distinct_keys"),
        count_if(~has_null_key & (col("_rows") > 1)).alias("repeated_keys"),
        zeroifnull(F.sum(when(~has_null_key, col("_rows") - 1))).alias("surplus_rows"),
    )
    return stats.select(
        lit(",".join(key)).alias("candidate"),
        "*",
        (col("repeated_keys") == 0).alias("usable"),
    )
