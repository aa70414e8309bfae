"""Skew-tolerant row numbers, running aggregates and next-row lookups.

A window partitioned by log partition, stream or job sends an entire group to one task, and those
groups grow with the data, so group sizes are checked first. If one is too large, the rows are
range-partitioned by (key, order) into blocks of bounded size. Windows then run within each block,
and only partial aggregates are carried over for the few keys that span a block boundary.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    least,
    lit,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from sluiceway.execution import materialize_with_count
from sluiceway.functions.columns import (
    ColumnOrName,
    column,
    named,
    record,
    sort_key,
    with_computed,
)
from sluiceway.functions.json_values import LOSSLESS_JSON_OPTIONS
from sluiceway.operators.keyed import union_by_name

ROWS_PER_BLOCK = 2_000_000
# Groups up to this size are not worth splitting, regardless of skew.
SMALL_GROUP_THRESHOLD = 1_000
# Caps the size of the boundary array and of the broadcast partial aggregates (two rows per block).
MAX_BLOCKS = 100_000
SAMPLES_PER_BLOCK, MAX_SAMPLES = 100, 1_000_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column], Column], ColumnOrName]


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task: more than a block or a task's even share."""
    if not key:
        return True
    group_sizes_df = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    max_group_size, total_rows = group_sizes_df.agg(
        zeroifnull(F.max("_rows")), zeroifnull(F.sum("_rows"))
    ).first()
    rows_per_task = total_rows / rows.sparkSession.sparkContext.defaultParallelism
    return max_group_size > min(
        ROWS_PER_BLOCK, max(SMALL_GROUP_THRESHOLD, rows_per_task)
    )


@dataclass(frozen=True)
class Blocks:
    """Range-partitioned rows whose `_block` ID is less than `count` and non-decreasing by (key, order)."""

    rows: DataFrame
    key: Sequence[str]
    count: int

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order_by: Sequence[ColumnOrName],
        are_stored: bool = False,
    ) -> "Blocks":
        """Assign each row to a block based only on its values, so task retries are deterministic."""
        rows, row_count = (
            (rows, rows.count()) if are_stored else materialize_with_count(rows)
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_blocks = min(
            MAX_BLOCKS, max(2, parallelism, math.ceil(row_count / ROWS_PER_BLOCK))
        )
        range_key = sort_key([*key, *order_by])
        boundaries = _sample_range_boundaries(
            rows.select(range_key.alias("place")), row_count, num_blocks
        )

        # Binary search over the boundaries, unrolled so that it stays in whole-stage codegen.
        assigned_df = rows.withColumns(
            {"_place": range_key, "_cuts": boundaries, "_block": lit(0)}
        )
        for step in (
            2**power for power in reversed(range((num_blocks - 1).bit_length()))
        ):
            block_expr = (
                f"_block + if(get(_cuts, _block + {step - 1}) <= _place, {step}, 0)"
            )
            assigned_df = assigned_df.withColumn("_block", expr(block_expr))

        def matches_boundary_key(index_expr: str) -> str:
            return " AND ".join(
                [
                    "true",
                    *(
                        f"get(_cuts, {index_expr}).k{n} <=> _place.k{n}"
                        for n in range(len(key))
                    ),
                ]
            )

        is_boundary_key = expr(
            f"{matches_boundary_key('_block - 1')} OR {matches_boundary_key('_block')}"
        )
        return cls(
            with_computed(assigned_df, _straddles=is_boundary_key).drop(
                "_place", "_cuts"
            ),
            key,
            num_blocks,
        )

    @property
    def group(self) -> list[str]:
        """The columns that identify a key's rows within one block."""
        return ["_block", *self.key]

    def straddling(self) -> DataFrame:
        """Return rows whose key may span a block boundary. Each block has at most two such keys."""
        return self.rows.where("_straddles")

    def with_carry(self, carry_df: DataFrame) -> DataFrame:
        """Repartition to one block per task and join the carried aggregates for each block and boundary key."""
        value_cols = [name for name in carry_df.columns if name not in self.group]
        broadcast_df = broadcast(
            carry_df.select(sort_key(self.group).alias("_group"), *value_cols)
        )
        partitioned_df = self.rows.repartitionById(self.count, "_block")
        return partitioned_df.join(
            broadcast_df, sort_key(self.group) == col("_group"), "left"
        ).drop("_group")


def _sample_range_boundaries(
    sort_keys_df: DataFrame, count: int, blocks: int
) -> Column:
    """Return a constant sorted array of up to `blocks - 1` sampled sort keys that split the rows evenly."""
    sample_df = sort_keys_df.sample(
        min(count, blocks * SAMPLES_PER_BLOCK, MAX_SAMPLES) / max(count, 1), seed=0
    )
    sorted_df = sample_df.agg(sort_array(collect_list("place")).alias("places"))
    quantiles_expr = f"transform(sequence(1L, {blocks - 1}L), cut -> get(places, int(cut * size(places) div {blocks})))"
    boundaries_df = sorted_df.select(array_compact(expr(quantiles_expr)).alias("cuts"))
    boundaries_json = boundaries_df.select(
        to_json("cuts", LOSSLESS_JSON_OPTIONS)
    ).first()[0]
    return from_json(
        lit(boundaries_json),
        boundaries_df.schema["cuts"].dataType,
        LOSSLESS_JSON_OPTIONS,
    )


def with_preceding_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    are_stored: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key; they are null on a key's first row.

    The input may be scanned several times, so it is materialized as needed unless `are_stored` is set.
    """

    def aggregate_over(*partition_cols: str) -> dict[str, Column]:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: merge(column(value)).over(preceding_rows)
            for name, (merge, value) in measures.items()
        }

    if not has_hot_key(rows, key):
        return rows.withColumns(aggregate_over(*key))

    blocks = Blocks.cut(rows, key, order_by, are_stored)
    aggregates = [
        merge(column(value)).alias(name) for name, (merge, value) in measures.items()
    ]
    block_totals_df = (
        blocks.straddling().groupBy("_straddles", *blocks.group).agg(*aggregates)
    )
    # One row per block. The constant column avoids Spark's unpartitioned window warning when the key is empty.
    key_window = Window.partitionBy("_straddles", *key)
    preceding_blocks = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols = [
        merge(name).over(preceding_blocks).alias(f"_carried_{name}")
        for name, (merge, _) in measures.items()
    ]
    joined_df = blocks.with_carry(
        block_totals_df.select(*blocks.group, *carry_cols)
    ).withColumns(aggregate_over(*blocks.group))
    merged_cols = {
        name: _merge_aggregates(merge, col(f"_carried_{name}"), col(name))
        for name, (merge, _) in measures.items()
    }
    return joined_df.select(*rows.columns, *named(merged_cols))


def _merge_aggregates(merge: Callable, carried: Column, local: Column) -> Column:
    if merge is F.sum:
        return coalesce(carried + local, carried, local)
    return {F.min: least, F.max: greatest}[merge](carried, local)


def number_rows(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
    are_stored: bool = False,
) -> DataFrame:
    """Add a 64-bit row number within each key, or across all rows if the key is empty."""
    counted_df = with_preceding_aggregates(
        rows, key, order_by, are_stored, **{name: (F.sum, lit(1))}
    )
    return counted_df.withColumn(name, coalesce(name, lit(0)) + start)


def limit_to_single_partition(
    rows: DataFrame, count: int, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` of `count` rows as one sorted partition, filtering before repartitioning."""
    if count > limit:
        rows = (
            number_rows(rows, [], order_by, "_nth")
            .where(col("_nth") <= limit)
            .drop("_nth")
        )
    return rows.repartition(1).sortWithinPartitions(*order_by)


def with_next_target(
    probes_df: DataFrame,
    targets_df: DataFrame,
    key: Sequence[str],
    place: str,
    name: str,
) -> DataFrame:
    """Forward as-of join on `key`: add to each probe the smallest target `place` at or after its own.

    `place` is a struct of integers in both DataFrames. Probes and targets are sorted together
    in descending order, so no probe is ever paired with more than one target.
    """
    combined_df = union_by_name(
        [
            targets_df.select(*key, place, lit(False).alias("_is_probe")),
            probes_df.withColumn("_is_probe", lit(True)),
        ]
    )
    descending_key = record(
        **{
            field: bitwise_not(col(place)[field])
            for field in targets_df.schema[place].dataType.names
        }
    )
    next_target = (F.min, when(~col("_is_probe"), col(place)))
    return (
        with_preceding_aggregates(
            combined_df, key, [descending_key, "_is_probe"], **{name: next_target}
        )
        .where("_is_probe")
        .drop("_is_probe")
    )
