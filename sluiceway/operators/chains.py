"""Assign sequentially dependent spans in parallel, without scanning all of a key's rows in one task.

TTL markers, cache entries and size-limited requests all follow the same rule: a row opens a span,
later rows within the span belong to it, and the first row past its end opens the next span.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last, lit, row_number, struct, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sluiceway.execution import materialize, materialize_with_count
from sluiceway.functions.columns import ColumnOrName, record, sort_key
from sluiceway.operators.keyed import join_per_key
from sluiceway.operators.ordering import Blocks, has_hot_key, with_next_target

# Block transitions are scanned sequentially per key up to this many rows; above it, pointer doubling is used.
MAX_SEQUENTIAL_STEPS = 4_000_000
# Sentinel end position for a span that contains no rows.
INT64_MIN = -(2**63)


def follow_links(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all nodes reachable from `roots` by following `links` from `node` to `next`.

    Paths from different roots must be disjoint. Pointer doubling makes each link cover twice the
    distance on every iteration, so a path of n nodes takes log2(n) iterations.
    """
    visited, count = materialize_with_count(roots.select("node"))
    while True:
        links = materialize(links.where(col("next").isNotNull()).select("node", "next"))
        successors = links.join(visited, "node", "left_semi").select(
            col("next").alias("node")
        )
        visited, new_count = materialize_with_count(visited.union(successors))
        if new_count == count:
            return visited
        count = new_count
        next_hops = links.select(col("node").alias("via"), "next")
        links = join_per_key(
            links.withColumnRenamed("next", "via"), next_hops, ["via"], "inner"
        )


def assign_spans(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    position: Column,
    end: Column,
    label: Column,
    longest: int,
) -> DataFrame:
    """Assign each row to a span, adding `opens_span` and `span` (the `label` of the span's first row).

    The first row of each key opens a span. Later rows belong to it while their `position` is less than
    the opening row's `end`. `position`, `end` and `label` must be 64-bit integers, `position` must be
    non-decreasing in `order_by` order, and `end` must not exceed `position` by more than `longest`.

    Hot keys are split into blocks. Each block first computes its exit state for every possible entry
    state. Chaining these transitions gives the open span at each block boundary, after which all blocks
    are scanned in parallel.
    """
    spans = df.withColumns(
        {"_position": position, "_end": greatest(end, position), "_label": label}
    )
    if has_hot_key(spans, key):
        blocks = Blocks.cut(spans, key, order_by)
        assigned = _scan_spans(
            blocks.with_carry(_get_open_spans_at_boundaries(blocks, order_by, longest)),
            blocks.group,
            order_by,
        )
    else:
        assigned = _scan_spans(_with_empty_span_state(spans), key, order_by)
    return assigned.select(*df.columns, "opens_span", "span")


def _with_empty_span_state(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(["_open_end", "_open_label"], lit(None).cast("bigint"))
    )


def _get_open_spans_at_boundaries(
    blocks: Blocks, order_by: Sequence[ColumnOrName], longest: int
) -> DataFrame:
    """Return the end and label of the span left open by preceding blocks, per block and multi-block key."""
    key, group_cols = blocks.key, blocks.group
    rank = (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .alias("_rank")
    )
    partitioned = blocks.straddling().repartitionById(blocks.count, "_block")
    ranked = partitioned.select(*group_cols, "_position", "_end", "_label", rank)

    def compute_transitions(block: pa.Table) -> pa.Table:
        return _compute_block_transitions(block.sort_by("_rank"), longest)

    transitions, count = materialize_with_count(
        ranked.groupBy(*group_cols).applyInArrow(compute_transitions, ranked.schema)
    )
    if count <= MAX_SEQUENTIAL_STEPS:
        marked = _scan_spans(
            _with_empty_span_state(transitions), key, ["_block", "_rank"]
        )
    else:
        marked = _mark_reachable_steps(transitions, key)

    exit_states = marked.groupBy(*group_cols).agg(
        F.max(when(col("opens_span"), struct("_end", "_label"))).alias("_left")
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states = exit_states.withColumn(
        "_open", last("_left", ignorenulls=True).over(preceding_window)
    )
    return entry_states.select(
        *group_cols,
        col("_open._end").alias("_open_end"),
        col("_open._label").alias("_open_label"),
    )


def _compute_block_transitions(block: pa.Table, longest: int) -> pa.Table:
    """Return the rows that could open a block's first span, each with the end and label of the resulting last span.

    When consecutive candidates lead to the same last span, only the latest one is needed.
    """
    position = block["_position"].to_numpy()
    end = block["_end"].to_numpy()
    row_idx = np.arange(len(position))
    last_start = np.maximum(np.searchsorted(position, end), row_idx + 1)
    last_start = np.where(last_start < len(position), last_start, row_idx)
    while not np.array_equal(doubled := last_start[last_start], last_start):
        last_start = doubled

    num_candidates = np.searchsorted(position, position[0] + longest) + 1
    entry_idx = np.unique(position[:num_candidates], return_index=True)[1]
    entry_idx = entry_idx[np.append(np.diff(last_start[entry_idx]) != 0, True)]
    transitions = block.take(entry_idx)
    for name in ("_end", "_label"):
        transitions = transitions.set_column(
            transitions.column_names.index(name),
            name,
            block[name].take(last_start[entry_idx]),
        )
    return transitions


def _mark_reachable_steps(transitions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Mark the transitions on each key's path by pointer doubling, when there are too many to scan sequentially."""
    transitions = transitions.withColumn(
        "_own", record(position="_position", block="_block")
    )
    probes = transitions.withColumn(
        "_at", record(position="_end", block=col("_block") + 1)
    )
    linked = with_next_target(
        probes, transitions.withColumnRenamed("_own", "_at"), key, "_at", "_following"
    )
    node = sort_key([*key, "_own"]).alias("node")
    links = linked.where(col("_following").isNotNull()).select(
        node, sort_key([*key, "_following"]).alias("next")
    )
    path = follow_links(
        links, transitions.groupBy(*key).agg(F.min("_own").alias("_own")).select(node)
    )
    return transitions.select("*", node).join(
        path.withColumn("opens_span", lit(True)), "node", "left"
    )


def _scan_spans(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign spans within groups of bounded size, using `_open_end` and `_open_label` as each group's initial span."""
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)) == 1
    )
    ordered = df.withColumn("_starts", is_group_start).sortWithinPartitions(
        *group_cols, *order_by
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_span = None
        for batch in filter(len, batches):
            position, end, label = (
                batch[name].to_numpy() for name in ("_position", "_end", "_label")
            )
            group_starts = np.union1d(0, np.flatnonzero(batch["_starts"]))
            initial_spans = np.stack(
                [
                    batch[name].fill_null(INT64_MIN).take(group_starts)
                    for name in ("_open_end", "_open_label")
                ]
            )
            if not batch["_starts"][0].as_py():
                initial_spans[:, 0] = previous_span
            group_ids = np.repeat(
                np.arange(len(group_starts)), np.diff(group_starts, append=len(batch))
            )
            opens_span = _find_span_starts(group_ids, position, end, initial_spans[0])
            start_idx = np.maximum.accumulate(
                np.where(opens_span, np.arange(len(batch)), -1)
            )
            spans = np.where(
                start_idx >= group_starts[group_ids],
                [end[start_idx], label[start_idx]],
                initial_spans[:, group_ids],
            )
            previous_span = spans[:, -1]
            yield batch.append_column("opens_span", pa.array(opens_span)).append_column(
                "span", pa.array(spans[1])
            )

    span_fields = [
        StructField("opens_span", BooleanType()),
        StructField("span", LongType()),
    ]
    return ordered.mapInArrow(
        scan_partition, StructType([*ordered.schema, *span_fields])
    )


def _find_span_starts(
    group_ids: np.ndarray, position: np.ndarray, end: np.ndarray, open_ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the sorted rows that open a span.

    Each row is linked to the first row past its span, and the links are traversed by pointer doubling.
    """
    num_rows = len(group_ids)
    sorted_positions = np.sort(position)

    def build_search_keys(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return groups * (num_rows + 1) + np.searchsorted(sorted_positions, values)

    def find_next_start(
        groups: np.ndarray, ends: np.ndarray, min_idx: np.ndarray | int
    ) -> np.ndarray:
        row_idx = np.maximum(
            np.searchsorted(search_keys, build_search_keys(groups, ends)), min_idx
        )
        return np.where(np.append(group_ids, -1)[row_idx] == groups, row_idx, num_rows)

    search_keys = build_search_keys(group_ids, position)
    opens_span = np.zeros(num_rows + 1, bool)
    opens_span[find_next_start(np.arange(len(open_ends)), open_ends, 0)] = True
    next_start = np.append(
        find_next_start(group_ids, end, np.arange(num_rows) + 1), num_rows
    )
    while next_start.min() < num_rows:
        opens_span[next_start[opens_span]] = True
        next_start = next_start[next_start]
    return opens_span[:num_rows]
