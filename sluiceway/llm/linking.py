"""Link similar members within groups of any size, without enumerating all pairs in a group.

Members are compared within tiles of bounded size. A tile skips members that are already connected
and emits one edge per merge, so it never emits more edges than it has members.

A group larger than one tile is hash-partitioned into small tiles twice, independently, which connects a
large cluster of near-duplicates in linear time. Only the outliers ("strays") left outside the group's largest
component are then compared with all members, tile by tile. If there are many, the caller may first prune
those that provably match nothing in their group. The result is exact: no similar pair is left unconnected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from sluiceway.llm import arrays
from sluiceway.llm.components import connected_components, with_component
from sluiceway.llm.frames import broadcast_if_small, stored, store_with_count

# Each member counts as at least 1 KiB, which also bounds the number of members per tile.
TILE_BYTES, LEAST_MEMBER_BYTES = 2 * 2**20, 2**10
# Oversized groups are split into tiles this many times smaller: enough to connect them, with more parallelism.
FINE_TILES = 32

# Builds a similarity predicate over row pairs from the rows' payloads and tile IDs. Within one call of the
# predicate, all pairs from a tile have the same left row.
Comparison = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def spanning_links(
    members: DataFrame,
    comparison: Comparison,
    tile_bytes: int = TILE_BYTES,
    linkable: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as all similar pairs within the groups.

    `members` has the columns `group`, `node` and `payload`, the value to compare. It is scanned several times.
    `linkable` receives complete groups and filters out members that cannot match any other in their group.
    """
    weight = greatest(octet_length("payload"), lit(LEAST_MEMBER_BYTES))
    members = members.select("group", "node", "payload", weight.alias("weight"))
    group_sizes_df = members.groupBy("group").agg(
        ceil(F.sum("weight") / tile_bytes).alias("tiles")
    )
    oversized_groups_df, num_oversized = store_with_count(
        group_sizes_df.where("tiles > 1"), "crowds"
    )
    if not num_oversized:
        return _link_within_tiles(members, col("group"), comparison)

    oversized_groups_df = broadcast_if_small(oversized_groups_df, num_oversized)
    salts = explode(expr("if(tiles > 1, array(0, 1), array(0))"))
    salted_df = members.join(oversized_groups_df, "group", "left").withColumn(
        "cut", salts
    )
    tile_key = expr(
        f"xxhash64(group, cut, pmod(xxhash64(node, cut), {FINE_TILES} * tiles))"
    )
    edges_df = stored(
        _link_within_tiles(salted_df, tile_key, comparison).distinct(), "links"
    )

    candidates_df = with_component(
        members.join(oversized_groups_df, "group"), connected_components(edges_df)
    )
    unresolved_groups_df, num_unresolved = store_with_count(
        _find_multi_component_groups(candidates_df, tile_bytes), "strays"
    )
    if (
        num_unresolved
        and linkable
        and not unresolved_groups_df.where("stray_tiles > 1").isEmpty()
    ):
        candidates_df = linkable(
            candidates_df.join(
                broadcast_if_small(unresolved_groups_df, num_unresolved),
                "group",
                "left_semi",
            )
        )
        unresolved_groups_df, num_unresolved = store_with_count(
            _find_multi_component_groups(candidates_df, tile_bytes), "strays"
        )
    if not num_unresolved:
        return edges_df
    grid_df = _strays_against_all(
        candidates_df.join(
            broadcast_if_small(unresolved_groups_df, num_unresolved), "group"
        )
    )
    return edges_df.union(
        _link_within_tiles(grid_df, xxhash64("group", "cell"), comparison)
    )


def _find_multi_component_groups(crowded: DataFrame, tile_bytes: int) -> DataFrame:
    """For each multi-component group, return its `largest` component and the number of tiles the others need."""
    component_sizes_df = crowded.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = max_by("component", struct("weight", "component")).alias(
        "largest"
    )
    outlier_tiles = ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias(
        "stray_tiles"
    )
    return (
        component_sizes_df.groupBy("group")
        .agg(largest_component, outlier_tiles)
        .where("stray_tiles > 0")
    )


def _strays_against_all(crowded: DataFrame) -> DataFrame:
    """Replicate each member across one column of its group's grid, and each outlier across one row as well."""
    column_cells = "transform(sequence(0, stray_tiles - 1), r -> r * tiles + pmod(xxhash64(node), tiles))"
    row_cells = "transform(sequence(0, tiles - 1), c -> pmod(xxhash64(node), stray_tiles) * tiles + c)"
    cells_df = crowded.withColumn(
        "cells",
        expr(
            f"if(component = largest, {column_cells}, array_union({column_cells}, {row_cells}))"
        ),
    )
    return cells_df.select(
        "group",
        col("component").alias("node"),
        "payload",
        explode("cells").alias("cell"),
    )


def _link_within_tiles(
    members: DataFrame, tile_key: Column, comparison: Comparison
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = batch["tile"].to_numpy()
            nodes = batch["node"].to_numpy()
            left, right = _find_spanning_edges(
                tile_ids, nodes, comparison(batch["payload"], tile_ids)
            )
            yield pa.record_batch({"src": nodes[left], "dst": nodes[right]})

    by_tile_df = members.select(tile_key.alias("tile"), "node", "payload").repartition(
        "tile"
    )
    return by_tile_df.sortWithinPartitions("tile", "node").mapInArrow(
        link_partition, "src bigint, dst bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by tile so that no tile is split across batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        tile_starts = arrays.run_offsets(batch["tile"].to_numpy())[:-1]
        byte_offsets = arrays.from_binary(batch["payload"], np.uint8)[1][tile_starts]
        boundaries = tile_starts[arrays.is_run_start(byte_offsets // TILE_BYTES)]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries[:-1], boundaries[1:], strict=True)
        )
        remainder = [batch.slice(boundaries[-1])]
    yield from remainder


def _find_spanning_edges(
    tile_ids: np.ndarray, nodes: np.ndarray, is_similar: Callable
) -> np.ndarray:
    """Return row index pairs forming a spanning forest of each tile. Rows of the same node start out connected.

    The search is vectorized across tiles: the first pending row of each is compared with the later rows that
    are not yet connected to it. A tile is finished when all its pending rows are connected.
    """
    pending = np.arange(len(nodes))
    parent = np.arange(len(nodes))
    component = (
        np.cumsum(arrays.is_run_start(tile_ids) | arrays.is_run_start(nodes)) - 1
    )
    edges = [np.empty((2, 0), np.int64)]
    while len(pending):
        is_pivot = arrays.is_run_start(tile_ids[pending])
        tile_idx = np.cumsum(is_pivot) - 1
        pivots = pending[is_pivot][tile_idx]
        is_disconnected = component[pending] != component[pivots]
        pairs = np.stack([pivots[is_disconnected], pending[is_disconnected]])
        pairs = pairs[:, is_similar(*pairs)]
        merged_components, first_pair_idx = np.unique(
            component[pairs[1]], return_index=True
        )
        edges.append(pairs[:, first_pair_idx])
        parent[merged_components] = component[pairs[0, first_pair_idx]]
        component[pending] = parent[component[pending]]
        is_unfinished = (
            np.bincount(tile_idx, component[pending] != component[pivots]) > 0
        )
        pending = pending[is_unfinished[tile_idx] & ~is_pivot]
    return np.concatenate(edges, axis=1)
