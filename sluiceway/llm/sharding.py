"""Sharding by a consistent-hash ring with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys are assigned in ring order, each to the next virtual node clockwise whose shard is not full. Although
this is sequential, all keys in an arc start at the same node, so only the row count per arc is needed.
The driver processes these counts, which scale with the size of the ring, and Spark then maps each row's
rank on the ring to its shard and slot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from sluiceway.errors import ConfigurationError
from sluiceway.functions.columns import ColumnOrName, column
from sluiceway.llm import arrays
from sluiceway.llm.frames import stored
from sluiceway.operators.ordering import number_rows


@dataclass(frozen=True)
class HashRing:
    """Consistent-hash ring in which each shard may exceed the mean load by the fraction `slack`.

    With zero slack, shard row counts differ by at most one. More slack moves fewer rows when a shard is added.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ConfigurationError(
                "a ring needs a shard and a virtual node, and its slack cannot be negative"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order, and their shards. A shard's positions never change."""
        shard, replica = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        positions = arrays.mix64(
            arrays.mix64(shard + 1) + replica.astype(np.uint64)
        ).view(np.int64)
        order = np.argsort(positions)
        return positions[order], shard[order]

    def capacities(self, num_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def walk(self, arc_counts: Sequence[tuple[int, int]]) -> np.ndarray:
        """Assign runs of consecutive ranks to shards, given (node, row count) pairs in ring order.

        Returns the first rank, shard and first slot of each run.
        """
        node_shards = self.nodes()[1].tolist()
        capacities = self.capacities(sum(count for _, count in arc_counts))
        loads = [0] * self.shards
        runs, rank = [], 0
        for node, remaining in arc_counts:
            while remaining:
                shard = node_shards[node % len(node_shards)]
                if assigned := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((rank, shard, loads[shard]))
                    loads[shard] += assigned
                rank = rank + assigned
                remaining = remaining - assigned
                node = node + 1
        return np.array(runs, np.int64).reshape(-1, 3).T


def assign_shards(
    df: DataFrame, key: ColumnOrName, row_id: ColumnOrName, ring: HashRing
) -> DataFrame:
    """Add `shard` and `slot` (a contiguous zero-based index within the shard), replacing them if they exist.

    Rows with the same key, including null, are assigned consecutively in `row_id` order and are split only
    when a shard reaches capacity. A hot key therefore overflows into other shards without causing skew.
    Duplicate rows each get their own slot, and empty input returns no rows.
    """
    positions, _ = ring.nodes()

    @arrow_udf("bigint")
    def find_next_node(position: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, position.to_numpy()))

    content = struct("*").dropFields("shard", "slot").alias("content")
    hashed = stored(
        df.select(xxhash64(key).alias("position"), column(row_id).alias("id"), content),
        "ring",
    )
    arc_counts = hashed.groupBy(find_next_node("position")).count().collect()
    first_ranks, shards, first_slots = ring.walk(sorted(map(tuple, arc_counts)))

    @arrow_udf("shard int, slot bigint")
    def get_assignment(rank: pa.Array) -> pa.Array:
        run = np.searchsorted(first_ranks, rank.to_numpy(), side="right") - 1
        slot = first_slots[run] + rank.to_numpy() - first_ranks[run]
        return pa.StructArray.from_arrays(
            [shards[run].astype(np.int32), slot], ["shard", "slot"]
        )

    ranked = number_rows(hashed, [], ["position", "id"], "rank", start=0)
    return ranked.select("content", get_assignment("rank").alias("outcome")).select(
        "content.*", "outcome.*"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
