"""Pack documents into training sequences using best-fit decreasing, splitting only oversized documents.

Pieces are processed in descending length order, and each goes to the open sequence with the least free space
that fits it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). For parallelism, pieces are
hash-partitioned into pools of bounded size. Each pool follows the length distribution of the corpus, so
efficiency is close to that of a global packing. Underfilled sequences are then repacked across pools.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    desc,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from sluiceway.execution import repartition_if_small
from sluiceway.llm import arrays, frames
from sluiceway.llm.tokens import Tokenizer
from sluiceway.operators.keyed import union_by_name

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_POOL = 32_768
# A sequence is underfilled if more than this fraction of its capacity is unused.
SLACK = 0.01
# Number of low-order bits in a sequence id that hold its index within the pool.
SEQUENCE_BITS = 36


class OpenSequences:
    """Segment tree indexed by free space. A node is set if any sequence's free space falls within its range."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._is_set = [False] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return the sequence index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        free_space = self._least_room(length)
        if free_space is None:
            sequence, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            sequence = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._refresh(free_space - length)
        return sequence, self.capacity - free_space

    def _least_room(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None.

        Walks up the tree until a right sibling is set, then descends to its leftmost set leaf.
        """
        is_set, node = self._is_set, self._leaves + length
        if not is_set[node]:
            while node > 1 and (node % 2 or not is_set[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if is_set[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        is_set = self._is_set
        node = self._leaves + free_space
        state = bool(self._with_room[free_space])
        while node and is_set[node] != state:
            is_set[node] = state
            state = state or is_set[node ^ 1]
            node //= 2


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer.encode(batches):
            piece_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_index = arrays.segment_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            bounds = np.append(offsets[doc_index] + piece_index * capacity, len(ids))
            columns = {
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": np.diff(bounds),
            }
            doc_ids = batch["doc_id"].take(doc_index)
            yield pa.record_batch(
                {"doc_id": doc_ids, **columns, "ids": arrays.to_binary(ids, bounds)}
            )

    texts = documents.select(col("doc_id").cast("bigint"), frames.valid_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(
    pieces: DataFrame,
    num_pools: int,
    capacity: int = SEQUENCE_TOKENS,
    first_pool: int = 0,
) -> DataFrame:
    """Pack pieces in `num_pools` tasks, adding `sequence_id` and `offset` columns.

    Requires `doc_id`, `piece`, `length` and `ids_crc32`. Partitioning and sort order depend only on row
    values, so task retries are deterministic.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        base_id = (first_pool + TaskContext.get().partitionId()) << SEQUENCE_BITS
        for batch in batches:
            sequence, offset = np.array(
                list(map(sequences.place, batch["length"].to_numpy().tolist()))
            ).T
            yield batch.append_column("sequence_id", base_id + sequence).append_column(
                "offset", offset
            )

    pieces = pieces.drop("sequence_id", "offset")
    keys = ["doc_id", "piece", "ids_crc32"]
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return (
        pieces.repartition(num_pools, *keys)
        .sortWithinPartitions(desc("length"), *keys)
        .mapInArrow(pack_partition, schema)
    )


def merge_pools(
    packed: DataFrame, num_pools: int, capacity: int, pieces_per_pool: int
) -> DataFrame:
    """Repack underfilled sequences across pools, keeping the result only if it reduces the sequence count.

    Repeats while more than one pool is needed and each pass at least halves the pool count.
    """
    finalized = []
    packed = frames.stored(packed, "pieces")
    while True:
        is_underfilled = (F.sum("length") < capacity * (1 - SLACK)).alias("is_loose")
        sequences = packed.groupBy("sequence_id").agg(
            is_underfilled, count("*").alias("pieces")
        )
        totals = sequences.selectExpr(
            "count_if(is_loose)", "sum(if(is_loose, pieces, 0))", "max(sequence_id)"
        )
        num_underfilled, num_pieces, max_id = totals.first()
        if num_underfilled < 2:
            break
        underfilled = frames.broadcast_if_small(
            sequences.where("is_loose").select("sequence_id"), num_underfilled
        )
        prev_num_pools = num_pools
        num_pools = math.ceil(num_pieces / pieces_per_pool)
        repacked = packed.join(underfilled, "sequence_id", "left_semi")
        repacked = frames.stored(
            pack_best_fit(repacked, num_pools, capacity, (max_id >> SEQUENCE_BITS) + 1),
            "pieces",
        )
        if repacked.where(col("offset") == 0).count() >= num_underfilled:
            break
        finalized.append(
            packed.join(underfilled, "sequence_id", "left_anti").select(*packed.columns)
        )
        packed = repacked
        if not 1 < num_pools <= prev_num_pools / 2:
            break
    return union_by_name([*finalized, packed])


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` and `ids`.

    `start` is the piece's token offset in its document, and `offset` is its token offset in the sequence.
    If `with_ids` is false, `ids` is omitted and no tokens are shuffled. A null or empty text produces one
    piece containing only the end token. Duplicate rows and rows with null ids are packed too. Ties in
    length are broken by document id. Empty input returns no rows.
    """
    num_documents, text_bytes = frames.measure_text_volume(documents)
    documents = repartition_if_small(documents)
    # Larger tasks cache more words and tokenize faster, but tasks that also shuffle token ids need that memory.
    if not with_ids:
        documents = documents.coalesce(
            frames.estimate_task_count(documents, text_bytes)
        )
    pieces = split_into_pieces(documents, tokenizer, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    num_pools = max(1, math.ceil(num_documents / documents_per_pool))
    packed = pack_best_fit(
        pieces if with_ids else pieces.drop("ids"), num_pools, capacity
    )
    if num_pools > 1:
        packed = merge_pools(packed, num_pools, capacity, documents_per_pool)
    return packed.select(*sorted(packed.columns, key=lambda name: name == "ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus each piece's `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
