"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item has leaked into a document if the document contains enough of the item's shingles. An item is
usually a tiny fraction of a document, so whole-document minhashes would rarely come from it. Following
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition has its own
search parameters: a document window no longer than its items, and enough minhashes for the target recall.

The shingle with an item's minimum hash appears in the document with probability equal to their
containment, and is then more likely than not also the minimum of its window. This holds regardless of
where the shingles occur. Each candidate is verified by exact containment against the full document.

The index is sent to the executors, so documents are never shuffled. A benchmark too large for one
index is split into shards that are searched separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from sluiceway.errors import ConfigurationError
from sluiceway.execution import repartition_if_small
from sluiceway.llm import arrays, frames, words
from sluiceway.operators.keyed import join_per_key

# Approximate bytes of benchmark text per index, and a minimum size per item to account for its minhashes.
INDEX_BYTES, LEAST_ITEM_BYTES = 16 * 2**20, 512
MAX_WINDOW_SIZE = 256
# Minhash this many shingles at a time so the working set fits in the CPU cache.
CHUNK_SHINGLES = 512 * MAX_WINDOW_SIZE

LEAK_SCHEMA = f"{frames.IDENTITY_SCHEMA}, item_id bigint, shared_shingles bigint, containment double"


@dataclass(frozen=True)
class ContainmentRule:
    """Flag a leak when a document contains at least a `threshold` fraction of an item's distinct shingles.

    `miss_probability` bounds the false negative probability for a leak exactly at the threshold.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ConfigurationError(
                "threshold and miss_probability must lie between 0 and 1"
            )

    def minhashes(self, window_size: int, min_item_size: int) -> int:
        """Return the number of minhashes needed for a partition whose items have at least `min_item_size` shingles."""
        hit_prob = self.threshold * min_item_size / (min_item_size + window_size - 1)
        return (
            1
            if hit_prob == 1
            else math.ceil(math.log(self.miss_probability) / math.log(1 - hit_prob))
        )


class _Partition:
    """MinHash lookup table for the items in one size bucket, with a bitmap prefilter that rejects most lookups."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        num_minhashes: int,
    ):
        permuted = (
            shingles * factor + addend
            for factor, addend in arrays.permutations(num_minhashes)
        )
        keys = np.concatenate(
            [np.minimum.reduceat(values, offsets[:-1]) for values in permuted]
        )
        order = np.argsort(keys)
        self.minhashes = num_minhashes
        self.keys = keys[order]
        self.items = np.tile(items.astype(np.int32), num_minhashes)[order]
        self.may_hold = np.zeros(2 ** min(24, len(keys).bit_length() + 7), bool)
        self.may_hold[keys % len(self.may_hold)] = True

    def matches(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in `minima` and the items with a matching minhash."""
        positions = np.flatnonzero(
            self.may_hold.take(minima & np.uint32(len(self.may_hold) - 1))
        )
        starts, ends = (
            np.searchsorted(self.keys, minima[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, ends - starts),
            self.items[arrays.concat_ranges(starts, ends - starts)],
        )


class ItemIndex:
    """Index of benchmark items that stores their shingle sets and their minhashes, partitioned by item size."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        categories = words.UnicodeCategories()
        self._in_word = categories.among("L", "M", "N").view(np.uint8)
        self._lower = categories.lower_case_table()
        tokenized = self._words(items["text"].combine_chunks())
        self.shingles, self.offsets = tokenized.shingle_sets(rule.shingle_words)
        self.sizes = np.diff(self.offsets)

        eligible_items = np.flatnonzero(
            np.diff(tokenized.offsets) >= rule.shingle_words
        )
        window_sizes = np.minimum(
            2 ** np.log2(self.sizes[eligible_items]).astype(int), MAX_WINDOW_SIZE
        )
        self.partitions = {}
        for window_size, (members,) in arrays.iter_groups(window_sizes, eligible_items):
            shingles, offsets = self._shingles_of(members)
            num_minhashes = rule.minhashes(window_size, self.sizes[members].min())
            self.partitions[window_size] = _Partition(
                members, shingles.astype(np.uint32), offsets, num_minhashes
            )

    def _words(self, texts: pa.Array) -> words.TokenizedTexts:
        code_points, offsets = words.to_code_points(texts)
        tokenized = words.tokenize_by_char_class(
            code_points, offsets, self._in_word[code_points]
        )[0]
        vocab_code_points, vocab_offsets = arrays.from_binary(
            tokenized.distinct, np.uint32
        )
        lowercase_vocab = arrays.to_binary(
            words.lowercase_code_points(vocab_code_points, self._lower), vocab_offsets
        )
        return words.TokenizedTexts(lowercase_vocab, tokenized.codes, tokenized.offsets)

    def _shingles_of(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[items]
        return self.shingles[
            arrays.concat_ranges(self.offsets[items], sizes)
        ], arrays.lengths_to_offsets(sizes)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches of documents and yield the leaks verified by exact containment."""
        for batch in words.split_batches_by_bytes(batches):
            shingles, offsets = self._words(batch["text"]).shingles(
                self.rule.shingle_words
            )
            positions, items = np.concatenate(
                [np.empty((2, 0), np.int64), *self._candidates(shingles)], axis=1
            )
            leaks = [np.empty((3, 0), np.int64)]
            for row, (candidates,) in arrays.iter_groups(
                np.searchsorted(offsets, positions, "right") - 1, items
            ):
                candidates = np.unique(candidates)
                item_shingles, item_offsets = self._shingles_of(candidates)
                overlap = arrays.segment_sums(
                    np.isin(item_shingles, shingles[offsets[row] : offsets[row + 1]]),
                    item_offsets,
                )
                is_leak = overlap / self.sizes[candidates] >= self.rule.threshold
                leaks.append(
                    np.stack([np.full_like(candidates, row), candidates, overlap])[
                        :, is_leak
                    ]
                )
            rows, items, overlap = np.concatenate(leaks, axis=1)
            leak_columns = [
                self.item_ids.take(items),
                overlap,
                overlap / self.sizes[items],
            ]
            names = ["doc_id", "text_hash", "item_id", "shared_shingles", "containment"]
            yield pa.record_batch(
                [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    *leak_columns,
                ],
                names,
            )

    def _candidates(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (shingle position, item) pairs where a window's minhash matches the item's."""
        permutations = arrays.permutations(
            max((part.minhashes for part in self.partitions.values()), default=0)
        )
        max_window = max(self.partitions, default=1)
        for start in range(0, len(shingles), CHUNK_SHINGLES):
            chunk = shingles[start : start + CHUNK_SHINGLES].astype(np.uint32)
            # Each column is one window of the largest size, so reducing adjacent rows gives the minima for every size.
            grid = np.ascontiguousarray(
                np.pad(chunk, (0, -len(chunk) % max_window), "edge")
                .reshape(-1, max_window)
                .T
            )
            for perm_idx, (factor, addend) in enumerate(permutations):
                permuted = minima = grid * factor + addend
                for window_size, partition in self.partitions.items():
                    minima = minima.reshape(
                        max_window // window_size, -1, grid.shape[1]
                    ).min(axis=1)
                    if perm_idx < partition.minhashes:
                        flat_indices, items = partition.matches(minima.ravel())
                        rows, cols = np.divmod(flat_indices, grid.shape[1])
                        min_indices = permuted.reshape(-1, window_size, grid.shape[1])[
                            rows, :, cols
                        ].argmin(axis=1)
                        yield np.stack(
                            [
                                start
                                + cols * max_window
                                + rows * window_size
                                + min_indices,
                                items,
                            ]
                        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `text_hash`, `item_id`, `shared_shingles`, `containment`.

    Words are runs of letters and digits; case and punctuation are ignored. Documents are never truncated.
    Null and blank texts never match. Items with fewer words than a shingle are skipped, since such short
    phrases are too common to indicate contamination. Items are deduplicated, documents are not, and ids
    may be null. The result is empty if either input is empty.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), frames.valid_text()
    ).distinct()
    total_bytes = items.agg(
        zeroifnull(F.sum(greatest(octet_length("text"), lit(LEAST_ITEM_BYTES))))
    ).first()[0]
    num_shards = max(1, math.ceil(total_bytes / index_bytes))
    texts = repartition_if_small(documents).select(
        *frames.identity(), frames.valid_text()
    )

    def search_shard(shard: int) -> DataFrame:
        index = ItemIndex(
            items.where(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ).toArrow(),
            rule,
        )
        return frames.stored(texts.mapInArrow(index.search, LEAK_SCHEMA), "leaks")

    return reduce(lambda acc, df: acc.union(df), map(search_shard, range(num_shards)))


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, `n_items`, `item_id`, `containment`.

    The last two columns describe the leak with the highest containment. Ties are broken by the lowest item id.
    """
    join_keys = ["doc_id", "text_hash"]
    top_item_id = min_by("item_id", struct(-col("containment"), "item_id")).alias(
        "item_id"
    )
    leaks_by_doc = find_leaks(documents, benchmark, rule).distinct().groupBy(*join_keys)
    summary = leaks_by_doc.agg(
        count("*").alias("n_items"),
        top_item_id,
        F.max("containment").alias("containment"),
    )
    return join_per_key(
        documents.select(*frames.identity()), summary, join_keys
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return frames.exclude_documents(documents, find_leaks(documents, benchmark, rule))
