"""Near-duplicate detection using MinHash LSH with tensored banding, verified by exact Jaccard similarity.

Standard banding computes independent minhashes for each hash table. Here each document gets a few short
half keys, and every pair of them forms a table key (Andoni and Indyk, 2006): 22 half keys of 3 minhashes
yield 231 tables of 6, using 66 minhashes instead of 1,386.

1. Deduplicate documents by shingle set, so any number of exact copies costs one row.
2. Drop half keys that are unique to one set, and pair the rest into table keys.
3. Within each LSH bucket, use a 128-byte sketch to prune pairs far below the threshold.
4. Shuffle only the remaining texts to their candidate clusters, and verify them on the full shingle sets.

`linking` handles buckets and clusters of any size without materializing or dropping pairs. When many
dissimilar texts collide, such as pages built from one template, counting each text's unique shingles
prunes most of them in linear time with no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from sluiceway.errors import ConfigurationError
from sluiceway.execution import repartition_if_small
from sluiceway.llm import arrays, frames, words
from sluiceway.llm.components import connected_components, with_component
from sluiceway.llm.linking import TILE_BYTES, spanning_links
from sluiceway.operators.keyed import first_per_key, join_per_key

SKETCH_BINS, SKETCH_BITS = 256, 4
# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
SKETCH_MARGIN = 5


@dataclass(frozen=True)
class TensoredMinHash:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    percent: int = 75
    shingle_words: int = 5
    half_keys: int = 22
    hashes_per_half: int = 3

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 2 <= self.half_keys <= 63):
            raise ConfigurationError(
                "percent must lie between 1 and 100, and half_keys between 2 and 63"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair shares no LSH bucket: by default, 1e-4 at 0.75 and 3e-6 at 0.8."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return words.tokenize_on_whitespace(pc.ascii_lower(texts)).shingle_sets(
            self.shingle_words
        )

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shingle count, 128-bit shingle set digest, half keys and sketch of each document."""
        for batch in words.split_batches_by_bytes(batches):
            hashes, offsets = self.shingle_sets(batch["text"])
            indices = np.arange(len(offsets))
            digests = np.stack(
                [
                    arrays.segment_sums(hashes, offsets),
                    arrays.segment_sums(arrays.mix64(hashes), offsets),
                ],
                axis=1,
            )
            half_keys = self._half_keys(hashes, offsets)
            sketches = _build_sketches(hashes, offsets)
            columns = {
                "n_shingles": np.diff(offsets),
                "digest": arrays.to_binary(digests, indices * 2),
                "halves": pa.ListArray.from_arrays(
                    indices * self.half_keys, half_keys.ravel()
                ),
                "sketch": arrays.to_binary(sketches, indices * sketches.shape[1]),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **columns}
            )

    def _half_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        nonempty = np.flatnonzero(np.diff(offsets))
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        keys = np.tile(arrays.mix64(np.arange(self.half_keys)), (len(offsets) - 1, 1))
        for i, (factor, addend) in enumerate(
            arrays.permutations(self.half_keys * self.hashes_per_half)
        ):
            np.multiply(hashes32, factor, out=permuted)
            permuted += addend
            half = i // self.hashes_per_half
            keys[nonempty, half] = arrays.mix64(
                keys[nonempty, half] + np.minimum.reduceat(permuted, offsets[nonempty])
            )
        return keys.view(np.int64)

    def holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the per-batch document frequency of each distinct shingle, and one `node` that contains it."""
        for batch in words.split_batches_by_bytes(batches):
            hashes, offsets = self.shingle_sets(batch["text"])
            shingles, first_indices, counts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            nodes = batch["node"].take(arrays.segment_ids(offsets)[first_indices])
            yield pa.record_batch(
                {"shingle": shingles, "node": nodes, "holders": counts}
            )

    def by_sketch(self, sketches: pa.Array, _tiles: np.ndarray) -> Callable:
        """Return a high-recall similarity predicate for row pairs.

        Similarity is estimated as the fraction of matching bins among those that are non-empty in either sketch.
        """
        planes = arrays.from_binary(sketches, np.uint64)[0].reshape(
            len(sketches), SKETCH_BITS, -1
        )
        planes = np.ascontiguousarray(planes.transpose(1, 2, 0))
        threshold = self.percent / 100
        cutoff = threshold - SKETCH_MARGIN * math.sqrt(
            threshold * (1 - threshold) / SKETCH_BINS
        )

        def count_set_bins(bits: np.ndarray) -> np.ndarray:
            return np.bitwise_count(np.bitwise_or.reduce(bits)).sum(axis=0)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_bits = planes.take(left, axis=2)
            right_bits = planes.take(right, axis=2)
            # A half-bin tolerance avoids pruning tiny sets in which two shingles collide in one bin.
            return (
                count_set_bins(left_bits ^ right_bits)
                <= (1 - cutoff) * count_set_bins(left_bits | right_bits) + 0.5
            )

        return is_similar

    def by_full_set(self, texts: pa.Array, tiles: np.ndarray) -> Callable:
        """Return an exact Jaccard predicate for row pairs. A pair can only share shingles that repeat in its tile."""
        hashes, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        salted_hashes = hashes ^ np.repeat(arrays.mix64(tiles), sizes)
        _, shingles, counts = np.unique(
            salted_hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingles] > 1
        shingles, num_shared = shingles[is_shared], arrays.segment_sums(
            is_shared, offsets
        )
        starts = arrays.lengths_to_offsets(num_shared)
        in_left = np.zeros(len(counts), bool)

        def get_shingles(rows: np.ndarray) -> np.ndarray:
            return shingles[arrays.concat_ranges(starts[rows], num_shared[rows])]

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[left] + sizes[right] - overlap
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(num_shared[left], num_shared[right]), left, right
            )
            candidates = np.flatnonzero(is_match)
            left, right = left[candidates], right[candidates]
            left_shingles = get_shingles(np.unique(left))
            in_left[left_shingles] = True
            overlap = arrays.segment_sums(
                in_left[get_shingles(right)],
                arrays.lengths_to_offsets(num_shared[right]),
            )
            in_left[left_shingles] = False
            is_match[candidates] = meets_threshold(overlap, left, right)
            return is_match

        return is_similar


def _build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bit-plane sketch per sorted set. Each bin holds a non-zero code for its minimum hash, or 0 if empty."""
    bins = arrays.segment_ids(offsets) * SKETCH_BINS + (
        hashes // np.uint64(2**64 // SKETCH_BINS)
    ).astype(np.int64)
    is_bin_min = arrays.is_run_start(bins)
    codes = np.zeros((len(offsets) - 1, SKETCH_BINS), np.uint8)
    codes.ravel()[bins[is_bin_min]] = (
        hashes[is_bin_min] % np.uint64(2**SKETCH_BITS - 1) + 1
    )
    return np.concatenate(
        [np.packbits(codes & (1 << bit), axis=1) for bit in range(SKETCH_BITS)], axis=1
    )


def near_duplicate_groups(
    documents: DataFrame,
    method: TensoredMinHash = TensoredMinHash(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id`, `kept`, `text_hash` and `chosen`.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles and
    matches nothing. Texts are never truncated, and empty input returns no rows.

    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the row's id.
    Matching uses only the text, so ids may be duplicated or null; `component_id` is null only if every id
    in the component is. With duplicate ids a component can have several `kept` rows, but exactly one is `chosen`.
    """
    schema = f"{frames.IDENTITY_SCHEMA}, n_shingles bigint, digest binary, halves array<bigint>, sketch binary"
    signatures = (
        repartition_if_small(documents)
        .select(*frames.identity(), "text")
        .mapInArrow(method.signatures, schema)
    )
    rows = frames.stored(
        signatures.withColumn("row", monotonically_increasing_id()), "signatures"
    )
    deduplicated = first_per_key(rows.where("n_shingles > 0"), ["digest"], ["row"])
    sets = frames.stored(deduplicated.withColumnRenamed("row", "node"), "shingle-sets")

    find_edges = partial(
        spanning_links,
        tile_bytes=tile_bytes,
        linkable=partial(_filter_linkable_members, documents, sets, method),
    )
    candidates = connected_components(
        find_edges(_build_lsh_entries(sets), method.by_sketch)
    )
    edges = find_edges(_cluster_texts(documents, sets, candidates), method.by_full_set)

    nodes = rows.select("doc_id", "text_hash", "n_shingles", "row", "digest").join(
        sets.select("digest", "node"), "digest", "left"
    )
    labelled = with_component(
        nodes.withColumn("node", coalesce("node", "row")), connected_components(edges)
    )
    return _label_by_min_doc_id(
        frames.stored(labelled.drop("digest", "node"), "groups")
    )


def _build_lsh_entries(sets: DataFrame) -> DataFrame:
    """Return one row per shingle set and LSH table key, skipping half keys that are unique to one set."""
    half_keys = sets.select("node", posexplode("halves").alias("place", "half"))
    key_counts = half_keys.groupBy("place", "half").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_masks = (
        key_counts.where("holders = 1")
        .groupBy("node")
        .agg(expr("bit_or(shiftleft(1L, place)) AS unshared"))
    )
    shared_keys = sets.join(unique_masks, "node", "left").selectExpr(
        "node",
        "sketch",
        "filter(halves, (half, place) -> getbit(zeroifnull(unshared), place) = 0) AS halves",
    )
    exploded = frames.stored(
        shared_keys.where("size(halves) > 1"), "half-keys"
    ).selectExpr("*", "posexplode(halves) AS (place, first)")
    pairs = exploded.selectExpr(
        "*", "explode(slice(halves, place + 2, size(halves))) AS second"
    )
    return pairs.selectExpr(
        "xxhash64(first, second) AS group", "node", "sketch AS payload"
    )


def _with_texts(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add one representative `text` for each node's shingle set. `nodes` must be distinct."""
    join_keys = sets.select("node", "doc_id", "text_hash").join(nodes, "node")
    texts = frames.join_on_identity(
        documents.select("doc_id", "text"), join_keys, "inner"
    )
    return texts.select(*nodes.columns, "text").dropDuplicates(["node"])


def _cluster_texts(
    documents: DataFrame, sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one text per shingle set that has a candidate match, with its cluster id as `group`."""
    members = candidates.union(
        candidates.selectExpr("component AS node", "component").distinct()
    )
    clustered = _with_texts(documents, sets, members).selectExpr(
        "component AS group", "node", "text AS payload"
    )
    return frames.stored(clustered, "candidate-texts")


def _filter_linkable_members(
    documents: DataFrame, sets: DataFrame, method: TensoredMinHash, members: DataFrame
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the group's smallest set contains all of the member's non-unique shingles.
    """
    nodes = frames.stored(members.select("node").distinct(), "crowded")
    batch_freqs = _with_texts(documents, sets, nodes).mapInArrow(
        method.holders, "shingle bigint, node bigint, holders bigint"
    )
    doc_freqs = batch_freqs.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = doc_freqs.where("holders = 1").groupBy("node").count()
    sizes = nodes.join(sets.select("node", "n_shingles"), "node").join(
        unique_counts, "node", "left"
    )
    sizes = sizes.selectExpr(
        "node", "n_shingles", "n_shingles - zeroifnull(count) AS shared"
    )
    sizes, count = frames.store_with_count(
        sizes.where(f"100 * shared >= {method.percent} * n_shingles"), "sharing"
    )
    candidates = members.join(frames.broadcast_if_small(sizes, count), "node")
    min_sizes = candidates.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    min_sizes = frames.broadcast_if_small(
        *frames.store_with_count(min_sizes, "smallest")
    )
    can_meet_threshold = (
        f"100 * shared >= {method.percent} * (n_shingles + smallest - shared)"
    )
    return (
        candidates.join(min_sizes, "group")
        .where(can_meet_threshold)
        .select(*members.columns)
    )


def _label_by_min_doc_id(labelled: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")
    representatives = labelled.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return join_per_key(labelled, representatives, ["component"]).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
        "text_hash",
        "row = leader.row AS chosen",
    )


def drop_near_duplicates(
    documents: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep the lowest-id document of each group, with all columns. Rows with the same id and text are deduplicated."""
    grouped = near_duplicate_groups(documents, method).groupBy("doc_id", "text_hash")
    flags = grouped.agg(
        bool_and("chosen").alias("all_chosen"), bool_or("chosen").alias("one_chosen")
    )
    duplicates = frames.stored(flags.where("NOT all_chosen"), "duplicates")
    retained = frames.exclude_documents(documents, duplicates)
    to_restore = duplicates.where("one_chosen")
    if to_restore.isEmpty():
        return retained
    return retained.union(
        frames.join_on_identity(documents, to_restore, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
