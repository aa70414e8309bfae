"""Vocabulary for an n-gram model: frequent words get their own symbol, and rare words fall back to their word shape.

A shape keeps punctuation and collapses each run of uppercase letters, other letters and digits to `X`, `x`
and `9`: "Zymurgy," becomes `Xx,`. This preserves whether a rare word looks like ordinary prose.
A shape's probability is divided evenly among all the words that fall back to it.

The vocabulary is a table keyed by word hash that grows with the corpus. A small vocabulary is broadcast.
With a large one, each block of texts looks up only the entries for its own words, with the same result.
The block is shuffled as dictionary-encoded words, so the raw texts are neither shuffled nor tokenized again.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, lit, log, when, xxhash64

from sluiceway.execution import scratch_table
from sluiceway.llm import arrays, frames, words
from sluiceway.operators.ordering import number_rows

START, END, UNKNOWN = RESERVED = range(3)
# Rarer words fall back to their shape, so even a small corpus gives an estimate of the out-of-vocabulary rate.
MIN_COUNT = 3
# Consecutive repeats beyond this limit map to UNKNOWN. Otherwise "the the the ..." would be the most likely text.
MAX_REPEAT_LENGTH = 3
ENTRIES_PER_SHARD = 500_000

MESSAGE_SCHEMA = "task bigint, block bigint, kind bigint, packed binary"
# Message kinds for the sharded vocabulary lookup, in the order a task reads them.
ENTRIES, KEYS, TEXTS = range(3)

# Per-word symbols, per-word surprisals and per-text offsets for a batch of texts.
EncodedTexts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Numbered:
    """Dictionary-encoded texts. `codes` holds each word's index, and `shapes` each distinct word's shape index."""

    codes: np.ndarray
    shapes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_keys(
        cls, texts: pa.Array, character_kinds: np.ndarray
    ) -> tuple["_Numbered", np.ndarray]:
        """Return the dictionary-encoded texts and their lookup keys: distinct words first, then distinct shapes."""
        tokenized, word_keys = words.tokenize_and_hash(texts)
        shapes = pa.array(
            _shape_hashes(tokenized.distinct, character_kinds)
        ).dictionary_encode()
        keys = np.concatenate([word_keys, shapes.dictionary.to_numpy()])
        return cls(tokenized.codes, shapes.indices.to_numpy(), tokenized.offsets), keys

    def encoded(
        self, symbols: np.ndarray, surprises: np.ndarray, unknown_surprise: float
    ) -> EncodedTexts:
        """Encode the texts using the symbol and surprisal of each lookup key."""
        n_distinct = len(self.shapes)
        indices = np.where(
            symbols[:n_distinct] == UNKNOWN,
            n_distinct + self.shapes,
            np.arange(n_distinct),
        )[self.codes]
        run_offsets = arrays.run_offsets(
            arrays.segment_ids(self.offsets) * n_distinct + self.codes
        )
        long_runs = np.flatnonzero(np.diff(run_offsets) > MAX_REPEAT_LENGTH)
        starts = run_offsets[long_runs] + MAX_REPEAT_LENGTH
        indices[arrays.concat_ranges(starts, run_offsets[long_runs + 1] - starts)] = (
            len(symbols)
        )
        return (
            np.append(symbols, UNKNOWN)[indices],
            np.append(surprises, unknown_surprise)[indices],
            self.offsets,
        )

    def packed(self) -> list[bytes]:
        """Serialize the texts. Codes follow first-occurrence order, so only repeated words need theirs stored."""
        running_max = np.maximum.accumulate(self.codes)
        repeated_codes = arrays.pack_unsorted(
            self.codes[~arrays.is_run_start(running_max)]
        )
        return [
            arrays.pack(running_max),
            repeated_codes,
            arrays.pack_unsorted(self.shapes),
            arrays.pack(self.offsets),
        ]

    @classmethod
    def unpacked(
        cls, running_max: bytes, repeated_codes: bytes, shapes: bytes, offsets: bytes
    ) -> "_Numbered":
        (codes,) = arrays.unpack(running_max)
        codes[~arrays.is_run_start(codes)] = arrays.unpack_unsorted(repeated_codes)[0]
        return cls(codes, *arrays.unpack_unsorted(shapes), *arrays.unpack(offsets))


class Lexicon:
    """A task's in-memory lookup table. It must hold at least the vocabulary entries for the keys and texts queried."""

    def __init__(
        self, entries: pa.Table, unknown_surprise: float, character_kinds: np.ndarray
    ):
        self.keys = entries["key"].to_numpy()
        self.character_kinds = character_kinds
        self.symbols = np.append(entries["symbol"].to_numpy(), UNKNOWN)
        self.surprises = np.append(entries["surprise"].to_numpy(), unknown_surprise)

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        return arrays.build_hash_tables(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the symbol and surprisal of each key, using the unknown-word values for missing keys."""
        indices = arrays.lookup(self.keys, keys, self._tables)
        return self.symbols[indices], self.surprises[indices]

    def encode(self, texts: pa.Array) -> EncodedTexts:
        indexed, keys = _Numbered.with_keys(texts, self.character_kinds)
        return indexed.encoded(*self.find(keys), self.surprises[-1])


# Per-block callback. Takes the block id, its rows with `n_words` in place of `text`, and its encoded texts.
BlockProcessor = Callable[[int, pa.RecordBatch, EncodedTexts], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary backed by `entries`, a materialized table of `key`, `symbol` and `surprise` per word and shape.

    `surprise` is a word's context-independent surprisal: initially the negative log of its share of its symbol.
    Symbols are numbered in runs of equal frequency: run `i` has `run_lengths[i]` symbols with count `frequencies[i]`.
    """

    entries: DataFrame
    unknown_surprise: float
    frequencies: np.ndarray
    run_lengths: np.ndarray
    character_kinds: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> "Vocabulary":
        """Count the words and shapes in `text` and assign a symbol to each that occurs at least `MIN_COUNT` times."""
        category_mask = words.UnicodeCategories().among
        kinds = np.select(
            [category_mask("Lu", "Lt"), category_mask("L", "M"), category_mask("N")],
            list(b"Xx9"),
        ).astype(np.uint8)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in words.split_batches_by_bytes(batches):
                tokenized, keys = words.tokenize_and_hash(batch["text"])
                shapes = _shape_hashes(tokenized.distinct, kinds)
                yield pa.record_batch(
                    {"key": keys, "shape": shapes, "seen": np.bincount(tokenized.codes)}
                )

        partial_counts = texts.mapInArrow(
            count_words, "key bigint, shape bigint, seen bigint"
        )
        with scratch_table(
            partial_counts.groupBy("key", "shape").agg(F.sum("seen").alias("seen")),
            "words",
        ) as totals:
            return cls._of_totals(totals, kinds)

    @classmethod
    def _of_totals(cls, totals: DataFrame, character_kinds: np.ndarray) -> "Vocabulary":
        is_rare = col("seen") < MIN_COUNT
        singletons, doubletons = (
            count_if(col("seen") == frequency).cast("double") for frequency in (1, 2)
        )
        # A shape covers its rare words plus unseen words, counted as the Chao (1987) estimate plus one.
        shapes = totals.groupBy(col("shape").alias("key")).agg(
            F.sum("seen").alias("written"),
            F.sum(when(is_rare, col("seen")).otherwise(0)).alias("seen"),
            (
                count_if(is_rare)
                + singletons * (singletons - 1) / (2 * (doubletons + 1))
                + 1
            ).alias("members"),
        )
        frequent = totals.where(~is_rare).select(
            "key", "seen", lit(0.0).alias("surprise")
        )
        frequent = frequent.union(
            shapes.where(col("written") >= MIN_COUNT).select(
                "key", "seen", log("members")
            )
        )
        numbered = number_rows(
            frequent, [], [-col("seen"), "key"], "symbol", start=len(RESERVED)
        )
        entries = frames.stored(numbered, "vocabulary")

        # Safe to collect: a corpus of n words has at most about sqrt(2n) distinct frequencies.
        runs = [
            (0, len(RESERVED)),
            *sorted(entries.groupBy("seen").count().collect(), reverse=True),
        ]
        # A word with an unknown shape could be any of the words covered by any shape.
        unknown_surprise = math.log(shapes.agg(F.sum(ceil("members"))).first()[0] or 1)
        return cls(
            entries.select("key", "symbol", "surprise"),
            unknown_surprise,
            *np.array(runs).T,
            character_kinds,
        )

    def __len__(self) -> int:
        return int(self.run_lengths.sum())

    @cached_property
    def lexicon(self) -> Lexicon:
        """Collect all entries into a `Lexicon`. Only use this if the vocabulary is small enough to broadcast."""
        return Lexicon(
            self.entries.toArrow(), self.unknown_surprise, self.character_kinds
        )

    def map_blocks(
        self, texts: DataFrame, process_block: BlockProcessor, schema: str
    ) -> DataFrame:
        """Encode each block of `texts`, apply `process_block` to it and return the resulting rows."""
        if len(self) > frames.BROADCAST_ROWS:
            return self._map_joined_blocks(texts, process_block, schema)
        lexicon = self.lexicon

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, batch in _enumerate_blocks(batches):
                encoded = lexicon.encode(batch["text"])
                yield from process_block(
                    block_id, _replace_text_with_word_count(batch, encoded[2]), encoded
                )

        return texts.mapInArrow(process_partition, schema)

    def _map_joined_blocks(
        self, texts: DataFrame, process_block: BlockProcessor, schema: str
    ) -> DataFrame:
        """Map blocks using a sharded lookup. A block requests each word only once, so frequent words cause no skew."""
        n_shards = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(len(self) / ENTRIES_PER_SHARD),
        )
        unknown_surprise = self.unknown_surprise
        kinds = self.character_kinds

        def shard_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = arrays.iter_groups(
                    batch["key"].to_numpy() % n_shards, np.arange(len(batch))
                )
                yield from messages(
                    0,
                    [
                        (task, ENTRIES, arrays.serialize_batch(batch.take(indices)))
                        for task, (indices,) in groups
                    ],
                )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, batch in _enumerate_blocks(batches):
                indexed, keys = _Numbered.with_keys(batch["text"], kinds)
                tasks, rows = keys % n_shards, _replace_text_with_word_count(
                    batch, indexed.offsets
                )
                requests = [
                    (task, KEYS, task_keys.tobytes())
                    for task, (task_keys,) in arrays.iter_groups(tasks, keys)
                ]
                payload = arrays.bundle(
                    arrays.serialize_batch(rows),
                    arrays.pack_unsorted(tasks),
                    *indexed.packed(),
                )
                yield from messages(
                    block_id,
                    [
                        *requests,
                        (round_robin_index(block_id) % n_shards, TEXTS, payload),
                    ],
                )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block_messages in groupby(
                rows_of(batches), itemgetter("block")
            ):
                *block_responses, (rows, tasks, *indexed) = (
                    arrays.unbundle(row["packed"]) for row in block_messages
                )
                entries = _restore_key_order(
                    block_responses, *arrays.unpack_unsorted(tasks)
                )
                encoded = _Numbered.unpacked(*indexed).encoded(
                    *entries, unknown_surprise
                )
                yield from process_block(
                    block_id, arrays.deserialize_batch(rows), encoded
                )

        shard_inputs = (
            sort_deterministically(texts)
            .mapInArrow(build_requests, MESSAGE_SCHEMA)
            .union(self.entries.mapInArrow(shard_entries, MESSAGE_SCHEMA))
        )
        partitioned = shard_inputs.repartitionById(
            n_shards, col("task").cast("int")
        ).sortWithinPartitions("task", "kind")
        responses = partitioned.mapInArrow(
            lambda batches: _lookup_vocabulary_entries(
                batches, unknown_surprise, kinds
            ),
            MESSAGE_SCHEMA,
        )
        return (
            responses.repartition("block")
            .sortWithinPartitions("block", "kind", "task")
            .mapInArrow(process_partition, schema)
        )


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task builds the same blocks regardless of input row order."""
    return texts.sortWithinPartitions(xxhash64(*texts.columns))


def round_robin_index(block_id: int) -> int:
    """Return an index that differs by one between adjacent blocks and partitions, to distribute blocks evenly."""
    return sum(divmod(block_id, 2**32))


def messages(
    block_id: int, parts: list[tuple[int, int, bytes]]
) -> list[pa.RecordBatch]:
    """Convert a block's (task, kind, packed) tuples to record batches matching `MESSAGE_SCHEMA`."""
    return batches_of(
        [
            {"task": task, "block": block_id, "kind": kind, "packed": packed}
            for task, kind, packed in parts
        ]
    )


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def batches_of(rows: list[dict]) -> list[pa.RecordBatch]:
    return [pa.RecordBatch.from_pylist(rows)] if rows else []


def _enumerate_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate(
        words.split_batches_by_bytes(batches), TaskContext.get().partitionId() << 32
    )


def _replace_text_with_word_count(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column(
        "n_words", np.diff(offsets).astype(np.int64)
    ).drop_columns("text")


def _lookup_vocabulary_entries(
    batches: Iterator[pa.RecordBatch],
    unknown_surprise: float,
    character_kinds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Look up each request's keys, in order, in the shard's entries, which must arrive first. Pass texts through."""
    empty_entries = pa.schema(
        {"key": pa.int64(), "symbol": pa.int64(), "surprise": pa.float64()}
    ).empty_table()
    for _, task_messages in groupby(rows_of(batches), itemgetter("task")):
        lexicon = Lexicon(empty_entries, unknown_surprise, character_kinds)
        for kind, rows in groupby(task_messages, itemgetter("kind")):
            if kind == ENTRIES:
                entries = pa.Table.from_batches(
                    [arrays.deserialize_batch(row["packed"]) for row in rows]
                )
                lexicon = Lexicon(entries, unknown_surprise, character_kinds)
                continue
            for row in rows:
                if kind == KEYS:
                    symbols, surprises = lexicon.find(
                        np.frombuffer(row["packed"], np.int64)
                    )
                    codes, uniques = pd.factorize(surprises)
                    response = arrays.bundle(
                        arrays.pack_unsorted(symbols, codes), uniques.tobytes()
                    )
                    row.update(kind=ENTRIES, packed=response)
                yield from batches_of([row])


def _restore_key_order(
    responses: list[list[bytes]], tasks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and surprisals in the original key order, given responses sorted by task and each key's task."""
    symbols = np.empty(len(tasks), np.int64)
    surprises = np.empty(len(tasks))
    for (packed, uniques), (_, (indices,)) in zip(
        responses, arrays.iter_groups(tasks, np.arange(len(tasks))), strict=True
    ):
        symbols[indices], codes = arrays.unpack_unsorted(packed)
        surprises[indices] = np.frombuffer(uniques)[codes]
    return symbols, surprises


def _shape_hashes(distinct_words: pa.Array, character_kinds: np.ndarray) -> np.ndarray:
    code_points, offsets = words.to_code_points(distinct_words)
    kinds = character_kinds.take(code_points)
    is_word_start = np.zeros(len(code_points), bool)
    is_word_start[offsets[:-1]] = True
    char_indices = np.flatnonzero(
        is_word_start | (kinds == 0) | arrays.is_run_start(kinds)
    )
    offsets = np.append(np.flatnonzero(is_word_start[char_indices]), len(char_indices))
    kinds = kinds[char_indices]
    positions = arrays.concat_ranges(
        np.ones(len(distinct_words), np.int64), np.diff(offsets)
    )
    char_hashes = arrays.mix64(
        (positions << 32) + np.where(kinds, kinds, code_points[char_indices])
    )
    return arrays.segment_sums(char_hashes, offsets).view(np.int64)
