"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The vocabulary and the number of shards grow with the training text, and no n-gram is pruned. A word's
probability is its unigram probability, stored in the vocabulary table, times a context factor.
N-grams are sharded by the last two words of their context, so one shard has all counts for that factor.

Scoring is a join on the shard key. Each block of documents sends every shard its n-grams as one packed
value of a few bytes per word, and receives one partial sum of log factors per document. Each task reads
its shard's counts from shared storage. A large corpus is scored in a few sequential waves, each of which
releases its shuffle files before the next begins.

Within a task, n-grams are an array with one row of symbols per position, so `ngrams[-1]` holds their last words.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from sluiceway import files
from sluiceway.errors import ConfigurationError
from sluiceway.execution import new_scratch_path, releasing_shuffles, scratch_table
from sluiceway.llm import arrays, frames
from sluiceway.llm.vocabulary import (
    END,
    MESSAGE_SCHEMA,
    START,
    UNKNOWN,
    EncodedTexts,
    Vocabulary,
    batches_of,
    sort_deterministically,
    messages,
    rows_of,
    round_robin_index,
)
from sluiceway.operators.keyed import union_by_name

WORDS_PER_SHARD = 2_000_000
LEAST_WORDS_PER_SHARD = 50_000
LOAD_SAMPLE_BYTES = 32 * 2**20
# Every wave rescans the corpus and reloads the counts, so the wave count is capped and waves grow instead.
WAVE_BYTES, MAX_WAVES = 128 * 2**20, 4
# Requests get smaller as the shard count grows, so a task batches about this many n-grams per lookup.
NGRAMS_AT_ONCE = 2**14
# Log probabilities are summed as fixed-point integers at this scale, so sums are order-independent.
UNITS_PER_NAT = 2**12
# Used when an n-gram order has too few counts to estimate its discounts.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Message kinds, in the order in which a scoring task reads them.
DOCUMENTS, REQUEST, ANSWER = range(3)
COUNTS_SCHEMA = "shard bigint, packed binary"


@dataclass(frozen=True)
class ShardLayout:
    """Assigns n-grams to shards using the vocabulary's run-length encoded symbol frequencies.

    Each symbol owns a key range proportional to its frequency, and the key space is split into equal shards. The
    last context word selects the range and the word before it a key within it, so "the" spans many shards.
    """

    frequencies: np.ndarray
    run_lengths: np.ndarray
    order: int
    shards: int

    def _stretches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key of each symbol's range and the number of keys that follow it."""
        first_symbols = arrays.lengths_to_offsets(self.run_lengths)
        widths = self.frequencies + 1
        # Frequent symbols come first, so a lookup table no longer than `symbols` avoids most binary searches.
        run_lookup = arrays.segment_ids(np.minimum(first_symbols, len(symbols)))
        run_ids = run_lookup.take(symbols, mode="clip")
        rare_idx = np.flatnonzero(symbols >= len(run_lookup))
        run_ids[rare_idx] = (
            np.searchsorted(first_symbols, symbols[rare_idx], "right") - 1
        )
        base_keys = (
            arrays.lengths_to_offsets(self.run_lengths * widths)[:-1]
            - first_symbols[:-1] * widths
        )
        return base_keys[run_ids] + symbols * widths[run_ids], self.frequencies[run_ids]

    def _shard_at(self, keys: np.ndarray) -> np.ndarray:
        return keys // (self.run_lengths @ (self.frequencies + 1) // self.shards + 1)

    def ngrams(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and end-of-text symbol, and their per-text offsets."""
        context_size = self.order - 1
        lengths = np.diff(offsets) + 1
        separators = np.tile([END] + [START] * context_size, len(lengths))
        padded = np.concatenate(
            [
                [START] * context_size,
                np.insert(symbols, np.repeat(offsets[1:], self.order), separators),
            ]
        )
        starts = arrays.concat_ranges(
            offsets[:-1] + self.order * np.arange(len(lengths)), lengths
        )
        return np.stack(
            [padded[pos:][starts] for pos in range(self.order)]
        ), arrays.lengths_to_offsets(lengths)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        starts, spans = self._stretches(ngrams[-2])
        fraction = (arrays.mix64(ngrams[-3]) >> np.uint64(40)) / 2**24
        return self._shard_at(starts + (fraction * spans).astype(np.int64))

    def shards_of_pairs(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of consecutive shards that need each bigram."""
        starts, spans = self._stretches(pairs[0])
        return (
            self._shard_at(starts),
            self._shard_at(starts + spans) - self._shard_at(starts) + 1,
        )

    def with_continuations(
        self, ngrams: np.ndarray, counts: np.ndarray, shortest: int
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the n-gram counts and their suffixes' continuation counts down to `shortest`, keyed by length."""
        tables = {len(ngrams): (ngrams, counts)}
        for length in range(len(ngrams) - 1, shortest - 1, -1):
            ngrams, counts = tables[length] = arrays.sum_counts_by_tuple(
                ngrams[1:], np.ones_like(counts)
            )
        return tables


class _NgramLevel:
    """One order of the model: discounted n-gram probabilities and the backoff weight of each context.

    The sorted n-grams form a trie, in which a node's key combines its parent's index with its own symbol.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discounts: tuple[float, ...],
        symbols: int,
    ):
        self.length = len(ngrams)
        self.symbols = symbols
        self.nodes = []
        keys, *columns = self._steps(ngrams)
        for column in columns:
            offsets = arrays.run_offsets(keys)
            self.nodes.append(keys[offsets[:-1]])
            context_idx = arrays.segment_ids(offsets)
            keys = context_idx * symbols + column
        totals = np.bincount(context_idx, counts)
        ngram_discounts = np.take(discounts, counts, mode="clip")
        self.leaves = keys
        self.shares = np.append((counts - ngram_discounts) / totals[context_idx], 0.0)
        self.left_over = np.append(
            np.bincount(context_idx, ngram_discounts) / totals, 1.0
        )

    def _steps(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return one key column per trie level. The first two context words share a level if they fit in an int64."""
        if self.length > 2 and self.symbols**2 < 2**63:
            return [ngrams[0] * self.symbols + ngrams[1], *ngrams[2:]]
        return list(ngrams)

    @cached_property
    def _tables(self) -> list[list[np.ndarray]]:
        """Hash tables, built lazily on first lookup, after the memory used to load the shard has been freed."""
        return [arrays.build_hash_tables(keys) for keys in (*self.nodes, self.leaves)]

    def find(
        self, ngrams: np.ndarray, possible: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram suffix's indices into `left_over` and `shares`, or -1 (the last entry) if unseen.

        A suffix is looked up only if `possible` is true for it and its context was seen.
        """
        context_idx, (*columns, last_words) = 0, self._steps(ngrams[-self.length :])
        for keys, tables, column in zip(
            self.nodes, self._tables[:-1], columns, strict=True
        ):
            context_idx = arrays.lookup(
                keys, context_idx * self.symbols + column, tables
            )
        candidates = np.flatnonzero(possible & (context_idx >= 0))
        ngram_idx = np.full(len(last_words), -1)
        ngram_idx[candidates] = arrays.lookup(
            self.leaves,
            context_idx[candidates] * self.symbols + last_words[candidates],
            self._tables[-1],
        )
        return context_idx, ngram_idx


@dataclass(frozen=True)
class Unigrams:
    """Aggregate statistics for converting a symbol's continuation count to its unigram probability."""

    symbols: int
    total: int
    discounts: tuple[float, ...]
    left_over: float

    @classmethod
    def of(cls, counts_of_counts: dict[int, int], symbols: int) -> "Unigrams":
        discounts = estimate_discounts(counts_of_counts)
        total = sum(count * frequency for count, frequency in counts_of_counts.items())
        total_discount = sum(
            discounts[min(count, 3)] * frequency
            for count, frequency in counts_of_counts.items()
        )
        return cls(
            symbols, max(total, 1), discounts, total_discount / total if total else 1.0
        )

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        return (
            counts - np.take(self.discounts, counts, mode="clip")
        ) / self.total + self.left_over / self.symbols

    def add_surprise(
        self, entries: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in entries:
            surprisal = batch["surprise"].to_numpy() - np.log(
                self.probability(batch["count"].fill_null(0).to_numpy())
            )
            yield batch.select(["key", "symbol"]).append_column("surprise", surprisal)


def estimate_discounts(counts_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    num_ngrams = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(num_ngrams[1:]):
        return FALLBACK_DISCOUNTS
    scale = num_ngrams[1] / (num_ngrams[1] + 2 * num_ngrams[2])
    estimates = [
        count - (count + 1) * scale * num_ngrams[count + 1] / num_ngrams[count]
        for count in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class StoredShards:
    """A Parquet table with one packed row per shard, partitioned by shard so that a task can read only its own."""

    folder: str

    @classmethod
    def of(cls, counts_df: DataFrame, name: str) -> "StoredShards":
        path = new_scratch_path(counts_df.sparkSession, name)
        counts_df.write.partitionBy("shard").parquet(path, compression="none")
        return cls(path)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(COUNTS_SCHEMA).parquet(self.folder)

    def load(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        fs, root = files.resolve_arrow_path(self.folder)
        (row,) = parquet.read_table(
            f"{root}/shard={shard}", filesystem=fs, use_threads=False
        ).to_pylist()
        return _unpack_counts(row)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Per shard, `ngrams` holds the n-gram counts and `pairs` the bigrams its contexts need.

    The surprisals in `vocabulary` include the unigram term, and `end_surprise` is the end-of-text surprisal.
    """

    vocabulary: Vocabulary
    layout: ShardLayout
    ngrams: StoredShards
    pairs: StoredShards
    unigrams: Unigrams
    end_surprise: float
    discounts: dict[int, tuple[float, ...]]

    @classmethod
    def train(cls, training_df: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Train on the `text` column. Null texts are treated as empty; empty input gives a uniform model."""
        if order < 3:
            raise ConfigurationError("the order must be at least 3")
        with releasing_shuffles(training_df.sparkSession):
            return cls._trained_on(training_df.select(frames.valid_text()), order)

    @classmethod
    def _trained_on(cls, texts_df: DataFrame, order: int) -> "KneserNeyModel":
        spark = texts_df.sparkSession
        vocabulary = Vocabulary.of(texts_df)
        parallelism = spark.sparkContext.defaultParallelism
        num_words = int(vocabulary.frequencies @ vocabulary.run_lengths)
        num_shards = max(
            1,
            math.ceil(num_words / WORDS_PER_SHARD),
            min(parallelism, num_words // LEAST_WORDS_PER_SHARD),
        )
        layout = ShardLayout(
            vocabulary.frequencies, vocabulary.run_lengths, order, num_shards
        )
        partial_ngrams_df = vocabulary.map_blocks(
            texts_df, partial(_count_ngrams, layout), COUNTS_SCHEMA
        )
        ngrams = StoredShards.of(
            _sum_counts_by_shard(partial_ngrams_df, order, num_shards), "ngrams"
        )

        partial_bigrams_df = ngrams.rows(spark).mapInArrow(
            lambda batches: _count_bigrams(batches, layout), COUNTS_SCHEMA
        )
        with scratch_table(
            _sum_counts_by_shard(partial_bigrams_df, 2, num_shards), "bigrams"
        ) as bigrams_df:
            unigrams_df = frames.stored(
                bigrams_df.mapInArrow(_count_unigrams, "symbol bigint, count bigint"),
                "unigrams",
            )
            histograms = _counts_of_counts(
                ngrams.rows(spark).unionByName(bigrams_df), unigrams_df, layout
            )
            routed_df = bigrams_df.mapInArrow(
                lambda batches: _route_bigrams(batches, layout), COUNTS_SCHEMA
            )
            bigrams = StoredShards.of(
                _sum_counts_by_shard(routed_df, 3, num_shards), "pairs"
            )
        discounts = {
            length: estimate_discounts(histogram)
            for length, histogram in histograms.items()
        }

        unigrams = Unigrams.of(histograms[1], len(vocabulary))
        end_count = (
            unigrams_df.where(col("symbol") == END)
            .agg(zeroifnull(F.sum("count")))
            .first()[0]
        )
        vocab_counts_df = vocabulary.entries.join(unigrams_df, "symbol", "left")
        vocabulary = replace(
            vocabulary,
            entries=frames.stored(
                vocab_counts_df.mapInArrow(
                    unigrams.add_surprise, vocabulary.entries.schema
                ),
                "surprises",
            ),
            unknown_surprise=vocabulary.unknown_surprise
            - math.log(unigrams.probability(0)),
        )
        return cls(
            vocabulary,
            layout,
            ngrams,
            bigrams,
            unigrams,
            -math.log(unigrams.probability(end_count)),
            discounts,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return materialized rows with `text` replaced by `n_words` and `perplexity` (null if there are no words)."""
        passthrough_cols = documents.drop("text", "n_words", "perplexity").columns
        with releasing_shuffles(documents.sparkSession):
            text_bytes = frames.measure_text_volume(documents)[1]
            first_tasks = arrays.lengths_to_offsets(
                self.replicas(documents.select(frames.valid_text()), text_bytes)
            )
            num_waves = min(MAX_WAVES, text_bytes // WAVE_BYTES + 1)
            wave_dfs = [
                documents.where(pmod(F.hash("text"), lit(num_waves)) == wave)
                for wave in range(num_waves)
            ]
            return union_by_name(
                [
                    self._scored(
                        wave.select(*passthrough_cols, frames.valid_text()), first_tasks
                    )
                    for wave in wave_dfs
                ]
            )

    def _scored(self, texts_df: DataFrame, first_tasks: np.ndarray) -> DataFrame:
        build_requests = partial(
            _build_score_requests, self.layout, first_tasks, self.end_surprise
        )
        requests_df = self.vocabulary.map_blocks(
            sort_deterministically(texts_df), build_requests, MESSAGE_SCHEMA
        )

        load = partial(
            _load_shard,
            self.ngrams,
            self.pairs,
            self.layout,
            self.unigrams,
            self.discounts,
        )
        by_task_df = requests_df.repartitionById(
            int(first_tasks[-1]), col("task").cast("int")
        )
        responses_df = by_task_df.sortWithinPartitions("task", "kind").mapInArrow(
            lambda batches: _serve_score_requests(batches, first_tasks, load),
            MESSAGE_SCHEMA,
        )
        passthrough_schema = texts_df.drop("text").schema.toNullable()
        output_schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("n_words bigint, perplexity double"),
            ]
        )
        by_block_df = responses_df.repartition("block").sortWithinPartitions(
            "block", "kind"
        )
        return frames.stored(
            by_block_df.mapInArrow(_compute_perplexities, output_schema), "perplexities"
        )

    def replicas(
        self, texts_df: DataFrame, text_bytes: int | None = None
    ) -> np.ndarray:
        """Return the number of tasks that serve each shard, sized to avoid skew from frequent contexts.

        Shard loads are estimated from a sample, which affects only where the work runs.
        """
        layout = self.layout
        text_bytes = text_bytes or frames.measure_text_volume(texts_df)[1]

        def count_per_shard(
            _: int, rows: pa.RecordBatch, encoded: EncodedTexts
        ) -> Iterator[pa.RecordBatch]:
            symbols, _, offsets = encoded
            shard_ids, num_ngrams = np.unique(
                layout.shard_of(layout.ngrams(symbols, offsets)[0]), return_counts=True
            )
            yield pa.record_batch({"shard": shard_ids, "ngrams": num_ngrams})

        loads = np.ones(layout.shards)
        if text_bytes > frames.TEXT_BYTES_PER_TASK:
            sample_df = texts_df.sample(
                min(1.0, LOAD_SAMPLE_BYTES / text_bytes), seed=0
            )
            counts_df = self.vocabulary.map_blocks(
                sample_df, count_per_shard, "shard bigint, ngrams bigint"
            )
            for shard, num_ngrams in counts_df.groupBy("shard").sum("ngrams").collect():
                loads[shard] += num_ngrams
        return (loads / loads.sum() * text_bytes // frames.TEXT_BYTES_PER_TASK).astype(
            np.int64
        ) + 1


def _partition_by_shard(
    shard_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> list[pa.RecordBatch]:
    parts = arrays.iter_groups(shard_ids, *ngrams, counts)
    return batches_of(
        [{"shard": shard, "packed": arrays.pack_tuples(*part)} for shard, part in parts]
    )


def _count_by_shard(
    layout: ShardLayout, ngrams: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield each shard ID with its packed n-gram counts."""
    shard_ids = layout.shard_of(ngrams)
    sort_idx = arrays.stable_order(shard_ids, *ngrams)
    columns = [column[sort_idx] for column in ngrams]
    starts = np.flatnonzero(arrays.is_tuple_run_start(columns))
    columns = [
        *(column[starts] for column in columns),
        np.diff(starts, append=len(sort_idx)),
    ]
    shard_ids = shard_ids[sort_idx[starts]]
    for start, end in pairwise(arrays.run_offsets(shard_ids)):
        yield int(shard_ids[start]), arrays.pack_tuples(
            *(column[start:end] for column in columns)
        )


def _unpack_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    columns = arrays.unpack_tuples(row["packed"])
    return columns[:-1], columns[-1]


def _merge_counts(rows: Iterable[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum packed tuple counts incrementally, so memory use scales with the number of distinct tuples."""

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = (
            np.concatenate(values, axis=-1) for values in zip(*buffer, strict=True)
        )
        buffer.clear()
        return arrays.sum_counts_by_tuple(ngrams, counts)

    buffer, num_buffered = [(np.empty((length, 0), np.int64), np.empty(0, np.int64))], 0
    for row in rows:
        buffer.append(_unpack_counts(row))
        num_buffered += len(buffer[-1][1])
        if num_buffered > WORDS_PER_SHARD:
            buffer, num_buffered = [merge_buffer()], 0
    return merge_buffer()


def _sum_counts_by_shard(
    counts_df: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Sum counts into one row per shard. Empty shards also get a row, so a missing shard is always an error."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(rows_of(batches), itemgetter("shard")):
            ngrams, counts = _merge_counts(rows, length)
            yield from batches_of(
                [{"shard": shard, "packed": arrays.pack_tuples(*ngrams, counts)}]
            )

    empty_counts = lit(arrays.pack_tuples(*np.empty((length + 1, 0), np.int64)))
    all_shards_df = counts_df.union(
        counts_df.sparkSession.range(num_shards, numPartitions=1).select(
            "id", empty_counts
        )
    )
    by_shard_df = all_shards_df.repartitionById(
        num_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard")
    return by_shard_df.mapInArrow(sum_partition, COUNTS_SCHEMA)


def _count_ngrams(
    layout: ShardLayout, _: int, rows: pa.RecordBatch, encoded: EncodedTexts
) -> list[pa.RecordBatch]:
    """Count a block's n-grams, skipping those ending in `UNKNOWN` so it gets only the uniform probability floor."""
    symbols, _, offsets = encoded
    ngrams = layout.ngrams(symbols, offsets)[0]
    ngrams = ngrams.compress(ngrams[-1] != UNKNOWN, axis=1)
    return batches_of(
        [
            {"shard": shard, "packed": packed}
            for shard, packed in _count_by_shard(layout, ngrams)
        ]
    )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram continuation counts. They can be summed because no trigram is in two shards."""
    for row in rows_of(batches):
        bigrams, counts = layout.with_continuations(*_unpack_counts(row), shortest=2)[2]
        yield from _partition_by_shard(
            arrays.mix64(bigrams[1]) % np.uint64(layout.shards), bigrams, counts
        )


def _count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield unigram continuation counts. Bigrams are partitioned by last word, so each row's counts are complete."""
    for row in rows_of(batches):
        symbols, counts = np.unique(_unpack_counts(row)[0][1], return_counts=True)
        yield pa.record_batch({"symbol": symbols, "count": counts})


def _route_bigrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Replicate each bigram, with its last word's continuation count, to every shard that its first word spans."""
    for row in rows_of(batches):
        bigrams, counts = _unpack_counts(row)
        _, last_word_idx, unigram_counts = np.unique(
            bigrams[1], return_inverse=True, return_counts=True
        )
        first_shards, num_copies = layout.shards_of_pairs(bigrams)
        for shard, (idx,) in arrays.iter_groups(
            arrays.concat_ranges(first_shards, num_copies),
            np.repeat(np.arange(len(counts)), num_copies),
        ):
            packed = arrays.pack_tuples(
                *bigrams[:, idx], unigram_counts[last_word_idx[idx]], counts[idx]
            )
            yield from batches_of([{"shard": shard, "packed": packed}])


def _counts_of_counts(
    packed: DataFrame, unigrams_df: DataFrame, layout: ShardLayout
) -> dict[int, dict[int, int]]:
    """Return a histogram of counts per n-gram length: all counts for unigrams, and counts 1 to 4 otherwise."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            for length, (_, counts) in layout.with_continuations(
                *_unpack_counts(row), shortest=3
            ).items():
                values, frequencies = np.unique(counts[counts <= 4], return_counts=True)
                yield pa.record_batch(
                    {
                        "length": np.full_like(values, length),
                        "value": values,
                        "n": frequencies,
                    }
                )

    histograms_df = packed.mapInArrow(
        build_histograms, "length bigint, value bigint, n bigint"
    )
    histograms_df = histograms_df.union(unigrams_df.selectExpr("1L", "count", "1L"))
    histograms = {length: {} for length in range(1, layout.order + 1)}
    for length, value, total in sorted(
        histograms_df.groupBy("length", "value").sum("n").collect()
    ):
        histograms[length][value] = total
    return histograms


def _build_score_requests(
    layout: ShardLayout,
    first_tasks: np.ndarray,
    end_surprise: float,
    block: int,
    rows: pa.RecordBatch,
    encoded: EncodedTexts,
) -> list[pa.RecordBatch]:
    """Build per-shard requests (row indices and n-grams in text order), plus the rows with their unigram surprisal."""
    symbols, surprisals, offsets = encoded
    ngrams, ngram_offsets = layout.ngrams(symbols, offsets)
    task_ids = first_tasks[:-1] + round_robin_index(block) % np.diff(first_tasks)
    parts = arrays.iter_groups(
        layout.shard_of(ngrams), arrays.segment_ids(ngram_offsets), *ngrams
    )
    requests = [(task_ids[shard], REQUEST, arrays.pack(*part)) for shard, part in parts]

    unigram_surprisal = (
        np.bincount(arrays.segment_ids(offsets), surprisals, len(rows)) + end_surprise
    )
    rows = rows.append_column(
        "perplexity", np.rint(UNITS_PER_NAT * unigram_surprisal).astype(np.int64)
    )
    return messages(
        block,
        [
            *requests,
            (
                task_ids[round_robin_index(block) % layout.shards],
                DOCUMENTS,
                arrays.serialize_batch(rows),
            ),
        ],
    )


def _load_shard(
    ngrams: StoredShards,
    pairs: StoredShards,
    layout: ShardLayout,
    unigrams: Unigrams,
    discounts: dict,
    shard: int,
) -> tuple[list[_NgramLevel], np.ndarray]:
    """Load a shard's levels from bigrams upward, and the unigram probability of each bigram's last word."""
    bigram_columns, counts = pairs.load(shard)
    levels = [_NgramLevel(bigram_columns[:2], counts, discounts[2], unigrams.symbols)]
    last_word_probs = np.append(unigrams.probability(bigram_columns[2]), 1.0)
    del bigram_columns, counts
    tables = layout.with_continuations(*ngrams.load(shard), shortest=3)
    levels += [
        _NgramLevel(*tables.pop(length), discounts[length], unigrams.symbols)
        for length in sorted(tables)
    ]
    return levels, last_word_probs


def _serve_score_requests(
    batches: Iterator[pa.RecordBatch], first_tasks: np.ndarray, load: Callable
) -> Iterator[pa.RecordBatch]:
    """Pass document messages through, then load the task's shard and score its requests in batches."""
    for (task, kind), rows in groupby(rows_of(batches), itemgetter("task", "kind")):
        if kind == REQUEST:
            shard = load(np.searchsorted(first_tasks, task, "right") - 1)
            groups = (
                list(_score_requests(*request_batch, *shard))
                for request_batch in _batch_requests(rows)
            )
        else:
            groups = ([row] for row in rows)
        yield from chain.from_iterable(map(batches_of, groups))


def _batch_requests(
    requests: Iterable[dict],
) -> Iterator[tuple[list[dict], list[np.ndarray]]]:
    """Unpack and batch requests by n-gram count, not packed size, since duplicates compress to almost nothing."""
    batch, parts, num_buffered = [], [], 0
    for request in requests:
        batch.append(request)
        parts.append(arrays.unpack(request["packed"]))
        num_buffered += parts[-1].shape[1]
        if num_buffered >= NGRAMS_AT_ONCE:
            yield batch, parts
            batch, parts, num_buffered = [], [], 0
    if batch:
        yield batch, parts


def _score_requests(
    requests: list[dict],
    parts: list[np.ndarray],
    levels: list[_NgramLevel],
    last_word_probs: np.ndarray,
) -> Iterator[dict]:
    """Yield one response per request with the context adjustment to each row's surprisal."""
    postings = np.hstack(parts)
    offsets = arrays.lengths_to_offsets([part.shape[1] for part in parts])
    row_idx = postings[0]
    surprisal = _context_surprisal(postings[1:], levels, last_word_probs)
    for request, (start, end) in zip(requests, pairwise(offsets), strict=True):
        totals = np.bincount(row_idx[start:end], surprisal[start:end]).astype(np.int64)
        nonzero_idx = np.flatnonzero(totals)
        yield {
            **request,
            "kind": ANSWER,
            "packed": arrays.pack(
                nonzero_idx, np.abs(totals[nonzero_idx]), totals[nonzero_idx] < 0
            ),
        }


def _context_surprisal(
    ngrams: np.ndarray, levels: list[_NgramLevel], last_word_probs: np.ndarray
) -> np.ndarray:
    """Return the context adjustment to each n-gram's surprisal. For unseen bigrams, the unigram term cancels out."""
    matches = [levels[0].find(ngrams)]
    for level in levels[1:]:
        # An n-gram can only have been seen if its lower-order suffix was.
        matches.append(level.find(ngrams, possible=matches[-1][1] >= 0))
    probs = unigram_probs = last_word_probs.take(matches[0][1])
    for level, (context_idx, ngram_idx) in zip(levels, matches, strict=True):
        probs = level.shares.take(ngram_idx) + level.left_over.take(context_idx) * probs
    return np.rint(-UNITS_PER_NAT * np.log(probs / unigram_probs))


def _compute_perplexities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine shard responses into per-row perplexities. On input, `perplexity` holds the unigram surprisal."""
    for _, block_messages in groupby(rows_of(batches), itemgetter("block")):
        rows = arrays.deserialize_batch(next(block_messages)["packed"])
        surprisal = rows["perplexity"].to_numpy().copy()
        n_words = rows["n_words"].to_numpy()
        for response in block_messages:
            row_idx, magnitudes, is_negative = arrays.unpack(response["packed"])
            surprisal[row_idx] += np.where(is_negative, -magnitudes, magnitudes)
        perplexity = pa.array(
            np.exp(surprisal / UNITS_PER_NAT / (n_words + 1)), mask=n_words == 0
        )
        yield rows.drop_columns("perplexity").append_column("perplexity", perplexity)
