"""Semantic deduplication: in arrival order, keep each record unless it is too similar to a retained one.

Dropped records cannot suppress later ones, so the rule is sequential. It is parallelized following
Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are parallel on
average" (2012): a record with no similar predecessor is retained, and its near-duplicates are
dropped. Similar pairs are never enumerated, as their count is quadratic in a cluster of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from sluiceway.execution import materialize, observe_metrics
from sluiceway.operators.keyed import join_per_key, union_by_name
from sluiceway.operators.ordering import limit_to_single_partition
from sluiceway.operators.vector_tiles import (
    PROBE_BLOCK,
    Side,
    Vectors,
    compare,
    scored_blocks,
)
from sluiceway.operators.vectors import (
    DUPLICATE_THRESHOLD,
    count_earlier,
    distance,
    distinct_vectors,
    reaching,
    with_originals,
)

# Each iteration resolves up to this many of the earliest unresolved records in one task to shorten dependency chains.
MAX_UNRESOLVED_PER_ITERATION = 65_536


@dataclass(frozen=True)
class SemanticDedup:
    """Deduplicates by cosine similarity >= `threshold`. Retained records expire after `ttl`, if set."""

    threshold: float = DUPLICATE_THRESHOLD
    ttl: timedelta | None = None

    @property
    def lifetime(self) -> int | None:
        """The TTL in microseconds, the unit of `at`."""
        return None if self.ttl is None else self.ttl // timedelta(microseconds=1)

    def by_id(self, vectors_df: DataFrame) -> DataFrame:
        """Run `verdicts` in ID order on records without timestamps, comparing exact duplicates only once."""
        unique_vectors = distinct_vectors(vectors_df)
        matches_df = self.verdicts(unique_vectors).select(
            col("id").alias("original_id"), "matched_id"
        )
        joined_df = join_per_key(
            with_originals(vectors_df, unique_vectors),
            matches_df,
            ["original_id"],
            "inner",
        )
        return joined_df.select(
            "id",
            coalesce("matched_id", nullif("original_id", "id")).alias("matched_id"),
        )

    def verdicts(
        self, incoming: Vectors, previously_retained: Vectors | None = None
    ) -> DataFrame:
        """Add `matched_id`: the ID of an earlier retained record that each record duplicates, or null if none.

        Records are processed in order of `at` and `id`.
        """
        resolved_dfs = []
        unresolved = Vectors(incoming.rows.select("id", "at", "vector"), incoming.count)

        def drop_matches(retained: Vectors) -> Vectors:
            matched, unmatched = self._split(unresolved, retained)
            resolved_dfs.append(matched.rows)
            return unmatched

        if previously_retained is not None:
            unresolved = drop_matches(previously_retained)
        while True:
            unresolved, newly_retained = self._split(unresolved, unresolved)
            resolved_dfs.append(newly_retained.rows)
            unresolved = drop_matches(newly_retained)
            earliest_df = limit_to_single_partition(
                unresolved.rows,
                unresolved.count,
                ["at", "id"],
                MAX_UNRESOLVED_PER_ITERATION,
            )
            if unresolved.count <= MAX_UNRESOLVED_PER_ITERATION:
                return union_by_name([*resolved_dfs, self._in_turn(earliest_df)])

            resolved_batch_df = materialize(self._in_turn(earliest_df))
            resolved_dfs.append(resolved_batch_df)
            unresolved = Vectors.of(
                unresolved.rows.join(resolved_batch_df, "id", "left_anti")
            )
            unresolved = drop_matches(
                Vectors.of(resolved_batch_df.where(col("matched_id").isNull()))
            )

    def _split(self, probes: Vectors, store: Vectors) -> tuple[Vectors, Vectors]:
        """Split probes into (matched, unmatched) by similarity to earlier, unexpired vectors in the store."""
        if not probes.count or not store.count:
            unmatched_df = probes.rows.withColumn(
                "matched_id", lit(None).cast("bigint")
            )
            return Vectors(unmatched_df.limit(0), 0), Vectors(
                unmatched_df, probes.count
            )
        candidates_df = compare(
            reaching(probes, distance(self.threshold)),
            store,
            self._first_matches,
            lifetime=self.lifetime,
        )
        matches_df = candidates_df.groupBy("id").agg(
            F.min("stored_id").alias("matched_id")
        )
        labeled_df, observation = observe_metrics(
            probes.rows.drop("matched_id").join(matches_df, "id", "left"),
            matched=count("matched_id"),
        )
        labeled_df = materialize(labeled_df)
        match_count = observation.get["matched"]
        has_match = col("matched_id").isNotNull()
        return Vectors(labeled_df.where(has_match), match_count), Vectors(
            labeled_df.where(~has_match), probes.count - match_count
        )

    def _count_expired(self, stored_at: np.ndarray, now: np.ndarray) -> np.ndarray:
        if self.ttl is None:
            return np.zeros(len(now), int)
        return np.searchsorted(stored_at, now - self.lifetime, side="right")

    def _first_matches(self, probes: Side, store: Side) -> Iterator[tuple]:
        """Yield the first match found for each probe, if any."""
        min_scores = np.full(len(probes.ids), float(self.threshold))
        candidate_range = (
            self._count_expired(store.at, probes.at),
            count_earlier(probes, store),
        )
        for probe_indices, start, scores in scored_blocks(
            probes.unit, store.unit, min_scores, candidate_range
        ):
            is_match = scores >= self.threshold
            (match_rows,) = np.nonzero(is_match.any(axis=1))
            match_cols = is_match[match_rows].argmax(axis=1)
            min_scores[probe_indices[match_rows]] = np.inf
            yield probe_indices[match_rows], start + match_cols, scores[
                match_rows, match_cols
            ]

    def _in_turn(self, df: DataFrame) -> DataFrame:
        """Run sequential deduplication on a single sorted partition of bounded size."""

        def mark_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(filter(len, batches)):
                table = pa.Table.from_batches(batches)
                match_indices = self._suppressors(Side.of(table))
                matched_id = table["id"].take(
                    pa.array(match_indices, mask=match_indices < 0)
                )
                yield from table.append_column("matched_id", matched_id).to_batches()

        return df.drop("matched_id").mapInArrow(mark_duplicates, df.schema)

    def _suppressors(self, records: Side) -> np.ndarray:
        """Return the index of the retained record that each record duplicates, or -1 if none."""

        def take_rows(indices: np.ndarray) -> Side:
            return Side(
                records.ids[indices], records.at[indices], records.unit[indices]
            )

        match_indices = np.full(len(records.ids), -1)
        expired_counts = self._count_expired(records.at, records.at)
        for start in range(0, len(match_indices), PROBE_BLOCK):
            block = np.arange(start, min(start + PROBE_BLOCK, len(match_indices)))
            retained = expired_counts[start] + np.flatnonzero(
                match_indices[expired_counts[start] : start] < 0
            )
            for probe_indices, store_indices, _ in self._first_matches(
                take_rows(block), take_rows(retained)
            ):
                match_indices[block[probe_indices]] = retained[store_indices]
            is_similar = records.unit[block] @ records.unit[block].T >= self.threshold
            for row in block:
                if match_indices[row] < 0:
                    match_indices[
                        block[
                            is_similar[row - start]
                            & (block > row)
                            & (expired_counts[block] <= row)
                        ]
                    ] = row
        return match_indices
