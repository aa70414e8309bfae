"""Run streaming jobs that write each micro-batch to tables with exactly-once semantics."""

import dataclasses
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from sluiceway import files
from sluiceway.errors import SluicewayError
from sluiceway.execution import estimate_size_bytes, run_concurrently
from sluiceway.functions.columns import ColumnOrName, column
from sluiceway.sinks.table import Batch
from sluiceway.sources.tables import UNLIMITED_FILE_AGE, TableStream, batch_bytes

# Writes a batch and optionally returns a post-write callback, such as an acknowledgement.
BatchWriter = Callable[[DataFrame, Batch], Callable[[], object] | None]


class StoppedBeforeCommit(SluicewayError):
    """Raised to stop the stream deliberately during a recovery test."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a source, a batch writer and a checkpoint location.

    Spark commits a batch's offsets only after `write` returns, and replays any uncommitted batch on
    restart. Tables detect an already written batch by its ID and skip it.
    `after_drain` runs when a drain reaches the end of the source and may raise errors that left rows unprocessed.
    """

    source: DataFrame | TableStream
    write: BatchWriter
    checkpoint: str
    output_mode: str = "append"
    after_drain: Callable[[], None] = lambda: None

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start a streaming query that triggers every `interval` until it is stopped."""
        return self._start(self._process, processingTime=interval)

    def drain(self) -> None:
        """Process all currently available data, then stop."""
        self._drain(self._process)

    def drain_with_restart(self) -> None:
        """Like `drain`, but inject a failure between the first write and its offset commit, then restart.

        This tests recovery against the real tables at the cost of replaying one batch.
        """

        def stop_after_write(batch_df: DataFrame, batch: Batch) -> None:
            self.write(batch_df, batch)
            raise StoppedBeforeCommit(
                f"restart drill: batch {batch.number} is written but not committed"
            )

        try:
            self._drain(stop_after_write)
        except StoppedBeforeCommit:
            self.drain()

    def _process(self, rows: DataFrame, batch: Batch) -> None:
        if after_write := self.write(rows, batch):
            after_write()

    def _start(
        self, process_batch: Callable[[DataFrame, Batch], None], **trigger: object
    ) -> StreamingQuery:
        # The query ID is stored in the checkpoint, so batch IDs from a lost checkpoint are never reused.
        query_id: Future[str] = Future()
        is_table_stream = isinstance(self.source, TableStream)

        def on_batch(rows: DataFrame, batch_number: int) -> None:
            process_batch(
                self.source.rows_of(rows) if is_table_stream else rows,
                Batch(query_id.result(), batch_number),
            )

        writer = (
            self.source.commits() if is_table_stream else self.source
        ).writeStream.foreachBatch(on_batch)
        query = (
            writer.outputMode(self.output_mode)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )
        query_id.set_result(str(query.id))
        return query

    def _drain(self, process_batch: Callable[[DataFrame, Batch], None]) -> None:
        """Process all available data, re-raising any `SluicewayError` instead of Spark's wrapper exception."""
        errors: list[SluicewayError] = []

        def process_and_capture_errors(rows: DataFrame, batch: Batch) -> None:
            try:
                process_batch(rows, batch)
            except SluicewayError as error:
                errors.append(error)
                raise

        try:
            self._start(
                process_and_capture_errors, availableNow=True
            ).awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        self.after_drain()


def _wave_upper_bounds(rows: DataFrame, by: ColumnOrName, num_waves: int) -> list[int]:
    quantiles = [wave / num_waves for wave in range(1, num_waves)]
    return sorted(
        set(
            quantiles
            and rows.agg(
                percentile_approx(by, quantiles, max(10_000, 20 * num_waves))
            ).first()[0]
            or ()
        )
    )


def split_into_waves(
    rows: DataFrame, by: ColumnOrName, num_waves: int = 2
) -> Iterator[DataFrame]:
    """Split a static DataFrame into consecutive, roughly equal-sized ranges of the non-null integer column `by`."""
    range_col = column(by)
    for lower, upper in pairwise(
        [None, *_wave_upper_bounds(rows, by, num_waves), None]
    ):
        remaining_df = rows if lower is None else rows.where(range_col > lower)
        yield remaining_df if upper is None else remaining_df.where(range_col <= upper)


@dataclass(frozen=True)
class Backfill:
    """Replays stored rows into a stream through a landing `folder`, ordered by the integer column `by`.

    A single pass range-partitions the rows into at least `waves` waves, none larger than the target batch
    size. The waves are then released to the stream one at a time. Rows with a null `by` come first.
    """

    rows: DataFrame
    by: ColumnOrName
    folder: str
    waves: int = 2

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to use as the job's source."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(f"{self.folder}/released-*")

    def run(self, *jobs: StreamJob) -> None:
        """Start and stop the jobs for each wave, forcing them to restore all state from storage.

        The last wave also tests recovery using `drain_with_restart`.
        """
        spark = self.rows.sparkSession
        num_waves = max(
            self.waves, math.ceil(estimate_size_bytes(self.rows) / batch_bytes(spark))
        )
        upper_bounds = _wave_upper_bounds(self.rows, self.by, num_waves)
        wave_col = size(
            F.filter(
                lit(upper_bounds).cast("array<bigint>"),
                lambda bound: bound < column(self.by),
            )
        )
        self.rows.withColumn("wave", wave_col).write.partitionBy("wave").parquet(
            self.folder
        )
        # Produce one batch even for empty input, so the jobs still create their tables.
        self.rows.limit(0).write.mode("ignore").parquet(f"{self.folder}/wave=0")

        written_waves = [
            wave
            for wave in range(len(upper_bounds) + 1)
            if files.exists(spark, f"{self.folder}/wave={wave}")
        ]
        wave_jobs = [dataclasses.replace(job, after_drain=lambda: None) for job in jobs]
        for wave in written_waves:
            files.rename(
                spark, f"{self.folder}/wave={wave}", f"{self.folder}/released-{wave}"
            )
            run_concurrently(
                spark,
                *[
                    job.drain if wave < written_waves[-1] else job.drain_with_restart
                    for job in wave_jobs
                ],
            )
        for job in jobs:
            job.after_drain()
