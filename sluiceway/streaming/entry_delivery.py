"""Write stream entries to tables and key-value stores, and monitor their consumer groups."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sluiceway.deadletters.poison import PoisonPolicy
from sluiceway.deadletters.records import build_entry_dead_letters
from sluiceway.errors import ConfigurationError, RecordFailure
from sluiceway.execution import materialize, run_concurrently
from sluiceway.functions.columns import ColumnOrName, named
from sluiceway.functions.messages import entry_delivery_key, entry_order
from sluiceway.operators.entries import (
    EVENT_COUNT_COLUMNS,
    GROUP_ENTRY_KEY,
    to_event_counts,
)
from sluiceway.operators.mapping import Mapper, apply_error_policy
from sluiceway.schemas import ENTRY_POSITION
from sluiceway.sinks.stores import KeyValueStore
from sluiceway.sinks.table import Batch, KeyedTable, Table
from sluiceway.streaming.jobs import StreamJob
from sluiceway.streaming.ledgers import Acknowledgements

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EntryConsumer:
    """A consumer group that reads `streams` (None for all) and acknowledges entries after writing them.

    If `policy` continues on error, entries that fail to decode are also acknowledged, after any dead-letter
    write. If it stops on error, only the affected stream stops at the failed entry, and each drain ends by
    raising `RecordFailure`. That entry and all later ones stay pending until a run with a new `checkpoint`
    processes them, skipping acknowledged entries. Stopping at the exact entry requires batches in ID order.
    """

    entries: DataFrame
    group: str
    decoder: Mapper
    acknowledgements: Acknowledgements
    checkpoint: str
    streams: Sequence[str] | None = None
    policy: PoisonPolicy = PoisonPolicy("fail_closed")

    @cached_property
    def stops(self) -> Table:
        """The table that records the failed entry and its `error` for each stopped stream."""
        return Table(self.acknowledgements.table.spark, f"{self.checkpoint}/stops")

    def failure(self) -> RecordFailure | None:
        """Return an error with the first stopped stream's failed entry and last acknowledged ID, or None."""
        if self.stops.is_empty():
            return None
        failed_entry = self.stops.read().orderBy("stream_name").first()
        consumer = {"stream": failed_entry.stream_name, "group": self.group}
        checkpoint = {
            **consumer,
            "message_id": self.acknowledgements.last_id(
                failed_entry.stream_name, self.group
            ),
        }
        return RecordFailure(
            {
                **consumer,
                "message_id": failed_entry.message_id,
                "error": failed_entry.error.error_message,
            },
            checkpoint,
        )

    def to_table(
        self, transform: Mapping[str, ColumnOrName], target: KeyedTable
    ) -> StreamJob:
        """Build a job that upserts one row per entry. The key must include `delivery_key` so replays are idempotent."""
        if "delivery_key" not in target.key:
            raise ConfigurationError(
                f"the conflict key {target.key} lacks delivery_key"
            )
        return self._job(transform, target.upsert)

    def to_store(
        self, transform: Mapping[str, ColumnOrName], store: KeyValueStore
    ) -> StreamJob:
        """Build a job that stores the latest entry per `store_key`, which `transform` must provide."""
        return self._job(transform, store.set)

    def _job(
        self, transform: Mapping[str, ColumnOrName], upsert: Callable[..., dict]
    ) -> StreamJob:
        delivery_cols = {
            "delivery_key": entry_delivery_key(),
            "delivery_metadata": struct(*ENTRY_POSITION),
        }
        order_by = [
            entry_order("delivery_metadata.message_id"),
            "delivery_metadata.stream_name",
        ]

        def write_batch(entries_df: DataFrame, batch: Batch) -> Callable[[], None]:
            outcomes_df = materialize(self._outcomes(entries_df))
            output_df = outcomes_df.where(col("outcome") == "emitted").select(
                *named({**transform, **delivery_cols})
            )
            run_concurrently(
                self.stops.spark,
                lambda: upsert(output_df, order_by, batch),
                lambda: self._dead_letter(outcomes_df, batch),
            )

            def acknowledge() -> None:
                is_stopped = col("outcome") == "stopped"
                metrics = self.acknowledgements.record(
                    outcomes_df.where(~is_stopped), self.group, batch
                )
                logger.info(
                    "batch %d: %d written, %d dropped",
                    batch.number,
                    metrics["written"],
                    metrics["dropped"],
                )
                if self.policy.stops:
                    self.stops.append(
                        outcomes_df.where(is_stopped).select(*ENTRY_POSITION, "error"),
                        batch,
                    )

            return acknowledge

        def raise_if_stopped() -> None:
            if failure := self.failure():
                raise failure

        source_df = (
            self.entries
            if self.streams is None
            else self.entries.where(col("stream_name").isin(*self.streams))
        )
        return StreamJob(
            source_df, write_batch, self.checkpoint, after_drain=raise_if_stopped
        )

    def _outcomes(self, entries_df: DataFrame) -> DataFrame:
        pending_df = self.acknowledgements.unseen(entries_df, self.group)
        if not self.stops.is_empty():
            pending_df = pending_df.join(self.stops.read(), "stream_name", "left_anti")
        on_error = "fail_closed" if self.policy.stops else "log_and_continue"
        return apply_error_policy(
            self.decoder(pending_df), on_error, [entry_order()], ["stream_name"]
        )

    def _dead_letter(self, outcomes_df: DataFrame, batch: Batch) -> None:
        if not self.policy.has_stored(batch):
            failed_df = outcomes_df.where(col("error").isNotNull())
            policy = self.policy
            dead_letters_df = build_entry_dead_letters(
                failed_df,
                group=self.group,
                policy=policy.name,
                max_attempts=policy.max_attempts,
            )
            policy.inbox.put(dead_letters_df, batch)


def monitor_consumer_groups(
    events_df: DataFrame, *, progress: KeyedTable, checkpoint: str
) -> StreamJob:
    """Build a job that maintains the per-entry event counts used by `summarize_pending`.

    Counts increase monotonically, so out-of-order or duplicate events do not change an entry's status.
    """
    if progress.key != GROUP_ENTRY_KEY:
        raise ConfigurationError(
            f"the progress table must be keyed by {GROUP_ENTRY_KEY}"
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        progress.upsert(
            to_event_counts(batch_df), ["event_at"], batch, counters=EVENT_COUNT_COLUMNS
        )

    return StreamJob(events_df, write_batch, checkpoint)
