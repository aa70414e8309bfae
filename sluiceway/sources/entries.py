"""Read entry streams incrementally from checkpointed IDs."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, explode, from_json, lit, max_by

from sluiceway.execution import collect_bounded
from sluiceway.functions.messages import entry_order
from sluiceway.operators.entries import deduplicate_entries, assign_read_batches
from sluiceway.sinks.table import Table
from sluiceway.sources.checkpoints import Checkpoint, SourceIdentity

# The driver collects only one ID per stream, for at most this many streams.
MAX_STREAMS = 200_000


def entry_source_identity(url: str, streams: Sequence[str] = ()) -> SourceIdentity:
    """Build the checkpoint source identity for the given streams at `url` (all streams by default)."""
    return SourceIdentity("entries", url, {"streams": sorted(streams)})


def filter_after_ids(
    entries: DataFrame, last_ids: Mapping[str, str], start_after: str | None = None
) -> DataFrame:
    """Return entries after each stream's last ID. Streams without one are read after `start_after`, or in full."""
    saved = explode(from_json(lit(json.dumps(last_ids)), "map<string,string>")).alias(
        "stream_name", "_last_id"
    )
    candidates = entries.join(
        broadcast(entries.sparkSession.sql("VALUES 1").select(saved)),
        "stream_name",
        "left",
    )
    last_id = coalesce("_last_id", lit(start_after))
    return candidates.where(
        last_id.isNull() | (entry_order() > entry_order(last_id))
    ).select(*entries.columns)


def get_last_ids(entries: DataFrame) -> dict[str, str]:
    """Return the highest message ID in each stream."""
    last_ids = entries.groupBy("stream_name").agg(max_by("message_id", entry_order()))
    return dict(collect_bounded(last_ids, MAX_STREAMS, "streams"))


@dataclass(frozen=True)
class EntryReader:
    """The only consumer in a group. `checkpoint`, tied to an `entry_source_identity`, stores its last ID per stream.

    A stream without a saved ID is read after `start_after`, or from the beginning if that is None.
    """

    checkpoint: Checkpoint
    group: str
    consumer: str
    start_after: str | None = None
    batch_size: int = 100

    def read_into(self, entries: DataFrame, target: Table) -> dict:
        """Append unread entries with `read_no` and `batch_no`, then checkpoint the last IDs."""
        batch = self.checkpoint.next_batch()
        metrics = target.written(batch) or target.append(
            assign_read_batches(self.unread(entries), ["stream_name"], self.batch_size),
            batch,
        )
        last_ids = self._last_ids() | get_last_ids(target.read_batch(batch.writer))
        self.checkpoint.save(
            {"group": self.group, "consumer": self.consumer, "last_ids": last_ids}
        )
        return metrics

    def unread(self, entries: DataFrame) -> DataFrame:
        """Return the deduplicated entries that a run resuming from the checkpoint would read."""
        return deduplicate_entries(
            filter_after_ids(entries, self._last_ids(), self.start_after)
        )

    def _last_ids(self) -> dict[str, str]:
        return (self.checkpoint.load() or {}).get("last_ids", {})
