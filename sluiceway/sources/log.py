"""Partitioned log sources: subscriptions, offset checkpoints and Spark's Kafka connector."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.errors import ConfigurationError
from sluiceway.execution import collect_bounded
from sluiceway.functions.columns import any_of
from sluiceway.operators.keyed import top_per_key
from sluiceway.operators.offsets import (
    MAX_PARTITIONS,
    filter_after_offsets,
    deduplicate_messages,
    get_latest_offsets,
)
from sluiceway.schemas import LOG_PARTITION, LOG_POSITION
from sluiceway.sinks.table import Table
from sluiceway.sources.checkpoints import Checkpoint, SourceIdentity

KAFKA_EARLIEST = -2
SAVED_OFFSET_SCHEMA = pa.schema(
    {"topic": pa.string(), "partition_no": pa.int64(), "saved_offset": pa.int64()}
)


@dataclass(frozen=True)
class Subscription:
    """A log subscription: a list of `topics`, a topic `pattern`, or manually assigned `partitions` per topic."""

    topics: Sequence[str] = ()
    pattern: str | None = None
    partitions: Mapping[str, Sequence[int]] | None = None

    def __post_init__(self) -> None:
        if sum(
            map(bool, (self.topics, self.pattern, self.partitions))
        ) != 1 or isinstance(self.topics, str):
            raise ConfigurationError(
                "subscribe by exactly one of a list of topics, a pattern and partitions"
            )

    def select(self, log_df: DataFrame) -> DataFrame:
        """Filter a log to the messages that match this subscription."""
        topic = col("topic")
        if self.topics:
            return log_df.where(topic.isin(*self.topics))
        if self.pattern:
            return log_df.where(topic.rlike(rf"(?s)\A(?:{self.pattern})\z"))
        conditions = (
            (topic == name) & col("partition_no").isin(*ids)
            for name, ids in self.partitions.items()
        )
        return log_df.where(any_of(conditions))

    def identity(self, url: str) -> SourceIdentity:
        """Return the source identity that binds a checkpoint to this subscription and the log at `url`."""
        partitions = {
            topic: sorted(ids) for topic, ids in (self.partitions or {}).items()
        }
        options = {
            "topics": sorted(self.topics),
            "pattern": self.pattern,
            "partitions": partitions,
        }
        return SourceIdentity("log", url, options)

    def kafka_options(self) -> dict[str, str]:
        """Convert this subscription to options for Spark's Kafka source."""
        if self.topics:
            return {"subscribe": ",".join(self.topics)}
        return (
            {"subscribePattern": self.pattern}
            if self.pattern
            else {"assign": json.dumps(self.partitions)}
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to this package's log schema."""
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("headers").cast("array<struct<header_key:string,header_value:binary>>"),
        col("timestamp").alias("msg_ts"),
        col("timestampType").alias("ts_type"),
    )


def stream_kafka(
    spark: SparkSession, servers: str, subscription: Subscription, **options: str
) -> DataFrame:
    """Read a stream from Kafka. Requires the `spark-sql-kafka` connector, to which `options` are forwarded."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return from_kafka(
        spark.readStream.format("kafka").load(
            **{**defaults, **subscription.kafka_options(), **options}
        )
    )


def to_offset_map(
    offsets_df: DataFrame, previous_offsets: dict | None = None
) -> dict[str, dict[str, int]]:
    """Collect offsets as `{topic: {partition: offset}}`, merging in `previous_offsets` and keeping the maximum."""
    offsets = {
        topic: dict(partitions)
        for topic, partitions in (previous_offsets or {}).items()
    }
    for row in collect_bounded(offsets_df, MAX_PARTITIONS, "partitions"):
        partitions, partition = offsets.setdefault(row.topic, {}), str(row.partition_no)
        partitions[partition] = max(
            row.saved_offset, partitions.get(partition, row.saved_offset)
        )
    return offsets


def to_offset_dataframe(
    spark: SparkSession, offsets: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Convert an offset map to a DataFrame. This is the inverse of `to_offset_map`."""
    rows = [
        {"topic": topic, "partition_no": int(partition), "saved_offset": offset}
        for topic, partitions in offsets.items()
        for partition, offset in partitions.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SAVED_OFFSET_SCHEMA))


class OffsetCheckpoint:
    """A consumer checkpoint that stores the last processed offset of each partition read from one `source`.

    `on_mismatch` controls how offsets saved for a different source are handled; see `Checkpoint`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: SourceIdentity,
        on_mismatch: str = "fail_closed",
    ):
        self.spark = spark
        self.checkpoint = Checkpoint(spark, path, source, on_mismatch)

    def load(self) -> DataFrame:
        return to_offset_dataframe(self.spark, self._offsets())

    def _offsets(self) -> dict[str, dict[str, int]]:
        return (self.checkpoint.load() or {}).get("offsets", {})

    def remaining(self, log_df: DataFrame) -> DataFrame:
        """Return the messages after the checkpointed offsets."""
        return filter_after_offsets(log_df, self.load()).select(*log_df.columns)

    def starting_offsets(self, partitions: Mapping[str, Sequence[int]]) -> str:
        """Build the Kafka `startingOffsets` option that resumes `partitions` without rereading earlier messages."""
        saved_offsets = self._offsets()

        def get_start_offset(topic: str, partition: int) -> int:
            last_offset = saved_offsets.get(topic, {}).get(str(partition))
            return KAFKA_EARLIEST if last_offset is None else last_offset + 1

        return json.dumps(
            {
                topic: {p: get_start_offset(topic, p) for p in partitions[topic]}
                for topic in partitions
            }
        )

    def seek(self, offsets_df: DataFrame) -> None:
        """Overwrite the checkpointed offsets. Unlisted partitions will be read from the earliest offset."""
        self.checkpoint.save({"offsets": to_offset_map(offsets_df)})

    def advance(self, processed_df: DataFrame) -> None:
        """Advance the checkpoint past the processed messages, leaving other partitions' offsets unchanged."""
        self.checkpoint.save(
            {
                "offsets": to_offset_map(
                    get_latest_offsets(processed_df), self._offsets()
                )
            }
        )

    def revoke(self, partitions_df: DataFrame) -> None:
        """Remove the offsets of partitions reassigned to another consumer."""
        self.seek(self.load().join(partitions_df, LOG_PARTITION, "left_anti"))


def drain(
    log_df: DataFrame,
    target: Table,
    offset_checkpoint: OffsetCheckpoint,
    limit: int | None = None,
) -> DataFrame:
    """Append the messages after the checkpointed offsets, up to `limit` per partition, and advance the checkpoint.

    Returns the messages in this batch. If the previous run stopped after writing but before
    checkpointing, its batch is completed instead, so no message is appended twice.
    """
    batch = offset_checkpoint.checkpoint.next_batch()
    if not target.written(batch):
        pending_df = offset_checkpoint.remaining(log_df)
        if limit is not None:
            earliest_df = top_per_key(
                pending_df.select(*LOG_POSITION).distinct(),
                LOG_PARTITION,
                ["log_offset"],
                limit,
                "_place",
            )
            pending_df = pending_df.join(earliest_df, LOG_POSITION, "left_semi")
        target.append(deduplicate_messages(pending_df), batch)
    batch_df = target.read_batch(batch.writer)
    offset_checkpoint.advance(batch_df)
    return batch_df
