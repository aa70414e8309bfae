"""Track processed messages so consumers can deduplicate redeliveries across batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    max_by,
    when,
    zeroifnull,
)

from sluiceway.execution import observe_metrics
from sluiceway.functions.messages import entry_order
from sluiceway.operators.entries import deduplicate_entries
from sluiceway.operators.offsets import filter_after_offsets, deduplicate_messages
from sluiceway.schemas import ENTRY_POSITION, LOG_PARTITION
from sluiceway.sinks.table import Batch, Table


class OffsetLedger:
    """Tracks processed log offsets in a bitmap of 64-bit words, one bit per offset.

    Unlike a high-water mark, this stays exact when messages arrive out of offset order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Deduplicate messages and drop those already recorded as processed."""
        deduplicated_df = deduplicate_messages(messages)
        if self.table.is_empty():
            return deduplicated_df
        join_keys = [*LOG_PARTITION, "word"]
        lower_bounds_df = messages.groupBy(*LOG_PARTITION).agg(
            expr("(min(log_offset) >> 6) - 1 AS saved_offset")
        )
        candidate_words_df = filter_after_offsets(
            self.table.read(), lower_bounds_df, offset="word"
        )
        processed_df = candidate_words_df.groupBy(*join_keys).agg(
            bit_or("bits").alias("handled")
        )
        joined_df = _with_bitmap_columns(deduplicated_df).join(
            processed_df, join_keys, "left"
        )
        return joined_df.where(
            col("bits").bitwiseAND(zeroifnull("handled")) == 0
        ).select(*messages.columns)

    def record(self, messages: DataFrame, batch: Batch, **conditions: Column) -> dict:
        """Mark messages as processed and count those matching each condition. This must be the batch's last write."""
        count_cols = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        bitmap_df = (
            _with_bitmap_columns(messages)
            .groupBy(*LOG_PARTITION, "word")
            .agg(bit_or("bits").alias("bits"), *count_cols)
        )
        bitmap_df, observation = observe_metrics(
            bitmap_df,
            words=count("*"),
            **{name: zeroifnull(F.sum(name)) for name in conditions},
        )
        return self.table.append(bitmap_df, batch, observation)

    def totals(self) -> dict:
        """Sum the counts written by `record` across all batches."""
        counts_df = self.table.read().drop(*LOG_PARTITION, "word", "bits")
        return (
            counts_df.agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns]
            )
            .first()
            .asDict()
        )


def get_offset_ledger(target: Table) -> OffsetLedger:
    """Return the offset ledger for the job that writes to `target`, stored under that table's directory."""
    return OffsetLedger(target.spark, f"{target.path}/handled")


def _with_bitmap_columns(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"word": expr("log_offset >> 6"), "bits": expr("1L << int(log_offset & 63)")}
    )


class Acknowledgements:
    """Tracks the stream entries acknowledged by consumer groups, and whether each was `written` or `dropped`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def unseen(self, entries_df: DataFrame, group: str) -> DataFrame:
        """Deduplicate entries and drop those the group has already acknowledged."""
        deduplicated_df = deduplicate_entries(entries_df)
        if self.table.is_empty():
            return deduplicated_df
        # The lower bound is pushed down to the scan, skipping acknowledgement files older than this batch.
        min_millis = entries_df.agg(F.min(entry_order()["millis"])).scalar()
        recent_acks_df = self.table.read().where(
            (col("group_name") == group) & (col("entry_millis") >= min_millis)
        )
        return deduplicated_df.join(recent_acks_df, ENTRY_POSITION, "left_anti")

    def record(self, decoded_df: DataFrame, group: str, batch: Batch) -> dict:
        """Acknowledge decoded entries, including those with an `error`. Return the `written` and `dropped` counts."""
        acks_df = decoded_df.select(
            *ENTRY_POSITION,
            entry_order()["millis"].alias("entry_millis"),
            lit(group).alias("group_name"),
            when(col("payload").isNotNull(), "written")
            .otherwise("dropped")
            .alias("outcome"),
            col("error.error_message"),
            current_timestamp().alias("acknowledged_at"),
        )
        count_cols = {
            outcome: count_if(col("outcome") == outcome)
            for outcome in ("written", "dropped")
        }
        acks_df, observation = observe_metrics(acks_df, **count_cols)
        return self.table.append(acks_df, batch, observation)

    def last_id(self, stream: str, group: str) -> str | None:
        """Return the highest message ID the group has acknowledged in a stream."""
        acks_df = self.table.read().where(
            (col("stream_name") == stream) & (col("group_name") == group)
        )
        return acks_df.agg(max_by("message_id", entry_order())).first()[0]

    def summary(self, group: str) -> dict:
        """Return the group's `written`, `dropped` and `errored` counts across all batches."""
        totals_df = (
            self.table.read()
            .where(col("group_name") == group)
            .agg(
                count_if(col("outcome") == "written").alias("written"),
                count_if(col("outcome") == "dropped").alias("dropped"),
                count("error_message").alias("errored"),
            )
        )
        return totals_df.first().asDict()
