"""Operators for stream entries and consumer groups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from sluiceway.execution import materialize
from sluiceway.functions.columns import integer_divide
from sluiceway.functions.messages import entry_fields, entry_order
from sluiceway.functions.text import text_or_hex, utf8_text
from sluiceway.operators.keyed import join_per_key
from sluiceway.operators.ordering import number_rows
from sluiceway.schemas import ENTRY_POSITION

GROUP_KEY = ["stream_name", "group_name"]
GROUP_ENTRY_KEY = ["stream_name", "group_name", "message_id"]
EVENT_COUNT_COLUMNS = ["deliveries", "claims", "failures", "acks"]


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop duplicate reads, keeping one row per stream entry."""
    return entries.dropDuplicates(ENTRY_POSITION)


def _is_event_kind(*kinds: str) -> Column:
    return col("event_kind").isin(*kinds)


def assign_read_batches(
    entries: DataFrame, partition_by: list[str], batch_size: int
) -> DataFrame:
    """Add a 1-based `read_no` in entry id order and a 0-based `batch_no`."""
    numbered = number_rows(entries, partition_by, [entry_order()], "read_no")
    return numbered.withColumn(
        "batch_no", integer_divide(col("read_no") - 1, batch_size)
    )


def explode_fields_as_text(entries: DataFrame) -> DataFrame:
    """Return one row per field, rendered as `field_text` for error reports; `is_hex` flags binary values."""
    fields = entries.select(
        *ENTRY_POSITION, explode(entry_fields()).alias("field_name", "_value")
    )
    return fields.select(
        *ENTRY_POSITION,
        "field_name",
        text_or_hex("_value").alias("field_text"),
        utf8_text("_value").isNull().alias("is_hex"),
    )


def to_event_counts(events: DataFrame) -> DataFrame:
    """Convert each event to 0/1 `EVENT_COUNT_COLUMNS`, which can be summed per entry in any order."""
    flags = (
        _is_event_kind("read", "claim"),
        _is_event_kind("claim"),
        _is_event_kind("fail"),
        _is_event_kind("ack"),
    )
    counts = [
        flag.cast("bigint").alias(name)
        for flag, name in zip(flags, EVENT_COUNT_COLUMNS, strict=True)
    ]
    return events.select(*GROUP_ENTRY_KEY, *counts, "event_at")


def summarize_pending(counts: DataFrame) -> DataFrame:
    """Count each group's entries that reached each delivery stage, given per-entry `EVENT_COUNT_COLUMNS`."""
    is_pending = (col("deliveries") > 0) & (col("acks") == 0)
    return counts.groupBy(*GROUP_KEY).agg(
        count_if(col("deliveries") > 0).alias("delivered"),
        count_if(col("claims") > 0).alias("reclaimed"),
        count_if(col("failures") > 0).alias("failed"),
        count_if(col("acks") > 0).alias("acknowledged"),
        count_if(is_pending).alias("pending"),
        min_by("message_id", when(is_pending, entry_order())).alias(
            "oldest_pending_id"
        ),
    )


def find_idle_entries(
    events: DataFrame, now: datetime, min_idle: timedelta
) -> DataFrame:
    """Return unacknowledged entries whose last delivery was at least `min_idle` before `now`."""
    is_delivery = _is_event_kind("read", "claim")
    history = (
        events.where(_is_event_kind("read", "claim", "ack"))
        .distinct()
        .groupBy(*GROUP_ENTRY_KEY)
        .agg(
            F.max(when(is_delivery, struct("event_at", "consumer"))).alias("_last"),
            count_if(is_delivery).alias("deliveries"),
            bool_or(_is_event_kind("ack")).alias("_acknowledged"),
        )
    )
    idle_micros = unix_micros(lit(now)) - unix_micros("_last.event_at")
    return history.where(
        ~col("_acknowledged") & (col("_last.event_at") <= now - min_idle)
    ).select(
        *GROUP_ENTRY_KEY,
        col("_last.consumer").alias("last_consumer"),
        integer_divide(idle_micros, 1000).alias("idle_ms"),
        "deliveries",
    )


def reclaim(
    events: DataFrame,
    entries: DataFrame,
    now: datetime,
    min_idle: timedelta,
    batch_size: int,
) -> DataFrame:
    """Return idle entries that still exist in their streams, with their fields, batched per group."""
    reclaimable = deduplicate_entries(entries).join(
        find_idle_entries(events, now, min_idle), ENTRY_POSITION
    )
    return assign_read_batches(materialize(reclaimable), GROUP_KEY, batch_size)


def build_claim_events(reclaimed: DataFrame, consumer: str, now: datetime) -> DataFrame:
    """Build claim events that transfer the entries to `consumer` and reset their idle time."""
    return reclaimed.select(
        *GROUP_ENTRY_KEY,
        lit("claim").alias("event_kind"),
        lit(consumer).alias("consumer"),
        lit(now).alias("event_at"),
    )


def find_poison_loops(events: DataFrame) -> DataFrame:
    """Summarize, per group, the failures of previously reclaimed entries that were never acknowledged."""
    unacked_claims = (
        events.where(_is_event_kind("claim", "ack"))
        .groupBy(*GROUP_ENTRY_KEY)
        .agg(
            F.min("event_at").alias("_first_claim"),
            bool_or(_is_event_kind("ack")).alias("_acknowledged"),
        )
        .where(~col("_acknowledged"))
    )
    failures = join_per_key(
        events.where(_is_event_kind("fail")), unacked_claims, GROUP_ENTRY_KEY, "inner"
    )
    per_entry = (
        failures.where(col("event_at") >= col("_first_claim"))
        .distinct()
        .groupBy(*GROUP_ENTRY_KEY)
        .agg(count("*").alias("_loops"), F.max("event_at").alias("_last"))
    )
    per_group = per_entry.groupBy(*GROUP_KEY).agg(
        F.sum("_loops").alias("loop_count"),
        count("*").alias("looping_entries"),
        F.max("_last").alias("last_loop_at"),
        max_by("message_id", struct("_last", entry_order())).alias("last_message_id"),
    )
    return (
        events.select(*GROUP_KEY)
        .distinct()
        .join(per_group, GROUP_KEY, "left")
        .fillna(0, ["loop_count", "looping_entries"])
    )
