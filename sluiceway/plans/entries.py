"""Jobs that process entry streams and their consumer group events."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from sluiceway.deadletters.poison import SKIP_POLICY, POISON_POLICIES, PoisonPolicy
from sluiceway.errors import RecordFailure
from sluiceway.functions.messages import (
    entry_delivery_key,
    entry_fields,
    entry_order,
    entry_text,
)
from sluiceway.functions.text import parse_strict_integer
from sluiceway.operators.entries import (
    GROUP_ENTRY_KEY,
    build_claim_events,
    deduplicate_entries,
    summarize_pending,
    find_poison_loops,
    explode_fields_as_text,
    reclaim,
)
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.mapping import Mapper, column_mapper, missing_field_error
from sluiceway.plans.domain import AS_OF
from sluiceway.plans.run import Run
from sluiceway.schemas import ENTRY_POSITION
from sluiceway.sinks.stores import KeyValueStore
from sluiceway.sources.checkpoints import Checkpoint
from sluiceway.sources.entries import EntryReader, entry_source_identity
from sluiceway.streaming.entry_delivery import EntryConsumer, monitor_consumer_groups
from sluiceway.streaming.jobs import Backfill
from sluiceway.streaming.ledgers import Acknowledgements

CONSUMER_GROUP = "loaders"


def _entry_decoder(*required_fields: str) -> Mapper:
    fields = {
        "id": entry_text("id"),
        "qty": parse_strict_integer(entry_text("qty")),
        "qty_text": entry_text("qty"),
        "note": entry_text("note"),
    }
    return column_mapper(fields, error=missing_field_error(required_fields))


def _build_consumer(run: Run, decoder: Mapper) -> EntryConsumer:
    acknowledgements = Acknowledgements(run.spark, run.path("acknowledgements"))
    entry_stream = run.stream("stream_entries")
    return EntryConsumer(
        entry_stream,
        CONSUMER_GROUP,
        decoder,
        acknowledgements,
        run.path("offsets"),
        policy=SKIP_POLICY,
    )


def entries_to_table_with_acks(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write one row per entry with an id and an integer quantity, acknowledging entries after the write."""
    run = Run(spark, data_dir, "entries_to_table_with_acks", state_dir)
    consumer = _build_consumer(run, _entry_decoder("id", "qty"))
    target = run.keyed_table("entries", ["delivery_key"])
    transform = {"entity": "payload.id", "qty": "payload.qty", "note": "payload.note"}
    consumer.to_table(transform, target).drain_with_restart()
    run.report("entries", consumer.acknowledgements.summary(CONSUMER_GROUP))
    return target.read().select("delivery_key", *transform)


def entries_to_keyed_store(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the latest entry per id, across all streams, into a key-value store."""
    run = Run(spark, data_dir, "entries_to_keyed_store", state_dir)
    consumer = _build_consumer(run, _entry_decoder("id"))
    store = KeyValueStore(spark, run.path("store"))
    transform = {
        "store_key": "payload.id",
        "qty_text": "payload.qty_text",
        "note": "payload.note",
    }
    consumer.to_store(transform, store).drain_with_restart()
    run.report("entries", consumer.acknowledgements.summary(CONSUMER_GROUP))
    return store.read().select(
        "store_key", "delivery_key", "qty_text", "note", col("writes").alias("written")
    )


def entries_failure_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver entries under each failure policy and derive each processed entry's outcome from the stored tables."""
    run = Run(spark, data_dir, "entries_failure_policies")
    backfill = Backfill(
        run.read("stream_entries"), entry_order()["millis"], run.path("landing")
    )
    targets = {
        name: run.keyed_table(f"{name}/entries", ["delivery_key"])
        for name in POISON_POLICIES
    }
    consumers = {
        name: EntryConsumer(
            backfill.stream(),
            CONSUMER_GROUP,
            _entry_decoder("id", "qty"),
            Acknowledgements(spark, run.path(f"{name}/acknowledgements")),
            run.path(f"{name}/offsets"),
            policy=PoisonPolicy(name, run.inbox(f"{name}/dead_letters")),
        )
        for name in POISON_POLICIES
    }
    # Safe to suppress: every failure that stops a consumer is reported below.
    with suppress(RecordFailure):
        backfill.run(
            *[
                consumers[name].to_table({"qty": "payload.qty"}, targets[name])
                for name in POISON_POLICIES
            ]
        )

    trace_dfs = []
    for name, consumer in consumers.items():
        delivery_key = entry_delivery_key().alias("delivery_key")
        dfs_by_trace = {
            "row": targets[name].read(),
            "ack": consumer.acknowledgements.table.read().select(delivery_key),
        }
        if consumer.policy.keeps_letters:
            dfs_by_trace["letter"] = consumer.policy.inbox.read().selectExpr(
                "storage_key AS delivery_key"
            )
        if failure := consumer.failure():
            dfs_by_trace["stop"] = consumer.stops.read().select(delivery_key)
            run.report(
                name, {"stopped_at": failure.record, "checkpoint": failure.checkpoint}
            )
        trace_dfs += [
            df.withColumns({"policy": lit(name), "trace": lit(trace)})
            for trace, df in dfs_by_trace.items()
        ]
    outcome = "CASE WHEN any(trace = 'row') THEN 'delivered' WHEN any(trace = 'stop') THEN 'stopped' ELSE 'dropped' END"
    return (
        union_by_name(trace_dfs)
        .groupBy("policy", "delivery_key")
        .agg(
            expr(outcome).alias("outcome"),
            F.max("qty").alias("qty"),
            expr("any(trace = 'letter') AS dead_lettered"),
            expr("any(trace = 'ack') AS acknowledged"),
        )
    )


def entries_resume_after_id(
    spark: SparkSession,
    data_dir: str,
    saved_id: str = "1742428800000-9",
    state_dir: str | None = None,
) -> DataFrame:
    """Return each stream's entries after `saved_id`, with their read sequence and batch numbers."""
    run = Run(spark, data_dir, "entries_resume_after_id", state_dir)
    checkpoint = Checkpoint(
        spark,
        run.path("checkpoint"),
        entry_source_identity(run.source_path("stream_entries")),
    )
    reader = EntryReader(checkpoint, CONSUMER_GROUP, "worker-0", start_after=saved_id)
    entries_df = run.read("stream_entries")
    target = run.table("entries")
    metrics = reader.read_into(entries_df, target)
    run.report(
        "resume", {**metrics, "left_for_next_run": reader.unread(entries_df).count()}
    )
    return target.read().select(
        *ENTRY_POSITION,
        "read_no",
        "batch_no",
        size(entry_fields()).alias("field_count"),
    )


def entries_reclaim_pending(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    min_idle: timedelta = timedelta(days=1),
    consumer: str = "reclaimer",
) -> DataFrame:
    """Reassign pending (read but unacknowledged) entries idle for at least `min_idle` to `consumer`."""
    run = Run(spark, data_dir, "entries_reclaim_pending")
    idle_df = reclaim(
        run.read("stream_deliveries"),
        run.read("stream_entries"),
        now,
        min_idle,
        batch_size=100,
    )
    reclaimed_df = run.store("reclaimed", idle_df)
    run.table("claims").append(build_claim_events(reclaimed_df, consumer, now))
    return reclaimed_df.select(
        *GROUP_ENTRY_KEY, "last_consumer", "idle_ms", "deliveries", "batch_no"
    )


def entry_error_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of entries that fail to decode, as human-readable text."""
    entries_df = Run(spark, data_dir, "entry_error_fields").read("stream_entries")
    return explode_fields_as_text(
        deduplicate_entries(
            _entry_decoder("id", "qty")(entries_df).where(col("error").isNotNull())
        )
    )


def poison_loop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat failures of reclaimed entries that were never acknowledged, per consumer group."""
    return find_poison_loops(
        Run(spark, data_dir, "poison_loop_detection").read("stream_deliveries")
    )


def stream_pending_entries(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream consumer group events and count delivered, acknowledged and pending entries per group."""
    run = Run(spark, data_dir, "stream_pending_entries", state_dir)
    progress_table = run.keyed_table("progress", GROUP_ENTRY_KEY)
    monitor_consumer_groups(
        run.stream("stream_deliveries"),
        progress=progress_table,
        checkpoint=run.path("offsets"),
    ).drain_with_restart()
    return summarize_pending(progress_table.read())
