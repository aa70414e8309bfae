"""Streaming jobs that deliver the `profiles` topic to tables, stores and other topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    pmod,
    substring_index,
    unix_millis,
    when,
)

from sluiceway.deadletters.log import DeadLetterLog
from sluiceway.deadletters.poison import PoisonPolicy
from sluiceway.deadletters.records import restore_messages
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import non_null_elements
from sluiceway.functions.messages import header_text, log_delivery_key, text_headers
from sluiceway.functions.text import utf8_text
from sluiceway.operators.mapping import column_mapper, missing_field_error
from sluiceway.operators.routing import Route
from sluiceway.plans.domain import (
    LOADER_JOB_NAME,
    PROFILES_SUBSCRIPTION,
    get_or_create_accounts_table,
    profile_decoder,
    profile_event_columns,
)
from sluiceway.plans.run import Run
from sluiceway.sinks.log import StoredLog
from sluiceway.sinks.stores import PUSH_MODES, CappedListStore, KeyValueStore
from sluiceway.sources.log import Subscription
from sluiceway.sources.tables import TableStream
from sluiceway.streaming.ledgers import get_offset_ledger
from sluiceway.streaming.log_delivery import (
    forward_letters,
    log_to_entries,
    log_to_log,
    log_to_store,
    log_to_table,
)


def log_to_table_delivery(
    spark: SparkSession,
    data_dir: str,
    poison_policy: str = "dlq_and_continue",
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert one row per profile message, keyed by log position so that replays are idempotent."""
    run = Run(spark, data_dir, "log_to_table_delivery", state_dir)
    target = run.keyed_table("profile_events", ["delivery_key"])
    transform = profile_event_columns()
    log_to_table(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        decoder=profile_decoder(),
        transform=transform,
        target=target,
        poison=PoisonPolicy(poison_policy, run.inbox(), LOADER_JOB_NAME),
        checkpoint=run.path("offsets"),
    ).drain_with_restart()
    metadata_columns = [
        f"delivery_metadata.{name}" for name in ("partition_no", "log_offset", "msg_ts")
    ]
    return target.read().select("delivery_key", *transform, *metadata_columns)


def log_to_table_by_business_key(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert accounts with the display name from their latest profile message, inserting unknown ids."""
    run = Run(spark, data_dir, "log_to_table_by_business_key", state_dir)
    accounts_table = get_or_create_accounts_table(run)
    log_to_table(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        decoder=profile_decoder(),
        transform={"account_id": "payload.id", "display_name": "payload.name"},
        target=accounts_table,
        poison=PoisonPolicy("dlq_and_continue", run.inbox(), LOADER_JOB_NAME),
        checkpoint=run.path("offsets"),
    ).drain_with_restart()
    return accounts_table.read().select(
        "account_id", "display_name", "plan_name", "delivery_key"
    )


def log_to_keyed_store(
    spark: SparkSession,
    data_dir: str,
    ttl: timedelta = timedelta(hours=24),
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest value per message key into a key-value store, expiring `ttl` after the message timestamp."""
    run = Run(spark, data_dir, "log_to_keyed_store", state_dir)
    store = KeyValueStore(spark, run.path("store"))
    job = log_to_store(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        store=store,
        mode="set",
        ttl=ttl,
        checkpoint=run.path("offsets"),
    )
    job.drain_with_restart()
    run.report("messages", get_offset_ledger(store).totals())
    return store.read().select(
        "store_key",
        "store_value",
        log_delivery_key().alias("delivery_key"),
        "expires_at",
        col("writes").alias("accepted"),
    )


def log_to_capped_lists(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 20,
    state_dir: str | None = None,
) -> DataFrame:
    """Retain the latest `max_length` values per message key, indexed in both `lpush` and `rpush` order."""
    run = Run(spark, data_dir, "log_to_capped_lists", state_dir)
    store = CappedListStore(spark, run.path("lists"), max_length)
    job = log_to_store(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        store=store,
        mode="push",
        checkpoint=run.path("offsets"),
    )
    job.drain_with_restart()
    return store.indexed(PUSH_MODES).select(
        "push_mode", "store_key", "list_index", col("store_value").alias("item")
    )


def log_to_entry_streams(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 100,
    state_dir: str | None = None,
) -> DataFrame:
    """Retain the latest profile messages in one capped entry stream per tenant and return their fields."""
    run = Run(spark, data_dir, "log_to_entry_streams", state_dir)
    streams = CappedListStore(spark, run.path("streams"), max_length)
    tenant = coalesce(header_text("tenant"), lit("default"))
    job = log_to_entries(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        stream_name=tenant,
        streams=streams,
        checkpoint=run.path("offsets"),
    )
    job.drain_with_restart()
    run.report("entries", streams.properties())
    fields_df = streams.read().select(
        "delivery_key", col("store_key").alias("stream_name"), inline("fields")
    )
    return fields_df.select(
        "delivery_key", "field_name", "stream_name", "field_value", "field_json"
    )


def log_to_log_transactional(
    spark: SparkSession,
    data_dir: str,
    num_partitions: int = 4,
    state_dir: str | None = None,
) -> DataFrame:
    """Republish profiles exactly once, routing each to the topic named by its `event_type` header."""
    run = Run(spark, data_dir, "log_to_log_transactional", state_dir)
    output_log = StoredLog(spark, run.path("output"), num_partitions)
    route = Route(
        "profiles.out",
        js.to_json_object(id="payload.id", name="payload.name"),
        key=col("payload.id"),
        routed_topic=header_text("event_type"),
        partition=pmod("payload.id", lit(num_partitions)),
        headers=concat(
            text_headers(source_key=log_delivery_key()), non_null_elements("headers")
        ),
        timestamp=col("msg_ts"),
    )
    log_to_log(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        decoder=profile_decoder(),
        route=route,
        output=output_log,
        checkpoint=run.path("offsets"),
    ).drain_with_restart()
    return output_log.read().select(
        header_text("source_key").alias("source_key"),
        col("topic").alias("out_topic"),
        col("partition_no").alias("out_partition"),
        col("msg_key").cast("string").alias("out_key"),
        from_json(col("msg_value").cast("string"), "name STRING")["name"].alias(
            "out_name"
        ),
        unix_millis("msg_ts").alias("timestamp_ms"),
    )


def chained_log_jobs(
    spark: SparkSession,
    data_dir: str,
    relay_policy: str = "dlq_and_continue",
    cache_policy: str = "dlq_and_continue",
    state_dir: str | None = None,
) -> DataFrame:
    """Relay valid profiles to a log, cache that log by key, and forward both jobs' dead letters to a third log.

    The result accounts for every message, either under its cache key or as a dead letter from one of the jobs.
    """
    run = Run(spark, data_dir, "chained_log_jobs", state_dir)
    relay_log = StoredLog(spark, run.path("relayed"))
    store = KeyValueStore(spark, run.path("store"))
    dlq = run.inbox()
    dead_letter_log = DeadLetterLog(
        StoredLog(spark, run.path("letter_log")), "deadletters"
    )
    headers = text_headers(
        source_key=log_delivery_key(),
        source_offset="log_offset",
        source_partition="partition_no",
    )
    route = Route(
        "relayed",
        col("msg_value"),
        key=col("msg_key"),
        headers=headers,
        timestamp=col("msg_ts"),
    )
    order_columns = {
        name: header_text(name).cast("bigint")
        for name in ("source_offset", "source_partition")
    }
    cache_columns = {
        "store_key": utf8_text("msg_key"),
        "store_value": "msg_value",
        "source_key": header_text("source_key"),
    }

    log_to_log(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        decoder=profile_decoder(),
        route=route,
        output=relay_log,
        poison=PoisonPolicy(relay_policy, dlq, "relay"),
        checkpoint=run.path("relay_offsets"),
    ).drain_with_restart()
    log_to_store(
        TableStream(relay_log.table),
        Subscription([route.topic]),
        store=store,
        mode="set",
        decoder=column_mapper(
            cache_columns | order_columns, error=missing_field_error(["store_key"])
        ),
        order_by=list(order_columns),
        poison=PoisonPolicy(cache_policy, dlq, "cache"),
        checkpoint=run.path("cache_offsets"),
    ).drain_with_restart()
    forward_letters(
        dlq, dead_letter_log, run.path("letter_offsets")
    ).drain_with_restart()
    run.report(
        "messages",
        {
            "relay": get_offset_ledger(relay_log.table).totals(),
            "cache": get_offset_ledger(store).totals(),
        },
    )

    rejected_df = restore_messages(
        dead_letter_log.live(), substring_index("job_name", ":", -1).alias("job")
    )
    source_key = when(col("job") == "cache", header_text("source_key")).otherwise(
        log_delivery_key()
    )
    dead_letters_df = rejected_df.select(
        source_key, concat("job", lit("_letter")), "msg_key", "msg_value", lit(1)
    )
    store_df = store.read().selectExpr(
        "source_key", "'store'", "binary(store_key)", "store_value", "writes"
    )
    return store_df.union(dead_letters_df).toDF(
        "source_key", "place", "msg_key", "msg_value", "messages"
    )
