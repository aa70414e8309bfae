"""Jobs for keyed state with TTL and the exact deduplication built on it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from sluiceway.execution import materialize_with_count
from sluiceway.functions.columns import any_null
from sluiceway.functions.messages import header_text
from sluiceway.operators import state
from sluiceway.operators.dedup import deduplicate_within_ttl
from sluiceway.plans.domain import AS_OF, PROFILES_SUBSCRIPTION
from sluiceway.plans.run import Run
from sluiceway.schemas import LOG_POSITION
from sluiceway.streaming.jobs import Backfill
from sluiceway.streaming.stateful import (
    maintain_state_store,
    deduplicate_by_key,
    deduplicate_within_window,
)

WATCHED_PREFIXES = ("", "cache:", "cache:page:", "cache_", "lock:", "none:")


def state_operation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value found by each state store call and whether the call modified the state."""
    calls_df = Run(spark, data_dir, "state_operation_results").read("state_ops")
    return state.apply_calls(calls_df).select("seq", "found", "found_value", "applied")


def stream_state_live_view(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream the calls into a state store and return the entries that are live at `now`."""
    run = Run(spark, data_dir, "stream_state_live_view")
    entries_table = run.keyed_table("entries", ["state_key"])
    backfill = Backfill(
        run.read("state_ops"), unix_micros("op_at"), run.path("landing")
    )
    backfill.run(
        maintain_state_store(
            backfill.stream(), entries=entries_table, checkpoint=run.path("offsets")
        )
    )
    return run.store("live_entries", state.live_entries(entries_table.read(), now))


def state_prefix_purge(
    spark: SparkSession,
    data_dir: str,
    purge_prefix: str = "cache:page:",
    watched_prefixes: Sequence[str] = WATCHED_PREFIXES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Delete the live keys under `purge_prefix` and return before and after key counts for `watched_prefixes`."""
    run = Run(spark, data_dir, "state_prefix_purge")
    live_df, live_count = materialize_with_count(
        state.live_entries(state.get_latest_writes(run.read("state_ops")), now)
    )
    remaining_table = run.table("remaining")
    run.report(
        "purge",
        {
            "deleted": live_count
            - remaining_table.overwrite(
                state.drop_keys_with_prefix(live_df, purge_prefix)
            )["rows"]
        },
    )
    counts_after_df = state.count_prefixes(
        remaining_table.read(), watched_prefixes, "live_after"
    )
    return state.count_prefixes(live_df, watched_prefixes, "live_before").join(
        counts_after_df, "key_prefix"
    )


def stream_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prompts in arrival order and deduplicate by text, keeping the first occurrence."""
    run = Run(spark, data_dir, "stream_exact_dedup")
    prompts_df = run.read("prompts").select(
        "prompt_id", "batch_id", "asked_at", "prompt_text"
    )
    deduplicated_table = run.table("passed")
    backfill = Backfill(prompts_df, "prompt_id", run.path("landing"))
    backfill.run(
        deduplicate_by_key(
            backfill.stream(),
            ["prompt_text"],
            order="prompt_id",
            passed=deduplicated_table,
            checkpoint=run.path("offsets"),
        )
    )
    return deduplicated_table.read()


def expiring_key_dedup(
    spark: SparkSession, data_dir: str, ttl: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Deduplicate messages by topic and key within `ttl`, counting the suppressed duplicates per retained message."""
    messages_df = (
        Run(spark, data_dir, "expiring_key_dedup")
        .read("log_messages")
        .select(*LOG_POSITION, "msg_key", "msg_ts")
    )
    deduplicated_df = deduplicate_within_ttl(
        messages_df.distinct(),
        ["topic", "msg_key"],
        at="msg_ts",
        ties=["partition_no", "log_offset"],
        ttl=ttl,
    )
    return deduplicated_df.select(*LOG_POSITION, "msg_ts", "suppressed")


def stream_idempotent_push(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Stream the profiles as list pushes, deduplicating by message key and operation id within `window`."""
    run = Run(spark, data_dir, "stream_idempotent_push")
    backfill = Backfill(
        PROFILES_SUBSCRIPTION.select(run.read("log_messages")),
        unix_micros("msg_ts"),
        run.path("landing"),
    )
    pushes_df = (
        backfill.stream()
        .withColumn("op_id", header_text("op_id"))
        .where(~any_null(["msg_key", "msg_ts", "op_id"]))
    )
    results_table = run.table("verdicts")
    job = deduplicate_within_window(
        pushes_df.drop("headers", "ts_type"),
        ["msg_key", "op_id"],
        window=window,
        applied=run.table("pushes"),
        verdicts=results_table,
        checkpoint=run.path("offsets"),
    )
    backfill.run(job)
    return results_table.read().select(
        "partition_no", "log_offset", "op_id", "applied", "applied_at"
    )
