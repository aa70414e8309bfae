"""Log consumer jobs: checkpoint resume, replay, draining, batching and poison message handling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    try_add,
    unix_millis,
    when,
    zeroifnull,
)

from sluiceway.deadletters.poison import POISON_POLICIES, PoisonPolicy
from sluiceway.deadletters.records import parse_poison_record, restore_messages
from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.execution import materialize, run_concurrently, repartition_if_small
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import named, record
from sluiceway.functions.messages import log_delivery_key
from sluiceway.functions.text import parse_strict_integer, utf8_text
from sluiceway.operators.batching import decode_in_batches, pack_requests
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.mapping import column_mapper, missing_field_error
from sluiceway.operators.offsets import (
    assigned_positions,
    parse_checkpoint_offsets,
    deduplicate_messages,
    get_message_sizes,
    filter_offset_ranges,
)
from sluiceway.operators.ordering import number_rows
from sluiceway.operators.routing import apply_overrides, json_override
from sluiceway.plans.domain import (
    LOADER_JOB_NAME,
    PROFILES_SUBSCRIPTION,
    profile_decoder,
    profile_event_columns,
)
from sluiceway.plans.run import Run
from sluiceway.schemas import LOG_PARTITION, LOG_POSITION
from sluiceway.sources.checkpoints import SourceIdentity
from sluiceway.sources.log import OffsetCheckpoint, drain
from sluiceway.streaming.log_delivery import resume_log, upsert_delivered


def _get_latest_report(run: Run, job_name: str, column: str) -> DataFrame:
    """Return the latest non-null value of `column` from the job's run reports."""
    reports_df = run.read("job_runs").where(
        (col("job_name") == job_name) & col(column).isNotNull()
    )
    return reports_df.orderBy(desc("run_no")).select(column).limit(1)


def log_resume_from_checkpoint(
    spark: SparkSession, data_dir: str, job_name: str = LOADER_JOB_NAME
) -> DataFrame:
    """Resume from the consumer's last reported checkpoint and return the profile messages after it."""
    run = Run(spark, data_dir, "log_resume_from_checkpoint")
    saved_offsets = OffsetCheckpoint(
        spark,
        run.path("saved_offsets"),
        PROFILES_SUBSCRIPTION.identity(run.source_path("log_messages")),
    )
    saved_offsets.seek(
        parse_checkpoint_offsets(
            _get_latest_report(run, job_name, "saved_checkpoint"), "saved_checkpoint"
        )
    )
    target = run.keyed_table("delivered", ["delivery_key"])
    resume_log(
        run.stream("log_messages"),
        PROFILES_SUBSCRIPTION,
        saved=saved_offsets,
        target=target,
        checkpoint=run.path("offsets"),
    ).drain()
    run.report(
        "resume",
        {
            "left_for_next_run": saved_offsets.remaining(
                PROFILES_SUBSCRIPTION.select(run.read("log_messages"))
            ).count()
        },
    )
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return target.read().select(
        "partition_no", "log_offset", "resumed_after", "msg_ts", value_bytes
    )


def log_replay_window(
    spark: SparkSession, data_dir: str, job_name: str = LOADER_JOB_NAME
) -> DataFrame:
    """Replay the messages between the committed offsets and log end offsets in the consumer's latest report."""
    run = Run(spark, data_dir, "log_replay_window")
    positions_df = _get_latest_report(run, job_name, "positions").select(
        inline(assigned_positions("positions"))
    )
    replay_df = filter_offset_ranges(
        run.read("log_messages"),
        positions_df.withColumnRenamed("committed_offset", "start_offset"),
    )
    numbered_df = number_rows(
        deduplicate_messages(replay_df), LOG_PARTITION, ["log_offset"], "replay_no"
    )
    target = run.keyed_table("replayed", ["delivery_key"])
    upsert_delivered(numbered_df, {name: name for name in numbered_df.columns}, target)
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return target.read().select("delivery_key", "replay_no", "msg_ts", value_bytes)


def log_bounded_drain(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int | None] = (100, None),
    state_dir: str | None = None,
) -> DataFrame:
    """Drain the log once for each per-partition limit in `limits` and return each run's counts and offsets."""
    run = Run(spark, data_dir, "log_bounded_drain", state_dir)
    saved_offsets = OffsetCheckpoint(
        spark,
        run.path("saved_offsets"),
        SourceIdentity("log", run.source_path("log_messages")),
    )
    target, progress_dfs = run.table("delivered"), []
    for drain_no, limit in enumerate(limits, start=1):
        drained_df = drain(run.read("log_messages"), target, saved_offsets, limit)
        counts_df = drained_df.groupBy(*LOG_PARTITION).agg(
            count("*").alias("_count"), F.min("log_offset").alias("first_offset")
        )
        progress_dfs.append(
            saved_offsets.load()
            .join(counts_df, LOG_PARTITION, "left")
            .withColumn("drain_no", lit(drain_no))
        )
    return union_by_name(progress_dfs).select(
        "drain_no",
        "topic",
        col("partition_no").cast("int"),
        zeroifnull("_count").alias("delivered"),
        "first_offset",
        col("saved_offset").alias("checkpoint_offset"),
        try_add("saved_offset", lit(1)).alias("commit_offset"),
    )


def _build_poison_dlq(run: Run) -> DeadLetterInbox:
    dlq = run.inbox()
    messages_df = PROFILES_SUBSCRIPTION.select(
        repartition_if_small(run.read("log_messages"))
    )
    PoisonPolicy("dlq_and_continue", dlq, LOADER_JOB_NAME).dead_letter(
        profile_decoder()(messages_df)
    )
    return dlq


def log_poison_to_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter profile messages that fail to decode and return their preserved raw content."""
    dlq = _build_poison_dlq(Run(spark, data_dir, "log_poison_to_dead_letters"))
    content_columns = {
        f"{part}_{name}": f"_message.{part}.{name}"
        for part in ("key", "value")
        for name in ("encoding", "data")
    }
    headers = transform(
        "_message.headers",
        lambda header: record(
            header_key=header["key"],
            encoding=header["value"]["encoding"],
            data=header["value"]["data"],
        ),
    )
    dead_letters_df = (
        dlq.read()
        .withColumn("_message", parse_poison_record())
        .withColumnRenamed("storage_key", "delivery_key")
    )
    return dead_letters_df.select(
        "delivery_key",
        "job_name",
        "stage",
        "attempt",
        *named(content_columns),
        headers.alias("headers"),
        "error_type",
        "error_message",
    )


def _decode_with_string_ids(letters: DataFrame) -> DataFrame:
    """Decode dead-lettered messages as profiles, accepting ids as integers or integer strings."""
    raw_id = js.member("_profile", "id")
    profile_fields = {
        "id": coalesce(
            js.as_integer(raw_id), parse_strict_integer(js.as_string(raw_id))
        ),
        "name": js.string_at("_profile", "name"),
        "message": struct(*LOG_POSITION, "headers", "msg_ts"),
    }
    messages_df = js.with_parsed(
        restore_messages(letters, *letters.columns), "_profile", utf8_text("msg_value")
    )
    return column_mapper(profile_fields, error=missing_field_error(["id", "name"]))(
        messages_df
    )


def log_poison_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter poison profiles, then replay them from their stored bytes with a decoder that accepts string ids.

    Recovered messages are upserted as in `log_to_table_delivery`; the rest remain in the dead-letter queue.
    """
    run = Run(spark, data_dir, "log_poison_redelivery")
    target = run.keyed_table("profile_events", ["delivery_key"])

    def upsert_recovered(recovered_df: DataFrame) -> None:
        upsert_delivered(
            recovered_df.selectExpr("message.*", "struct(id, name) AS payload"),
            profile_event_columns(),
            target,
        )

    outcomes_df, totals = _build_poison_dlq(run).replay(
        _decode_with_string_ids, upsert_recovered
    )
    run.report("replay", totals)
    return outcomes_df.select(
        col("letter_id").alias("delivery_key"),
        "outcome",
        "attempt",
        "payload.id",
        "payload.name",
    )


def poison_policy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery counts and commit offsets per `profiles` partition across the four poison policies."""
    run = Run(spark, data_dir, "poison_policy_outcomes")
    decoded_df = run.store(
        "decoded",
        profile_decoder()(
            deduplicate_messages(PROFILES_SUBSCRIPTION.select(run.read("log_messages")))
        ),
    )

    def apply_policy(policy_name: str) -> DataFrame:
        policy = PoisonPolicy(
            policy_name, run.inbox(f"dead_letters_{policy_name}"), LOADER_JOB_NAME
        )
        outcomes_df = policy.outcomes(decoded_df)
        policy.dead_letter(outcomes_df)
        summary_df = materialize(policy.summary(outcomes_df))
        if failure := policy.failure(summary_df):
            run.report(
                policy_name,
                {"stopped_at": failure.record, "checkpoint": failure.checkpoint},
            )
        return summary_df

    summaries_df = union_by_name(
        run_concurrently(
            spark, *[partial(apply_policy, name) for name in POISON_POLICIES]
        )
    )
    return summaries_df.select(
        "policy",
        "partition_no",
        "delivered",
        "dropped",
        "dead_lettered",
        "stopped_at",
        "commit_offset",
    )


def batch_decode_poisoning(
    spark: SparkSession, data_dir: str, batch_size: int = 500
) -> DataFrame:
    """Decode profiles in poll batches, dead-lettering the entire batch if any of its messages fails."""
    run = Run(spark, data_dir, "batch_decode_poisoning")
    messages_df = PROFILES_SUBSCRIPTION.select(run.read("log_messages"))
    decoded_df = run.store(
        "decoded", decode_in_batches(messages_df, profile_decoder(), batch_size)
    )
    joined_df = messages_df.join(decoded_df, LOG_POSITION)
    PoisonPolicy("dlq_and_continue", run.inbox(), LOADER_JOB_NAME).dead_letter(
        joined_df, stage="kafka_batch_deserialize"
    )
    outcome = (
        when(col("error").isNull(), "delivered")
        .otherwise("dead_letter")
        .alias("outcome")
    )
    return decoded_df.select(
        "partition_no",
        "log_offset",
        "batch_no",
        "batch_index",
        "batch_size",
        "is_good",
        outcome,
    )


def publish_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's output route after applying the overrides in its `publish` object."""
    run = Run(spark, data_dir, "publish_overrides")
    messages_df = deduplicate_messages(
        PROFILES_SUBSCRIPTION.select(run.read("log_messages"))
    )
    defaults = {
        "out_topic": lit("profiles.out"),
        "out_key": utf8_text("msg_key"),
        "out_partition": col("partition_no").cast("bigint"),
        "timestamp_ms": unix_millis("msg_ts"),
    }
    parsed_df = js.with_parsed(messages_df, "_value", utf8_text("msg_value")).where(
        js.is_object("_value")
    )
    routed_df = parsed_df.withColumns(
        {
            **defaults,
            "source_key": log_delivery_key(),
            "_publish": js.member("_value", "publish"),
        }
    )
    overrides = {
        "out_topic": json_override(col("_publish"), "topic", "string"),
        "out_key": json_override(col("_publish"), "key", "string"),
        "out_partition": json_override(col("_publish"), "partition", "bigint"),
        "timestamp_ms": json_override(col("_publish"), "timestamp_ms", "bigint"),
    }
    return apply_overrides(routed_df, overrides).select(
        "source_key", *defaults, "overridden"
    )


def append_request_packing(
    spark: SparkSession, data_dir: str, byte_limits: Sequence[int] = (8_000_000, 16_384)
) -> DataFrame:
    """Pack each partition's messages into append requests for each size limit in `byte_limits`."""
    run = Run(spark, data_dir, "append_request_packing")
    sizes_df = get_message_sizes(run.read("log_messages")).fillna(0, ["value_bytes"])
    requests_df, oversized_df = pack_requests(
        sizes_df,
        LOG_PARTITION,
        order="log_offset",
        size="value_bytes",
        limits=byte_limits,
    )
    errors_df = oversized_df.withColumn(
        "error", lit("the message exceeds the limit of a request")
    )
    run.report("oversized", run.table("oversized").append(errors_df))
    return requests_df.select(
        "limit_bytes",
        *LOG_PARTITION,
        "request_no",
        "first_offset",
        "last_offset",
        "row_count",
        "byte_count",
    )
