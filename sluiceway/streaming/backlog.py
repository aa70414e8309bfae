"""Maintain backlog metrics incrementally by streaming a dead-letter log."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sluiceway.deadletters.log import decode_events, is_live_event
from sluiceway.deadletters.records import is_replayable
from sluiceway.execution import materialize, observe_metrics
from sluiceway.functions.columns import named
from sluiceway.operators.keyed import last_per_key, union_by_name
from sluiceway.schemas import LOG_ORDER
from sluiceway.sinks.table import Batch, KeyedTable, Table
from sluiceway.sources.log import Subscription
from sluiceway.streaming.jobs import StreamJob
from sluiceway.streaming.ledgers import get_offset_ledger


def monitor_backlog(
    log_df: DataFrame,
    subscription: Subscription,
    *,
    job_name: str | None,
    figures: Table,
    checkpoint: str,
) -> StreamJob:
    """Build a job that publishes one row of event and live dead-letter counts to `figures` after each batch.

    Dead letters count as `matched` if they belong to `job_name` (None matches all jobs), and each match is
    either `retry_filtered` or `replayable`. The state holds four flags per storage key, and the
    metrics are updated incrementally from the flag changes for the keys in each batch.
    """
    state_table = KeyedTable(figures.spark, f"{figures.path}/latest", ["letter_key"])
    ledger = get_offset_ledger(figures)
    is_readable = col("letter_key").isNotNull()
    is_live = is_live_event()
    is_matched = (
        is_live if job_name is None else is_live & (col("job_name") == job_name)
    )
    flags = {
        "live": is_live,
        "matched": is_matched,
        "retry_filtered": is_matched & ~is_replayable(),
        "replayable": is_matched & is_replayable(),
    }

    def compute_flag_deltas(events_df: DataFrame) -> dict:
        before_df = (
            events_df.limit(0)
            if state_table.is_empty()
            else state_table.read_keys(events_df.select("letter_key"))
        )
        after_df = last_per_key(
            union_by_name([before_df, events_df]), ["letter_key"], LOG_ORDER
        )
        signed_df = union_by_name(
            [after_df.withColumn("sign", lit(1)), before_df.withColumn("sign", lit(-1))]
        )
        return (
            signed_df.selectExpr(
                *[f"zeroifnull(sum(sign * int({name}))) AS {name}" for name in flags]
            )
            .first()
            .asDict()
        )

    def write_batch(messages_df: DataFrame, batch: Batch) -> Callable[[], None]:
        if not state_table.written(batch):
            events_df, observation = observe_metrics(
                decode_events(ledger.unseen(messages_df)).select(
                    "letter_key", "op", *LOG_ORDER, *named(flags)
                ),
                scanned=count("*"),
                unreadable=count_if(~is_readable),
                deletes=count_if(is_readable & (col("op") == "delete")),
                puts=count_if(is_readable & (col("op") != "delete")),
            )
            events_df = materialize(events_df).where(is_readable).drop("op")
            # Publish metrics before updating state, because a replayed batch needs the pre-batch flags.
            if not figures.written(batch):
                deltas = {**observation.get, **compute_flag_deltas(events_df)}
                totals = {
                    name: figures.properties().get(name, 0) + delta
                    for name, delta in deltas.items()
                }
                totals_df = figures.spark.sql(
                    f"SELECT {', '.join(f'{n}L AS {name}' for name, n in totals.items())}"
                )
                figures.publish(
                    figures.stage(totals_df), batch, replace=True, properties=totals
                )
            state_table.upsert(events_df, LOG_ORDER, batch)
        return lambda: ledger.record(messages_df, batch)

    return StreamJob(subscription.select(log_df), write_batch, checkpoint)
