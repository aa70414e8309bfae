"""Stateful streaming jobs, where the result for a record depends on earlier records.

Batches must arrive in processing order; records within a batch can be in any order. Each job
writes its state last, so a batch that is replayed after a restart starts from the same state.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unhex,
    unix_micros,
    zeroifnull,
)

from sluiceway.execution import materialize, observe_metrics, run_concurrently
from sluiceway.functions.columns import any_null
from sluiceway.operators.dedup import content_digest, mark_if_new
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.semantic import SemanticDedup
from sluiceway.operators.state import to_set_calls, get_latest_writes
from sluiceway.operators.vector_tiles import Vectors
from sluiceway.schemas import LOG_POSITION
from sluiceway.sinks.table import Batch, KeyedTable, Table
from sluiceway.streaming.jobs import StreamJob
from sluiceway.streaming.ledgers import get_offset_ledger


def deduplicate_by_key(
    records: DataFrame,
    key: Sequence[str],
    *,
    order: str,
    passed: Table,
    checkpoint: str,
) -> StreamJob:
    """Append the first record per key to `passed`. Records with a null in any key column are always appended.

    `order` must be unique. Spark's state store holds a digest and the minimum `order` per key, not full records.
    Unlike `dropDuplicates`, aggregating also picks the first record within a batch and reduces hot keys pre-shuffle.
    """
    digest = unhex(content_digest(key)).alias("_key")
    has_null_key = any_null(key)
    keyed = records.where(~has_null_key).select(
        digest, order, current_timestamp().alias("_batch_time")
    )
    first_per_key = keyed.groupBy("_key").agg(
        F.min(order).alias(order),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Spark only commits state when the batch is computed, so materialize replayed batches too.
        batch_df = materialize(batch_df)
        incoming = batch_df.where("_is_new IS NULL").drop("_is_new")
        flagged = incoming.join(
            batch_df.where("_is_new").select(order, "_is_new"), order, "left"
        )
        passed.append(
            flagged.where(has_null_key | col("_is_new")).select(*records.columns), batch
        )

    combined = union_by_name([records, first_per_key.drop("_key")])
    return StreamJob(combined, write_batch, checkpoint, output_mode="update")


def deduplicate_within_window(
    messages: DataFrame,
    key: Sequence[str],
    *,
    window: timedelta,
    applied: Table,
    verdicts: Table,
    checkpoint: str,
) -> StreamJob:
    """Append log messages to `applied`, skipping any whose `key` was applied less than `window` earlier.

    The stream must be ordered by `msg_ts`. `verdicts` records each message's position and key, its
    `applied` flag, and `applied_at`: its own timestamp if applied, otherwise that of the message it
    duplicates. State is retained only for keys applied within the last `window`.
    """
    state_table = Table(applied.spark, f"{applied.path}/remembered")
    ledger = get_offset_ledger(applied)
    state_columns = [*LOG_POSITION, *key, "msg_ts"]

    def write_batch(batch_df: DataFrame, batch: Batch) -> Callable[[], None]:
        if not state_table.written(batch):
            incoming = ledger.unseen(batch_df).withColumn("_arriving", lit(True))
            combined = (
                union_by_name([incoming, state_table.read()])
                if state_table.exists()
                else incoming
            )
            flagged = mark_if_new(
                combined,
                key,
                at="msg_ts",
                ties=["partition_no", "log_offset"],
                ttl=window,
            )
            flagged, observation = observe_metrics(
                flagged, now=zeroifnull(F.max(unix_micros("msg_ts")))
            )
            flagged = materialize(flagged)

            verdict_columns = [
                col("is_new").alias("applied"),
                timestamp_micros("mark").alias("applied_at"),
            ]
            in_window = col("msg_ts") + lit(window) > timestamp_micros(
                lit(observation.get["now"])
            )
            run_concurrently(
                applied.spark,
                lambda: verdicts.append(
                    flagged.where("_arriving").select(
                        *LOG_POSITION, *key, *verdict_columns
                    ),
                    batch,
                ),
                lambda: applied.append(
                    flagged.where("_arriving AND is_new").select(*batch_df.columns),
                    batch,
                ),
            )
            state_table.overwrite(
                flagged.where(col("is_new") & in_window).select(*state_columns), batch
            )
        return lambda: ledger.record(batch_df, batch)

    return StreamJob(messages, write_batch, checkpoint)


def maintain_state_store(
    operations: DataFrame, *, entries: KeyedTable, checkpoint: str
) -> StreamJob:
    """Apply a stream of operations to a keyed state store. Use `live_entries` to read the table.

    Each batch reads and upserts only the entries for the keys it contains.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if entries.written(batch):
            return
        if not entries.is_empty():
            batch_df = union_by_name(
                [
                    batch_df,
                    to_set_calls(entries.read_keys(batch_df.select("state_key"))),
                ]
            )
        entries.upsert(
            get_latest_writes(batch_df), ["written_at", "written_seq"], batch
        )

    return StreamJob(operations, write_batch, checkpoint)


def deduplicate_by_similarity(
    vectors: DataFrame,
    dedup: SemanticDedup,
    *,
    verdicts: Table,
    store: Table,
    checkpoint: str,
) -> StreamJob:
    """Deduplicate a stream with columns `id`, `at` and `vector` against previously retained vectors.

    `verdicts` receives each record's `matched_id`, which is null for non-duplicates. `store` holds the
    retained vectors; expired vectors are evicted at the end of each batch.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if store.written(batch):
            return
        batch_df, observation = observe_metrics(batch_df, now=F.max("at"))
        match_results = dedup.verdicts(
            Vectors.of(batch_df), None if store.is_empty() else Vectors.of(store.read())
        )
        verdicts.append(match_results.drop("vector"), batch)

        new_vectors = match_results.where(col("matched_id").isNull()).drop("matched_id")
        if dedup.ttl is None or observation.get["now"] is None:
            store.append(new_vectors, batch)
        else:
            all_vectors = (
                new_vectors
                if store.is_empty()
                else union_by_name([store.read(), new_vectors])
            )
            store.overwrite(
                all_vectors.where(col("at") > observation.get["now"] - dedup.lifetime),
                batch,
            )

    return StreamJob(vectors, write_batch, checkpoint)
