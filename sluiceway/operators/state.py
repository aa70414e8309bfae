"""Replay a log of calls against a key-value store with expiring entries.

Whether a conditional write succeeds depends on all preceding calls back to the last `set` or
`delete`. Those calls split a key's history into independent segments, so a hot key can be processed
by many tasks. A segment that is still too long for one task is resolved with joins.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from sluiceway.execution import materialize, materialize_with_count
from sluiceway.functions.arrow import iter_rows
from sluiceway.functions.columns import null_like, record
from sluiceway.operators.chains import follow_links
from sluiceway.operators.keyed import (
    first_per_key,
    join_per_key,
    last_per_key,
    union_by_name,
)
from sluiceway.operators.ordering import (
    has_hot_key,
    with_next_target,
    with_preceding_aggregates,
)

CALL_ORDER = ["op_at", "seq"]
MAX_SEGMENT_LENGTH = 2_000_000

# Sentinel expiry times, in epoch microseconds, for non-expiring and deleted entries respectively.
NEVER, ALWAYS_PAST = 2**63 - 1, -(2**63)

_SEGMENT_KEY = ["state_key", "_stretch"]


def _expiry_micros(expires_at: str) -> Column:
    return coalesce(unix_micros(expires_at), lit(NEVER))


def apply_calls(calls: DataFrame) -> DataFrame:
    """Add the state each call observed (`found`, `found_value`) and whether it wrote or deleted (`applied`).

    An entry is absent at and after its `expires_at`. `set_if_absent`, and `compare_and_set` without an
    expected entry, write only if the key is absent; otherwise `compare_and_set` requires the current
    value and expiry to match the expected ones. Neither writes an entry that has already expired.
    """
    op, now = col("op"), unix_micros("op_at")
    is_reset = op.isin("set", "delete")
    is_conditional_write = op.isin("set_if_absent", "compare_and_set") & (
        _expiry_micros("expires_at") > now
    )
    has_expected = (op == "compare_and_set") & col("expected").isNotNull()
    expected_entry = record(
        value="expected.old_value", deadline=_expiry_micros("expected.old_expires_at")
    )
    new_entry = record(
        value="new_value",
        deadline=when(op == "delete", ALWAYS_PAST).otherwise(
            _expiry_micros("expires_at")
        ),
    )

    reset = record(place=struct(*CALL_ORDER), entry=new_entry)
    if has_hot_key(calls, ["state_key"]):
        segmented_df = with_preceding_aggregates(
            calls, ["state_key"], CALL_ORDER, _reset=(F.max, when(is_reset, reset))
        )
        resolve = _resolve_segments_by_length
    else:
        segmented_df = calls.withColumn("_reset", null_like(reset))
        resolve = _resolve_sequentially
    annotated_df = segmented_df.select(
        *calls.columns,
        col("_reset.place").alias("_stretch"),
        col("_reset.entry").alias("_seen"),
        is_reset.alias("_resets"),
        now.alias("_now"),
        new_entry.alias("_leaves"),
        (is_conditional_write & ~has_expected).alias("_wants_absent"),
        when(
            is_conditional_write & has_expected & (expected_entry["deadline"] > now),
            expected_entry,
        ).alias("_wants"),
    )

    found = coalesce(col("_seen.deadline") > col("_now"), lit(False))
    applied = (
        is_reset
        | (col("_wants_absent") & ~found)
        | coalesce(col("_wants") == col("_seen"), lit(False))
    )
    return resolve(annotated_df).select(
        *calls.columns,
        found.alias("found"),
        when(found, col("_seen.value")).alias("found_value"),
        applied.alias("applied"),
    )


def _resolve_segments_by_length(calls: DataFrame) -> DataFrame:
    calls = materialize(calls)
    lengths_df = calls.groupBy(*_SEGMENT_KEY).count()
    long_segments_df, num_long_segments = materialize_with_count(
        lengths_df.where(col("count") > MAX_SEGMENT_LENGTH).drop("count")
    )
    if not num_long_segments:
        return _resolve_sequentially(calls)
    short_calls_df, long_calls_df = (
        join_per_key(calls, long_segments_df, _SEGMENT_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [
            _resolve_sequentially(short_calls_df),
            _resolve_by_pointer_jumping(long_calls_df),
        ]
    )


def _resolve_sequentially(calls: DataFrame) -> DataFrame:
    """Replay each segment from its initial entry, setting `_seen` to the entry just before each call."""
    is_segment_start = (
        row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy(*CALL_ORDER)) == 1
    )
    sorted_df = calls.withColumn("_starts", is_segment_start).sortWithinPartitions(
        *_SEGMENT_KEY, *CALL_ORDER
    )

    def replay_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_entry = None
        for batch in batches:
            observed_entries = []
            rows = iter_rows(
                batch,
                "_starts",
                "_seen",
                "_now",
                "_resets",
                "_wants_absent",
                "_wants",
                "_leaves",
            )
            for (
                is_start,
                initial_entry,
                now,
                is_reset,
                expects_absent,
                expected_entry,
                new_entry,
            ) in rows:
                if is_start:
                    current_entry = initial_entry
                observed_entries.append(current_entry)
                _, expiry = current_entry or (None, ALWAYS_PAST)
                if is_reset or (
                    expected_entry == current_entry if expiry > now else expects_absent
                ):
                    current_entry = new_entry
            column_index = batch.column_names.index("_seen")
            yield batch.set_column(
                column_index, "_seen", pa.array(observed_entries, batch["_seen"].type)
            )

    return sorted_df.mapInArrow(replay_calls, sorted_df.schema).drop("_starts")


def _resolve_by_pointer_jumping(calls: DataFrame) -> DataFrame:
    """Link each candidate write to the write that would succeed next, then traverse the links.

    After an entry is written, the next successful write is the first call that expects exactly that
    entry or the first that requires an absent key once the entry has expired, whichever comes first.
    """
    calls = calls.withColumn("_own", record(now="_now", seq="seq", after=lit(0)))
    conditional_df = calls.where(col("_wants_absent") | col("_wants").isNotNull())
    segment_starts_df = first_per_key(
        calls.select(*_SEGMENT_KEY, "_own", "_seen"), _SEGMENT_KEY, ["_own"]
    ).select(
        *_SEGMENT_KEY,
        col("_own").withField("after", lit(-1)).alias("_own"),
        col("_seen").alias("_leaves"),
    )

    def to_node_id(position_col: str) -> Column:
        return record(state_key="state_key", place=position_col)

    next_position = col("_own").withField("after", col("_own.after") + 1)
    expiry_position = record(
        now=coalesce("_leaves.deadline", lit(ALWAYS_PAST)),
        seq=lit(ALWAYS_PAST),
        after=lit(0),
    )
    writes_df = union_by_name(
        [segment_starts_df, conditional_df.select(*segment_starts_df.columns)]
    ).withColumn("node", to_node_id("_own"))
    probes_df = union_by_name(
        [
            writes_df.select(
                *_SEGMENT_KEY,
                "node",
                col("_leaves").alias("_wants"),
                next_position.alias("_at"),
            ),
            writes_df.select(
                *_SEGMENT_KEY,
                "node",
                greatest(next_position, expiry_position).alias("_at"),
            ),
        ]
    )
    successors_df = with_next_target(
        probes_df,
        conditional_df.withColumnRenamed("_own", "_at"),
        [*_SEGMENT_KEY, "_wants"],
        "_at",
        "_to",
    )
    links_df = (
        successors_df.where(col("_to").isNotNull())
        .groupBy("node")
        .agg(F.min(to_node_id("_to")).alias("next"))
    )
    path_df = follow_links(
        links_df, segment_starts_df.select(to_node_id("_own").alias("node"))
    )

    joined_df = calls.join(path_df, to_node_id("_own") == col("node"), "left")
    last_write = (F.max, when(col("node").isNotNull(), struct("_own", "_leaves")))
    resolved_df = with_preceding_aggregates(
        joined_df, _SEGMENT_KEY, CALL_ORDER, _stored=last_write
    )
    return resolved_df.withColumn("_seen", coalesce("_stored._leaves", "_seen")).drop(
        "_own", "node", "_stored"
    )


def get_latest_writes(calls: DataFrame) -> DataFrame:
    """Return each key's last applied write: `state_value`, `expires_at`, `deleted`, timestamp and sequence number."""
    is_delete = col("op") == "delete"
    writes_df = (
        apply_calls(calls)
        .where("applied")
        .select(
            "state_key",
            when(~is_delete, col("new_value")).alias("state_value"),
            "expires_at",
            is_delete.alias("deleted"),
            col("op_at").alias("written_at"),
            col("seq").alias("written_seq"),
        )
    )
    return last_per_key(writes_df, ["state_key"], ["written_at", "written_seq"])


def to_set_calls(entries_df: DataFrame) -> DataFrame:
    """Convert stored entries to `set` calls so that later calls can be applied on top of them."""
    return entries_df.where(~col("deleted")).select(
        col("written_seq").alias("seq"),
        lit("set").alias("op"),
        "state_key",
        col("state_value").alias("new_value"),
        "expires_at",
        col("written_at").alias("op_at"),
    )


def live_entries(entries_df: DataFrame, now: datetime) -> DataFrame:
    """Return entries that are neither deleted nor expired at `now`."""
    is_unexpired = col("expires_at").isNull() | (col("expires_at") > now)
    return entries_df.where(~col("deleted") & is_unexpired).select(
        "state_key", "state_value", "expires_at", "written_seq"
    )


def drop_keys_with_prefix(entries_df: DataFrame, prefix: str) -> DataFrame:
    """Drop entries whose key starts with the literal prefix."""
    return entries_df.where(~col("state_key").startswith(prefix))


def count_prefixes(
    entries_df: DataFrame, prefixes: Sequence[str], count_col: str
) -> DataFrame:
    """Count the keys that start with each prefix in a single scan, returning one row per `key_prefix`."""
    counts = [
        record(
            key_prefix=lit(prefix),
            **{count_col: count_if(col("state_key").startswith(prefix))},
        )
        for prefix in prefixes
    ]
    return entries_df.agg(array(*counts).alias("_counts")).select(inline("_counts"))
