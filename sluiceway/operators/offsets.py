"""Offset management for a partitioned log: checkpoints, replay ranges, lag and backlog.

Saved offsets are DataFrames with `topic`, `partition_no` and `saved_offset`, the last processed offset.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    map_values,
    octet_length,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.execution import collect_bounded, materialize
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import (
    ColumnOrName,
    any_of,
    named,
    non_null_elements,
    record,
    unnest,
    with_computed,
)
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.ordering import with_preceding_aggregates
from sluiceway.schemas import LOG_PARTITION, LOG_POSITION

BACKLOG_RANGE_BITS = 10
# Offsets are collected to the driver as one row per partition, up to this limit.
MAX_PARTITIONS = 200_000
# Offset bounds are pushed down to the scan for up to this many partitions; above that, a join applies them.
PUSHED_PARTITIONS = 128


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, keeping one row per log position."""
    return messages.dropDuplicates(LOG_POSITION)


def get_message_sizes(messages: DataFrame, *keep: str) -> DataFrame:
    """Return the log position, `keep` columns and `value_bytes` of each distinct message."""
    size = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return messages.select(*LOG_POSITION, *keep, size).distinct()


def _last_per_partition(items: Column) -> Column:
    partitions = transform(
        items, lambda item: struct(item["topic"], item["partition_no"])
    )
    return map_values(map_from_arrays(partitions, items))


def parse_checkpoint_offsets(
    rows: DataFrame, checkpoint: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each JSON checkpoint into one row per partition, with `saved_offset` and `legacy`.

    A checkpoint lists its partitions under `offsets`. If there is no valid entry there, parsing
    falls back to the legacy format: a single topic, partition and offset at the top level.
    """

    def parse_entries(values: Column, legacy: bool) -> Column:
        def parse_entry(value: Column) -> Column:
            return record(
                topic=js.string_at(value, "topic"),
                partition_no=js.integer_at(value, "partition"),
                saved_offset=js.integer_at(value, "offset"),
                legacy=lit(legacy),
            )

        def is_complete(entry: Column) -> Column:
            return (
                entry["topic"].isNotNull()
                & entry["partition_no"].isNotNull()
                & entry["saved_offset"].isNotNull()
            )

        return F.filter(transform(values, parse_entry), is_complete)

    parsed_df = js.with_parsed(rows, "_saved", checkpoint)
    entries_df = with_computed(
        parsed_df,
        _listed=parse_entries(
            js.elements(js.member("_saved", "offsets")), legacy=False
        ),
    )
    latest_entries = when(F.size("_listed") > 0, _last_per_partition(col("_listed")))
    return unnest(
        entries_df,
        latest_entries.otherwise(parse_entries(array("_saved"), legacy=True)),
        keep,
    )


def assigned_positions(positions: ColumnOrName) -> Column:
    """Return a consumer's last reported position per partition, excluding revoked partitions."""
    valid_positions = F.filter(
        positions,
        lambda item: item["topic"].isNotNull() & item["partition_no"].isNotNull(),
    )
    return F.filter(
        _last_per_partition(valid_positions),
        lambda item: ~item["revoked"].eqNullSafe(True),
    )


def _collect_partition_bounds(bounds_df: DataFrame) -> tuple[list[dict], DataFrame]:
    """Collect per-partition bounds to the driver and return them as dicts and as a broadcast DataFrame."""
    rows = [
        row.asDict() for row in collect_bounded(bounds_df, MAX_PARTITIONS, "partitions")
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(bounds_df.schema))
    return rows, broadcast(bounds_df.sparkSession.createDataFrame(table))


def _matches_partition(row: dict) -> Column:
    return (col("topic") == row["topic"]) & (col("partition_no") == row["partition_no"])


def filter_after_offsets(
    messages: DataFrame, saved: DataFrame, offset: str = "log_offset"
) -> DataFrame:
    """Return messages after the saved offsets, adding `saved_offset`. Partitions without one are read in full.

    The offsets are pushed down as a literal predicate, so the scan skips files with only earlier offsets.
    """
    rows, saved = _collect_partition_bounds(
        saved.select(*LOG_PARTITION, "saved_offset").dropna()
    )
    if len(rows) <= PUSHED_PARTITIONS:
        messages = messages.where(
            ~any_of(
                _matches_partition(row) & (col(offset) <= row["saved_offset"])
                for row in rows
            )
        )
    joined_df = messages.join(saved, LOG_PARTITION, "left")
    return joined_df.where(
        col("saved_offset").isNull() | (col(offset) > col("saved_offset"))
    )


def filter_offset_ranges(messages: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return messages in the listed partitions from `start_offset` (inclusive) to `end_offset` (exclusive).

    A null `end_offset` means no upper bound. The ranges are pushed down to the scan as a literal predicate.
    """

    def in_range(start: Column, end: Column) -> Column:
        return (col("log_offset") >= start) & (end.isNull() | (col("log_offset") < end))

    required_cols = [*LOG_PARTITION, "start_offset"]
    rows, bounds_df = _collect_partition_bounds(
        ranges_df.select(*required_cols, "end_offset").dropna(subset=required_cols)
    )
    if len(rows) <= PUSHED_PARTITIONS:
        predicates = (
            _matches_partition(row)
            & in_range(lit(row["start_offset"]), lit(row["end_offset"]))
            for row in rows
        )
        return messages.where(any_of(predicates))
    pruned_df = messages.where(
        col("log_offset") >= min(row["start_offset"] for row in rows)
    )
    matched_df = pruned_df.join(bounds_df, LOG_PARTITION).where(
        in_range(col("start_offset"), col("end_offset"))
    )
    return matched_df.select(*messages.columns)


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's current offset range, with its high-water mark as `end_offset`."""
    return messages.groupBy(*LOG_PARTITION).agg(
        F.min("log_offset").alias("start_offset"),
        try_add(F.max("log_offset"), lit(1)).alias("end_offset"),
    )


def get_latest_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset per partition, to be saved once these messages are processed."""
    return messages.groupBy(*LOG_PARTITION).agg(
        F.max("log_offset").alias("saved_offset")
    )


def build_checkpoint_documents(reports_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build the JSON `checkpoint` and the `commits` a consumer saves from its `positions` after a rebalance.

    The checkpoint lists the last emitted offset of each partition that is still assigned, in the
    format that `parse_checkpoint_offsets` reads. A commit is the offset after the last delivered message.
    """

    def to_checkpoint_entry(position: Column) -> Column:
        entry = record(
            topic=position["topic"],
            partition=position["partition_no"],
            offset=position["processed_offset"],
        )
        return when(position["processed_offset"].isNotNull(), entry)

    def to_commit_entry(position: Column) -> Column:
        next_offset = try_add(position["committable_offset"], lit(1))
        return when(
            next_offset.isNotNull(),
            record(
                topic=position["topic"],
                partition_no=position["partition_no"],
                commit_offset=next_offset,
            ),
        )

    def build_entries(to_entry: Callable[[Column], Column]) -> Column:
        return sort_array(non_null_elements(transform("_assigned", to_entry)))

    assigned_df = with_computed(reports_df, _assigned=assigned_positions("positions"))
    return assigned_df.select(
        *keep,
        js.to_json_object(offsets=build_entries(to_checkpoint_entry)).alias(
            "checkpoint"
        ),
        build_entries(to_commit_entry).alias("commits"),
    )


def compute_backlog(saved: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the backlog after each saved offset as `messages`, `value_bytes` and `oldest_ts`.

    A range join would pair every consumer with every message. Instead, the saved offsets are unioned
    with the messages and sorted by descending offset, so the running totals at each one give its backlog.
    Offset buckets that contain no saved offset are pre-aggregated before the sort.
    """
    markers_df = materialize(saved).withColumns(
        {"log_offset": col("saved_offset"), "_messages": lit(0)}
    )
    bucket_start = shiftleft(
        shiftright("log_offset", BACKLOG_RANGE_BITS), BACKLOG_RANGE_BITS
    ).alias("_range")
    occupied_buckets_df = markers_df.select(
        *LOG_PARTITION, bucket_start, lit(True).alias("_occupied")
    ).distinct()
    group_offset = (
        when(col("_occupied"), col("log_offset"))
        .otherwise(col("_range"))
        .alias("log_offset")
    )
    subtotals_df = (
        get_message_sizes(messages, "msg_ts")
        .select("*", bucket_start)
        .join(occupied_buckets_df, [*LOG_PARTITION, "_range"], "left")
        .groupBy(*LOG_PARTITION, group_offset)
        .agg(
            count("*").alias("_messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.min("msg_ts").alias("msg_ts"),
        )
    )
    running_totals_df = with_preceding_aggregates(
        materialize(union_by_name([subtotals_df, markers_df])),
        LOG_PARTITION,
        [bitwise_not("log_offset"), "_messages"],
        _count=(F.sum, "_messages"),
        _bytes=(F.sum, "value_bytes"),
        oldest_ts=(F.min, "msg_ts"),
    )
    return running_totals_df.where(col("_messages") == 0).select(
        *saved.columns,
        zeroifnull("_count").alias("messages"),
        zeroifnull("_bytes").alias("value_bytes"),
        "oldest_ts",
    )


def build_lag_report(reports_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute lag and gap metrics for every partition in each report's `positions`, plus per-report totals.

    A metric is null if an offset it needs is unknown. Totals are computed within each row to avoid a shuffle.
    """

    def compute_lag(leading_offset: Column, trailing_offset: Column) -> Column:
        return when(leading_offset <= trailing_offset, 0).otherwise(
            try_subtract(leading_offset, trailing_offset)
        )

    def compute_metrics(position: Column) -> Column:
        return record(
            topic=position["topic"],
            partition_no=position["partition_no"],
            read_lag=compute_lag(position["end_offset"], position["current_offset"]),
            commit_lag=compute_lag(
                position["end_offset"], position["committed_offset"]
            ),
            delivery_gap=compute_lag(
                position["processed_offset"], position["committable_offset"]
            ),
            commit_gap=compute_lag(
                try_add(position["committable_offset"], lit(1)),
                position["committed_offset"],
            ),
        )

    def sum_lags(lags_col: str) -> Column:
        return aggregate(
            lags_col,
            lit(None).cast("bigint"),
            lambda acc, lag: coalesce(acc + lag, acc, lag),
        )

    lags_df = with_computed(
        reports_df, _lags=transform(assigned_positions("positions"), compute_metrics)
    )
    totals = {
        "total_lag": sum_lags("_lags.read_lag"),
        "max_lag": array_max("_lags.read_lag"),
        "total_commit_lag": sum_lags("_lags.commit_lag"),
        "max_commit_lag": array_max("_lags.commit_lag"),
        "lagging_partitions": F.size(
            F.filter("_lags.read_lag", lambda lag: lag > 0)
        ).cast("bigint"),
    }
    return lags_df.select(*keep, "_lags", *named(totals)).select(
        *keep, inline("_lags"), *totals
    )
