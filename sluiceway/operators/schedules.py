"""Missed fire times and the next wall-clock fire time of cron schedules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    date_add,
    expr,
    from_utc_timestamp,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    timestamp_micros,
    to_date,
    transform,
    unix_date,
    unix_micros,
    when,
)

from sluiceway.functions.columns import first_match, given, named, with_computed
from sluiceway.functions.cron import cron_schedule, fires_on, minutes_of_day
from sluiceway.operators.ordering import with_preceding_aggregates

MINUTE, DAY = 60_000_000, 86_400_000_000
SEARCH_WINDOW_DAYS = 35


def _with_schedule(rows: DataFrame) -> DataFrame:
    parsed_df = with_computed(rows, _schedule=cron_schedule(col("cron")))
    return with_computed(parsed_df, _minutes=minutes_of_day(col("_schedule")))


def _wall_clock_fire_times(date: Column) -> Column:
    """Return the date's wall-clock fire times, interpreted as UTC, in epoch microseconds."""
    return transform(
        "_minutes",
        lambda minute: unix_date(date) * DAY + minute.cast("bigint") * MINUTE,
    )


def invalid_schedules(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null `cron` expression that cannot be parsed."""
    return rows.where(col("cron").isNotNull() & cron_schedule(col("cron")).isNull())


def with_previous_start(runs_df: DataFrame) -> DataFrame:
    """Add `previous_start`, the `started_at` of the job's previous run."""
    return with_preceding_aggregates(
        runs_df,
        ["job_name"],
        ["started_at", "run_no"],
        previous_start=(F.max, "started_at"),
    )


def explode_fire_times(
    rows: DataFrame, *, since: str, until: str, limit: int, include_until: bool = True
) -> DataFrame:
    """Return one row per UTC fire time of `cron` after `since` and up to `until`, with `fire_no` and `fire_at`.

    Only the earliest `limit` fire times are returned; `truncated` indicates whether there were more.
    """
    lower_bound = unix_micros(since)
    upper_bound = unix_micros(until) - (0 if include_until else 1)

    def append_fire_times(acc: Column, date: Column) -> Column:
        fire_times = F.filter(
            _wall_clock_fire_times(date),
            lambda time: (time > lower_bound) & (time <= upper_bound),
        )
        should_append = (size(acc) <= limit) & fires_on(col("_schedule"), date)
        return when(should_append, concat(acc, fire_times)).otherwise(acc)

    schedules_df = _with_schedule(rows.where(col(since) < col(until))).where(
        col("_schedule").isNotNull()
    )
    dates = sequence(to_date(since), to_date(until))
    fire_times_df = with_computed(
        schedules_df,
        _times=aggregate(dates, array().cast("array<bigint>"), append_fire_times),
    )
    exploded_df = fire_times_df.withColumn("truncated", size("_times") > limit).select(
        *rows.columns,
        "truncated",
        posexplode(F.slice("_times", 1, limit)).alias("_index", "_time"),
    )
    return exploded_df.select(
        *rows.columns,
        (col("_index") + 1).alias("fire_no"),
        timestamp_micros("_time").alias("fire_at"),
        "truncated",
    )


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones Spark supports, including a few fixed-offset zones the JVM does not list."""
    zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return [
        *(name for name in zone_ids if not name.startswith("SystemV/")),
        "EST",
        "MST",
        "HST",
        "GMT+0",
        "GMT-0",
    ]


def _to_local_micros(instant: Column) -> Column:
    """Convert an instant to wall-clock time in `_zone`, both in epoch microseconds."""
    return unix_micros(from_utc_timestamp(timestamp_micros(instant), col("_zone")))


def _first_fire_time_on_date(date: Column, after: Column) -> Column:
    """Return the first instant later than `after` at which the schedule fires on a local date.

    Each fire time is tried with the UTC offsets in effect before and after that date. If they differ,
    as in a DST transition, only instants that convert back to the same local time are kept.
    """

    def earliest_across_offsets(utc_offsets: Column) -> Column:
        def earliest_for_offset(offset: Column) -> Column:
            def is_valid_fire_time(time: Column) -> Column:
                return (time - offset > after) & (
                    (size(utc_offsets) == 1) | (_to_local_micros(time - offset) == time)
                )

            return (
                get(F.filter(_wall_clock_fire_times(date), is_valid_fire_time), 0)
                - offset
            )

        return array_min(transform(utc_offsets, earliest_for_offset))

    bounding_instants = [unix_date(date) * DAY + days * DAY for days in (-1, 2)]
    return given(
        array_distinct(
            array(
                *[_to_local_micros(instant) - instant for instant in bounding_instants]
            )
        ),
        earliest_across_offsets,
    )


def _find_first_fire_time(after: Column, horizon_days: int) -> Column:
    """Find the first fire time, searching `SEARCH_WINDOW_DAYS` at a time from the day before `_today`."""

    def search_date(acc: Column, date: Column) -> Column:
        # If clocks are set back across midnight, a fire time tomorrow can precede one today.
        should_search = acc.isNull() | (date <= date_add("_today", 1))
        earliest = least(acc, _first_fire_time_on_date(date, after))
        return when(
            should_search & fires_on(col("_schedule"), date), earliest
        ).otherwise(acc)

    def search_window(acc: Column, start_day: Column) -> Column:
        dates = sequence(
            date_add("_today", start_day),
            date_add("_today", start_day + (SEARCH_WINDOW_DAYS - 1)),
        )
        return coalesce(acc, aggregate(dates, acc, search_date))

    start_days = sequence(lit(-1), lit(horizon_days + 1), lit(SEARCH_WINDOW_DAYS))
    return aggregate(start_days, lit(None).cast("bigint"), search_window)


def with_next_fire_time(
    rows: DataFrame, *, after: str, horizon_days: int = 3000
) -> DataFrame:
    """Add `status`, `next_at` and `wait_s` for the first `cron` match in `time_zone` later than `after`.

    A local time skipped by a clock change (DST gap) never fires; a repeated one (DST overlap) fires twice.
    `status` is `ok`, `invalid` for a bad schedule or time zone, or `never` if nothing matches within the horizon.
    """
    now = unix_micros(after)
    is_supported_zone = expr(
        "_zone IN ('" + "', '".join(_get_supported_time_zones(rows.sparkSession)) + "')"
    )
    schedules_df = _with_schedule(rows).withColumn(
        "_zone", coalesce("time_zone", lit("UTC"))
    )
    local_date = when(
        col("_schedule").isNotNull() & is_supported_zone,
        to_date(timestamp_micros(_to_local_micros(now))),
    )
    local_date_df = with_computed(schedules_df, _today=local_date)
    next_fire_df = with_computed(
        local_date_df,
        _next=when(col("_today").isNotNull(), _find_first_fire_time(now, horizon_days)),
    )

    wait_micros = when(col("_next") - now <= horizon_days * DAY, col("_next") - now)
    status = first_match(
        [(col("_today").isNull(), "invalid"), (wait_micros.isNull(), "never")],
        otherwise="ok",
    )
    output_cols = {
        "status": status,
        "next_at": timestamp_micros(now + wait_micros),
        "wait_s": wait_micros / 1e6,
    }
    return next_fire_df.select(*rows.columns, *named(output_cols))
