"""Job health checks and statistics based on the metrics and latencies in run reports."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from sluiceway.functions.columns import (
    structs_to_map,
    non_null_elements,
    record,
    with_computed,
)

# Production thresholds: required flags and maximum allowed metric values.
REQUIRED_FLAGS = (
    "runtime_ready",
    "source_ready",
    "sink_connection_ready",
    "delivery_key_conflict",
    "sink_upsert",
    "strict_write_safety",
)
MAX_THRESHOLDS = {
    "last_poll_age_ms": 5_000,
    "last_message_age_ms": 5_000,
    "last_commit_age_ms": 10_000,
    "source_stalled": 0,
    "pending_commit_count": 0,
    "idle_poll_count": 0,
    "buffered_row_count": 0,
    "sink_retry_count": 0,
    "poison_dlq_write_count": 0,
    "record_error_count": 0,
    "record_drop_count": 0,
    "total_lag": 0,
    "total_commit_lag": 0,
}
# Lag metrics derived from a report's positions, mapped to the offset compared with the log end offset.
LAG_OFFSET_COLUMNS = {
    "total_lag": "current_offset",
    "total_commit_lag": "committed_offset",
}

# Maps each per-job total to the metric it sums.
FLOW_COUNTERS = {
    "rows_seen": "rows_seen",
    "rows_emitted": "rows_emitted",
    "rows_flushed": "rows_flushed",
    "errors": "record_error_count",
    "drops": "record_drop_count",
    "retries": "sink_retry_count",
}

# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)


def _with_readings(reports: DataFrame) -> DataFrame:
    return with_computed(
        reports, _readings=structs_to_map("metrics", "metric", "reading")
    )


def _reading(metric: str) -> Column:
    """Return the last reading of a metric, or null if it is missing or NaN."""
    if metric not in LAG_OFFSET_COLUMNS:
        return nanvl(col("_readings")[metric], lit(None))

    def add_lag(acc: Column, position: Column) -> Column:
        is_lagging = (
            position["end_offset"] > position[LAG_OFFSET_COLUMNS[metric]]
        ) & ~position["revoked"].eqNullSafe(True)
        return acc + when(
            is_lagging,
            position["end_offset"].cast("decimal(20)")
            - position[LAG_OFFSET_COLUMNS[metric]],
        ).otherwise(0)

    return aggregate(non_null_elements("positions"), lit(0.0), add_lag)


def evaluate_health_checks(
    reports: DataFrame, thresholds: Mapping[str, float | bool | None] | None = None
) -> DataFrame:
    """Add `passed` and `findings`, an array of (`metric`, `value`, `threshold`) structs sorted by metric.

    `thresholds` overrides the production defaults: True makes a metric a required flag, a number sets
    its maximum, and None disables its check. A metric without a reading never produces a finding.
    """
    rules = {
        **dict.fromkeys(REQUIRED_FLAGS, True),
        **MAX_THRESHOLDS,
        **(thresholds or {}),
    }

    def check_threshold(metric: str, threshold: float | bool) -> Column:
        value = _reading(metric)
        is_breach = value == 0 if threshold is True else value > threshold
        return when(is_breach, struct(lit(metric), value, lit(float(threshold))))

    checks = [
        check_threshold(metric, rules[metric])
        for metric in sorted(rules)
        if rules[metric] is not None
    ]
    findings = array(*checks).cast(
        "array<struct<metric:string,value:double,threshold:double>>"
    )
    evaluated = with_computed(_with_readings(reports), findings=findings).withColumn(
        "findings", array_compact("findings")
    )
    return evaluated.withColumn("passed", size("findings") == 0).drop("_readings")


def compute_flow_totals(reports: DataFrame) -> DataFrame:
    """Sum the `FLOW_COUNTERS` across runs for each job and source kind."""
    totals = [
        F.sum(zeroifnull(_reading(metric))).alias(name)
        for name, metric in FLOW_COUNTERS.items()
    ]
    return (
        _with_readings(reports)
        .groupBy("job_name", "source_kind")
        .agg(
            count("*").alias("runs"),
            *totals,
            count_if(_reading("record_error_count") > 0).alias("runs_with_errors"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def extract_latency_observations(reports: DataFrame) -> DataFrame:
    """Explode latencies into (`operation`, `outcome`, `duration_s`) rows with no null or non-finite values."""
    return (
        reports.select(inline("latencies"))
        .dropna()
        .where(F.abs("duration_s") < math.inf)
    )


def compute_latency_histogram(
    observations: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative histogram per operation and outcome in a single aggregation."""
    buckets = [
        record(
            bucket_no=lit(bucket_no),
            upper_s=lit(bound),
            bucket_count=count_if(col("duration_s") <= bound),
        )
        for bucket_no, bound in enumerate(bounds, start=1)
    ]
    histograms = observations.groupBy("operation", "outcome").agg(
        array(*buckets).alias("_buckets"),
        count("*").alias("total_count"),
        F.sum("duration_s").alias("sum_s"),
    )
    return histograms.select(
        "operation", "outcome", inline("_buckets"), "total_count", "sum_s"
    )


def compute_latency_percentiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per operation and outcome with a mergeable sketch (rank error 1 / `accuracy`)."""
    quantiles = percentile_approx(
        "duration_s", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates = [
        quantiles[index].alias(f"p{percentile}_s")
        for index, percentile in enumerate(percentiles)
    ]
    return observations.groupBy("operation", "outcome").agg(
        count("*").alias("observations"), *estimates
    )
