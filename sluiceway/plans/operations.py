"""Monitoring jobs that derive job health and progress from run reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, try_add

from sluiceway.execution import repartition_if_small
from sluiceway.operators import health, schedules
from sluiceway.operators.identity import get_resume_decisions
from sluiceway.operators.keyed import last_per_key
from sluiceway.operators.offsets import (
    compute_backlog,
    build_checkpoint_documents,
    parse_checkpoint_offsets,
    build_lag_report,
)
from sluiceway.plans.run import Run


def _read_log_checkpoints(run: Run) -> DataFrame:
    reports_df = run.read("job_runs").where(
        (col("source_kind") == "log") & col("saved_checkpoint").isNotNull()
    )
    return reports_df.select("job_name", "run_no", "saved_checkpoint")


def source_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's source matches the source of the previous run's checkpoint."""
    return get_resume_decisions(
        repartition_if_small(
            Run(spark, data_dir, "source_identity_check").read("job_runs")
        )
    )


def checkpoint_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy and current log checkpoints, returning each saved offset and the next offset to read."""
    offsets_df = parse_checkpoint_offsets(
        repartition_if_small(
            _read_log_checkpoints(Run(spark, data_dir, "checkpoint_normalization"))
        ),
        "saved_checkpoint",
        ["run_no"],
    )
    next_offset = try_add("saved_offset", lit(1)).alias("next_offset")
    return offsets_df.select(
        "run_no", "topic", "partition_no", "saved_offset", next_offset, "legacy"
    )


def rebalance_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each log consumer's checkpoint and commits from its latest positions, excluding revoked partitions."""
    reports_df = (
        Run(spark, data_dir, "rebalance_checkpoints")
        .read("job_runs")
        .where(col("positions").isNotNull())
    )
    latest_df = last_per_key(
        reports_df.select("job_name", "run_no", "positions"), ["job_name"], ["run_no"]
    )
    return build_checkpoint_documents(latest_df, ["job_name", "run_no"])


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's read, delivery and commit lag, per partition and in total."""
    return build_lag_report(
        Run(spark, data_dir, "partition_lag_report").read("job_runs"), ["run_no"]
    )


def resume_backlog_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog each log consumer would read if it restarted from its latest checkpoint."""
    run = Run(spark, data_dir, "resume_backlog_by_job")
    latest_df = last_per_key(_read_log_checkpoints(run), ["job_name"], ["run_no"])
    return compute_backlog(
        parse_checkpoint_offsets(latest_df, "saved_checkpoint", ["job_name"]).drop(
            "legacy"
        ),
        run.read("log_messages"),
    )


def acceptance_gate(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float | bool | None] | None = None,
) -> DataFrame:
    """Check each run for production readiness and list the metrics that failed."""
    run = Run(spark, data_dir, "acceptance_gate")
    results_df = run.store(
        "verdicts",
        health.evaluate_health_checks(
            repartition_if_small(run.read("job_runs")), thresholds
        ).select("run_no", "job_name", "passed", "findings"),
    )
    run.table("findings").append(
        results_df.select("run_no", "job_name", inline("findings"))
    )
    return results_df.withColumn("findings", col("findings.metric"))


def flow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each job's seen, emitted, flushed, dropped and failed row counts across all of its runs."""
    return health.compute_flow_totals(
        Run(spark, data_dir, "flow_counters").read("job_runs")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram for each sink operation."""
    return health.compute_latency_histogram(
        health.extract_latency_observations(
            Run(spark, data_dir, "latency_histogram").read("job_runs")
        )
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail latency of each sink operation."""
    return health.compute_latency_percentiles(
        health.extract_latency_observations(
            Run(spark, data_dir, "latency_quantiles").read("job_runs")
        )
    )


def missed_run_catch_up(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """List the scheduled fire times between consecutive runs of each job, up to `limit` per run."""
    run = Run(spark, data_dir, "missed_run_catch_up")
    runs_df = run.read("job_runs").select("job_name", "run_no", "started_at", "cron")
    run.report(
        "invalid_schedules",
        run.table("invalid_schedules").append(schedules.invalid_schedules(runs_df)),
    )
    fire_times_df = schedules.explode_fire_times(
        schedules.with_previous_start(runs_df),
        since="previous_start",
        until="started_at",
        limit=limit,
    )
    return fire_times_df.select("run_no", "fire_no", "fire_at", "truncated")


def next_run_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next fire time after each run, evaluating the schedule in the job's time zone."""
    runs_df = Run(spark, data_dir, "next_run_wall_clock").read("job_runs")
    return schedules.with_next_fire_time(
        repartition_if_small(runs_df), after="started_at"
    ).select("run_no", "status", "next_at", "wait_s")
