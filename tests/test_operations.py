"""Tests for job health and schedule reports."""

import math
from collections import defaultdict

from sluiceway.operators import health, schedules
from sluiceway.operators.identity import get_resume_decisions
from sluiceway.operators.offsets import build_lag_report
from sluiceway.plans.operations import latency_quantiles
from sluiceway.schemas import RUN_REPORT_SCHEMA
from tests.support import at, make_df, rows_of, read_rows, collect_tuples


def make_run_reports(spark, *rows):
    return make_df(
        spark,
        RUN_REPORT_SCHEMA,
        [
            {"run_no": n, "job_name": "j", "source_kind": "log", **row}
            for n, row in enumerate(rows)
        ],
    )


def test_health_thresholds_can_be_overridden_and_disabled(spark):
    metrics = [
        ("sink_upsert", 0),
        ("idle_poll_count", 3),
        ("last_poll_age_ms", 5000),
        ("record_drop_count", 1),
        None,
    ]
    metrics += [("record_drop_count", math.nan), ("total_lag", 9), (None, 1)]
    report_df = make_run_reports(
        spark,
        {"metrics": metrics, "positions": [{"end_offset": 5, "committed_offset": 3}]},
    )

    def get_findings(**thresholds):
        return [
            tuple(finding)
            for finding in health.evaluate_health_checks(report_df, thresholds)
            .first()
            .findings
        ]

    assert get_findings() == [
        ("idle_poll_count", 3, 0),
        ("sink_upsert", 0, 1),
        ("total_commit_lag", 2, 0),
    ]
    relaxed_thresholds = {
        "idle_poll_count": 3,
        "sink_upsert": None,
        "total_commit_lag": None,
    }
    assert get_findings(**relaxed_thresholds, last_poll_age_ms=10) == [
        ("last_poll_age_ms", 5000, 10)
    ]


def test_quantiles_are_observed_durations_within_rank_error(spark, sample_dir):
    durations = defaultdict(list)
    for latency in (
        item
        for run in read_rows(sample_dir, "job_runs")
        for item in run["latencies"] or ()
        if item
    ):
        if None not in latency.values() and math.isfinite(latency["duration_s"]):
            durations[latency["operation"], latency["outcome"]].append(
                latency["duration_s"]
            )
    for row in rows_of(latency_quantiles(spark, sample_dir)):
        observed = durations.pop((row["operation"], row["outcome"]))
        assert row["observations"] == len(observed)
        for quantile, estimate in (
            (0.5, row["p50_s"]),
            (0.95, row["p95_s"]),
            (0.99, row["p99_s"]),
        ):
            assert estimate in observed
            assert (
                sum(value < estimate for value in observed)
                <= (quantile + 0.001) * len(observed) + 1
            )
            assert (
                sum(value <= estimate for value in observed)
                >= (quantile - 0.001) * len(observed) - 1
            )
    assert not durations


def test_lag_is_non_negative_and_null_when_unknown(spark):
    positions = [
        {"topic": "t", "partition_no": 0, "current_offset": 0, "end_offset": 9},
        {"topic": "t", "partition_no": 1, "current_offset": 7, "end_offset": 5},
        {
            "topic": "t",
            "partition_no": 2,
            "committable_offset": 4,
            "committed_offset": 2,
        },
        {"topic": "t", "partition_no": 0, "revoked": True},
        {"partition_no": 3},
        None,
    ]
    result_df = build_lag_report(
        make_run_reports(spark, {"positions": positions}, {}), []
    )
    assert collect_tuples(result_df.drop("topic")) == [
        (1, 0, None, None, None, 0, 0, None, None, 0),
        (2, None, None, None, 3, 0, 0, None, None, 0),
    ]


def test_fingerprints_ignore_only_passwords_and_key_order(spark):
    # The passwords are dummy test values.
    sources = [
        ("db://u:a@h", '{"a":1,"b":2}'),
        ("db://u:b@h", '{"b": 2, "a": 1}'),
        ("db://v:b@h", '{"a":1,"b":2}'),
    ]
    sources += [(None, "{}"), (None, "{}")]
    runs = [
        {"source_url": url, "config": config, "saved_checkpoint": "{}"}
        for url, config in sources
    ]
    actual = rows_of(
        get_resume_decisions(make_run_reports(spark, *runs)).orderBy("run_no")
    )
    assert [row["decision"] for row in actual] == [
        "fresh",
        "resume",
        "error",
        "error",
        "error",
    ]
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[2]["fingerprint"]
    )
    assert actual[3]["fingerprint"] is None


def test_catch_up_interval_excludes_start_time(spark):
    hourly_df = make_df(
        spark,
        "cron string, since timestamp, until timestamp",
        [("0 * * * *", at(0), at(3 * 3600))],
    )

    def get_fire_times(**options):
        return collect_tuples(
            schedules.explode_fire_times(
                hourly_df, since="since", until="until", **options
            ),
            "fire_at",
            "truncated",
        )

    assert get_fire_times(limit=3) == [(at(3600 * hour), False) for hour in (1, 2, 3)]
    assert get_fire_times(limit=2) == [(at(3600), True), (at(7200), True)]
    assert get_fire_times(limit=2, include_until=False) == [
        (at(3600), False),
        (at(7200), False),
    ]
