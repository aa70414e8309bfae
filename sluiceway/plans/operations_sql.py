"""DuckDB reference queries for the operational reports."""

from sluiceway.plans.common_sql import MESSAGES, checkpoint_items

_LOG_REPORTS = (
    "FROM job_runs WHERE source_kind = 'log' AND saved_checkpoint IS NOT NULL"
)

_READINGS = """(
    SELECT run_no, metric, reading
    FROM (SELECT run_no, unnest(metrics, recursive := true), generate_subscripts(metrics, 1) AS place FROM job_runs)
    QUALIFY place = max(place) OVER (PARTITION BY run_no, metric) AND NOT isnan(reading))"""


def _offset_lag_sql(leading_offset: str, trailing_offset: str) -> str:
    return f"if({leading_offset} < {trailing_offset}, 0, {leading_offset} - {trailing_offset})"


def _metric_total_sql(metric: str) -> str:
    return f"coalesce(sum(reading) FILTER (metric = '{metric}'), 0)"


RESUME_DECISIONS = r"""
WITH masked AS (
    SELECT *, CASE WHEN contains(source_url, '://') THEN source_url[:instr(source_url, '://') + 2]
        || regexp_replace(source_url[instr(source_url, '://') + 3:], '^([^:/?#]*:)[^/?#]*@', '\1***@')
        ELSE source_url END AS masked_url,
        source_kind || chr(10) || masked_url || chr(10) || json_normalize(config)::VARCHAR AS source
    FROM job_runs)
SELECT run_no, masked_url, CASE WHEN lag(saved_checkpoint) OVER job IS NULL THEN 'fresh'
    WHEN lag(source) OVER job = source THEN 'resume'
    WHEN mismatch_policy IN ('reset', 'allow') THEN mismatch_policy ELSE 'error' END AS decision
FROM masked WINDOW job AS (PARTITION BY job_name ORDER BY run_no)"""

SAVED_OFFSETS = f"""
SELECT run_no, topic, partition_no, saved_offset, saved_offset + 1 AS next_offset, legacy
FROM {checkpoint_items(_LOG_REPORTS)}"""

CHECKPOINTS_AFTER_REBALANCE = """
WITH latest AS (FROM job_runs WHERE positions IS NOT NULL QUALIFY run_no = max(run_no) OVER (PARTITION BY job_name)),
assigned AS (
    FROM (SELECT run_no, unnest(positions, recursive := true), generate_subscripts(positions, 1) AS place FROM latest)
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_no, topic, partition_no) AND revoked IS NOT TRUE)
SELECT job_name, run_no,
    json_object('offsets', coalesce(list({'topic': topic, 'partition': partition_no, 'offset': processed_offset}
        ORDER BY topic, partition_no) FILTER (processed_offset IS NOT NULL), []))::VARCHAR AS checkpoint,
    coalesce(list({'topic': topic, 'partition_no': partition_no, 'commit_offset': committable_offset + 1}
        ORDER BY topic, partition_no) FILTER (committable_offset IS NOT NULL), []) AS commits
FROM latest LEFT JOIN assigned USING (run_no) GROUP BY job_name, run_no"""

PARTITION_LAGS = f"""
WITH assigned AS (
    SELECT run_no, topic, partition_no, {_offset_lag_sql("end_offset", "current_offset")} AS read_lag,
        {_offset_lag_sql("end_offset", "committed_offset")} AS commit_lag,
        {_offset_lag_sql("processed_offset", "committable_offset")} AS delivery_gap,
        {_offset_lag_sql("committable_offset + 1", "committed_offset")} AS commit_gap
    FROM (SELECT run_no, unnest(positions, recursive := true), generate_subscripts(positions, 1) AS place FROM job_runs)
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_no, topic, partition_no) AND revoked IS NOT TRUE)
SELECT *, (sum(read_lag) OVER run)::BIGINT AS total_lag, max(read_lag) OVER run AS max_lag,
    (sum(commit_lag) OVER run)::BIGINT AS total_commit_lag, max(commit_lag) OVER run AS max_commit_lag,
    count(*) FILTER (read_lag > 0) OVER run AS lagging_partitions
FROM assigned WINDOW run AS (PARTITION BY run_no)"""

BACKLOG_PER_CONSUMER = f"""
SELECT job_name, saved.topic, saved.partition_no, saved_offset, count(log_offset) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, min(msg_ts) AS oldest_ts
FROM {checkpoint_items(f"{_LOG_REPORTS} QUALIFY run_no = max(run_no) OVER (PARTITION BY job_name)")} AS saved
LEFT JOIN {MESSAGES} AS log
    ON log.topic = saved.topic AND log.partition_no = saved.partition_no AND log_offset > saved_offset
GROUP BY ALL"""

ACCEPTANCE_FINDINGS = f"""
WITH held AS (FROM (SELECT run_no, unnest(positions, recursive := true) FROM job_runs) WHERE revoked IS NOT TRUE),
breaches AS (
    SELECT run_no, metric FROM {_READINGS} WHERE CASE
        WHEN metric IN ('runtime_ready', 'source_ready', 'sink_connection_ready', 'delivery_key_conflict',
            'sink_upsert', 'strict_write_safety') THEN reading = 0
        WHEN metric IN ('last_poll_age_ms', 'last_message_age_ms') THEN reading > 5000
        WHEN metric = 'last_commit_age_ms' THEN reading > 10000
        WHEN metric IN ('source_stalled', 'pending_commit_count', 'idle_poll_count', 'buffered_row_count',
            'sink_retry_count', 'poison_dlq_write_count', 'record_error_count', 'record_drop_count')
            THEN reading > 0 END
    UNION SELECT run_no, 'total_lag' FROM held WHERE end_offset > current_offset
    UNION SELECT run_no, 'total_commit_lag' FROM held WHERE end_offset > committed_offset)
SELECT run_no, job_name, count(metric) = 0 AS passed,
    coalesce(list(metric ORDER BY metric) FILTER (metric IS NOT NULL), []) AS findings
FROM job_runs LEFT JOIN breaches USING (run_no) GROUP BY run_no, job_name"""

FLOW_TOTALS = f"""
SELECT job_name, source_kind, count(DISTINCT run_no) AS runs, {_metric_total_sql("rows_seen")} AS rows_seen,
    {_metric_total_sql("rows_emitted")} AS rows_emitted, {_metric_total_sql("rows_flushed")} AS rows_flushed,
    {_metric_total_sql("record_error_count")} AS errors, {_metric_total_sql("record_drop_count")} AS drops,
    {_metric_total_sql("sink_retry_count")} AS retries,
    count(*) FILTER (metric = 'record_error_count' AND reading > 0) AS runs_with_errors,
    max(started_at) AS last_started_at
FROM job_runs LEFT JOIN {_READINGS} USING (run_no) GROUP BY job_name, source_kind"""

LATENCY_BUCKETS = """
WITH observed AS (
    SELECT *, unnest(range(1, 12))::INT AS bucket_no FROM (SELECT unnest(latencies, recursive := true) FROM job_runs)
    WHERE operation IS NOT NULL AND outcome IS NOT NULL AND isfinite(duration_s)),
bounded AS (
    SELECT *, [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5][bucket_no]::DOUBLE AS upper_s FROM observed)
SELECT operation, outcome, bucket_no, upper_s, count(*) FILTER (duration_s <= upper_s) AS bucket_count,
    count(*) AS total_count, sum(duration_s) AS sum_s
FROM bounded GROUP BY ALL"""
