"""DuckDB reference queries for the JSON Lines and export jobs."""

from sluiceway.plans.common_sql import JSON_LINES, MESSAGES

JSON_LINES_RECORDS = (
    f"SELECT object_key, id, name, dt FROM {JSON_LINES} WHERE id IS NOT NULL"
)

OBJECTS_AFTER_SAVED_KEY = f"""
SELECT object_key, row_number() OVER (ORDER BY object_key) AS object_no, count(id) AS good_rows,
    count(line_no) - count(id) AS bad_rows, max(object_key) OVER () AS next_checkpoint
FROM bucket_objects LEFT JOIN {JSON_LINES} USING (object_key)
WHERE starts_with(object_key, 'jsonl/') AND object_key > 'jsonl/2025-03-20/0.jsonl' GROUP BY object_key"""

LATEST_RECORD_PER_ID = f"""
SELECT id, object_key, name, dt FROM {JSON_LINES} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_key DESC, line_no DESC) = 1"""

ARCHIVED_PARTITIONS = f"""
SELECT run_id, topic, coalesce(strftime(make_timestamp(epoch_us(msg_ts)), '%Y-%m'), 'unknown') AS month_key,
    count(*) AS row_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(log_offset) AS min_offset, max(log_offset) AS max_offset
FROM (SELECT *, unnest(['r1', 'r2']) AS run_id FROM {MESSAGES}) GROUP BY ALL"""

ACCOUNTS_PER_FILE_FORMAT = """
SELECT unnest(['jsonl', 'parquet']) AS file_format, * FROM accounts
UNION ALL
SELECT 'csv', account_id, nullif(tenant, ''), nullif(display_name, ''), nullif(email, ''), nullif(plan_name, ''),
    seats, balance, nullif(prefs, ''), updated_at
FROM accounts"""
