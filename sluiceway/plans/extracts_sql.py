"""DuckDB reference queries for the expected output of the extract jobs."""

from sluiceway.plans.common_sql import id_order, json_object, string_at

_PREFERENCES = f"(SELECT *, {json_object('prefs')} AS doc FROM accounts)"

CHANGED_ACCOUNTS = """
SELECT account_id, row_number() OVER (ORDER BY updated_at, account_id) AS row_no, updated_at, tenant, display_name,
    balance
FROM accounts
WHERE updated_at IS NOT NULL AND (updated_at, account_id) > (TIMESTAMPTZ '2025-03-20 00:00:00+00', 120)"""

ACCOUNT_PREFERENCES = f"""
SELECT account_id, tenant, {string_at("doc", "theme")} AS theme,
    CASE WHEN json_type(doc, '$.digest') = 'BOOLEAN' THEN json_extract(doc, '$.digest')::BOOLEAN END AS digest
FROM {_PREFERENCES} WHERE account_id > 120 AND doc IS NOT NULL"""

RECORD_POLICY_COUNTS = f"""
WITH judged AS (
    SELECT *, prefs IS NOT NULL AND doc IS NULL AS fails,
        CASE WHEN policy = 'fail_closed' THEN min(account_id) FILTER (fails) OVER () END AS failed_id
    FROM (VALUES ('fail_closed', 'database'), ('fail_closed', 'warehouse'),
        ('log_and_continue', 'database'), ('log_and_continue', 'warehouse')) AS readers(policy, source_kind)
    LEFT JOIN {_PREFERENCES} ON true)
SELECT policy, source_kind, count(account_id) AS rows_seen, count(doc) AS emitted, count(*) FILTER (fails) AS errors,
    count(account_id) FILTER (doc IS NULL AND account_id IS DISTINCT FROM failed_id) AS drops, failed_id,
    max(account_id) FILTER (doc IS NOT NULL OR (prefs IS NULL AND source_kind = 'database')) AS cursor_id
FROM judged WHERE (account_id > failed_id) IS NOT TRUE GROUP BY policy, source_kind, failed_id"""

ACTIVE_ACCOUNTS_PER_TENANT = """
SELECT tenant, count(*) AS account_count, sum(balance)::DECIMAL(22, 2) AS total_balance, max(updated_at) AS last_update
FROM accounts
WHERE updated_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND balance >= 10.25 AND seats >= 2
    AND display_name <> 'x'' OR ''a''=''a'
GROUP BY tenant"""

UPSERTED_DATABASE_ROWS = """
SELECT account_id, tenant, display_name, seats
FROM (FROM accounts UNION ALL BY NAME FROM account_writes)
WHERE account_id IS NOT NULL AND tenant IS NOT NULL AND display_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC NULLS LAST) = 1"""

TRANSFER_SUMMARIES = """
WITH records AS (
    SELECT 'log' AS source_name, msg_key AS record_key FROM (SELECT DISTINCT * FROM log_messages)
    UNION ALL SELECT 'entries', list_filter(entry_fields, lambda f: f.field_name = 'id')[-1].field_value
        FROM (SELECT DISTINCT * FROM stream_entries)
    UNION ALL SELECT 'table', encode(account_id::VARCHAR) FROM account_writes
    UNION ALL SELECT 'dead_letters', encode(storage_key) FROM dead_letters)
SELECT source_name, sink_name, count(*) AS consumed, count(*) - count(record_key) AS errored,
    count(record_key) AS written,
    if(sink_name IN ('dataset', 'log'), count(record_key), count(DISTINCT record_key)) AS stored
FROM (SELECT *, unnest(['table', 'keyed_store', 'dataset', 'log']) AS sink_name FROM records)
GROUP BY source_name, sink_name"""

DELIVERIES_AFTER_SOURCE_CHANGE = f"""
WITH messages AS (
    SELECT topic, coalesce(log_offset > max(log_offset) FILTER (topic = 'trips') OVER same, true) AS is_beyond
    FROM (SELECT DISTINCT topic, partition_no, log_offset FROM log_messages)
    WINDOW same AS (PARTITION BY topic, partition_no)),
entries AS (
    SELECT stream_name, coalesce(id > max(id) FILTER (stream_name = 'badges') OVER (), true) AS is_beyond
    FROM (SELECT DISTINCT stream_name, {id_order()} AS id FROM stream_entries)),
sources AS (
    SELECT 'log' AS source_kind, 'password' AS change_kind, count(*) AS total, count(*) FILTER (is_beyond) AS beyond
    FROM messages WHERE topic = 'trips'
    UNION ALL SELECT 'log', 'input', count(*), count(*) FILTER (is_beyond)
    FROM messages WHERE topic IN ('trips', 'profiles')
    UNION ALL SELECT 'entries', 'password', count(*), count(*) FILTER (is_beyond)
    FROM entries WHERE stream_name = 'badges'
    UNION ALL SELECT 'entries', 'input', count(*), count(*) FILTER (is_beyond) FROM entries WHERE stream_name = 'carts')
SELECT source_kind, change_kind, policy,
    CASE WHEN change_kind = 'password' THEN 'resume'
        WHEN policy = 'fail_closed' THEN 'error' ELSE policy END AS decision,
    CASE decision WHEN 'error' THEN 0 WHEN 'reset' THEN total ELSE beyond END AS delivered,
    total - delivered AS undelivered
FROM (SELECT *, unnest(['fail_closed', 'reset', 'allow']) AS policy FROM sources)"""
