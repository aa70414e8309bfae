"""DuckDB reference queries for the expected output of the dead-letter jobs."""

from sluiceway.plans.common_sql import (
    MESSAGES,
    NEWEST_FIRST,
    integer_at,
    json_object,
    string_at,
)

_EVENTS = f"""(
    WITH formed AS (
        SELECT *, CASE WHEN doc IS NULL THEN 'unreadable' WHEN NOT json_exists(doc, '$.op') THEN 'legacy'
            WHEN {string_at("doc", "op")} IS NULL OR {string_at("doc", "storage_key")} IS NULL THEN 'unreadable'
            WHEN json_exists(doc, '$.payload_encoding') THEN 'encrypted' ELSE 'envelope' END AS form,
            CASE form WHEN 'legacy' THEN doc WHEN 'envelope' THEN {json_object("json_extract(doc, '$.payload')")} END
                AS payload
        FROM {MESSAGES} WHERE topic = 'deadletters')
    SELECT partition_no, log_offset, form, payload,
        CASE form WHEN 'legacy' THEN 'put' WHEN 'unreadable' THEN NULL ELSE {string_at("doc", "op")} END AS op,
        CASE WHEN form IN ('envelope', 'encrypted') THEN {string_at("doc", "storage_key")} END AS storage_key,
        CASE WHEN form = 'legacy' THEN json_normalize(doc)::VARCHAR END AS legacy_value,
        {string_at("payload", "job_name")} AS job_name, {string_at("payload", "stage")} AS stage,
        {string_at("payload", "error_type")} AS error_type, {string_at("payload", "created_at")} AS created_at_text,
        CASE WHEN payload IS NOT NULL THEN coalesce({integer_at("payload", "attempt")}, 0) END AS attempt,
        {integer_at("payload", "max_attempts")} AS max_attempts
    FROM formed)"""

DECODED_EVENTS = f"""
SELECT partition_no, log_offset, form, op, storage_key, job_name, stage, created_at_text, attempt FROM {_EVENTS}"""

ACTIVE_DEAD_LETTERS = f"""
SELECT partition_no, log_offset, storage_key, job_name, stage, error_type, attempt, max_attempts
FROM {_EVENTS} WHERE form IN ('envelope', 'legacy')
QUALIFY row_number() OVER (PARTITION BY storage_key, legacy_value {NEWEST_FIRST}) = 1
    AND op <> 'delete' AND payload IS NOT NULL"""

REPLAYED_PAGE = f"""
SELECT (row_number() OVER (ORDER BY log_offset, partition_no))::INT AS page_pos, partition_no, log_offset, storage_key,
    attempt + 1 AS new_attempt
FROM ({ACTIVE_DEAD_LETTERS}) WHERE job_name = 'profiles-loader' AND stage = 'kafka_deserialize'
QUALIFY page_pos <= 25 AND (attempt >= max_attempts) IS NOT TRUE"""

BACKLOG_METRICS = f"""
FROM (SELECT count(*) AS scanned, count(*) FILTER (form IN ('unreadable', 'encrypted')) AS unreadable,
        count(*) FILTER (form = 'envelope' AND op = 'delete') AS deletes, scanned - unreadable - deletes AS puts
    FROM {_EVENTS})
POSITIONAL JOIN (SELECT count(*) AS live, count(*) FILTER (job_name = 'profiles-loader') AS matched,
        count(*) FILTER (job_name = 'profiles-loader' AND attempt >= max_attempts) AS retry_filtered,
        matched - retry_filtered AS replayable
    FROM ({ACTIVE_DEAD_LETTERS}))"""

PUBLISHED_DEAD_LETTERS = """
SELECT letter_id, nullif(storage_key, '') AS kept_key, 'put' AS op, job_name, stage, error_type, created_at, attempt,
    max_attempts
FROM dead_letters"""

DISTINCT_FAILURES = """
SELECT letter_id, job_name, stage, attempt, repeats
FROM (SELECT min(letter_id) AS letter_id, count(*) - 1 AS repeats, * EXCLUDE (letter_id, storage_key)
    FROM dead_letters GROUP BY ALL)"""

REPLAY_OUTCOMES = f"""
WITH tried AS (
    SELECT *, (attempt >= max_attempts) IS NOT TRUE AS is_due,
        CASE WHEN is_due THEN {integer_at(json_object("record"), "id")} END AS account_id
    FROM dead_letters)
SELECT letter_id, CASE WHEN NOT is_due THEN 'exhausted' WHEN account_id IS NULL THEN 'failed' ELSE 'acknowledged' END
        AS outcome, attempt + is_due::INT AS attempt, account_id,
    outcome = 'failed' AND (tried.attempt + 1 >= max_attempts) IS NOT TRUE AS replayable
FROM tried"""

LATEST_DEAD_LETTER_PER_KEY = """
SELECT letter_id, nullif(storage_key, '') AS storage_key, min(letter_id) OVER same AS first_letter_id,
    count(*) OVER same AS writes, attempt, url_encode(job_name) || ':' || url_encode(stage) AS index_key
FROM dead_letters WINDOW same AS (PARTITION BY storage_key, if(storage_key <> '', NULL, letter_id))
QUALIFY letter_id = max(letter_id) OVER same"""

LOADER_DEAD_LETTERS_IN_INDEX_ORDER = f"""
SELECT row_number() OVER (ORDER BY first_letter_id) AS page_pos, letter_id, stored.storage_key, stage, stored.attempt
FROM ({LATEST_DEAD_LETTER_PER_KEY}) AS stored JOIN dead_letters USING (letter_id) WHERE job_name = 'profiles-loader'"""

ACTIVE_PUBLISHED_DEAD_LETTERS = f"""
SELECT job_name, run_id, stage, error_type, error_message, source_name, middleware, sink_name, created_at,
    attempt::BIGINT AS attempt, max_attempts::BIGINT AS max_attempts
FROM dead_letters SEMI JOIN ({LATEST_DEAD_LETTER_PER_KEY}) USING (letter_id)"""

DECRYPTED_DEAD_LETTERS = """
SELECT letter_id, 'k1' AS key_id, job_name, stage, attempt, record, original_record, processed_record,
    source_checkpoint, details, created_at
FROM dead_letters"""

OLDEST_PAGES = """
SELECT letter_id, job_name, stage, (row_number() OVER (route ORDER BY created_at, letter_id))::INT AS page_pos,
    created_at, error_type, (attempt >= max_attempts) IS NOT TRUE AS replayable, count(*) OVER route AS matched
FROM dead_letters WINDOW route AS (PARTITION BY job_name, stage) QUALIFY page_pos <= 20"""

DEAD_LETTERS_AS_TEXT = """
SELECT letter_id, coalesce(source_name, '') AS source_text, coalesce(max_attempts::VARCHAR, '') AS max_attempts_text,
    replace(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS created_at_text,
    CASE WHEN coalesce(record, '') = '' OR json_type(try_cast(record AS JSON)) = 'NULL' THEN 'null'
        WHEN json_valid(record) THEN 'json' ELSE 'raw' END AS record_kind,
    CASE record_kind WHEN 'null' THEN 'null' WHEN 'json' THEN trim(record) ELSE to_json(record)::VARCHAR END
        AS record_text,
    nullif(source_name, '') AS source_name, nullif(middleware, '') AS middleware, created_at, attempt, max_attempts
FROM dead_letters"""

_OUTPUT_COLUMNS = "letter_id, job_name, run_id, stage, error_type, error_message, created_at, attempt, max_attempts"
RESTORED_DEAD_LETTERS = f"""
SELECT 'dlq_table' AS store_name, {_OUTPUT_COLUMNS}
FROM (SELECT min(letter_id) AS letter_id, * EXCLUDE (letter_id, storage_key) FROM dead_letters GROUP BY ALL)
UNION ALL SELECT unnest(['dlq_keyed_store', 'dlq_log']), {_OUTPUT_COLUMNS}
FROM (SELECT * FROM dead_letters
    QUALIFY coalesce(storage_key, '') = '' OR letter_id = max(letter_id) OVER (PARTITION BY storage_key))"""
