"""DuckDB reference queries for the expected output of the log consumer jobs."""

from sluiceway.plans.common_sql import (
    EPOCH_MILLIS,
    MESSAGES,
    PROFILES,
    checkpoint_items,
    integer_at,
    string_at,
    decode_utf8,
)


def _latest_report_sql(column: str) -> str:
    return f"FROM job_runs WHERE job_name = 'profiles-loader' AND {column} IS NOT NULL ORDER BY run_no DESC LIMIT 1"


def _encode_payload_sql(data: str) -> str:
    return f"""CASE WHEN NOT contains({decode_utf8(data)}, chr(0)) THEN {{'encoding': 'utf-8', 'data': {decode_utf8(data)}}}
        WHEN {data} IS NOT NULL THEN {{'encoding': 'base64', 'data': to_base64({data})}} END"""


MESSAGES_AFTER_CHECKPOINT = f"""
SELECT partition_no::INT AS partition_no, log_offset, saved_offset AS resumed_after, msg_ts,
    octet_length(msg_value) AS value_bytes
FROM {PROFILES} LEFT JOIN {checkpoint_items(_latest_report_sql("saved_checkpoint"))} USING (topic, partition_no)
WHERE saved_offset IS NULL OR log_offset > saved_offset"""

REPLAYED_WINDOW = f"""
WITH listed AS (
    SELECT unnest(positions, recursive := true), generate_subscripts(positions, 1) AS place
    FROM ({_latest_report_sql("positions")})),
windows AS (SELECT * FROM listed QUALIFY place = max(place) OVER (PARTITION BY topic, partition_no))
SELECT delivery_key, row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS replay_no, msg_ts,
    octet_length(msg_value) AS value_bytes
FROM {MESSAGES} JOIN windows USING (topic, partition_no)
WHERE revoked IS NOT TRUE AND log_offset >= committed_offset AND (log_offset < end_offset) IS NOT FALSE"""

DRAIN_PROGRESS = f"""
WITH numbered AS (
    SELECT *, if(row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) <= 100, 1, 2) AS drained_by
    FROM {MESSAGES})
SELECT drain_no, topic, partition_no, count(*) FILTER (drained_by = drain_no) AS delivered,
    min(log_offset) FILTER (drained_by = drain_no) AS first_offset,
    max(log_offset) FILTER (drained_by <= drain_no) AS checkpoint_offset, checkpoint_offset + 1 AS commit_offset
FROM (SELECT *, unnest([1, 2]) AS drain_no FROM numbered) GROUP BY drain_no, topic, partition_no"""

POISON_DEAD_LETTER_CONTENT = f"""
SELECT delivery_key, 'kafka:profiles-loader' AS job_name, 'kafka_deserialize' AS stage, 0 AS attempt,
    ({_encode_payload_sql("msg_key")}).encoding AS key_encoding, ({_encode_payload_sql("msg_key")}).data AS key_data,
    ({_encode_payload_sql("msg_value")}).encoding AS value_encoding, ({_encode_payload_sql("msg_value")}).data AS value_data,
    [{{'header_key': h.header_key, 'encoding': ({_encode_payload_sql("h.header_value")}).encoding,
        'data': ({_encode_payload_sql("h.header_value")}).data}} FOR h IN coalesce(headers, []) IF h IS NOT NULL] AS headers
FROM {PROFILES} WHERE NOT is_good"""

REDELIVERED_POISON = f"""
WITH retried AS (
    SELECT *, {string_at("doc", "id")} AS text_id,
        CASE WHEN name IS NOT NULL AND regexp_full_match(text_id, '-?[0-9]+') THEN try_cast(text_id AS BIGINT) END AS n
    FROM {PROFILES} WHERE NOT is_good)
SELECT delivery_key, if(n IS NULL, 'failed', 'acknowledged') AS outcome, 1 AS attempt, n AS id,
    CASE WHEN n IS NOT NULL THEN name END AS name
FROM retried"""

POISON_POLICY_COUNTS = f"""
WITH judged AS (
    SELECT *, CASE WHEN policy LIKE '%fail_closed'
        THEN min(log_offset) FILTER (NOT is_good) OVER (PARTITION BY partition_no) END AS stopped_at
    FROM (SELECT *, unnest(['fail_closed', 'log_and_continue', 'dlq_and_continue', 'dlq_and_fail_closed']) AS policy
        FROM {PROFILES}))
SELECT policy, partition_no, count(*) FILTER (is_good) AS delivered,
    count(*) FILTER (NOT is_good AND stopped_at IS NULL) AS dropped,
    count(*) FILTER (NOT is_good AND policy LIKE 'dlq%') AS dead_lettered, stopped_at,
    max(log_offset) FILTER (log_offset IS DISTINCT FROM stopped_at) + 1 AS commit_offset
FROM judged WHERE (log_offset > stopped_at) IS NOT TRUE GROUP BY policy, partition_no, stopped_at"""

POLL_BATCH_OUTCOMES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY log_offset) - 1 AS place FROM {PROFILES})
SELECT partition_no, log_offset, place // 500 AS batch_no, (place % 500)::INT AS batch_index,
    (count(*) OVER batch)::INT AS batch_size, is_good,
    if(bool_and(is_good) OVER batch, 'delivered', 'dead_letter') AS outcome
FROM numbered WINDOW batch AS (PARTITION BY partition_no, place // 500)"""

OVERRIDDEN_ROUTES = f"""
WITH given AS (
    SELECT *, {string_at("doc", "publish.topic")} AS new_topic, {string_at("doc", "publish.key")} AS new_key,
        {integer_at("doc", "publish.partition")} AS new_partition,
        {integer_at("doc", "publish.timestamp_ms")} AS new_time,
        (new_topic IS NOT NULL OR json_type(doc, '$.publish.topic') = 'NULL') IS TRUE AS sets_topic,
        (new_key IS NOT NULL OR json_type(doc, '$.publish.key') = 'NULL') IS TRUE AS sets_key,
        (new_partition IS NOT NULL OR json_type(doc, '$.publish.partition') = 'NULL') IS TRUE AS sets_partition,
        (new_time IS NOT NULL OR json_type(doc, '$.publish.timestamp_ms') = 'NULL') IS TRUE AS sets_time
    FROM {PROFILES} WHERE doc IS NOT NULL)
SELECT delivery_key AS source_key, if(sets_topic, new_topic, 'profiles.out') AS out_topic,
    if(sets_key, new_key, {decode_utf8("msg_key")}) AS out_key,
    if(sets_partition, new_partition, partition_no) AS out_partition,
    if(sets_time, new_time, {EPOCH_MILLIS}) AS timestamp_ms,
    sets_topic::INT + sets_key::INT + sets_partition::INT + sets_time::INT AS overridden
FROM given"""
