"""DuckDB reference queries for the expected output of the log delivery jobs."""

from sluiceway.plans.common_sql import (
    EPOCH_MILLIS,
    NEWEST_FIRST,
    PROFILES,
    header,
    decode_utf8,
)

_KEY_VALUE_PAIRS = f"""(
    SELECT *, {decode_utf8("msg_key")} AS store_key, {decode_utf8("msg_value")} AS store_value
    FROM {PROFILES} WHERE store_key IS NOT NULL AND store_value IS NOT NULL)"""

DELIVERED_PROFILES = f"""
SELECT delivery_key, id AS account_id, upper(replace(name, 'ß', 'ss')) AS display_name, {header("tenant")} AS tenant,
    {header("event_type")} AS event_type, partition_no, log_offset, msg_ts
FROM {PROFILES} WHERE is_good"""

ACCOUNTS_WITH_PROFILE_NAMES = f"""
WITH newest AS (SELECT * FROM {PROFILES} WHERE is_good QUALIFY row_number() OVER (PARTITION BY id {NEWEST_FIRST}) = 1)
SELECT coalesce(account_id, id) AS account_id, coalesce(name, display_name) AS display_name,
    if(accounts.account_id IS NULL, 'free', plan_name) AS plan_name, delivery_key
FROM accounts FULL JOIN newest ON id = account_id"""

LATEST_VALUE_PER_KEY = f"""
SELECT store_key, store_value, delivery_key, msg_ts + INTERVAL 24 HOUR AS expires_at,
    count(*) OVER (PARTITION BY store_key) AS accepted
FROM {_KEY_VALUE_PAIRS} QUALIFY row_number() OVER (PARTITION BY store_key {NEWEST_FIRST}) = 1"""

CAPPED_LIST_ITEMS = f"""
WITH kept AS (
    SELECT store_key, store_value AS item, row_number() OVER (PARTITION BY store_key {NEWEST_FIRST}) AS age
    FROM {_KEY_VALUE_PAIRS} QUALIFY age <= 20)
SELECT 'lpush' AS push_mode, store_key, (age - 1)::INT AS list_index, item FROM kept
UNION ALL SELECT 'rpush', store_key, (count(*) OVER (PARTITION BY store_key) - age)::INT, item FROM kept"""

CAPPED_STREAM_FIELDS = f"""
WITH kept AS (
    SELECT delivery_key, doc, coalesce({header("tenant")}, 'default') AS stream_name
    FROM {PROFILES} WHERE len(json_keys(doc)) > 0
    QUALIFY row_number() OVER (PARTITION BY stream_name {NEWEST_FIRST}) <= 100)
SELECT delivery_key, field.key AS field_name, stream_name,
    CASE WHEN field.type = 'VARCHAR' THEN json_extract_string(field.value, '$')
        WHEN field.type IN ('BIGINT', 'UBIGINT') THEN try_cast(field.value AS BIGINT)::VARCHAR END AS field_value,
    CASE WHEN field_value IS NULL THEN json_normalize(field.value)::VARCHAR END AS field_json
FROM kept, json_each(doc) AS field"""

REPUBLISHED_PROFILES = f"""
SELECT delivery_key AS source_key, coalesce(nullif({header("event_type")}, ''), 'profiles.out') AS out_topic,
    ((id % 4 + 4) % 4)::INT AS out_partition, id::VARCHAR AS out_key, name AS out_name, {EPOCH_MILLIS} AS timestamp_ms
FROM {PROFILES} WHERE is_good"""

CACHED_AND_REJECTED_PROFILES = f"""
WITH placed AS (
    SELECT *, CASE WHEN NOT is_good THEN 'relay_letter' WHEN {decode_utf8("msg_key")} IS NULL THEN 'cache_letter'
        ELSE 'store' END AS place
    FROM {PROFILES})
SELECT delivery_key AS source_key, place, msg_key, msg_value, 1 AS messages FROM placed WHERE place <> 'store'
UNION ALL SELECT delivery_key, place, msg_key, msg_value, count(*) OVER (PARTITION BY msg_key)
FROM placed WHERE place = 'store' QUALIFY row_number() OVER (PARTITION BY msg_key {NEWEST_FIRST}) = 1"""
