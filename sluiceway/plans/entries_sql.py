"""DuckDB reference queries for the expected output of the entry stream jobs."""

from sluiceway.plans.common_sql import id_order, decode_utf8


def _field(name: str) -> str:
    return decode_utf8(
        f"list_filter(entry_fields, lambda f: f.field_name = '{name}')[-1].field_value"
    )


_ENTRIES = f"""(
    SELECT *, stream_name || ':' || message_id AS delivery_key, {_field("id")} AS entity, {_field("note")} AS note,
        {_field("qty")} AS qty_text,
        CASE WHEN regexp_full_match(qty_text, '-?[0-9]+') THEN try_cast(qty_text AS BIGINT) END AS qty
    FROM (SELECT DISTINCT * FROM stream_entries))"""

DELIVERED_ENTRIES = f"""
SELECT delivery_key, entity, qty, note FROM {_ENTRIES} WHERE entity IS NOT NULL AND qty IS NOT NULL"""

LATEST_ENTRY_PER_ID = f"""
SELECT entity AS store_key, delivery_key, qty_text, note, count(*) OVER (PARTITION BY entity) AS written
FROM {_ENTRIES} WHERE entity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY {id_order()} DESC, stream_name DESC) = 1"""

ENTRIES_AFTER_SAVED_ID = f"""
SELECT stream_name, message_id, row_number() OVER (PARTITION BY stream_name ORDER BY {id_order()}) AS read_no,
    (read_no - 1) // 100 AS batch_no, list_unique([f.field_name FOR f IN entry_fields])::INT AS field_count
FROM {_ENTRIES} WHERE {id_order()} > [1742428800000, 9]"""

RECLAIMED_ENTRIES = f"""
WITH pending AS (
    SELECT stream_name, group_name, message_id, arg_max(consumer, (event_at, consumer)) AS last_consumer,
        (epoch_us(TIMESTAMPTZ '2025-04-07 00:00:00+00') - epoch_us(max(event_at))) // 1000 AS idle_ms,
        count(*) AS deliveries
    FROM (SELECT DISTINCT * FROM stream_deliveries WHERE event_kind IN ('read', 'claim', 'ack'))
    GROUP BY ALL HAVING NOT bool_or(event_kind = 'ack'))
SELECT *, (row_number() OVER (PARTITION BY stream_name, group_name ORDER BY {id_order()}) - 1) // 100 AS batch_no
FROM pending SEMI JOIN stream_entries USING (stream_name, message_id) WHERE idle_ms >= 86400000"""

INVALID_ENTRY_FIELDS = f"""
WITH fields AS (
    SELECT stream_name, message_id, unnest(entry_fields, recursive := true),
        generate_subscripts(entry_fields, 1) AS place
    FROM {_ENTRIES} WHERE entity IS NULL OR qty IS NULL)
SELECT stream_name, message_id, field_name, coalesce({decode_utf8("field_value")}, lower(hex(field_value))) AS field_text,
    {decode_utf8("field_value")} IS NULL AS is_hex
FROM fields WHERE field_name IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY stream_name, message_id, field_name)"""

POISON_LOOPS = f"""
WITH judged AS (
    SELECT *, event_kind = 'fail' AND event_at >= min(event_at) FILTER (event_kind = 'claim') OVER entry
        AND NOT bool_or(event_kind = 'ack') OVER entry AS is_loop
    FROM (SELECT DISTINCT * FROM stream_deliveries) WINDOW entry AS (PARTITION BY stream_name, group_name, message_id))
SELECT stream_name, group_name, count(*) FILTER (is_loop) AS loop_count,
    count(DISTINCT message_id) FILTER (is_loop) AS looping_entries, max(event_at) FILTER (is_loop) AS last_loop_at,
    arg_max(message_id, (event_at, {id_order()})) FILTER (is_loop) AS last_message_id
FROM judged GROUP BY stream_name, group_name"""

PENDING_PER_GROUP = f"""
WITH entries AS (
    SELECT stream_name, group_name, message_id, bool_or(event_kind IN ('read', 'claim')) AS was_delivered,
        bool_or(event_kind = 'claim') AS was_claimed, bool_or(event_kind = 'fail') AS has_failed,
        bool_or(event_kind = 'ack') AS is_done
    FROM stream_deliveries GROUP BY ALL)
SELECT stream_name, group_name, count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (was_claimed) AS reclaimed, count(*) FILTER (has_failed) AS failed,
    count(*) FILTER (is_done) AS acknowledged, count(*) FILTER (was_delivered AND NOT is_done) AS pending,
    arg_min(message_id, {id_order()}) FILTER (was_delivered AND NOT is_done) AS oldest_pending_id
FROM entries GROUP BY stream_name, group_name"""

ENTRY_OUTCOMES_BY_POLICY = f"""
WITH judged AS (
    SELECT *, entity IS NOT NULL AND qty IS NOT NULL AS is_good, {id_order()} AS place,
        unnest(['fail_closed', 'log_and_continue', 'dlq_and_continue', 'dlq_and_fail_closed']) AS policy
    FROM {_ENTRIES})
SELECT policy, delivery_key,
    CASE WHEN is_good THEN 'delivered' WHEN policy LIKE '%continue' THEN 'dropped' ELSE 'stopped' END AS outcome,
    CASE WHEN is_good THEN qty END AS qty, NOT is_good AND policy LIKE 'dlq%' AS dead_lettered,
    outcome <> 'stopped' AS acknowledged
FROM judged
QUALIFY policy LIKE '%continue'
    OR coalesce(place <= min(place) FILTER (NOT is_good) OVER (PARTITION BY stream_name), true)"""
