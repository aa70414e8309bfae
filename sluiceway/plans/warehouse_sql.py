"""DuckDB reference queries for the expected output of the warehouse jobs."""

from sluiceway.plans.common_sql import MESSAGES, integer_at, string_at


def _extract_fields_sql(*names: str) -> str:
    return f"""(
    SELECT partition_no, log_offset, field_name, json_extract(doc, '$.' || field_name) AS given,
        coalesce(json_type(given), 'NULL') AS kind,
        CASE WHEN kind = 'VARCHAR' THEN json_extract_string(given, '$') END AS text
    FROM (SELECT *, unnest({list(names)}) AS field_name FROM {MESSAGES} WHERE topic = 'trips' AND doc IS NOT NULL))"""


RELOADED_ROWS = """
SELECT seq, account_id, tenant, display_name, seats FROM account_writes
UNION ALL SELECT NULL, account_id, tenant, display_name, seats FROM accounts WHERE NOT EXISTS (FROM account_writes)"""

TYPED_TRIPS = f"""
WITH checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN '*'
        WHEN {integer_at("doc", "id")} IS NULL THEN 'id'
        WHEN json_type(doc, '$.blob') NOT IN ('NULL', 'VARCHAR') THEN 'blob'
        WHEN json_type(doc, '$.paid') NOT IN ('NULL', 'BOOLEAN') THEN 'paid'
        WHEN json_type(doc, '$.km') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'km'
        WHEN json_type(doc, '$.stops') NOT IN ('NULL', 'ARRAY')
            OR NOT list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.stops[*]')) THEN 'stops' END AS bad_field,
        CASE WHEN bad_field IS NULL THEN doc END AS trip
    FROM {MESSAGES} WHERE topic = 'trips')
SELECT partition_no, log_offset, bad_field, {integer_at("trip", "id")} AS trip_id,
    json_extract_string(trip, '$.label') AS label, encode({string_at("trip", "blob")}) AS blob_bytes,
    json_extract(trip, '$.paid')::BOOLEAN AS paid, json_extract(trip, '$.km')::DOUBLE AS km,
    json_extract_string(trip, '$.stops[*]')::BIGINT[] AS stops
FROM checked"""

CONVERTED_TIMES = rf"""
WITH converted AS (
    SELECT *, CASE WHEN field_name IN ('local', 'clock') THEN NULL
        WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(given AS BIGINT)
        WHEN field_name = 'day' AND regexp_full_match(text, '\d{{4}}-\d\d-\d\d')
            THEN try_cast(text AS DATE) - DATE '1970-01-01'
        WHEN field_name = 'at' AND regexp_full_match(text,
                '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
            THEN if(regexp_matches(text, '[+-]\d\d:\d\d$'),
                epoch_us(try_cast(text AS TIMESTAMPTZ)), epoch_us(try_cast(text AS TIMESTAMP))) END AS as_number,
        CASE WHEN field_name IN ('local', 'clock') THEN text END AS as_text
    FROM {_extract_fields_sql("day", "at", "local", "clock")})
SELECT partition_no, log_offset, field_name,
    CASE WHEN kind = 'NULL' THEN 'null' WHEN as_number IS NULL AND as_text IS NULL THEN 'rejected' ELSE 'ok' END
        AS status, as_number, as_text
FROM converted"""

CONVERTED_TEXTS = rf"""
WITH converted AS (
    SELECT *, CASE WHEN field_name = 'place' THEN text
        WHEN field_name = 'extra' THEN CASE WHEN json_valid(text) THEN text END
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text
        WHEN regexp_full_match(given::VARCHAR, '-?\d+') THEN given::VARCHAR END AS as_text,
        CASE WHEN (field_name = 'extra' AND kind NOT IN ('NULL', 'VARCHAR'))
            OR (field_name = 'place' AND kind IN ('OBJECT', 'ARRAY')) THEN given::VARCHAR END AS as_json
    FROM {_extract_fields_sql("fare", "big", "extra", "place")})
SELECT partition_no, log_offset, field_name,
    CASE WHEN kind = 'NULL' THEN 'null' WHEN as_text IS NULL AND as_json IS NULL THEN 'rejected' ELSE 'ok' END
        AS status, as_text, as_json
FROM converted"""
