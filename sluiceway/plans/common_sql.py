"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

The reference queries independently compute each job's expected output, which the tests compare with
the actual output. The jobs themselves never run them.
"""


def decode_utf8(data: str) -> str:
    return f"try(decode({data}))"


def json_object(text: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def string_at(document: str, key: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN json_extract_string({document}, '$.{key}') END"


def integer_at(document: str, key: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{key}') AS BIGINT) END"""


def header(key: str) -> str:
    return decode_utf8(
        f"list_filter(headers, lambda h: h.header_key = '{key}')[1].header_value"
    )


def id_order(message_id: str = "message_id") -> str:
    return f"string_split({message_id}, '-')::BIGINT[]"


def contains_any(text: str, *substrings: str) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, '{substring}')" for substring in substrings)
        + ")"
    )


def checkpoint_items(reports_sql: str) -> str:
    """Build a subquery that extracts the offsets from each report's `saved_checkpoint`, per `run_no`."""
    return f"""(
    WITH saved AS (SELECT run_no, job_name, {json_object("saved_checkpoint")} AS doc FROM ({reports_sql})),
    candidates AS (
        SELECT run_no, job_name, false AS legacy, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(doc, '$.offsets[*]') AS items FROM saved)
        UNION ALL SELECT run_no, job_name, true, doc, 0 FROM saved),
    items AS (
        SELECT run_no, job_name, legacy, place, {string_at("item", "topic")} AS topic,
            {integer_at("item", "partition")} AS partition_no, {integer_at("item", "offset")} AS saved_offset
        FROM candidates WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND saved_offset IS NOT NULL)
    SELECT * FROM items
    QUALIFY legacy = bool_and(legacy) OVER (PARTITION BY run_no)
        AND place = max(place) OVER (PARTITION BY run_no, topic, partition_no))"""


MESSAGES = f"""(
    SELECT *, concat_ws(':', topic, partition_no, log_offset) AS delivery_key, {json_object(decode_utf8("msg_value"))} AS doc
    FROM (SELECT DISTINCT * FROM log_messages))"""

PROFILES = f"""(
    SELECT *, {integer_at("doc", "id")} AS id, {string_at("doc", "name")} AS name,
        id IS NOT NULL AND name IS NOT NULL AS is_good
    FROM {MESSAGES} WHERE topic = 'profiles')"""

NEWEST_FIRST = "ORDER BY log_offset DESC, partition_no DESC"
EPOCH_MILLIS = "floor(epoch_us(msg_ts) / 1000)::BIGINT"

# Split bodies as space-separated hex, because individual lines may be invalid UTF-8.
JSON_LINES = f"""(
    WITH split AS (
        SELECT object_key, string_split(regexp_replace(hex(body), '(..)', '\\1 ', 'g'), '0A ') AS lines
        FROM bucket_objects WHERE starts_with(object_key, 'jsonl/')),
    lines AS (SELECT object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
    SELECT object_key, line_no, {json_object(decode_utf8("unhex(replace(line, ' ', ''))"))} AS doc,
        {integer_at("doc", "id")} AS id, {string_at("doc", "name")} AS name, {string_at("doc", "dt")} AS dt
    FROM lines WHERE NOT regexp_full_match(line, '(20 |09 |0D )*'))"""
