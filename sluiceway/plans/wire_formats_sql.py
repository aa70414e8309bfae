"""DuckDB reference queries for the expected output of the schema registry jobs."""

from sluiceway.plans.common_sql import MESSAGES


def _normalize_schema_sql(schema_expr: str) -> str:
    return f"""if(wanted.schema_type = 'PROTOBUF',
        [line FOR line IN [trim(raw, e' \\t\\r') FOR raw IN string_split({schema_expr}, chr(10))] IF line <> '']::VARCHAR,
        json_normalize(try_cast({schema_expr} AS JSON))::VARCHAR)"""


SCHEMA_USAGE = f"""
WITH framed AS (
    SELECT *, CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value[1:1]) = '00'
        THEN ('0x' || hex(msg_value[2:5]))::BIGINT ELSE -1 END AS schema_id
    FROM {MESSAGES} WHERE starts_with(topic, 'wire.')),
versions AS (SELECT *, version_no = max(version_no) OVER (PARTITION BY subject) AS is_latest FROM schema_versions)
SELECT topic, schema_id, CASE WHEN schema_id = -1 THEN 'bad_prefix' WHEN is_latest THEN 'latest'
        WHEN NOT is_latest THEN 'outdated' ELSE 'unregistered' END AS status, subject, version_no, count(*) AS messages,
    sum(if(schema_id = -1, 0, octet_length(msg_value) - 5))::BIGINT AS body_bytes, max(msg_ts) AS last_seen
FROM framed LEFT JOIN versions USING (schema_id) GROUP BY ALL"""

SCHEMA_DECISIONS = f"""
WITH latest AS (FROM schema_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)),
wanted AS (SELECT run_no, unnest(serializer) FROM job_runs WHERE serializer IS NOT NULL)
SELECT run_no, CASE WHEN subject IS NULL OR {_normalize_schema_sql("wanted.schema_text")} IS NULL THEN 'invalid'
        WHEN register_mode = 'always' THEN 'register'
        WHEN latest.schema_id IS NULL THEN if(register_mode <> 'missing_subject', 'missing', 'register')
        WHEN {_normalize_schema_sql("wanted.schema_text")} = {_normalize_schema_sql("latest.schema_text")} THEN 'match'
        ELSE 'mismatch' END AS decision,
    CASE WHEN decision = 'match' THEN latest.schema_id END AS schema_id,
    CASE WHEN decision = 'match' THEN latest.version_no END AS version_no
FROM wanted LEFT JOIN latest USING (subject)"""
