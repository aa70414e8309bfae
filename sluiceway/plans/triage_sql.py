"""DuckDB reference queries for the failure classification jobs."""

from sluiceway.plans.common_sql import contains_any, json_object, string_at

_DEAD_LETTERS = f"""(
    SELECT *, lower(error_type) AS kind, lower(error_message) AS message, kind || ' ' || message AS text,
        coalesce(sink_name, source_name) AS backend, {string_at(json_object("details"), "sqlstate")} AS sqlstate
    FROM dead_letters)"""

_ERROR_RESPONSE_COLUMNS = """
    nullif(classification, 'unknown') IN ('timeout', 'connectivity') AS retryable,
    nullif(classification, 'unknown') IN ('serialization', 'constraint_violation', 'type_mismatch') AS dlq_eligible,
    CASE WHEN retryable THEN 'warning' WHEN dlq_eligible THEN 'error'
        WHEN classification = 'authorization' THEN 'critical' END AS severity"""

POISON_CLASSES = f"""
SELECT letter_id, job_name, CASE
    WHEN contains(message, 'binding mismatch') AND contains(message, 'protobuf') THEN 'schema_registry_binding_mismatch'
    WHEN contains(kind, 'schemaresolutionerror')
        OR (contains(message, 'schema') AND {contains_any("message", "mismatch", "reader", "writer", "union")})
        THEN 'schema_evolution'
    WHEN {contains_any("kind", "validationerror", "jsonschema")}
        OR {contains_any("message", "is not of type", "is a required property", "failed validating")}
        OR {contains_any("message", "oneof", "anyof", "allof")} THEN 'schema_validation'
    WHEN {contains_any("message", "payload", "deserialize", "magic byte", "varint", "utf-8", "bad batch")}
        THEN 'deserialization'
    ELSE 'unknown' END AS poison_class
FROM {_DEAD_LETTERS}"""

WRITE_ERROR_CLASSES = f"""
SELECT letter_id, sqlstate, coalesce(class, 'unknown') AS classification, coalesce(name, error_type) AS reason
FROM {_DEAD_LETTERS} LEFT JOIN (VALUES
    ('42P01', 'schema_drift', 'undefined_table'), ('42703', 'schema_drift', 'undefined_column'),
    ('23502', 'constraint_violation', 'not_null_violation'), ('23505', 'constraint_violation', 'unique_violation'),
    ('23503', 'constraint_violation', 'foreign_key_violation'), ('23514', 'constraint_violation', 'check_violation'),
    ('22P02', 'type_mismatch', 'invalid_text_representation'), ('42804', 'type_mismatch', 'datatype_mismatch')
) AS codes(sqlstate, class, name) USING (sqlstate)
WHERE sink_name = 'postgres'"""

BROKER_DECISIONS = f"""
SELECT letter_id, backend, CASE
    WHEN {contains_any("text", "authorization", "authentication")}
        OR if(backend = 'kafka', {contains_any("text", "sasl", "security")}, {contains_any("text", "noperm", "acl")})
        THEN 'authorization'
    WHEN contains(text, 'timeout') THEN 'timeout'
    WHEN backend = 'kafka' AND ({contains_any("text", "broker", "connection", "network")}
        OR {contains_any("text", "leadernotavailable", "leader not available", "notleader", "not leader")}
        OR {contains_any("text", "requesttimedout", "request timed out")}) THEN 'connectivity'
    WHEN backend = 'redis' AND {contains_any("text", "connection", "readonly", "loading", "tryagain")}
        THEN 'connectivity'
    WHEN backend = 'kafka' AND contains(text, 'serializ') THEN 'serialization'
    ELSE 'unknown' END AS classification, {_ERROR_RESPONSE_COLUMNS}
FROM {_DEAD_LETTERS} WHERE backend IN ('kafka', 'redis')"""

DATABASE_DECISIONS = f"""
SELECT letter_id, CASE
    WHEN sqlstate LIKE '28%' THEN 'authorization'
    WHEN sqlstate LIKE '23%' THEN 'constraint_violation'
    WHEN sqlstate LIKE '22%' THEN 'type_mismatch'
    WHEN sqlstate = '57014' OR error_type = 'TimeoutError' THEN 'timeout'
    WHEN sqlstate LIKE '08%' OR sqlstate IN ('57P01', '57P02', '57P03', '40001', '40P01')
        OR {contains_any("text", "connect", "operational", "admin shutdown")} THEN 'connectivity'
    WHEN contains(text, 'timeout') THEN 'timeout'
    ELSE 'unknown' END AS classification, {_ERROR_RESPONSE_COLUMNS}
FROM {_DEAD_LETTERS} WHERE sink_name = 'postgres'"""
