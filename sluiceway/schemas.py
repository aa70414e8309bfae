"""Schemas of the records that the library reads and writes."""

# A message in a partitioned log. Rows with the same topic, partition and offset are duplicate deliveries.
LOG_SCHEMA = """
    topic STRING, partition_no INT, log_offset BIGINT, msg_key BINARY, msg_value BINARY,
    headers ARRAY<STRUCT<header_key: STRING, header_value: BINARY>>, msg_ts TIMESTAMP, ts_type INT"""
LOG_PARTITION = ["topic", "partition_no"]
LOG_POSITION = ["topic", "partition_no", "log_offset"]
# Sort order that determines the latest message in a topic, even when a key spans multiple partitions.
LOG_ORDER = ["log_offset", "partition_no"]

# An entry in an append-only stream, and its consumer group events.
ENTRY_SCHEMA = """
    stream_name STRING, message_id STRING,
    entry_fields ARRAY<STRUCT<field_name: STRING, field_value: BINARY>>"""
ENTRY_POSITION = ["stream_name", "message_id"]
ENTRY_EVENT_SCHEMA = """
    stream_name STRING, group_name STRING, message_id STRING, event_kind STRING, consumer STRING,
    event_at TIMESTAMP"""

# The sixteen fields of a dead-letter record, and the subset stored as JSON strings.
DEAD_LETTER_FIELDS = {
    "job_name": "STRING",
    "run_id": "STRING",
    "stage": "STRING",
    "error_type": "STRING",
    "error_message": "STRING",
    "record": "STRING",
    "original_record": "STRING",
    "processed_record": "STRING",
    "source_name": "STRING",
    "source_checkpoint": "STRING",
    "details": "STRING",
    "middleware": "STRING",
    "sink_name": "STRING",
    "created_at": "TIMESTAMP",
    "attempt": "INT",
    "max_attempts": "INT",
}
DEAD_LETTER_JSON_FIELDS = [
    "record",
    "original_record",
    "processed_record",
    "source_checkpoint",
    "details",
]
DEAD_LETTER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DEAD_LETTER_FIELDS.items()
)

# An operation on a key-value state store with expiration.
STATE_CALL_SCHEMA = """
    seq BIGINT, op STRING, state_key STRING, new_value STRING, expires_at TIMESTAMP,
    expected STRUCT<old_value: STRING, old_expires_at: TIMESTAMP>, op_at TIMESTAMP"""

REGISTRY_SCHEMA = "schema_id BIGINT, subject STRING, version_no INT, schema_type STRING, schema_text STRING"

STORED_OBJECT_SCHEMA = "object_key STRING, body BINARY, modified_at TIMESTAMP"

# The report for a single run of a scheduled job.
RUN_REPORT_SCHEMA = """
    run_no BIGINT, job_name STRING, started_at TIMESTAMP, source_kind STRING, source_url STRING,
    config STRING, mismatch_policy STRING, cron STRING, time_zone STRING, saved_checkpoint STRING,
    positions ARRAY<STRUCT<
        topic: STRING, partition_no: INT, current_offset: BIGINT, committed_offset: BIGINT,
        processed_offset: BIGINT, committable_offset: BIGINT, end_offset: BIGINT, revoked: BOOLEAN>>,
    metrics ARRAY<STRUCT<metric: STRING, reading: DOUBLE>>,
    latencies ARRAY<STRUCT<operation: STRING, outcome: STRING, duration_s: DOUBLE>>,
    serializer STRUCT<subject: STRING, schema_type: STRING, schema_text: STRING, register_mode: STRING>"""

# A language model request and its batch result.
PROMPT_SCHEMA = """
    prompt_id BIGINT, batch_id BIGINT, custom_id STRING, model_name STRING, system_text STRING,
    prompt_text STRING, reply_mode STRING, cache_prompt BOOLEAN, cache_system BOOLEAN,
    asked_at TIMESTAMP, embedding ARRAY<FLOAT>"""
COMPLETION_SCHEMA = """
    batch_id BIGINT, custom_id STRING, result_type STRING, error_text STRING, stop_reason STRING,
    blocks ARRAY<STRUCT<block_type: STRING, block_text: STRING, tool_input: STRING>>,
    input_tokens BIGINT, cache_read_input_tokens BIGINT, cache_creation_input_tokens BIGINT,
    output_tokens BIGINT"""
