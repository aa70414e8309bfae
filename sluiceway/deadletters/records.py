"""Build dead letters from failed messages and rows, and convert between dead-letter formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    from_json,
    lit,
    nullif,
    sha2,
    struct,
    transform,
    transform_values,
)

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import first_match, named, record
from sluiceway.functions.failures import poison_class, write_error_class
from sluiceway.functions.messages import (
    entry_delivery_key,
    entry_fields,
    log_delivery_key,
)
from sluiceway.functions.text import (
    PORTABLE_BYTES,
    iso_timestamp,
    mask_password,
    null_if_empty,
    to_portable_bytes,
    from_portable_bytes,
    text_or_hex,
)
from sluiceway.schemas import DEAD_LETTER_FIELDS, DEAD_LETTER_JSON_FIELDS

# Schema of the `record` field for dead letters built from log messages.
POISON_RECORD_SCHEMA = f"""
    topic STRING, partition INT, offset BIGINT, key {PORTABLE_BYTES}, value {PORTABLE_BYTES},
    headers ARRAY<STRUCT<key: STRING, value: {PORTABLE_BYTES}>>, timestamp TIMESTAMP, timestamp_type INT"""

OPTIONAL_FIELDS = ["source_name", "middleware", "sink_name", "max_attempts"]


def is_replayable() -> Column:
    """Return whether a dead letter has attempts left. A null `max_attempts` means unlimited retries."""
    return col("max_attempts").isNull() | (col("attempt") < col("max_attempts"))


def build_dead_letters(
    failed_df: DataFrame, storage_key: Column, **fields: object
) -> DataFrame:
    """Build one dead letter per row from `fields`, given as columns or literals.

    `created_at` defaults to the current timestamp, `attempt` to 0 and all other fields to null.
    """
    fields = {"created_at": current_timestamp(), "attempt": 0, **fields}
    values = {
        name: lit(fields.get(name)).cast(data_type)
        for name, data_type in DEAD_LETTER_FIELDS.items()
    }
    return failed_df.select(storage_key.alias("storage_key"), *named(values))


def build_message_dead_letters(
    failed_df: DataFrame,
    *,
    job_name: str,
    stage: str,
    policy: str,
    max_attempts: int | None = None,
) -> DataFrame:
    """Build dead letters for log messages with an `error`, keyed by delivery key and preserving the raw bytes."""
    position = {"topic": "topic", "partition": "partition_no", "offset": "log_offset"}
    headers = transform(
        array_compact("headers"),
        lambda header: record(
            key=header["header_key"], value=to_portable_bytes(header["header_value"])
        ),
    )
    message = js.to_json_object(
        **position,
        key=to_portable_bytes("msg_key"),
        value=to_portable_bytes("msg_value"),
        headers=coalesce(headers, array()),
        timestamp="msg_ts",
        timestamp_type="ts_type",
    )
    source = {
        "source_name": "kafka",
        "source_checkpoint": js.to_json_object(
            **position, offsets=array(record(**position))
        ),
    }
    return _build_decode_dead_letters(
        failed_df,
        log_delivery_key(),
        message,
        policy,
        job_name=job_name,
        stage=stage,
        max_attempts=max_attempts,
        **source,
    )


def build_entry_dead_letters(
    failed_df: DataFrame, *, group: str, policy: str, max_attempts: int | None = None
) -> DataFrame:
    """Build dead letters from the id and fields of stream entries with an `error`. Non-UTF-8 values are hex-encoded."""
    position = {
        "stream": "stream_name",
        "group": lit(group),
        "message_id": "message_id",
    }
    entry = js.to_json_object(
        **position,
        fields=transform_values(entry_fields(), lambda _, value: text_or_hex(value)),
    )
    source = {
        "source_name": "redis",
        "source_checkpoint": js.to_json_object(**position),
    }
    routing = {
        "job_name": f"redis:{group}",
        "stage": "redis_deserialize",
        "max_attempts": max_attempts,
    }
    return _build_decode_dead_letters(
        failed_df, entry_delivery_key(), entry, policy, **routing, **source
    )


def _build_decode_dead_letters(
    failed_df: DataFrame, key: Column, content: Column, policy: str, **fields: object
) -> DataFrame:
    poison_details = record(
        classification=poison_class("error.error_type", "error.error_message"),
        policy=lit(policy),
    )
    return build_dead_letters(
        failed_df,
        key,
        run_id=key,
        error_type=col("error.error_type"),
        error_message=col("error.error_message"),
        record=content,
        original_record=content,
        details=js.to_json_object(poison=poison_details),
        **fields,
    )


def parse_poison_record() -> Column:
    """Parse the poison message in `record`, leaving binary fields in their portable encoding."""
    return from_json("record", POISON_RECORD_SCHEMA, js.LOSSLESS_JSON_OPTIONS)


def restore_messages(dlq_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Reconstruct the original log messages from poison dead letters, passing through `extra_columns`."""
    message = col("_message")
    headers = transform(
        message["headers"],
        lambda header: record(
            header_key=header["key"], header_value=from_portable_bytes(header["value"])
        ),
    )
    return dlq_df.withColumn("_message", parse_poison_record()).select(
        message["topic"].alias("topic"),
        message["partition"].alias("partition_no"),
        message["offset"].alias("log_offset"),
        from_portable_bytes(message["key"]).alias("msg_key"),
        from_portable_bytes(message["value"]).alias("msg_value"),
        headers.alias("headers"),
        message["timestamp"].alias("msg_ts"),
        message["timestamp_type"].alias("ts_type"),
        *extra_columns,
    )


def build_rejected_row_dead_letters(
    rejected_df: DataFrame,
    columns: Sequence[str],
    target: str,
    *,
    identity: Sequence[str],
    job_name: str,
    run_id: str,
) -> DataFrame:
    """Build dead letters for rejected rows with a `sqlstate` and `reason`, serializing `columns` as the record.

    The storage key includes the `identity` columns and a hash of the row and the `target` address, so keys are
    stable across reruns and do not collide across different rows or targets.
    """
    digest = sha2(
        js.to_json_object(target=mask_password(lit(target)), row=struct(*columns)), 256
    ).substr(1, 32)
    return build_dead_letters(
        rejected_df,
        concat_ws(":", lit(job_name), *identity, digest),
        job_name=job_name,
        run_id=run_id,
        stage="postgres_sink_flush",
        error_type="WriteRefused",
        error_message=concat(lit("the table refused the write: "), "reason"),
        record=js.row_to_json(columns),
        details=js.to_json_object(
            sqlstate="sqlstate",
            classification=write_error_class("sqlstate"),
            reason="reason",
        ),
        sink_name="postgres",
    )


def extract_sqlstate(details_col: str = "details") -> Column:
    """Extract the SQLSTATE from a dead letter's details, or null if absent."""
    return js.string_at(js.parse(details_col), "sqlstate")


def to_text_fields(dlq_df: DataFrame) -> DataFrame:
    """Serialize all sixteen fields as non-null strings, for stores that only support strings."""

    def serialize_field(name: str) -> Column:
        if name in DEAD_LETTER_JSON_FIELDS:
            return btrim(js.to_embeddable_json(name), lit(" \t\r\n"))
        return (
            iso_timestamp(name)
            if name == "created_at"
            else coalesce(col(name).cast("string"), lit(""))
        )

    return dlq_df.withColumns(
        {name: serialize_field(name) for name in DEAD_LETTER_FIELDS}
    )


def from_text_fields(dlq_df: DataFrame) -> DataFrame:
    """Deserialize the output of `to_text_fields`. Text that was not valid JSON is returned as a JSON string."""

    def deserialize_field(name: str, data_type: str) -> Column:
        if name in DEAD_LETTER_JSON_FIELDS:
            return nullif(col(name), lit("null"))
        return (null_if_empty(name) if name in OPTIONAL_FIELDS else col(name)).cast(
            data_type
        )

    return dlq_df.withColumns(
        {
            name: deserialize_field(name, data_type)
            for name, data_type in DEAD_LETTER_FIELDS.items()
        }
    )


def content_kind(json_col: str) -> Column:
    """Classify a JSON field as `null` (including empty), `json` (any other valid JSON) or `raw` text."""
    is_null_or_empty = col(json_col).isNull() | col(json_col).rlike(
        r"\A([ \t\r\n]*null[ \t\r\n]*)?\z"
    )
    return first_match(
        [(is_null_or_empty, "null"), (js.is_valid(json_col), "json")], otherwise="raw"
    )
