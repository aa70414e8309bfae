"""Event-sourced dead-letter log: `put` and `delete` events per storage key determine which entries are live."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    lit,
    nullif,
    sha2,
    to_json,
    try_add,
    try_parse_json,
    when,
    zeroifnull,
)

from sluiceway.deadletters.encryption import Encryption
from sluiceway.deadletters.records import is_replayable
from sluiceway.deadletters.redaction import Redaction
from sluiceway.deadletters.stores import IDENTITY_COLUMNS, Protection, select_page
from sluiceway.execution import materialize, observe_metrics
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import first_match, named, record, with_computed
from sluiceway.functions.messages import text_headers
from sluiceway.functions.text import iso_timestamp, null_if_empty, utf8_text
from sluiceway.operators.keyed import last_per_key
from sluiceway.operators.routing import Route
from sluiceway.schemas import (
    DEAD_LETTER_FIELDS,
    DEAD_LETTER_JSON_FIELDS,
    LOG_ORDER,
    LOG_POSITION,
)
from sluiceway.sinks.log import StoredLog
from sluiceway.sinks.table import Batch, KeyedTable

# String payload fields that are decoded for every event because readers filter on them.
SUMMARY_FIELDS = ["job_name", "run_id", "stage", "error_type"]


def _with_message_format(messages_df: DataFrame) -> DataFrame:
    parsed_df = js.with_parsed(messages_df, "_event", utf8_text("msg_value"))
    fields_df = with_computed(
        parsed_df,
        _op=js.string_at("_event", "op"),
        _key=js.string_at("_event", "storage_key"),
    )
    format_rules = [
        (~js.is_object("_event"), "unreadable"),
        (js.member("_event", "op").isNull(), "legacy"),
        (col("_op").isNull() | col("_key").isNull(), "unreadable"),
        (js.member("_event", "payload_encoding").isNotNull(), "encrypted"),
    ]
    return with_computed(
        fields_df, form=first_match(format_rules, otherwise="envelope")
    )


def _derive_payload_key(payload_col: str) -> Column:
    """Derive a human-readable key for a legacy payload. Keys match if and only if the payloads are equal as JSON."""
    parts = [
        coalesce(js.string_at(payload_col, name), lit("")) for name in IDENTITY_COLUMNS
    ]
    return concat_ws(":", *parts, sha2(js.canonicalize(utf8_text("msg_value")), 256))


def decode_events(
    messages_df: DataFrame, encryption: Encryption | None = None
) -> DataFrame:
    """Decode each message into its `form`, `op`, key and dead-letter summary fields.

    `form` is `envelope`, `encrypted`, `legacy` (a payload with no envelope, treated as a put with a
    content-derived key) or `unreadable`. `letter_key` is null if the event cannot be applied,
    including encrypted events that `encryption` cannot decrypt.
    """
    events_df = _with_message_format(messages_df)
    is_legacy, is_envelope, is_encrypted = (
        col("form") == form for form in ("legacy", "envelope", "encrypted")
    )

    plaintext = lit(None).cast("string")
    if encryption:
        ciphertext = js.string_at("_event", "payload_ciphertext")
        plaintext = when(
            is_encrypted, encryption.decrypted(messages_df.sparkSession, ciphertext)
        )
    payload = first_match(
        [(is_legacy, col("_event")), (is_envelope, js.member("_event", "payload"))],
        js.parse("clear_payload"),
    )
    events_df = with_computed(
        events_df.withColumn("clear_payload", plaintext), _payload=payload
    )

    has_letter = js.is_object("_payload")
    decoded_columns = {
        "op": when(is_legacy, "put").when(is_envelope | is_encrypted, col("_op")),
        "storage_key": when(is_envelope | is_encrypted, col("_key")),
        "derived_key": when(is_legacy, _derive_payload_key("_payload")),
        "has_letter": has_letter,
        **{name: js.string_at("_payload", name) for name in SUMMARY_FIELDS},
        "created_at_text": js.string_at("_payload", "created_at"),
        "attempt": when(has_letter, zeroifnull(js.integer_at("_payload", "attempt"))),
        "max_attempts": js.integer_at("_payload", "max_attempts"),
    }
    events_df = with_computed(events_df, **decoded_columns).select(
        *messages_df.columns, "form", "clear_payload", *decoded_columns
    )
    is_undecryptable = is_encrypted & col("clear_payload").isNull()
    return events_df.withColumn(
        "letter_key", when(~is_undecryptable, coalesce("storage_key", "derived_key"))
    )


def is_live_event() -> Column:
    """Return whether a key is live, assuming this is its latest event."""
    return (col("op") != "delete") & col("has_letter")


def get_live_events(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each live key."""
    keyed_df = events_df.where(col("letter_key").isNotNull()).drop(
        "msg_key", "headers", "msg_ts", "ts_type"
    )
    return last_per_key(keyed_df, ["letter_key"], LOG_ORDER).where(is_live_event())


def extract_dead_letters(events_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract all sixteen dead-letter fields from decoded events, along with their keys and log positions."""
    outer_df = with_computed(
        events_df,
        _outer=js.compact_members(coalesce("clear_payload", utf8_text("msg_value"))),
    )
    nested_fields = when(
        col("form") == "envelope", js.compact_members(col("_outer")["payload"])
    )
    payload_df = with_computed(outer_df, _texts=nested_fields.otherwise(col("_outer")))

    def extract_field(name: str, data_type: str) -> Column:
        if name in events_df.columns:
            return col(name)
        text = nullif(col("_texts")[name], lit("null"))
        return (
            text
            if name in DEAD_LETTER_JSON_FIELDS
            else js.as_string(try_parse_json(text)).try_cast(data_type)
        )

    fields = {
        name: extract_field(name, data_type)
        for name, data_type in DEAD_LETTER_FIELDS.items()
    }
    return payload_df.select(
        *LOG_POSITION, "letter_key", "storage_key", *extra_columns, *named(fields)
    )


def with_letter_keys(dlq_df: DataFrame, unique_col: str) -> DataFrame:
    """Add `letter_key`, using the storage key if present and otherwise generating one with `unique_col`."""
    suffix = sha2(js.row_to_json([unique_col, *DEAD_LETTER_FIELDS]), 256).substr(1, 32)
    fallback_key = concat_ws(
        ":", "job_name", "run_id", "stage", iso_timestamp("created_at"), suffix
    )
    return dlq_df.withColumn(
        "letter_key", coalesce(null_if_empty("storage_key"), fallback_key)
    )


class DeadLetterLog:
    """Publishes, replays and acknowledges dead letters on one topic of a stored log."""

    def __init__(self, log: StoredLog, topic: str, protection: Protection = None):
        self.log = log
        self.topic = topic
        self.redaction = protection if isinstance(protection, Redaction) else None
        self.encryption = protection if isinstance(protection, Encryption) else None

    def put(
        self,
        dlq_df: DataFrame,
        order_by: Sequence[str] = (),
        extra_headers: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> dict:
        """Append a put event for each dead letter, keyed by `letter_key`. Duplicate keys require `order_by`."""
        if self.redaction:
            dlq_df = self.redaction.protect(dlq_df)
        scalar_fields = {
            name: col(name)
            for name in DEAD_LETTER_FIELDS
            if name not in DEAD_LETTER_JSON_FIELDS
        }
        payload = js.append_members(
            js.to_json_object(
                **{**scalar_fields, "created_at": iso_timestamp("created_at")}
            ),
            **{name: js.to_embeddable_json(name) for name in DEAD_LETTER_JSON_FIELDS},
        )
        metadata = {"op": lit("put"), "storage_key": col("letter_key")}
        if self.encryption:
            envelope = js.to_json_object(
                **metadata, **self.encryption.envelope(dlq_df.sparkSession, payload)
            )
        else:
            envelope = js.append_members(js.to_json_object(**metadata), payload=payload)
        route = self._route(
            "put", envelope, ["job_name", "stage", "error_type", *extra_headers]
        )
        return self.log.send(route.messages(dlq_df, order_by), order_by, batch)

    def acknowledge(self, dlq_df: DataFrame) -> dict:
        """Append a delete event for each `letter_key`."""
        envelope = to_json(record(op=lit("delete"), storage_key="letter_key"))
        return self.log.send(self._route("delete", envelope, []).messages(dlq_df))

    def live(self) -> DataFrame:
        """Return all dead letters that have not been deleted since their latest put."""
        return extract_dead_letters(self._live_events())

    def page(
        self,
        *,
        job_name: str | None = None,
        stage: str | None = None,
        limit: int | None = None
    ) -> DataFrame:
        """Return a page of matching live dead letters, least recently updated first."""
        page_df = select_page(
            self._live_events(), LOG_ORDER, job_name=job_name, stage=stage, limit=limit
        )
        return extract_dead_letters(page_df, "page_pos")

    def replay(
        self,
        target: KeyedTable,
        *,
        job_name: str | None = None,
        stage: str | None = None,
        limit: int | None = None
    ) -> tuple[DataFrame, dict]:
        """Replay a page of dead letters into `target`. Those with no attempts left count toward `limit` but are skipped.

        Incremented attempt counts are logged before delivery, and delete events after it. Returns the
        replayed dead letters and the replay metrics.
        """
        page_df, metrics = observe_metrics(
            self.page(job_name=job_name, stage=stage, limit=limit),
            replayed=count_if(is_replayable()),
            held_back=count_if(~is_replayable()),
        )
        replayed_df = (
            materialize(page_df)
            .where(is_replayable())
            .withColumn("attempt", try_add("attempt", lit(1)))
        )
        self.put(replayed_df)
        target.upsert(
            replayed_df.select("letter_key", "job_name", "stage", "record", "attempt"),
            ["attempt"],
        )
        self.acknowledge(replayed_df)
        return replayed_df, metrics.get

    def _live_events(self) -> DataFrame:
        return get_live_events(
            decode_events(
                self.log.read().where(col("topic") == self.topic), self.encryption
            )
        )

    def _route(self, op: str, envelope: Column, header_columns: Sequence[str]) -> Route:
        headers = text_headers(
            dlq_operation=lit(op),
            dlq_storage_key="letter_key",
            **{name: name for name in header_columns},
        )
        return Route(
            self.topic,
            envelope,
            key=col("letter_key"),
            headers=headers,
            timestamp=current_timestamp(),
        )
