"""Sources available to a transfer configuration. Each class's fields are its options.

Every source adds a binary `record_key`, and a `record_order` that keyed sinks use to find the latest record
per key. The optional `url` identifies the system behind `path`; its password is never persisted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, from_json, struct, when

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import ColumnOrName, sort_key
from sluiceway.functions.messages import (
    entry_delivery_key,
    entry_fields,
    entry_order,
    log_delivery_key,
)
from sluiceway.functions.text import utf8_text
from sluiceway.operators.entries import deduplicate_entries
from sluiceway.operators.offsets import (
    filter_after_offsets,
    deduplicate_messages,
    get_latest_offsets,
)
from sluiceway.schemas import ENTRY_SCHEMA, DEAD_LETTER_SCHEMA, LOG_SCHEMA, LOG_ORDER
from sluiceway.sources.bucket import Bucket
from sluiceway.sources.checkpoints import SourceIdentity
from sluiceway.sources.entries import (
    filter_after_ids,
    entry_source_identity,
    get_last_ids,
)
from sluiceway.sources.keyset import KeysetSource
from sluiceway.sources.log import Subscription, to_offset_map, to_offset_dataframe
from sluiceway.sources.objects import ObjectSource
from sluiceway.sources.tables import read_table

STORED_DEAD_LETTER_SCHEMA = (
    f"letter_id BIGINT, storage_key STRING, {DEAD_LETTER_SCHEMA}"
)


class Source(Protocol):
    def identity(self) -> SourceIdentity:
        """Return the identity that associates a checkpoint with this source."""

    def read(self, start: dict | None) -> DataFrame:
        """Read the records after `start`, which is empty on the first run and None without checkpointing."""

    def position(self, records: DataFrame, start: dict) -> dict:
        """Return the position to checkpoint once `records`, read from `start`, have been delivered."""


def _records(df: DataFrame, key: Column, order_by: Sequence[ColumnOrName]) -> DataFrame:
    return df.withColumns(
        {
            "record_key": key.cast("string").cast("binary"),
            "record_order": sort_key(order_by),
        }
    )


@dataclass(frozen=True)
class LogSource:
    """Reads deduplicated messages from `topics` (all by default), keyed by message key or delivery key."""

    spark: SparkSession
    path: str
    topics: Sequence[str] = ()
    url: str | None = None
    by_delivery_key: bool = False

    def identity(self) -> SourceIdentity:
        return SourceIdentity(
            "log", self.url or self.path, {"topics": sorted(self.topics)}
        )

    def read(self, start: dict | None) -> DataFrame:
        log = read_table(self.spark, self.path, LOG_SCHEMA)
        messages = Subscription(self.topics).select(log) if self.topics else log
        if start:
            messages = filter_after_offsets(
                messages, to_offset_dataframe(self.spark, start.get("offsets", {}))
            ).select(*log.columns)
        key = log_delivery_key() if self.by_delivery_key else col("msg_key")
        return _records(deduplicate_messages(messages), key, [*LOG_ORDER, "topic"])

    def position(self, records: DataFrame, start: dict) -> dict:
        return {
            "offsets": to_offset_map(get_latest_offsets(records), start.get("offsets"))
        }


@dataclass(frozen=True)
class EntrySource:
    """Reads deduplicated entries from `stream` (all by default), keyed by `key_field` or, if unset, delivery key."""

    spark: SparkSession
    path: str
    key_field: str | None = None
    stream: str | None = None
    url: str | None = None

    def identity(self) -> SourceIdentity:
        return entry_source_identity(
            self.url or self.path, [] if self.stream is None else [self.stream]
        )

    def read(self, start: dict | None) -> DataFrame:
        entries = read_table(self.spark, self.path, ENTRY_SCHEMA)
        if self.stream is not None:
            entries = entries.where(col("stream_name") == self.stream)
        if start:
            entries = filter_after_ids(
                entries, start.get("last_ids", {}), start.get("message_id")
            )
        key = (
            entry_delivery_key()
            if self.key_field is None
            else entry_fields()[self.key_field]
        )
        return _records(
            deduplicate_entries(entries), key, [entry_order(), "stream_name"]
        )

    def position(self, records: DataFrame, start: dict) -> dict:
        if self.stream is None:
            return {"last_ids": start.get("last_ids", {}) | get_last_ids(records)}
        return {
            "message_id": get_last_ids(records).get(
                self.stream, start.get("message_id")
            )
        }


@dataclass(frozen=True)
class TableSource:
    """Reads a table. With checkpointing, `order_by` is the cursor: it must be unique, and null cursors are skipped."""

    spark: SparkSession
    path: str
    key: str
    order_by: Sequence[str]
    schema: str | None = None

    def identity(self) -> SourceIdentity:
        return SourceIdentity("table", self.path, {"cursor": list(self.order_by)})

    def read(self, start: dict | None) -> DataFrame:
        df = read_table(self.spark, self.path, self.schema)
        if start is not None:
            df = df.dropna(subset=list(self.order_by))
        if start:
            df = df.where(
                KeysetSource(df, self.path, self.order_by, unique=True).beyond(
                    start.get("cursor")
                )
            )
        return _records(df, col(self.key), self.order_by)

    def position(self, records: DataFrame, start: dict) -> dict:
        max_cursor = F.max(struct(*self.order_by))
        cursor = records.agg(
            *[max_cursor[name].cast("string").alias(name) for name in self.order_by]
        ).first()
        return start if None in tuple(cursor) else {"cursor": cursor.asDict()}


def dead_letters(spark: SparkSession, path: str) -> TableSource:
    """Return a source for a dead-letter table, keyed by storage key."""
    return TableSource(
        spark, path, "storage_key", ["letter_id"], STORED_DEAD_LETTER_SCHEMA
    )


@dataclass(frozen=True)
class JsonLinesSource:
    """Reads JSON Lines objects under `prefix` in the directory `path`, keyed by object key and line number.

    Each record holds the raw line in `value`, or its parsed fields if `schema` is set. Lines that are not JSON
    objects get a null key. Objects are read in key order, so later runs skip late arrivals with a lower key.
    """

    spark: SparkSession
    path: str
    prefix: str = ""
    schema: str | None = None

    @cached_property
    def _objects(self) -> ObjectSource:
        return ObjectSource(Bucket(self.spark, self.path), self.prefix, "jsonl", {})

    @cached_property
    def _last_key(self) -> str:
        """The maximum object key at the start of the run, taken from a listing so that empty objects are included."""
        return (
            self._objects.bucket.listing(self.prefix)
            .agg(F.max("object_key"))
            .first()[0]
            or ""
        )

    def identity(self) -> SourceIdentity:
        return self._objects.identity()

    def read(self, start: dict | None) -> DataFrame:
        lines = self._objects.numbered_lines((start or {}).get("object_key"))
        if start is not None:
            lines = lines.where(col("object_key") <= self._last_key)
        parsed = js.with_parsed(lines, "_record", utf8_text("value"))
        key = when(js.is_object("_record"), concat_ws(":", "object_key", "line_no"))
        records = _records(parsed, key, ["object_key", "line_no"]).drop("_record")
        if self.schema is None:
            return records
        typed_records = records.withColumn(
            "value", from_json("value", self.schema, js.LOSSLESS_JSON_OPTIONS)
        )
        return typed_records.select("value.*", *records.drop("value").columns)

    def position(self, records: DataFrame, start: dict) -> dict:
        return {"object_key": max(self._last_key, start.get("object_key") or "")}


SOURCES = {
    "log": LogSource,
    "entries": EntrySource,
    "table": TableSource,
    "dead_letters": dead_letters,
    "objects": JsonLinesSource,
}
