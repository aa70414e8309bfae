"""Exact deduplication within a time-to-live (TTL) window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, sha2, unix_micros, when

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import any_null
from sluiceway.operators.chains import assign_spans
from sluiceway.operators.keyed import first_per_key


def content_digest(columns: Sequence[str]) -> Column:
    """Return a hex SHA-256 digest of the column values. Nulls and empty strings hash differently."""
    return sha2(js.row_to_json(columns), 256)


def mark_if_new(
    df: DataFrame,
    key: Sequence[str],
    *,
    at: str,
    ties: Sequence[str],
    ttl: timedelta,
    marks: Column | None = None,
    label: Column | None = None,
) -> DataFrame:
    """Add `is_new` and `mark`, ordering each key's rows by `at` with `ties` as tiebreakers.

    A row is new unless an earlier new row opened a deduplication window for its key less than `ttl`
    before. Duplicates do not extend the window. If `marks` is given, only new rows that satisfy it
    open one. `mark` is the row's own `label` if it is new, otherwise that of the row it duplicates.
    `label` defaults to the timestamp in epoch microseconds.
    """
    event_micros = unix_micros(at)
    ttl_micros = ttl // timedelta(microseconds=1)
    expiry_micros = (
        event_micros + ttl_micros
        if marks is None
        else when(marks, event_micros + ttl_micros).otherwise(event_micros)
    )
    spans = assign_spans(
        df,
        key,
        [at, *ties],
        position=event_micros,
        end=expiry_micros,
        label=event_micros if label is None else label,
        longest=ttl_micros,
    )
    return spans.withColumnsRenamed({"opens_span": "is_new", "span": "mark"})


def deduplicate_within_ttl(
    df: DataFrame, key: Sequence[str], *, at: str, ties: Sequence[str], ttl: timedelta
) -> DataFrame:
    """Keep the first row per key and TTL window, counting its dropped duplicates in `suppressed`.

    A row with a null key column or timestamp is always kept and never suppresses other rows.
    """
    has_null_key_or_time = any_null([*key, at])
    marked = mark_if_new(
        df.where(~has_null_key_or_time), key, at=at, ties=ties, ttl=ttl
    )
    deduplicated = first_per_key(
        marked, [*key, "mark"], [at, *ties], suppressed=count("*") - 1
    )
    return deduplicated.select(*df.columns, "suppressed").union(
        df.where(has_null_key_or_time).select("*", lit(0))
    )
