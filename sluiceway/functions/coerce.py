"""Conversion of loosely typed JSON values to warehouse column types.

Every conversion returns null for an incompatible value. There are no implicit casts: a quoted
number is not a number, 1 is not a boolean, and a timestamp is not a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import integer_divide

DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP = rf"{DATE}(?:[T ]{HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{HOUR_MINUTE})?)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def epoch_days(value: Column) -> Column:
    """Convert a valid YYYY-MM-DD date to days since the Unix epoch. Integers pass through unchanged."""
    date = _null_unless_matches(js.as_string(value), DATE).try_cast("date")
    return coalesce(js.as_integer(value), unix_date(date))


def epoch_micros(value: Column) -> Column:
    """Convert an ISO date or timestamp (UTC unless it has an offset) to epoch microseconds. Integers pass through."""
    text = _null_unless_matches(js.as_string(value), TIMESTAMP)
    # Apply the offset manually because Spark's parser only supports offsets up to 18 hours.
    local_timestamp = regexp_replace(text, rf"(Z|[+-]{HOUR_MINUTE})\z", "").try_cast(
        "timestamp"
    )
    offset = regexp_extract(text, rf"[+-]{HOUR_MINUTE}\z", 0)
    hhmm = zeroifnull(replace(offset, lit(":")).try_cast("bigint"))
    offset_minutes = integer_divide(hhmm, 100) * 60 + hhmm % 100
    return coalesce(
        js.as_integer(value), unix_micros(local_timestamp) - offset_minutes * 60_000_000
    )


def decimal_text(value: Column, written: Column) -> Column:
    """Return a decimal string or JSON integer as text, preserving full precision."""
    return coalesce(
        _null_unless_matches(js.as_string(value), DECIMAL_PATTERN),
        _null_unless_matches(written, "-?[0-9]+"),
    )


def json_text(value: Column, written: Column) -> Column:
    """Return a string unchanged if it contains valid JSON, or the JSON text of a non-string value."""
    text = js.as_string(value)
    return coalesce(written, when(js.is_valid(text), text))


def geography_text(value: Column, written: Column) -> Column:
    """Return the text of a WKT or GeoJSON string, or of a GeoJSON object or array."""
    return coalesce(js.as_string(value), when(written.rlike(r"\A[\[{]"), written))


# Converter for each warehouse type. `written` is the value's JSON text, or null if the value is a string.
CONVERSIONS = {
    "STRING": lambda value, written: coalesce(js.as_string(value), written),
    "BYTES": lambda value, written: js.as_string(value).cast("binary"),
    "BOOL": lambda value, written: js.as_boolean(value),
    "INT64": lambda value, written: js.as_integer(value),
    "FLOAT64": lambda value, written: js.as_number(value),
    "DATE": lambda value, written: epoch_days(value),
    "TIMESTAMP": lambda value, written: epoch_micros(value),
    "DATETIME": lambda value, written: js.as_string(value),
    "TIME": lambda value, written: js.as_string(value),
    "NUMERIC": decimal_text,
    "BIGNUMERIC": decimal_text,
    "JSON": json_text,
    "GEOGRAPHY": geography_text,
}


def convert(
    value: Column, written: Column, field_type: str, repeated: bool = False
) -> Column:
    """Convert a value to a warehouse type. A repeated field requires an array in which every element converts."""
    converter = CONVERSIONS[field_type]
    if not repeated:
        return converter(value, written)
    items = transform(
        js.elements(value), lambda item: converter(item, js.non_string_text(item))
    )
    return when(forall(items, lambda item: item.isNotNull()), items)
