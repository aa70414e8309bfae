"""Delivery keys and content accessors for log messages and stream entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat_ws,
    encode,
    get,
    lit,
    reverse,
    size,
    substring_index,
)

from sluiceway.functions.columns import ColumnOrName, column, structs_to_map, record
from sluiceway.functions.text import utf8_text
from sluiceway.schemas import ENTRY_POSITION, LOG_POSITION


def log_delivery_key() -> Column:
    """Build the `topic:partition:offset` key, which is stable across redeliveries of a message."""
    return concat_ws(":", *LOG_POSITION)


def header_text(key: str) -> Column:
    """Return the first header with this key as text, or null if it is missing, null or invalid UTF-8."""
    position = array_position("headers.header_key", key).cast("int")
    return utf8_text(get("headers.header_value", position - 1))


def text_headers(**values: ColumnOrName) -> Column:
    """Build message headers from values encoded as UTF-8 text, skipping nulls."""
    headers = [
        record(
            header_key=lit(key),
            header_value=encode(column(text).cast("string"), "UTF-8"),
        )
        for key, text in values.items()
    ]
    return F.filter(array(*headers), lambda header: header["header_value"].isNotNull())


def entry_delivery_key() -> Column:
    """Build the `stream:id` key, which is stable across reads of an entry."""
    return concat_ws(":", *ENTRY_POSITION)


def entry_order(message_id: ColumnOrName = "message_id") -> Column:
    """Parse a `milliseconds-sequence` entry ID into a numeric sort key."""
    return record(
        millis=substring_index(message_id, "-", 1).cast("bigint"),
        sequence=substring_index(message_id, "-", -1).cast("bigint"),
    )


def entry_fields() -> Column:
    """Return an entry's fields as a map from name to bytes, keeping the last value for duplicate names."""
    return structs_to_map("entry_fields", "field_name", "field_value")


def entry_text(name: str) -> Column:
    """Return the last field with this name as text, or null if it is missing or invalid UTF-8."""
    position_from_end = array_position(reverse("entry_fields.field_name"), name).cast(
        "int"
    )
    return utf8_text(
        get("entry_fields.field_value", size("entry_fields") - position_from_end)
    )
