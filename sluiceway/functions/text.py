"""Text and byte conversions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    date_format,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    struct,
    try_validate_utf8,
    unbase64,
    url_encode,
    when,
)

from sluiceway.functions.columns import ColumnOrName, any_of, column

PORTABLE_BYTES = "STRUCT<encoding: STRING, data: STRING>"


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(column(data).cast("string"))


def text_or_hex(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, falling back to lowercase hex if they are invalid."""
    return coalesce(utf8_text(data), lower(F.hex(data)))


def base64_line(data: ColumnOrName) -> Column:
    """Encode bytes as standard padded base64, without the line breaks that Spark inserts."""
    return replace(base64(data), lit("\r\n"), lit(""))


def to_portable_bytes(data: ColumnOrName) -> Column:
    """Encode bytes as a struct of `encoding` and `data` that is safe for text columns and JSON documents.

    Valid UTF-8 is kept as text unless it contains NUL, which databases reject. Anything else is base64-encoded.
    """
    data = column(data)
    text = data.cast("string")
    is_safe_text = is_valid_utf8(text) & ~text.contains("\x00")
    text_struct = struct(lit("utf-8"), text)
    base64_struct = struct(lit("base64"), base64_line(data))
    return (
        when(is_safe_text, text_struct)
        .when(data.isNotNull(), base64_struct)
        .cast(PORTABLE_BYTES)
    )


def from_portable_bytes(encoded: Column) -> Column:
    """Decode a struct produced by `to_portable_bytes`."""
    data = encoded["data"]
    return when(encoded["encoding"] == "base64", unbase64(data)).otherwise(
        data.cast("binary")
    )


def parse_strict_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer; return null for any other text."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return any_of(text.contains(substring) for substring in substrings)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(column(text), lit(""))


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text per RFC 3986, which differs from Spark's form encoding in three characters."""
    encoded = url_encode(text)
    for form_encoded, rfc_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(rfc_encoded))
    return encoded


def mask_password(url: ColumnOrName) -> Column:
    """Replace the password in the URL's authority with `***`."""
    return regexp_replace(url, r"(?s)\A((?>.*?://)[^/?#:]*+:)[^/?#]*@", "$1***@")


def iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting microseconds when they are zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"),
        lit(".000000"),
        lit(""),
    )
