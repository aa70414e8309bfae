"""Strict JSON parsing built on Spark's VARIANT type.

Spark's built-in readers are permissive: they ignore trailing text and cast "12" to 12. Detecting
poison records requires strict validation, so these accessors return a value only if it has
exactly the requested JSON type, and SQL null otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    is_variant_null,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    transform_keys,
    transform_values,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.functions.columns import ColumnOrName, column, record, with_computed
from sluiceway.functions.json_limits import (
    limit_depth,
    restore_subtrees,
    rewrite_within_limits,
)

# Options that make `to_json` and `from_json` preserve nulls and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def _sealed(text: Column) -> Column:
    """Parse `[text, checksum]`. The checksum is the second element only if the text is exactly one value."""
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def _checksum_matches(wrapped: ColumnOrName, text: ColumnOrName) -> Column:
    return try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def is_valid(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one JSON value; false for null input."""
    return (
        _checksum_matches(_sealed(column(text)), text)
        | rewrite_within_limits(column(text)).isNotNull()
    )


def parse(text: ColumnOrName) -> Column:
    """Parse JSON text, returning null if invalid. Prefer `with_parsed` when the result is used repeatedly."""
    text = column(text)
    return try_parse_json(
        when(_checksum_matches(_sealed(text), text), text).otherwise(
            rewrite_within_limits(text)
        )
    )


def with_parsed(df: DataFrame, name: str, text: ColumnOrName) -> DataFrame:
    """Add column `name` with the parsed JSON value, or null if invalid, parsing each row only once."""
    wrapped_df = df.withColumn("_text", column(text)).withColumn(
        "_sealed", _sealed(col("_text"))
    )
    value = when(
        _checksum_matches("_sealed", "_text"),
        try_variant_get("_sealed", "$[0]", "variant"),
    )
    fallback_value = try_parse_json(rewrite_within_limits(col("_text")))
    return with_computed(wrapped_df, **{name: value.otherwise(fallback_value)}).drop(
        "_text", "_sealed"
    )


def members(value: ColumnOrName) -> Column:
    """Return the members of a JSON object as a map."""
    return try_variant_get(value, "$", "map<string,variant>")


def member(value: ColumnOrName, name: str) -> Column:
    """Return the value for a key, or SQL null if the key is missing. JSON nulls are preserved."""
    if name.isidentifier():
        return try_variant_get(value, f"$.{name}", "variant")
    return try_element_at(members(value), lit(name))


def elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: ColumnOrName) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_null(value: ColumnOrName) -> Column:
    """Return whether the value is SQL null or JSON null."""
    return column(value).isNull() | is_variant_null(value)


def as_string(value: ColumnOrName) -> Column:
    return when(schema_of_variant(value) == "STRING", column(value).try_cast("string"))


def as_integer(value: ColumnOrName) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", column(value).try_cast("bigint"))


def as_number(value: ColumnOrName) -> Column:
    """Return any JSON number as a double."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        column(value).try_cast("double"),
    )


def as_boolean(value: ColumnOrName) -> Column:
    return when(
        schema_of_variant(value) == "BOOLEAN", column(value).try_cast("boolean")
    )


def as_type(value: ColumnOrName, sql_type: str) -> Column:
    """Convert the value to a SQL type, using Spark's cast rules for types with no JSON equivalent."""
    strict_accessors = {
        "string": as_string,
        "bigint": as_integer,
        "int": as_integer,
        "double": as_number,
        "boolean": as_boolean,
    }
    return strict_accessors.get(sql_type, column)(value).try_cast(sql_type)


def string_at(value: ColumnOrName, name: str) -> Column:
    return as_string(member(value, name))


def integer_at(value: ColumnOrName, name: str) -> Column:
    return as_integer(member(value, name))


def non_string_text(value: Column) -> Column:
    """Serialize a value to JSON, returning null for strings and nulls."""
    return when(~is_null(value) & as_string(value).isNull(), to_json(value))


def to_json_object(**fields: ColumnOrName) -> Column:
    """Serialize SQL values as a compact JSON object, including nulls."""
    return to_json(record(**fields), LOSSLESS_JSON_OPTIONS)


def row_to_json(column_names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object."""
    return to_json(struct(*column_names), LOSSLESS_JSON_OPTIONS)


def to_json_string(text: ColumnOrName) -> Column:
    """Encode text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def lowercase_escapes(text: Column) -> Column:
    """Lowercase the hex digits of control character escapes in `to_json` output to match most JSON writers."""
    lowercased = text
    for digit in "ABCDEF":
        lowercased = regexp_replace(
            lowercased, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return when(text.contains("\\u00"), lowercased).otherwise(text)


def append_members(non_empty_object: Column, **fields: Column) -> Column:
    """Append already serialized members to a JSON object, skipping SQL nulls."""
    prefix = regexp_replace(non_empty_object, r"\}\z", "")
    pairs = [concat(lit(f'"{name}":'), text) for name, text in fields.items()]
    return concat(concat_ws(",", prefix, *pairs), lit("}"))


def to_embeddable_json(text: ColumnOrName) -> Column:
    """Make JSON text safe to embed: null or empty input becomes `null`, and malformed JSON becomes a string."""
    text = column(text)
    return (
        when(text.isNull() | (text == ""), "null")
        .when(is_valid(text), text)
        .otherwise(to_json_string(text))
    )


def _quote_numbers(text: ColumnOrName) -> Column:
    """Convert numbers to tagged strings to avoid precision loss when parsing: 1.50 -> "1.50|", "a" -> "|a"."""
    return regexp_replace(text, rf'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+)', '"$2|$1"')


def _parse_with_quoted_numbers(valid_text: ColumnOrName) -> Column:
    return coalesce(
        try_parse_json(_quote_numbers(valid_text)),
        try_parse_json(rewrite_within_limits(_quote_numbers(valid_text))),
    )


def _unquote_numbers(text: Column) -> Column:
    return regexp_replace(
        restore_subtrees(text), rf'"([-0-9][^|]*+)\|"|(")\|({_STRING_BODY}")', "$1$2$3"
    )


def compact(valid_text: ColumnOrName) -> Column:
    """Minify JSON and sort its keys, preserving number literals exactly."""
    return _unquote_numbers(to_json(_parse_with_quoted_numbers(valid_text)))


def canonicalize(valid_text: ColumnOrName) -> Column:
    """Return an exact equality key for JSON, ignoring key order, whitespace, escaping and number formatting."""

    def normalize_leading_number(part: Column, index: Column) -> Column:
        number = substring_index(part, "|", 1)
        suffix = substr(part, length(number) + 1)
        return when(index == 0, part).otherwise(
            concat(_normalize_number(number), suffix)
        )

    parts = split(
        to_json(_parse_with_quoted_numbers(valid_text)), r'(?<!\\)"(?=[-0-9])'
    )
    return array_join(transform(parts, normalize_leading_number), '"')


def _normalize_number(number: Column) -> Column:
    """Normalize to sign, significant digits and exponent: 1.50 and 15e-1 become `15e-1`, and any zero `0`."""
    fraction, raw_exponent = (
        regexp_extract(number, pattern, 1) for pattern in (r"\.([0-9]+)", "[eE](.*)")
    )
    padded = ltrim(translate(regexp_extract(number, "[0-9.]+", 0), ".", ""), lit("0"))
    digits = rtrim(padded, lit("0"))
    sign = when(number.startswith("-"), "-").otherwise("")
    shift = length(padded) - length(digits) - length(fraction)
    exponent = (
        when(raw_exponent == "", 0).otherwise(raw_exponent.try_cast("decimal(36, 0)"))
        + shift
    )
    return when(digits == "", "0").otherwise(
        coalesce(concat(sign, digits, lit("e"), exponent), number)
    )


def compact_members(valid_text: ColumnOrName) -> Column:
    """Return a map from each object key to the `compact` JSON text of its value."""
    quoted_members = members(_parse_with_quoted_numbers(valid_text))
    member_texts = transform_values(
        quoted_members, lambda _, value: _unquote_numbers(to_json(value))
    )
    return transform_keys(member_texts, lambda key, _: substr(key, lit(2)))


def with_raw_members(
    df: DataFrame, name: str, valid_text: ColumnOrName, keys: Sequence[str]
) -> DataFrame:
    """Add array column `name` with the minified values for `keys`, preserving number literals and key order.

    String, null and missing members become null.
    """
    schema = StructType([StructField(f"|{key}", StringType()) for key in keys])
    positional_schema = StructType(
        [StructField(f"m{index}", StringType()) for index in range(len(keys))]
    )
    df = with_computed(
        df,
        _shielded=from_json(limit_depth(_quote_numbers(valid_text)), schema).cast(
            positional_schema
        ),
    )
    member_texts = array(
        *[f"_shielded.{field}" for field in positional_schema.names]
    ).cast("array<string>")

    def unquote_member(text: Column) -> Column:
        number = substring_index(text, "|", 1)
        return (
            when(text.startswith("|"), None)
            .when(text.endswith("|"), number)
            .otherwise(_unquote_numbers(text))
        )

    return df.withColumn(name, transform(member_texts, unquote_member)).drop(
        "_shielded"
    )
