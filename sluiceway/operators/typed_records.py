"""Validate JSON records against a warehouse schema, and infer a schema from JSON records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    date_from_unix_date,
    desc,
    explode,
    forall,
    lit,
    map_filter,
    map_from_entries,
    schema_of_variant,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    transform,
    transform_keys,
    when,
)

from sluiceway.errors import ConfigurationError, require_one_of
from sluiceway.functions import json_values as js
from sluiceway.functions.coerce import CONVERSIONS, DATE, TIMESTAMP, convert
from sluiceway.functions.columns import (
    first_match,
    named,
    record,
    unnest,
    with_computed,
)
from sluiceway.functions.text import utf8_text

MODES = ("NULLABLE", "REQUIRED", "REPEATED")
# Maximum number of columns in an inferred schema; the most frequent keys are kept.
MAX_COLUMNS = 200

# Candidate types for schema inference, narrowest first, mapped to the value types they accept.
INFERABLE_TYPES = {
    "BOOL": {"BOOL"},
    "INT64": {"INT64"},
    "FLOAT64": {"INT64", "FLOAT64"},
    "DATE": {"DATE"},
    "TIMESTAMP": {"DATE", "TIMESTAMP"},
    "STRING": {"DATE", "TIMESTAMP", "STRING"},
    "BOOL[]": {"[]", "BOOL[]"},
    "INT64[]": {"[]", "INT64[]"},
    "FLOAT64[]": {"[]", "INT64[]", "FLOAT64[]"},
    "STRING[]": {"[]", "STRING[]"},
    "JSON": {"JSON", "[]", "BOOL[]", "INT64[]", "FLOAT64[]", "STRING[]"},
}

# Inclusive bounds of warehouse DATE and TIMESTAMP columns, in days and microseconds since the Unix epoch.
_DAY_RANGE = (-719_162, 2_932_896)
_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)


@dataclass(frozen=True)
class Field:
    """A warehouse column populated from the JSON member `key`, which defaults to the column name."""

    name: str
    type: str
    mode: str = "NULLABLE"
    key: str | None = None

    def __post_init__(self) -> None:
        if self.type in ("RECORD", "STRUCT"):
            raise ConfigurationError(
                f"{self.name} is a nested record; declare it as JSON"
            )
        require_one_of("field type", self.type, CONVERSIONS)
        require_one_of("field mode", self.mode, MODES)

    @property
    def member(self) -> str:
        return self.name if self.key is None else self.key

    def column_value(self, converted: Column) -> Column:
        """Cast a converted value to its column type, returning null if it is out of range."""
        to_temporal = {
            "DATE": lambda days: when(
                days.between(*_DAY_RANGE), date_from_unix_date(days.cast("int"))
            ),
            "TIMESTAMP": lambda micros: when(
                micros.between(*_MICROS_RANGE), timestamp_micros(micros)
            ),
        }.get(self.type)
        if to_temporal is None:
            return converted
        if self.mode != "REPEATED":
            return to_temporal(converted)
        return when(
            forall(converted, lambda x: to_temporal(x).isNotNull()),
            transform(converted, to_temporal),
        )


def _convert_fields(df: DataFrame, json_col: str, fields: Sequence[Field]) -> DataFrame:
    """Add the parsed `_record` and a `_field<n>` struct per field with its input (`given`) and converted `value`."""
    parsed_df = js.with_parsed(df, "_record", utf8_text(json_col))
    raw_df = js.with_raw_members(
        parsed_df, "_written", utf8_text(json_col), [field.member for field in fields]
    )
    extracted_df = with_computed(
        raw_df,
        **{
            f"_given{n}": js.member("_record", field.member)
            for n, field in enumerate(fields)
        },
    )
    conversions = {
        f"_field{n}": record(
            given=f"_given{n}",
            written=col("_written")[n],
            value=convert(
                col(f"_given{n}"),
                col("_written")[n],
                field.type,
                field.mode == "REPEATED",
            ),
        )
        for n, field in enumerate(fields)
    }
    return with_computed(extracted_df, **conversions)


def report_field_conversions(
    df: DataFrame, json_col: str, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Return one row with the conversion result for each JSON object and single-valued field.

    `status` is `null`, `ok` or `rejected`. The converted value is in `as_number` for types stored as
    integers, `as_json` for structured values provided as JSON, and `as_text` otherwise.
    """

    def build_result(field: Field, conversion: Column) -> Column:
        value = conversion["value"]
        is_number = field.type in ("INT64", "DATE", "TIMESTAMP")
        is_json = conversion["written"].isNotNull() & (
            field.type in ("JSON", "GEOGRAPHY")
        )
        return record(
            field_name=lit(field.name),
            status=first_match(
                [(js.is_null(conversion["given"]), "null"), (value.isNotNull(), "ok")],
                "rejected",
            ),
            as_number=lit(value if is_number else None).cast("bigint"),
            as_text=when(~is_json & (not is_number), value.cast("string")),
            as_json=when(is_json, value.cast("string")),
        )

    results = array(
        *[build_result(field, col(f"_field{n}")) for n, field in enumerate(fields)]
    )
    return unnest(
        _convert_fields(df, json_col, fields).where(js.is_object("_record")),
        results,
        keep,
    )


def parse_typed_rows(
    df: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add the `typed` struct, `misfits` (invalid values by field name) and `bad_field` (the first invalid field).

    `bad_field` is `*` if the input is not a JSON object. A missing repeated field becomes an empty array.
    """
    values = {}
    failures = [(~js.is_object("_record"), "*")]
    invalid_entries = []
    for n, field in enumerate(fields):
        conversion = col(f"_field{n}")
        value = field.column_value(conversion["value"])
        is_missing = js.is_null(conversion["given"])
        values[field.name] = (
            when(is_missing, array()).otherwise(value)
            if field.mode == "REPEATED"
            else value
        )
        failures.append(
            (value.isNull() & (~is_missing | (field.mode == "REQUIRED")), field.name)
        )
        invalid_entries += [
            lit(field.name),
            when(
                value.isNull() & ~is_missing,
                coalesce(conversion["written"], to_json(conversion["given"])),
            ),
        ]
    invalid_values = map_filter(
        create_map(*invalid_entries).cast("map<string,string>"),
        lambda _, v: v.isNotNull(),
    )
    output_cols = {
        "typed": record(**values),
        "misfits": invalid_values,
        "bad_field": first_match(failures),
    }
    return _convert_fields(df, json_col, fields).select(
        *df.columns, *named(output_cols)
    )


def _count_value_types(members_df: DataFrame) -> DataFrame:
    """Count values per `key` and `kind`, which is a value type from `INFERABLE_TYPES`, or null for JSON nulls."""
    dtype = col("shape")
    text = when(col("shape") == "STRING", col("value").cast("string"))
    typed_df = with_computed(
        members_df, shape=substring_index(schema_of_variant("value"), "OBJECT", 1)
    )
    temporal_type = first_match(
        [
            (text.rlike(rf"\A{DATE}\z"), "DATE"),
            (text.rlike(rf"\A{TIMESTAMP}\z"), "TIMESTAMP"),
        ]
    )
    counts_df = typed_df.groupBy(
        "key", "shape", temporal_type.alias("temporal")
    ).count()

    type_map = {
        "BOOLEAN": "BOOL",
        "BIGINT": "INT64",
        r"DOUBLE|DECIMAL\(\d+,\d+\)": "FLOAT64",
        "STRING": "STRING",
    }
    scalar_cases = [
        (dtype.rlike(f"^({regex})$"), kind)
        for regex, kind in {**type_map, "VOID": None}.items()
    ]
    array_cases = [
        (dtype.rlike(f"^ARRAY<({regex})>$"), f"{kind}[]")
        for regex, kind in {**type_map, "VOID": ""}.items()
    ]
    kind = coalesce(
        "temporal", first_match([*scalar_cases, *array_cases], otherwise="JSON")
    )
    return counts_df.groupBy("key", kind.alias("kind")).agg(
        F.sum("count").alias("count")
    )


def unmapped_members(json_col: str, fields: Sequence[Field]) -> Column:
    """Return the JSON object members not mapped to any field, as a map from `$.key` to their JSON text."""
    mapped_keys = [field.member for field in fields]
    unmapped = map_filter(
        js.compact_members(utf8_text(json_col)), lambda key, _: ~key.isin(mapped_keys)
    )
    return transform_keys(unmapped, lambda key, _: concat(lit("$."), key))


def infer_fields(
    df: DataFrame,
    json_col: str,
    *,
    min_match_ratio: float = 0.9,
    reserved: Sequence[str] = (),
    most: int = MAX_COLUMNS,
) -> list[Field]:
    """Infer up to `most` fields for the most frequent top-level keys, scanning all JSON objects.

    Each field gets the narrowest type that accepts at least `min_match_ratio` of its values, so a few
    dirty values do not widen a column to STRING. Keys are normalized to unique lowercase column names
    that do not collide with `reserved`.
    """
    members_df = js.with_parsed(df, "_record", utf8_text(json_col)).select(
        explode(js.members("_record"))
    )
    type_count_entries = collect_list(
        when(col("kind").isNotNull(), struct("kind", "count"))
    )
    key_stats_df = (
        _count_value_types(members_df)
        .groupBy("key")
        .agg(
            map_from_entries(type_count_entries).alias("kinds"),
            F.sum("count").alias("count"),
        )
    )

    fields: dict[str, Field] = {}
    for key, type_counts, _ in key_stats_df.orderBy(desc("count"), "key").take(most):
        name = re.sub(r"[^a-z0-9_]|^(?=[0-9]|$)", "_", key.lower())
        while name in fields or name in reserved:
            name += "_"
        fields[name] = Field(
            name, *_infer_narrowest_type(type_counts, min_match_ratio), key
        )
    return [fields[name] for name in sorted(fields)]


def _infer_narrowest_type(
    type_counts: dict[str, int], min_match_ratio: float
) -> tuple[str, str]:
    """Return the narrowest type and mode covering `min_match_ratio` of the values, or a nullable STRING."""
    min_count = max(1, min_match_ratio * sum(type_counts.values()))
    for name, accepted_types in INFERABLE_TYPES.items():
        if sum(type_counts.get(kind, 0) for kind in accepted_types) >= min_count:
            return name.removesuffix("[]"), (
                "REPEATED" if name.endswith("[]") else "NULLABLE"
            )
    return "STRING", "NULLABLE"
