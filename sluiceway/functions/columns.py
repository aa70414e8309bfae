"""Small building blocks for column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    map_from_entries,
    named_struct,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key, for use in `select`."""
    return [column(value).alias(name) for name, value in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return named_struct(
        *[arg for name, value in fields.items() for arg in (lit(name), value)]
    )


def sort_key(columns: Iterable[ColumnOrName]) -> Column:
    """Build a composite sort key that compares the columns in the given order."""
    return record(**{f"k{index}": value for index, value in enumerate(columns)})


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_null(column_names: Iterable[str]) -> Column:
    return any_of(map(isnull, column_names))


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching (condition, result) rule."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def null_like(value: Column) -> Column:
    """Return a null with the same type as `value`."""
    return when(lit(False), value)


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return transform(F.array(value), func)[0]


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return call_function("div", column(dividend), lit(divisor))


def non_null_elements(array: ColumnOrName) -> Column:
    """Return the non-null elements of an array, or an empty array if the input is null."""
    return coalesce(array_compact(array), F.array())


def structs_to_map(entries: ColumnOrName, key: str, value: str) -> Column:
    """Convert an array of structs to a map from field `key` to field `value`. Duplicate keys keep the last value."""
    valid_entries = F.filter(entries, lambda entry: entry[key].isNotNull())
    return map_from_entries(
        transform(valid_entries, lambda entry: struct(entry[key], entry[value]))
    )


def unnest(
    rows: DataFrame, structs: Column, keep_columns: Iterable[ColumnOrName] = ("*",)
) -> DataFrame:
    """Explode an array of structs into one row per element, retaining `keep_columns` from the parent row.

    The array is projected to its own column first because Spark 4.1 loses track of a generator's
    columns when the optimizer rewrites the expression inside it.
    """
    return (
        rows.select(*keep_columns, structs.alias("_structs"))
        .selectExpr("*", "inline(_structs)")
        .drop("_structs")
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline
    through a generator, so the columns are emitted by a single-row generator.
    """
    computed_df = rows.select("*", record(**columns).alias("_computed"))
    return computed_df.selectExpr("*", "inline(array(_computed))").drop("_computed")
