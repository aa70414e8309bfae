"""Parsing of five-field cron expressions into sets of allowed values."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    dayofmonth,
    dayofweek,
    flatten,
    month,
    transform,
    when,
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")

# Cron fields in expression order, each mapped to (minimum, maximum, value names).
FIELDS = {
    "minutes": (0, 59, ()),
    "hours": (0, 23, ()),
    "days": (1, 31, ()),
    "months": (1, 12, MONTHS),
    "weekdays": (0, 7, WEEKDAYS),
}

_ITEM_PATTERN = re.compile(
    r"(?P<single>\w+)|(?:\*|(?P<first>\w+)-(?P<last>\w+))(?:/(?P<step>\d+))?", re.ASCII
)


def _parse_field(
    field: str, minimum: int, maximum: int, names: tuple[str, ...]
) -> list[int]:
    def to_int(token: str | None, default: int) -> int:
        if token is None:
            return default
        return int(token) if token.isdigit() else minimum + names.index(token.lower())

    values = set()
    for text in field.split(","):
        item = _ITEM_PATTERN.fullmatch(text)
        if item is None:
            raise ValueError(f"{text!r} is no value, range or star")
        first = to_int(item["single"] or item["first"], minimum)
        last = to_int(item["single"] or item["last"], maximum)
        if not minimum <= first <= last <= maximum:
            raise ValueError(f"{text!r} is no rising range within {minimum}-{maximum}")
        values.update(range(first, last + 1, int(item["step"] or 1)))
    return sorted(values)


def parse_cron(expression: str) -> dict | None:
    """Return the allowed values for each field, or None if the expression is invalid.

    `either_day` is true when both day of month and weekday are restricted, in which case only one needs to match.
    """
    fields = [text for text in expression.split(" ") if text]
    try:
        allowed = {
            name: _parse_field(text, *FIELDS[name])
            for name, text in zip(FIELDS, fields, strict=True)
        }
    except ValueError:
        return None
    weekdays = sorted({weekday % 7 for weekday in allowed["weekdays"]})
    return {
        **allowed,
        "weekdays": weekdays,
        "either_day": "*" not in (fields[2], fields[4]),
    }


def cron_schedule(expression: Column) -> Column:
    """Apply `parse_cron` to a column, returning a struct. Each distinct expression is parsed once per batch."""

    @arrow_udf(
        ", ".join(f"{name} array<int>" for name in FIELDS) + ", either_day boolean"
    )
    def parse_batch(expressions: pa.Array) -> pa.Array:
        dtype = pa.struct(
            [
                *[(name, pa.list_(pa.int32())) for name in FIELDS],
                ("either_day", pa.bool_()),
            ]
        )
        encoded = expressions.dictionary_encode()
        return pa.array(
            [parse_cron(text) for text in encoded.dictionary.to_pylist()], dtype
        ).take(encoded.indices)

    return parse_batch(expression)


def fires_on(schedule: Column, date: Column) -> Column:
    """Return whether the schedule fires at least once on the given date."""
    day_match = array_contains(schedule["days"], dayofmonth(date))
    weekday_match = array_contains(schedule["weekdays"], dayofweek(date) - 1)
    month_match = array_contains(schedule["months"], month(date))
    return month_match & when(
        schedule["either_day"], day_match | weekday_match
    ).otherwise(day_match & weekday_match)


def minutes_of_day(schedule: Column) -> Column:
    """Return the fire times on a scheduled day as minutes after midnight, in ascending order."""
    return flatten(
        transform(
            schedule["hours"],
            lambda hour: transform(
                schedule["minutes"], lambda minute: hour * 60 + minute
            ),
        )
    )
