"""Creating and widening keyed tables from declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from sluiceway.errors import ConfigurationError
from sluiceway.sinks.table import KeyedTable

# Column types of the logical types; JSON and every unknown type are stored as text.
COLUMN_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "bytes": BinaryType(),
}


@dataclass(frozen=True)
class DeclaredColumn:
    """A column of a declared schema; `logical_type` is looked up in `COLUMN_TYPES`."""

    name: str
    logical_type: str
    required: bool = False


def apply_schema(table: KeyedTable, columns: Sequence[DeclaredColumn]) -> dict:
    """Create the table or add the columns it lacks, in name order. No column is dropped or retyped.

    A required column cannot be added to rows that have no value for it, so it becomes nullable if
    the table has rows. Returns the names that were `added` and those `added_as_nullable`.
    """
    declared = {
        column.name: column
        for column in sorted(columns, key=lambda column: column.name)
    }
    if missing := [name for name in table.key if name not in declared]:
        raise ConfigurationError(f"the schema lacks the key columns {missing}")
    has_rows = not table.is_empty()
    fields = [
        StructField(
            name,
            COLUMN_TYPES.get(column.logical_type.lower(), StringType()),
            has_rows or not column.required,
        )
        for name, column in declared.items()
    ]
    added = [field.name for field in table.add_columns(fields)]
    return {
        "added": added,
        "added_as_nullable": [
            name for name in added if has_rows and declared[name].required
        ],
    }
