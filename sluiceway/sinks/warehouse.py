"""Load warehouse tables in batches, with a declared schema, or with an inferred schema."""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_concat, map_keys, size, zeroifnull

from sluiceway.errors import WriteRefused, require_one_of
from sluiceway.execution import materialize, observe_metrics, run_concurrently
from sluiceway.functions import json_values as js
from sluiceway.functions.text import utf8_text
from sluiceway.operators.typed_records import (
    MAX_COLUMNS,
    Field,
    infer_fields,
    unmapped_members,
    parse_typed_rows,
)
from sluiceway.sinks.table import Batch, Table

LOAD_MODES = ("append", "truncate")


@dataclass(frozen=True)
class WarehouseLoad:
    """Loads a table one flush at a time. All flushes from the same writer form one run.

    In `truncate` mode, the run's first non-empty flush overwrites the table and later flushes append.
    This is tracked in the table's commit log, so it survives restarts.
    """

    table: Table
    mode: str = "append"
    create: bool = True

    def __post_init__(self) -> None:
        require_one_of("load mode", self.mode, LOAD_MODES)
        if not self.create and not self.table.exists():
            raise WriteRefused(
                f"there is no table at {self.table.path}, and creating it is turned off"
            )

    def flush(self, rows: DataFrame, batch: Batch) -> None:
        """Load one batch unless it is already committed. A failed flush leaves the table unchanged."""
        if self.table.written(batch):
            return
        staged = self.table.stage(rows)
        if not staged.figures["rows"]:
            return
        is_first = self.table.last_batch(batch.writer) is None
        previous = {"flushes": 0, "rows_loaded": 0} if is_first else self.summary()
        totals = {
            "flushes": previous["flushes"] + 1,
            "rows_loaded": previous["rows_loaded"] + staged.figures["rows"],
        }
        self.table.publish(
            staged,
            batch,
            replace=is_first and self.mode == "truncate",
            properties={"load": totals},
        )

    def summary(self) -> dict:
        """Return the `flushes` and `rows_loaded` totals of the latest run."""
        return self.table.properties().get("load", {"flushes": 0, "rows_loaded": 0})


def _append_new_rows(table: Table, rows: DataFrame, identity: Sequence[str]) -> int:
    new_rows = (
        rows
        if table.is_empty()
        else rows.join(table.read(), list(identity), "left_anti")
    )
    return table.append(new_rows)["rows"]


def append_typed(
    records: DataFrame,
    json_col: str,
    *,
    table: Table,
    fields: Sequence[Field],
    quarantine: Table,
    identity: Sequence[str],
) -> dict:
    """Append JSON records that match the declared schema, and quarantine the rest with `bad_field`.

    Both tables also store the unique `identity` columns, so a retry appends only the missing rows.
    """
    parsed = materialize(
        parse_typed_rows(records.select(*identity, json_col), json_col, fields).drop(
            "misfits"
        )
    )
    is_valid = col("bad_field").isNull()
    appended, quarantined = run_concurrently(
        table.spark,
        lambda: _append_new_rows(
            table, parsed.where(is_valid).select(*identity, "typed.*"), identity
        ),
        lambda: _append_new_rows(
            quarantine,
            parsed.where(~is_valid).select(*identity, "bad_field", json_col),
            identity,
        ),
    )
    return {"appended": appended, "quarantined": quarantined}


def load_with_inferred_schema(
    records: DataFrame,
    json_col: str,
    *,
    table: Table,
    quarantine: Table,
    identity: Sequence[str],
    most_columns: int = MAX_COLUMNS,
) -> dict:
    """Create a table with a schema inferred from the JSON records, and load every JSON object into it.

    A value that does not match its column's type becomes null and is preserved as JSON in the `misfits`
    map, so no data is lost. Values of keys too rare to get a column are also stored there, and counted as
    `without_column`. Records that are not JSON objects are quarantined.
    """
    if table.exists():
        raise WriteRefused(
            f"{table.path} exists already, and a schema is detected only for a new table"
        )
    records = materialize(records.select(*identity, json_col))
    fields = infer_fields(
        records, json_col, reserved=[*identity, "misfits"], most=most_columns
    )
    parsed = parse_typed_rows(records, json_col, fields).where(
        ~col("bad_field").eqNullSafe("*")
    )
    if len(fields) == most_columns:
        parsed = parsed.withColumn(
            "misfits", map_concat("misfits", unmapped_members(json_col, fields))
        )
    unmapped_count = size(
        F.filter(map_keys("misfits"), lambda name: name.startswith("$."))
    )
    rows, observation = observe_metrics(
        parsed.select(*identity, "typed.*", "misfits"),
        others=zeroifnull(F.sum(unmapped_count)),
    )
    load_metrics, quarantine_metrics = run_concurrently(
        table.spark,
        lambda: table.append(rows, observation=observation),
        lambda: quarantine.append(
            records.where(~js.is_object(js.parse(utf8_text(json_col))))
        ),
    )
    return {
        "fields": [dataclasses.asdict(field) for field in fields],
        "loaded": load_metrics["rows"],
        "without_column": load_metrics["others"],
        "quarantined": quarantine_metrics["rows"],
    }
