"""Parquet tables with atomic, idempotent writes.

Spark writes each batch to its own folder, and a small commit file then lists the folders that
make up the table, so readers never see a partial write. The commit also records the batch ID,
so a redelivered batch is detected and skipped.
A folder can supersede earlier rows by key, so an update or delete writes only the affected keys.
Concurrent writers are not supported.
"""

import dataclasses
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from sluiceway.errors import ConfigurationError, WriteRefused
from sluiceway.execution import observe_metrics
from sluiceway.files import Journal
from sluiceway.functions.columns import ColumnOrName, sort_key
from sluiceway.operators.keyed import (
    first_per_key,
    check_key_uniqueness,
    last_per_key,
    union_by_name,
)

# Above this many parts, the smallest recent ones are compacted into one.
MAX_PARTS = 32

# Metadata columns that upserts store with each row: its source ordering value and commit number.
VERSION, COMMIT = "_version", "_commit"


@dataclass(frozen=True)
class Batch:
    """Identifies one unit of work. After a restart, a writer replays its latest batch."""

    writer: str
    number: int


@dataclass(frozen=True)
class Staged:
    """Rows that are written but not yet visible to readers."""

    folder: str
    schema: StructType
    figures: dict

    def noting(self, figures: dict) -> "Staged":
        """Return a copy with additional metrics to record in the commit."""
        return Staged(self.folder, self.schema, {**self.figures, **figures})

    def as_part(self, **part_options: object) -> dict:
        return {"folder": self.folder, "rows": self.figures["rows"], **part_options}


@dataclass(frozen=True)
class _State:
    """The contents of a commit file: the full table state as of that commit."""

    number: int = 0
    # The stored schema in Spark's JSON format; None until the table is created.
    schema: dict | None = None
    # The `folder` and row count (`rows`) of each part, oldest first. A part with `replaces` supersedes earlier
    # rows that match on those key columns. A `keys_only` part holds only tombstones.
    parts: list[dict] = dataclasses.field(default_factory=list)
    # The folder of rows added by this commit, for incremental readers.
    added: str | None = None
    # If the parts hold upserts, the arguments of `_merge_changes`.
    merge: dict | None = None
    # Per writer, the `number`, `folder` and `figures` of its latest batch.
    batches: dict[str, dict] = dataclasses.field(default_factory=dict)
    properties: dict = dataclasses.field(default_factory=dict)

    def changed(self, **changes: object) -> "_State":
        return dataclasses.replace(self, **changes)


class Table:
    """A table at `path` that can be read, appended to and overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._state().schema is not None

    def is_empty(self) -> bool:
        return not self._state().parts

    def schema(self) -> StructType:
        """Return the schema. Non-nullable columns are required; column metadata may specify a `default`."""
        return StructType(
            [
                field
                for field in self._layout(self._state())
                if field.name not in (VERSION, COMMIT)
            ]
        )

    def properties(self) -> dict:
        """Return the properties that writers committed along with their rows."""
        return self._state().properties

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        state = self._state()
        return self._rows(state, state.parts).drop(VERSION, COMMIT)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match `keys` on all of its columns, filtering before upserts are merged."""
        state = self._state()
        return self._rows(state, state.parts, keys).drop(VERSION, COMMIT)

    def read_added(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows added by a set of commits, given each commit's `added` folder."""
        return self._rows(
            self._state(), [{"folder": folder} for folder in folders]
        ).drop(VERSION, COMMIT)

    def last_batch(self, writer: str) -> dict | None:
        """Return the `number` and `figures` of the writer's latest committed batch."""
        return self._state().batches.get(writer)

    def read_batch(self, writer: str) -> DataFrame:
        """Read the rows of the writer's latest committed batch."""
        return self.read_added([self._state().batches[writer]["folder"]])

    def next_batch(self) -> Batch:
        """Return a batch ID for work that this table's next commit will mark as complete."""
        return Batch(self.path, self._state().number + 1)

    def written(self, batch: Batch | None) -> dict | None:
        """Return the batch's write metrics if it is already committed."""
        last_batch = batch and self.last_batch(batch.writer)
        return (
            last_batch["figures"]
            if last_batch and last_batch["number"] == batch.number
            else None
        )

    def add_columns(self, fields: Sequence[StructField]) -> list[StructField]:
        """Add missing columns, creating the table if needed. New columns are null for existing rows."""
        state = self._state()
        current_schema = self._layout(state) if state.schema else StructType()
        new_fields = [
            field for field in fields if field.name not in current_schema.names
        ]
        if new_fields:
            self._commit(
                state, schema=StructType([*current_schema, *new_fields]).jsonValue()
            )
        return new_fields

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        observation: Observation | None = None,
    ) -> dict:
        """Append rows and return the write metrics: `rows`, plus any from `observation`."""
        return self.written(batch) or self.publish(self.stage(rows, observation), batch)

    def overwrite(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        observation: Observation | None = None,
    ) -> dict:
        """Replace all rows; the new ones may be derived from `read()`."""
        return self.written(batch) or self.publish(
            self.stage(rows, observation), batch, replace=True
        )

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch: Batch | None = None,
        properties: dict | None = None,
    ) -> dict:
        """Write full rows, replacing any existing rows with the same `key`. Upserted keys keep their version."""
        if committed_metrics := self.written(batch):
            return committed_metrics
        state = self._state()
        rows = rows.select(self._conformed(rows.columns))
        if state.merge:
            versions = self._rows(state, state.parts, rows.select(*key)).select(
                *key, VERSION, COMMIT
            )
            rows = rows.join(versions, list(key), "left")
        staged = self._write(rows)
        new_state = state.changed(
            schema=state.schema or staged.schema.jsonValue(),
            properties={**state.properties, **(properties or {})},
        )
        return self._add_part(
            new_state, staged, batch, replaces=list(key) if state.parts else None
        )

    def delete(self, keys: DataFrame) -> dict:
        """Delete the rows that match `keys` on all of its columns. Only the keys are written, as tombstones."""
        schema = StructType([self.schema().toNullable()[name] for name in keys.columns])
        return self._add_part(
            self._state(),
            self._write(keys.to(schema)),
            None,
            replaces=keys.columns,
            keys_only=True,
        )

    def stage(self, rows: DataFrame, observation: Observation | None = None) -> Staged:
        """Write rows in the table's schema without making them visible."""
        return self._write(rows.select(self._conformed(rows.columns)), observation)

    def read_staged(self, staged: Staged) -> DataFrame:
        return self.spark.read.schema(staged.schema).parquet(
            f"{self.path}/{staged.folder}"
        )

    def publish(
        self,
        staged: Staged,
        batch: Batch | None = None,
        *,
        replace: bool = False,
        properties: dict | None = None,
    ) -> dict:
        """Commit staged rows and `properties` atomically."""
        state = self._state()
        if state.merge and not replace:
            raise WriteRefused(
                f"{self.path} is keyed by {state.merge['key']} and takes no plain appends"
            )
        schema = self.schema() if state.schema else staged.schema
        new_state = state.changed(
            schema=schema.jsonValue(),
            parts=[] if replace else state.parts,
            merge=None,
            properties={**state.properties, **(properties or {})},
        )
        return self._add_part(new_state, staged, batch)

    def _state(self) -> _State:
        _, document = self._commits.latest()
        return _State(**(document or {}))

    def _commit(
        self, state: _State, added: str | None = None, **changes: object
    ) -> None:
        new_state = state.changed(number=state.number + 1, added=added, **changes)
        self._commits.write(new_state.number, dataclasses.asdict(new_state))

    def _layout(self, state: _State) -> StructType:
        if state.schema is None:
            raise ConfigurationError(f"there is no table at {self.path}")
        return StructType.fromJson(state.schema)

    def _scan(self, state: _State, parts: list[dict]) -> DataFrame:
        return self.spark.read.schema(self._layout(state)).parquet(
            *[f"{self.path}/{part['folder']}" for part in parts]
        )

    def _rows(
        self, state: _State, parts: list[dict], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = self._layout(state)
        data_parts = [part for part in parts if not part.get("keys_only")]
        if not data_parts:
            return empty_dataframe(self.spark, schema)
        rows = (
            self._unreplaced(state, parts)
            if _distinct_replace_keys(parts[1:])
            else self._scan(state, data_parts)
        )
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi").select(
                *schema.names
            )
        return self._combined(rows, state.merge) if len(data_parts) > 1 else rows

    def _unreplaced(self, state: _State, parts: list[dict]) -> DataFrame:
        """Read the parts, excluding rows whose key is replaced or deleted by a later part."""
        scans = [
            (part, self._scan(state, [part]).withColumn("_part", lit(n)))
            for n, part in enumerate(parts)
        ]
        rows = union_by_name(scan for part, scan in scans if not part.get("keys_only"))
        for key in _distinct_replace_keys(parts):
            replacements = union_by_name(
                scan for part, scan in scans if part.get("replaces") == key
            )
            deletes = replacements.select(
                sort_key(key).alias("_key"), col("_part").alias("_from")
            )
            rows = rows.join(
                deletes,
                (sort_key(key) == col("_key")) & (col("_part") < col("_from")),
                "left_anti",
            )
        return rows.drop("_part")

    def _combined(self, rows: DataFrame, merge: dict | None) -> DataFrame:
        """Combine rows from multiple commits, merging upserts if there are any."""
        return _merge_changes(rows, **merge) if merge else rows

    def _conformed(self, given: Sequence[str]) -> list[Column]:
        """Project the input columns onto the table schema by name, using defaults for missing columns."""
        if not self.exists():
            return [col(name) for name in given]
        schema = self.schema()
        if unknown := [name for name in given if name not in schema.names]:
            raise WriteRefused(f"{self.path} has no columns {unknown}")
        columns = []
        for field in schema:
            value = (
                col(field.name)
                if field.name in given
                else lit(field.metadata.get("default"))
            )
            value = value.cast(field.dataType)
            if not field.nullable:
                value = coalesce(value, raise_error(f"column {field.name} is required"))
            columns.append(value.alias(field.name))
        return columns

    def _write(self, rows: DataFrame, observation: Observation | None = None) -> Staged:
        folder = f"data/{uuid.uuid4().hex}"
        rows, row_count = observe_metrics(rows, rows=count("*"))
        rows.write.parquet(f"{self.path}/{folder}", compression="zstd")
        return Staged(
            folder,
            rows.schema.toNullable(),
            {**row_count.get, **(observation.get if observation else {})},
        )

    def _add_part(
        self, state: _State, staged: Staged, batch: Batch | None, **part_options: object
    ) -> dict:
        parts = list(state.parts)
        batches = dict(state.batches)
        if staged.figures["rows"]:
            parts.append(staged.as_part(**part_options))
        if len(parts) > MAX_PARTS:
            parts = self._compacted(state, parts, _compaction_start_index(parts))
        if batch:
            batches[batch.writer] = {
                "number": batch.number,
                "folder": staged.folder,
                "figures": staged.figures,
            }
        self._commit(
            state,
            None if part_options.get("keys_only") else staged.folder,
            parts=parts,
            batches=batches,
        )
        return staged.figures

    def _compacted(self, state: _State, parts: list[dict], start: int) -> list[dict]:
        """Compact `parts[start:]` into one part, preceded by tombstones for keys they supersede in earlier parts."""
        retained = parts[:start]
        to_compact = parts[start:]
        for key in _distinct_replace_keys(to_compact) if retained else ():
            keys = self._scan(
                state, [part for part in to_compact if part.get("replaces") == key]
            ).select(*key)
            retained.append(
                self._write(keys.distinct()).as_part(replaces=key, keys_only=True)
            )
        return [*retained, self._write(self._rows(state, to_compact)).as_part()]


def empty_dataframe(spark: SparkSession, layout: StructType) -> DataFrame:
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in layout]
    )


def _compaction_start_index(parts: list[dict]) -> int:
    """Find the first part no larger than all later parts combined, so large parts are rarely rewritten."""
    sizes = [part["rows"] for part in parts]
    candidates = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return max(
        0,
        min(
            next(candidates, len(parts)),
            len(parts) - 2 - len(_distinct_replace_keys(parts)),
        ),
    )


def _distinct_replace_keys(parts: list[dict]) -> list[list[str]]:
    return list(
        map(
            list,
            sorted({tuple(part["replaces"]) for part in parts if part.get("replaces")}),
        )
    )


class KeyedTable(Table):
    """A table with one row per key.

    Upserts are merge-on-read: only the changed rows are written, so write cost scales with
    the size of the batch rather than the table.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        if not key:
            raise ConfigurationError("a keyed table needs a conflict key")
        super().__init__(spark, path)
        self.key = list(key)
        self._checked_parts: list[dict] = []

    def require_unique_key(self) -> None:
        """Raise if stored rows have duplicate or null keys. Rows upserted by this key need no check."""
        state = self._state()
        if (
            state.parts != self._checked_parts
            and (state.merge or {}).get("key") != self.key
        ):
            key_stats = check_key_uniqueness(self.read(), self.key).first()
            if key_stats.repeated_keys or key_stats.null_rows:
                raise WriteRefused(
                    f"{self.key} is not a unique key of {self.path}: {key_stats.asDict()}"
                )
            self._checked_parts = state.parts

    def upsert(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        batch: Batch | None = None,
        *,
        columns: Sequence[str] | None = None,
        counters: Sequence[str] = (),
        chosen_from: str | None = None,
    ) -> dict:
        """Upsert `columns` (all by default) from the latest row per key, including nulls.

        `order_by` also applies across batches, so a late-arriving row never replaces a newer one.
        Omitted columns keep their stored value, or take their default on insert.
        `counters` are summed instead of replaced. Returns counts of `accepted` rows and changed `rows`.
        For deduplicated input, set `chosen_from` to the column of original row counts per key to skip the shuffle.
        """
        if committed_metrics := self.written(batch):
            return committed_metrics
        columns = list(columns or rows.columns)
        if missing := [name for name in self.key if name not in columns]:
            raise WriteRefused(f"the rows lack the key columns {missing}")
        self.require_unique_key()

        count_columns = [col(chosen_from).alias("_accepted")] if chosen_from else []
        versioned = rows.select(
            *columns, *count_columns, sort_key(order_by).alias(VERSION)
        )
        # Widen integers to bigint so versions that differ only in integer width stay comparable.
        widened_type = re.sub(
            r":(tiny|small)?int\b", ":bigint", dict(versioned.dtypes)[VERSION]
        )
        versioned = versioned.withColumn(VERSION, col(VERSION).cast(widened_type))
        update_columns = sorted(set(columns) - {*self.key, *counters})
        merge = {
            "key": self.key,
            "replaced": update_columns,
            "counters": list(counters),
        }
        state = self._state_for(merge, versioned.schema.toNullable()[VERSION])

        aggregates = {"_accepted": count("*")} | {
            name: F.sum(name) for name in counters
        }
        changes = (
            versioned
            if chosen_from
            else last_per_key(versioned, self.key, [VERSION], **aggregates)
        )
        changes, observation = observe_metrics(
            changes, accepted=zeroifnull(F.sum("_accepted"))
        )
        commit = lit(state.number + 1).cast("bigint").alias(COMMIT)
        staged = self._write(
            changes.select(*self._conformed(columns), VERSION, commit), observation
        )

        schema = (
            StructType([*self.schema(), *staged.schema[-2:]])
            if state.schema
            else staged.schema
        )
        return self._add_part(
            state.changed(schema=schema.jsonValue(), merge=merge), staged, batch
        )

    def insert_absent(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        batch: Batch | None = None,
        *,
        columns: Sequence[str] | None = None,
    ) -> dict:
        """Insert the first row for each key not already in the table. Existing rows are never updated."""
        inserts = first_per_key(rows, self.key, order_by)
        if not self.is_empty():
            inserts = inserts.join(self.read(), self.key, "left_anti")
        return self.upsert(inserts, order_by, batch, columns=columns or rows.columns)

    def _state_for(self, merge: dict, version: StructField) -> _State:
        """Return the base state for an upsert, first compacting changes written with different merge settings.

        Existing rows keep their versions, unless the new version has a different type and is not comparable.
        """
        state = self._state()
        if state.merge and self._layout(state)[VERSION].dataType != version.dataType:
            self.overwrite(self.read())
            return self._state()
        if state.merge and state.merge != merge and len(state.parts) > 1:
            return state.changed(parts=self._compacted(state, state.parts, 0))
        return state


def _merge_changes(
    rows: DataFrame, key: list[str], replaced: list[str], counters: list[str]
) -> DataFrame:
    """Merge by key: take `replaced` from the latest row, sum `counters`, and take the rest from the first commit."""
    update_columns = [*replaced, VERSION, COMMIT]
    preserved_columns = [
        name for name in rows.columns if name not in (*key, *update_columns, *counters)
    ]
    merged = rows.groupBy(*key).agg(
        max_by(struct(*update_columns), sort_key([VERSION, COMMIT])).alias("_newest"),
        min_by(struct(*preserved_columns), sort_key([COMMIT])).alias("_first"),
        *[F.sum(name).alias(name) for name in counters],
    )
    return merged.select(*key, *counters, "_newest.*", "_first.*").select(*rows.columns)
