"""Helpers for building small test tables and comparing results."""

import itertools
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import partial, update_wrapper
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.plans.run import TABLE_SCHEMAS

START = datetime(2025, 3, 8, tzinfo=UTC)
# Dummy test key; the sample table `sealed_log` is encrypted with it.
LETTER_KEY = b"invented-key-for-test-letters-01"

_file_numbers = itertools.count()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def with_key(job: Callable) -> Callable:
    """Bind the test encryption key to a job so that it can be called without one."""
    return update_wrapper(partial(job, key=LETTER_KEY), job)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_parquet_file(folder: Path, schema: str, rows: Iterable[dict | tuple]) -> None:
    """Write the rows to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        make_arrow_table(schema, rows), folder / f"{next(_file_numbers)}.parquet"
    )


def make_data_dir(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all job input tables to `folder` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        add_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, ()))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    rows = [
        tuple(row.values()) for row in rows_of(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{value + 0:.11g}" if isinstance(value, float) else value


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows with the same duplicate counts, ignoring order."""
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not unexpected + missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.register(name, parquet.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(conn.sql(query))


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    expected = run_duckdb_query(data_dir, query)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def message(
    offset: int, value: bytes | str | None, key: bytes | None = b"k", **fields: object
) -> dict:
    """Build a log message for topic `profiles`, partition 0, unless overridden by `fields`."""
    headers = [
        {"header_key": name, "header_value": data}
        for name, data in fields.pop("headers", ())
    ]
    payload = value.encode() if isinstance(value, str) else value
    position = {"topic": "profiles", "partition_no": 0, "log_offset": offset}
    return {
        **position,
        "msg_key": key,
        "msg_value": payload,
        "headers": headers,
        "msg_ts": at(offset),
        **fields,
    }


def letter(letter_id: int, **fields: object) -> dict:
    routing = {
        "job_name": "loader",
        "run_id": "r1",
        "stage": "write",
        "created_at": START,
        "attempt": 0,
    }
    return {
        "letter_id": letter_id,
        **routing,
        "error_type": "Fault",
        "error_message": "refused",
        **fields,
    }
