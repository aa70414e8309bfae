"""Sinks available to a transfer configuration. Each function's keyword arguments are its options.

Sinks receive materialized records and are idempotent per batch. Each returns the number of records accepted and its
full contents after the write. `KEYED_SINKS` receive only the output of `last_records`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json

from sluiceway.deadletters.log import DeadLetterLog, with_letter_keys
from sluiceway.deadletters.stores import IndexedDeadLetterStore, LetterTable
from sluiceway.functions import json_values as js
from sluiceway.operators.keyed import last_per_key
from sluiceway.operators.routing import Route
from sluiceway.schemas import DEAD_LETTER_FIELDS
from sluiceway.sinks.dataset import Dataset
from sluiceway.sinks.log import StoredLog
from sluiceway.sinks.stores import KeyValueStore
from sluiceway.sinks.table import Batch, KeyedTable, Table

SinkResult = tuple[int, DataFrame]

KEYED_SINKS = ("table", "keyed_store")


def last_records(records: DataFrame) -> DataFrame:
    """Return the latest record per key, with the key's total record count in `_records`."""
    latest = last_per_key(
        records, ["record_key"], ["record_order"], _records=count("*")
    )
    return latest.select(*records.columns, "_records")


def _payload_struct(records: DataFrame) -> Column:
    return struct(*records.drop("record_key", "record_order").columns)


def _select_dead_letter_columns(records: DataFrame) -> DataFrame:
    return records.select("letter_id", "storage_key", *DEAD_LETTER_FIELDS)


def table(records: DataFrame, batch: Batch | None, *, path: str) -> SinkResult:
    """Upsert the latest record per key into a table."""
    target = KeyedTable(records.sparkSession, path, ["record_key"])
    columns = records.drop("record_order", "_records").columns
    metrics = target.upsert(
        records, ["record_order"], batch, columns=columns, chosen_from="_records"
    )
    return metrics["accepted"], target.read()


def append_table(records: DataFrame, batch: Batch | None, *, path: str) -> SinkResult:
    """Append all records to a table, tagged with their `run_no` if the transfer is checkpointed."""
    target = Table(records.sparkSession, path)
    rows = records.drop("record_order").withColumn(
        "run_no", lit(batch and batch.number).cast("int")
    )
    return target.append(rows, batch)["rows"], target.read()


def keyed_store(records: DataFrame, batch: Batch | None, *, path: str) -> SinkResult:
    """Upsert the latest record per key into a key-value store as JSON."""
    store = KeyValueStore(records.sparkSession, path)
    key = col("record_key").alias("store_key")
    value = to_json(
        _payload_struct(records.drop("_records")), js.LOSSLESS_JSON_OPTIONS
    ).alias("store_value")
    rows = records.select(key, value, "record_order", col("_records").alias("writes"))
    metrics = store.upsert(
        rows, ["record_order"], batch, counters=["writes"], chosen_from="writes"
    )
    return metrics["accepted"], store.read()


def dataset(
    records: DataFrame,
    batch: Batch | None,
    *,
    path: str,
    run_id: str,
    file_format: str = "parquet",
) -> SinkResult:
    """Export all records as files under `run_id`, suffixed with the run number if the transfer is checkpointed."""
    target = Dataset(records.sparkSession, path, file_format)
    rows = records.drop("record_order")
    run_id = f"{run_id}-{batch.number}" if batch else run_id
    if not (batch and target.is_complete(run_id)):
        target.export(rows, run_id)
    stored = target.read(run_id, rows.schema)
    return stored.count(), stored


def log(
    records: DataFrame,
    batch: Batch | None,
    *,
    path: str,
    topic: str,
    partitions: int = 4,
) -> SinkResult:
    """Publish each record to `topic` as a JSON message."""
    target = StoredLog(records.sparkSession, path, partitions)
    rows = records.select(
        "record_key", "record_order", _payload_struct(records).alias("content")
    )
    route = Route(
        topic, to_json("content", js.LOSSLESS_JSON_OPTIONS), key=col("record_key")
    )
    return (
        target.send_stored(rows, route, ["record_order"], batch)["rows"],
        target.read(),
    )


def dlq_table(records: DataFrame, batch: Batch | None, *, path: str) -> SinkResult:
    """Insert dead letters into a table, deduplicating on all sixteen fields and keeping the first occurrence."""
    store = LetterTable(records.sparkSession, path)
    return (
        sum(store.insert(_select_dead_letter_columns(records), batch).values()),
        store.read(),
    )


def dlq_keyed_store(
    records: DataFrame, batch: Batch | None, *, path: str
) -> SinkResult:
    """Store the latest dead letter per storage key, indexed by job and stage."""
    store = IndexedDeadLetterStore(records.sparkSession, path)
    store.put(_select_dead_letter_columns(records), batch)
    return records.count(), store.read()


def dlq_log(
    records: DataFrame, batch: Batch | None, *, path: str, topic: str
) -> SinkResult:
    """Publish dead letters as put messages with `letter_id` in a header. The latest per storage key is live."""
    target = DeadLetterLog(StoredLog(records.sparkSession, path), topic)
    dead_letters = with_letter_keys(_select_dead_letter_columns(records), "letter_id")
    return (
        target.put(dead_letters, ["letter_id"], ["letter_id"], batch)["rows"],
        target.live(),
    )


SINKS = {
    sink.__name__: sink
    for sink in (
        table,
        append_table,
        keyed_store,
        dataset,
        log,
        dlq_table,
        dlq_keyed_store,
        dlq_log,
    )
}
