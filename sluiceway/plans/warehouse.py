"""Jobs that load warehouse tables and coerce loosely typed trip records to warehouse types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.offsets import deduplicate_messages
from sluiceway.operators.typed_records import Field, report_field_conversions
from sluiceway.plans.domain import ACCOUNT_REQUIRED_COLUMNS
from sluiceway.plans.run import Run
from sluiceway.sinks.warehouse import (
    WarehouseLoad,
    append_typed,
    load_with_inferred_schema,
)
from sluiceway.sources.log import Subscription
from sluiceway.streaming.jobs import Backfill, StreamJob

MESSAGE_ID_COLUMNS = ["partition_no", "log_offset"]

TRIP_FIELDS = (
    Field("id", "INT64", "REQUIRED"),
    Field("label", "STRING"),
    Field("blob", "BYTES"),
    Field("paid", "BOOL"),
    Field("km", "FLOAT64"),
    Field("stops", "INT64", "REPEATED"),
)
TRIP_TIME_FIELDS = (
    Field("day", "DATE"),
    Field("at", "TIMESTAMP"),
    Field("local", "DATETIME"),
    Field("clock", "TIME"),
)
TRIP_TEXT_FIELDS = (
    Field("fare", "NUMERIC"),
    Field("big", "BIGNUMERIC"),
    Field("extra", "JSON"),
    Field("place", "GEOGRAPHY"),
)


def _messages(run: Run, topic: str = "trips") -> DataFrame:
    return deduplicate_messages(Subscription([topic]).select(run.read("log_messages")))


def _report_conversions(
    run: Run, fields: Sequence[Field], *result_columns: str
) -> DataFrame:
    return report_field_conversions(
        _messages(run), "msg_value", fields, MESSAGE_ID_COLUMNS
    ).select(*MESSAGE_ID_COLUMNS, "field_name", "status", *result_columns)


def warehouse_truncate_load(
    spark: SparkSession, data_dir: str, num_flushes: int = 2
) -> DataFrame:
    """Reload a stale accounts table from the stream of writes, truncating only on the first flush."""
    run = Run(spark, data_dir, "warehouse_truncate_load")
    columns = ["seq", *ACCOUNT_REQUIRED_COLUMNS, "seats"]
    table = run.table("account_rows")
    table.overwrite(
        run.read("accounts")
        .withColumn("seq", lit(None).cast("bigint"))
        .select(*columns)
    )
    load = WarehouseLoad(table, "truncate", create=False)
    backfill = Backfill(
        run.read("account_writes").select(*columns),
        "seq",
        run.path("landing"),
        num_flushes,
    )
    backfill.run(StreamJob(backfill.stream(), load.flush, run.path("offsets")))
    run.report("load", load.summary())
    return table.read()


def warehouse_typed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid trips and quarantine the rest. Return each trip with its typed values or its invalid field."""
    run = Run(spark, data_dir, "warehouse_typed_append")
    trips = run.table("trips")
    quarantine = run.table("quarantine")
    metrics = append_typed(
        _messages(run),
        "msg_value",
        table=trips,
        fields=TRIP_FIELDS,
        quarantine=quarantine,
        identity=MESSAGE_ID_COLUMNS,
    )
    run.report("append", metrics)
    return union_by_name([trips.read(), quarantine.read()]).select(
        *MESSAGE_ID_COLUMNS,
        "bad_field",
        col("id").alias("trip_id"),
        "label",
        col("blob").alias("blob_bytes"),
        "paid",
        "km",
        "stops",
    )


def warehouse_autodetect_load(
    spark: SparkSession, data_dir: str, topic: str = "trips"
) -> DataFrame:
    """Load a topic's JSON objects into a new table, inferring the schema from the data."""
    run = Run(spark, data_dir, "warehouse_autodetect_load")
    table = run.table("detected")
    run.report(
        "load",
        load_with_inferred_schema(
            _messages(run, topic),
            "msg_value",
            table=table,
            quarantine=run.table("quarantine"),
            identity=MESSAGE_ID_COLUMNS,
        ),
    )
    return table.read()


def coerce_temporal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each trip's date, timestamp, datetime and time fields convert to warehouse types."""
    return _report_conversions(
        Run(spark, data_dir, "coerce_temporal_fields"),
        TRIP_TIME_FIELDS,
        "as_number",
        "as_text",
    )


def coerce_decimal_json_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each trip's decimal, JSON and geography fields convert to warehouse types at full precision."""
    return _report_conversions(
        Run(spark, data_dir, "coerce_decimal_json_geography"),
        TRIP_TEXT_FIELDS,
        "as_text",
        "as_json",
    )
