"""Jobs that ingest files from an object store and export tables to one."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    octet_length,
    unix_micros,
    url_decode,
    zeroifnull,
)

from sluiceway.errors import WriteRefused
from sluiceway.execution import run_concurrently
from sluiceway.functions.text import percent_encode
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.offsets import deduplicate_messages
from sluiceway.operators.ordering import number_rows
from sluiceway.plans.run import Run
from sluiceway.sinks.dataset import FORMATS, Dataset
from sluiceway.sources.bucket import Bucket
from sluiceway.sources.objects import ObjectSource
from sluiceway.streaming.jobs import split_into_waves
from sluiceway.streaming.table_delivery import upsert_objects_to_table

RECORD = {"id": "bigint", "name": "string", "dt": "string"}


def _read_stored_objects(run: Run, prefix: str) -> DataFrame:
    return run.read("bucket_objects").where(col("object_key").startswith(prefix))


def _restore_bucket(run: Run, prefix: str) -> Bucket:
    """Write the stored objects under `prefix` to a bucket as files and return the bucket."""
    bucket = Bucket(run.spark, run.path("bucket"))
    bucket.put(_read_stored_objects(run, prefix))
    return bucket


def _ingest(
    run: Run, prefix: str, file_format: str, fields: dict[str, str], **options: object
) -> DataFrame:
    source = ObjectSource(
        _restore_bucket(run, prefix), prefix, file_format, fields, **options
    )
    target = run.table("records")
    objects_df, totals = source.load(target, on_error="log_and_continue")
    run.report("ingest", totals)
    if totals["objects_unreadable"]:
        run.table("unreadable_objects").append(objects_df.where(~col("readable")))
    return target.read()


def jsonl_objects_ingest(
    spark: SparkSession, data_dir: str, prefix: str = "jsonl/"
) -> DataFrame:
    """Ingest all JSON Lines objects. Lines without an integer id are counted and dropped."""
    return _ingest(
        Run(spark, data_dir, "jsonl_objects_ingest"),
        prefix,
        "jsonl",
        RECORD,
        required=["id"],
    )


def csv_objects_ingest(
    spark: SparkSession, data_dir: str, prefix: str = "csv/"
) -> DataFrame:
    """Ingest all CSV objects, parsing each with its own header."""
    return _ingest(
        Run(spark, data_dir, "csv_objects_ingest"),
        prefix,
        "csv",
        RECORD,
        required=["id"],
    )


def headerless_csv_objects_ingest(
    spark: SparkSession, data_dir: str, prefix: str = "legacy/"
) -> DataFrame:
    """Ingest the legacy CSV exports, which are Latin-1 encoded, semicolon-delimited and headerless."""
    run = Run(spark, data_dir, "headerless_csv_objects_ingest")
    return _ingest(
        run,
        prefix,
        "csv",
        RECORD,
        required=["id"],
        delimiter=";",
        encoding="ISO-8859-1",
        field_names=list(RECORD),
    )


def parquet_objects_ingest(
    spark: SparkSession, data_dir: str, prefix: str = "parquet/"
) -> DataFrame:
    """Ingest all Parquet objects, reading old and new files with a common schema."""
    return _ingest(
        Run(spark, data_dir, "parquet_objects_ingest"),
        prefix,
        "parquet",
        {**RECORD, "score": "double"},
    )


def objects_resume_after_key(
    spark: SparkSession, data_dir: str, saved_key: str = "jsonl/2025-03-20/0.jsonl"
) -> DataFrame:
    """Resume a JSON Lines load after `saved_key` and return the newly processed objects."""
    run = Run(spark, data_dir, "objects_resume_after_key")
    source = ObjectSource(
        _restore_bucket(run, "jsonl/"), "jsonl/", "jsonl", RECORD, required=["id"]
    )
    checkpoint = source.checkpoint(run.path("checkpoint"))
    checkpoint.save({"object_key": saved_key})
    objects_df, totals = source.load(
        run.table("records"), on_error="log_and_continue", checkpoint=checkpoint
    )
    run.report("resume", totals)
    next_checkpoint = lit(checkpoint.load()["object_key"]).alias("next_checkpoint")
    return number_rows(objects_df, [], ["object_key"], "object_no").select(
        "object_key", "object_no", "good_rows", "bad_rows", next_checkpoint
    )


def objects_to_table_stream(
    spark: SparkSession, data_dir: str, prefix: str = "jsonl/"
) -> DataFrame:
    """Stream JSON Lines objects in modification-time order and upsert the latest record for each id."""
    run = Run(spark, data_dir, "objects_to_table_stream")
    bucket = Bucket(spark, run.path("bucket"))
    target = run.keyed_table("records", ["id"])
    source = ObjectSource(bucket, prefix, "jsonl", RECORD, required=["id"])
    job = upsert_objects_to_table(
        source,
        target=target,
        objects=run.table("objects"),
        checkpoint=run.path("offsets"),
    )
    for wave_df in split_into_waves(
        _read_stored_objects(run, prefix), unix_micros("modified_at")
    ):
        bucket.put(wave_df)
        job.drain()
    return target.read().select("id", "object_key", "name", "dt")


def partitioned_dataset_export(
    spark: SparkSession, data_dir: str, run_ids: Sequence[str] = ("r1", "r1", "r2")
) -> DataFrame:
    """Export the log by topic and month per run id and return partition statistics. Duplicate run ids are rejected."""
    run = Run(spark, data_dir, "partitioned_dataset_export")
    archive = Dataset(
        spark, run.path("archive"), "parquet", max_records_per_file=10_000
    )
    month = coalesce(date_format("msg_ts", "yyyy-MM"), lit("unknown"))
    partition_columns = {"topic": percent_encode("topic"), "month_key": month}
    messages_df = run.store("messages", deduplicate_messages(run.read("log_messages")))
    export_dfs = []
    for attempt, run_id in enumerate(run_ids):
        try:
            schema = archive.export(
                messages_df, run_id, partition_columns, gather=False
            )
        except WriteRefused as exc:
            run.report(f"refused_{attempt}", {"run_id": run_id, "reason": str(exc)})
        else:
            export_dfs.append(
                archive.read(run_id, schema).select(
                    "*", lit(run_id).alias("run_id"), "_metadata.file_name"
                )
            )

    # An empty-string topic is read back as a null partition value.
    file_stats_df = (
        union_by_name(export_dfs)
        .withColumn("topic", coalesce(url_decode("topic"), lit("")))
        .groupBy("run_id", "topic", "month_key", "file_name")
        .agg(
            count("*").alias("rows"),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("bytes"),
            F.min("log_offset").alias("low"),
            F.max("log_offset").alias("high"),
        )
    )
    return file_stats_df.groupBy("run_id", "topic", "month_key").agg(
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("value_bytes"),
        F.min("low").alias("min_offset"),
        F.max("high").alias("max_offset"),
        count("*").alias("file_count"),
        F.max("rows").alias("max_file_rows"),
    )


def dataset_format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts in each file format and read them back."""
    run = Run(spark, data_dir, "dataset_format_round_trip")

    def export_and_read(dataset: Dataset) -> DataFrame:
        schema = dataset.export(run.read("accounts"), "accounts")
        return dataset.read("accounts", schema).select(
            lit(dataset.file_format).alias("file_format"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[
                partial(export_and_read, Dataset(spark, run.path(fmt), fmt))
                for fmt in FORMATS
            ],
        )
    )
