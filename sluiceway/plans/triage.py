"""Jobs that classify the failures recorded in dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from sluiceway.deadletters.records import extract_sqlstate
from sluiceway.functions import failures
from sluiceway.functions.columns import with_computed
from sluiceway.plans.run import Run


def _read_database_dead_letters(run: Run) -> DataFrame:
    return with_computed(
        run.read("dead_letters").where(col("sink_name") == "postgres"),
        sqlstate=extract_sqlstate(),
    )


def _with_error_response(classified_df: DataFrame) -> DataFrame:
    response_df = classified_df.withColumn(
        "_response", failures.failure_response("classification")
    )
    return response_df.select(*classified_df.columns, "_response.*")


def poison_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dead letter a poison message class based on its error type and message."""
    dead_letters_df = Run(spark, data_dir, "poison_classification").read("dead_letters")
    return dead_letters_df.select(
        "letter_id",
        "job_name",
        failures.poison_class("error_type", "error_message").alias("poison_class"),
    )


def write_error_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the error class and reason for each rejected database write from its SQLSTATE."""
    return _read_database_dead_letters(
        Run(spark, data_dir, "write_error_classification")
    ).select(
        "letter_id",
        "sqlstate",
        failures.write_error_class("sqlstate").alias("classification"),
        coalesce(failures.write_error_reason("sqlstate"), "error_type").alias("reason"),
    )


def broker_failure_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to retry, dead-letter or alert on each log broker or key-value store failure."""
    dead_letters_df = Run(spark, data_dir, "broker_failure_decisions").read(
        "dead_letters"
    )
    with_backend_df = dead_letters_df.withColumn(
        "backend", coalesce("sink_name", "source_name")
    )
    classification = failures.broker_failure_class(
        "backend", "error_type", "error_message"
    ).alias("classification")
    broker_failures_df = with_backend_df.where(
        col("backend").isin(*failures.BROKER_ERROR_KEYWORDS)
    )
    return _with_error_response(
        broker_failures_df.select("letter_id", "backend", classification)
    )


def database_failure_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to retry, dead-letter or alert on each database failure."""
    dead_letters_df = _read_database_dead_letters(
        Run(spark, data_dir, "database_failure_decisions")
    )
    classification = failures.database_failure_class(
        "sqlstate", "error_type", "error_message"
    ).alias("classification")
    return _with_error_response(dead_letters_df.select("letter_id", classification))
