"""Jobs that build LLM requests and process their results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, parse_json

from sluiceway.execution import run_concurrently
from sluiceway.functions import json_values as js
from sluiceway.operators import completions
from sluiceway.operators.completions import REQUEST_KEY
from sluiceway.plans.run import Run
from sluiceway.sinks.dataset import Dataset
from sluiceway.sinks.model import ModelClient

REPLY_SCHEMA = {
    "type": "object",
    "properties": {"label": {"type": "string"}, "score": {"type": "number"}},
    "required": ["label", "score"],
}


def completion_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prompts as JSON Lines batch requests, then read them back and summarize each request."""
    run = Run(spark, data_dir, "completion_request_build")
    prompts_df = run.read("prompts")
    dataset = Dataset(spark, run.path("requests"), "jsonl")
    requests_df = completions.build_requests(
        prompts_df, completions.build_request_params(REPLY_SCHEMA)
    )
    missing_text_df = prompts_df.where(col("prompt_text").isNull()).select(
        "prompt_id", *REQUEST_KEY
    )
    run_concurrently(
        spark,
        lambda: dataset.export(
            requests_df.withColumn("request", parse_json("request")), "r1"
        ),
        lambda: run.report(
            "without_text", run.table("without_text").append(missing_text_df)
        ),
    )
    return completions.describe_requests(dataset.read("r1", requests_df.schema)).select(
        *REQUEST_KEY,
        "request_pos",
        "model_name",
        "user_text",
        "max_tokens",
        "has_system",
        "has_tool",
        "cache_marks",
        "request",
    )


def completion_model_run(
    spark: SparkSession, data_dir: str, client: ModelClient
) -> DataFrame:
    """Send every prompt to a hosted model through `client`, and return the stored replies."""
    run = Run(spark, data_dir, "completion_model_run")
    replies = run.keyed_table("replies", REQUEST_KEY)
    run.report(
        "calls",
        client.complete(
            run.read("prompts"), completions.build_request_params(REPLY_SCHEMA), replies
        ),
    )
    return replies.read()


def completion_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile results with requests, store the results of complete batches, and record errors for the rest."""
    run = Run(spark, data_dir, "completion_batch_reconcile")
    reconciled_df = completions.reconcile(run.read("prompts"), run.read("completions"))
    accepted_df = reconciled_df.where(col("batch_ok") & (col("status") == "ok"))
    errors_df = reconciled_df.where(~col("status").isin("ok", "unexpected"))
    accepted_table = run.table("accepted_results")
    rejected_table = run.table("refused_batches")
    run_concurrently(
        spark,
        lambda: accepted_table.append(
            accepted_df.select(*REQUEST_KEY, "request_pos", "result.*")
        ),
        lambda: rejected_table.append(
            errors_df.select(*REQUEST_KEY, "status", "result.error_text")
        ),
    )
    return reconciled_df.select(
        *REQUEST_KEY, "prompt_id", "request_pos", "results", "status", "batch_ok"
    )


def completion_content_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text or tool call from each successful result."""
    run = Run(spark, data_dir, "completion_content_extract")
    return completions.extract_content(run.read("prompts"), run.read("completions"))


def structured_reply_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label and score from each JSON reply, including JSON embedded in prose."""
    run = Run(spark, data_dir, "structured_reply_repair")
    parsed_df = completions.parse_structured(
        run.read("prompts"), run.read("completions"), REPLY_SCHEMA
    )
    fields = {
        "label": js.string_at("value", "label"),
        "score": js.as_number(js.member("value", "score")),
    }
    return parsed_df.withColumns(fields).drop("value")


def completion_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate input tokens, output tokens and truncated reply counts per model and day."""
    run = Run(spark, data_dir, "completion_token_usage")
    return completions.token_usage(run.read("prompts"), run.read("completions"))


def completion_cache_lookup(
    spark: SparkSession, data_dir: str, ttl: timedelta = timedelta(days=1)
) -> DataFrame:
    """Report which prompts would hit or populate the reply cache, and upsert the cache entries."""
    run = Run(spark, data_dir, "completion_cache_lookup")
    outcomes_df, entries_df = completions.serve_from_cache(
        run.read("prompts"), run.read("completions"), ttl
    )
    run.keyed_table("cache", ["cache_key"]).upsert(entries_df, ["expires_at"])
    return outcomes_df
