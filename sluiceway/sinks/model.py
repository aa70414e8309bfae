"""Send prompts to a hosted language model from Spark tasks and store the responses."""

import math
import time
import urllib.error
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluiceway.errors import ConfigurationError
from sluiceway.execution import new_scratch_path
from sluiceway.functions.columns import record
from sluiceway.sinks.table import KeyedTable

# Retryable HTTP status codes below 500: timeout, conflict and rate limit.
RETRYABLE_STATUSES = (408, 409, 429)

RESPONSE_SCHEMA = """
    stop_reason STRING, content ARRAY<STRUCT<type: STRING, text: STRING, input: STRING>>,
    usage STRUCT<input_tokens: BIGINT, cache_read_input_tokens: BIGINT,
                 cache_creation_input_tokens: BIGINT, output_tokens: BIGINT>"""
CALL_OUTCOME_SCHEMA = "response STRING, error_text STRING, attempts BIGINT"

# Takes a JSON request body and returns the JSON response body, or raises `ModelError`.
Endpoint = Callable[[str], str]


class ModelError(Exception):
    """Raised when a model request fails. `retry_after` is the delay in seconds requested by the endpoint."""

    def __init__(self, message: str, *, retryable: bool, retry_after: float = 0):
        super().__init__(message)
        self.retryable = retryable
        self.retry_after = retry_after


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts requests to a messages API. Pass credentials in `headers`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 120

    def __call__(self, body: str) -> str:
        request = urllib.request.Request(
            self.url,
            body.encode(),
            {"content-type": "application/json", **self.headers},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.read().decode()
        except urllib.error.HTTPError as http_error:
            retry_after = http_error.headers.get("retry-after", "")
            retryable = http_error.code >= 500 or http_error.code in RETRYABLE_STATUSES
            raise ModelError(
                str(http_error),
                retryable=retryable,
                retry_after=int(retry_after) if retry_after.isdigit() else 0,
            ) from None
        except OSError as network_error:
            raise ModelError(str(network_error), retryable=True) from None


@dataclass(frozen=True)
class ModelClient:
    """Calls an endpoint from `concurrency` tasks, with a combined rate limit of `requests_per_second`.

    Retryable errors are retried with exponential backoff, up to `max_attempts` calls in total. Responses are
    committed in chunks of about `prompts_per_commit`, which limits the paid calls repeated if a task or run fails.
    """

    endpoint: Endpoint
    requests_per_second: float
    concurrency: int = 8
    max_attempts: int = 4
    first_pause_s: float = 1
    prompts_per_commit: int = 10_000

    def __post_init__(self) -> None:
        if (
            min(
                self.requests_per_second,
                self.concurrency,
                self.max_attempts,
                self.prompts_per_commit,
            )
            <= 0
        ):
            raise ConfigurationError(
                "rate, concurrency, attempts and prompts per commit must be positive"
            )

    def complete(
        self, prompts_df: DataFrame, request_body: Column, target: KeyedTable
    ) -> dict:
        """Send every prompt with non-null text and no successful response yet, and upsert the results into `target`.

        Prompts that ultimately fail are stored as `errored`, so a later run resends only those.
        """
        pending_df = prompts_df.where(col("prompt_text").isNotNull())
        if not target.is_empty():
            pending_df = pending_df.join(
                target.read().where(col("result_type") == "succeeded"),
                target.key,
                "left_anti",
            )
        num_chunks = max(1, math.ceil(pending_df.count() / self.prompts_per_commit))
        chunk = pmod(xxhash64(*target.key), lit(num_chunks)).alias("chunk")
        requests_df = pending_df.select(*target.key, request_body.alias("body"), chunk)
        staging_dir = new_scratch_path(target.spark, "requests")
        requests_df.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(
            staging_dir
        )
        staged_df = target.spark.read.schema(requests_df.schema).parquet(staging_dir)
        metrics = Counter()
        for chunk_id in range(num_chunks):
            metrics.update(
                self._complete_chunk(
                    staged_df.where(col("chunk") == chunk_id).drop("chunk"), target
                )
            )
        return dict(metrics)

    def _complete_chunk(self, requests_df: DataFrame, target: KeyedTable) -> dict:
        requests_df = requests_df.repartition(self.concurrency, *target.key)
        schema = StructType(
            [*requests_df.drop("body").schema, *StructType.fromDDL(CALL_OUTCOME_SCHEMA)]
        )
        responses_df = requests_df.mapInArrow(self._send_all, schema).withColumn(
            "reply", from_json("response", RESPONSE_SCHEMA)
        )

        def to_block_struct(block: Column) -> Column:
            return record(
                block_type=block["type"],
                block_text=block["text"],
                tool_input=block["input"],
            )

        results_df = responses_df.select(
            *target.key,
            when(col("reply.content").isNotNull(), "succeeded")
            .otherwise("errored")
            .alias("result_type"),
            when(
                col("reply.content").isNull(), coalesce("error_text", "response")
            ).alias("error_text"),
            "reply.stop_reason",
            transform("reply.content", to_block_struct).alias("blocks"),
            "reply.usage.*",
            "attempts",
        )
        return target.upsert(results_df, [current_timestamp()])

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiter = _rate_limiter(self.concurrency / self.requests_per_second)
        outcome_type = pa.struct(
            [
                ("response", pa.string()),
                ("error_text", pa.string()),
                ("attempts", pa.int64()),
            ]
        )
        for batch in batches:
            results = pa.array(
                [self._send(body, limiter) for body in batch["body"].to_pylist()],
                outcome_type,
            )
            keys = batch.drop_columns(["body"])
            yield pa.record_batch(
                [*keys.columns, *results.flatten()],
                [*keys.column_names, *outcome_type.names],
            )

    def _send(self, body: str, limiter: Iterator[None]) -> dict:
        attempt = 1
        while True:
            next(limiter)
            try:
                return {"response": self.endpoint(body), "attempts": attempt}
            except ModelError as error:
                if not error.retryable or attempt == self.max_attempts:
                    return {"error_text": str(error), "attempts": attempt}
                time.sleep(
                    max(error.retry_after, self.first_pause_s * 2 ** (attempt - 1))
                )
            attempt += 1


def _rate_limiter(interval_s: float) -> Iterator[None]:
    """Yield indefinitely, at most once every `interval_s` seconds."""
    next_allowed_at = time.monotonic()
    while True:
        if (wait_s := next_allowed_at - time.monotonic()) > 0:
            time.sleep(wait_s)
        next_allowed_at = time.monotonic() + interval_s
        yield
