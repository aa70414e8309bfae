"""Split ordered rows into poll batches by row count and into requests by byte size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    lit,
    when,
    zeroifnull,
)

from sluiceway.execution import materialize
from sluiceway.functions.columns import integer_divide
from sluiceway.operators.chains import assign_spans
from sluiceway.operators.mapping import Mapper, failure
from sluiceway.operators.offsets import deduplicate_messages
from sluiceway.operators.ordering import number_rows, with_preceding_aggregates
from sluiceway.schemas import LOG_PARTITION, LOG_POSITION

POLL_BATCH = [*LOG_PARTITION, "batch_no"]
RECORD_COUNT_MISMATCH_ERROR = (
    "bad batch: the decoder did not return one record per message"
)


def assign_poll_batches(messages: DataFrame, size: int) -> DataFrame:
    """Split each log partition into batches of `size` messages, adding zero-based `batch_no` and `batch_index`."""
    numbered = number_rows(messages, LOG_PARTITION, ["log_offset"], "_index", start=0)
    batch_cols = {
        "batch_no": integer_divide("_index", size),
        "batch_index": (col("_index") % size).cast("int"),
    }
    return numbered.withColumns(batch_cols).drop("_index")


def decode_in_batches(messages: DataFrame, decoder: Mapper, size: int) -> DataFrame:
    """Decode messages in poll batches that succeed or fail atomically.

    A batch fails if any of its messages fails, or if the decoder does not return exactly one record per
    message. Returns each message's log position, `batch_no`, `batch_index`, `batch_size`, and either
    `payload` or `error`. `is_good` is true if the message itself decoded successfully.
    """
    deduplicated = deduplicate_messages(messages)
    decoded = (
        decoder(deduplicated)
        .groupBy(*LOG_POSITION)
        .agg(
            count("*").alias("_records"),
            first("payload").alias("payload"),
            F.max("error").alias("error"),
        )
    )
    batched = assign_poll_batches(
        deduplicated.select(*LOG_POSITION).join(decoded, LOG_POSITION, "left"), size
    )

    batch_window = Window.partitionBy(*POLL_BATCH)
    message_error = coalesce(
        "error",
        when(
            ~col("_records").eqNullSafe(1),
            failure("BatchError", RECORD_COUNT_MISMATCH_ERROR),
        ),
    )
    validated = batched.withColumns(
        {
            "batch_size": count("*").over(batch_window).cast("int"),
            "_culprit": F.min(when(message_error.isNotNull(), col("log_offset"))).over(
                batch_window
            ),
        }
    )
    batch_failed = col("_culprit").isNotNull()
    batch_error = failure(
        "BatchError",
        concat(
            lit("bad batch: it holds the failed message at offset "),
            col("_culprit").cast("string"),
        ),
    )
    return validated.select(
        *LOG_POSITION,
        "batch_no",
        "batch_index",
        "batch_size",
        message_error.isNull().alias("is_good"),
        when(~batch_failed, col("payload")).alias("payload"),
        when(batch_failed, coalesce(message_error, batch_error)).alias("error"),
    )


def pack_requests(
    df: DataFrame,
    writer_cols: Sequence[str],
    *,
    order: str,
    size: str,
    limits: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Greedily pack each writer's rows into requests in order, starting a new one when the next row does not fit.

    `order` is an integer column that is unique per writer. Returns the requests for each byte limit,
    and the oversized rows, which are excluded because they individually exceed a limit.
    """
    limit = explode(lit(list(limits)).cast("array<bigint>")).alias("limit_bytes")
    with_limits = materialize(df.select(*writer_cols, order, size)).select(limit, "*")
    fits_limit = col(size) <= col("limit_bytes")
    key = ["limit_bytes", *writer_cols]

    # A request contains the rows whose cumulative size is within `limit_bytes` of its starting byte offset.
    cumulative = with_preceding_aggregates(
        with_limits.where(fits_limit), key, [order], _before=(F.sum, size)
    )
    start_byte = zeroifnull("_before")
    packed = assign_spans(
        cumulative,
        key,
        [order],
        position=start_byte + col(size),
        end=start_byte + col("limit_bytes") + 1,
        label=col(order).cast("bigint"),
        longest=max(limits) + 1,
    )
    requests = packed.groupBy(*key, col("span").alias("first_offset")).agg(
        F.max(order).alias("last_offset"),
        count("*").alias("row_count"),
        F.sum(size).alias("byte_count"),
    )
    return number_rows(
        materialize(requests), key, ["first_offset"], "request_no", start=0
    ), with_limits.where(~fits_limit)
