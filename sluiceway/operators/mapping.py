"""Row mappers and error handling policies for rows that fail to map.

A mapper is any function from DataFrame to DataFrame that adds two columns: `payload`, a struct of
the mapped values, and `error`, a struct of `error_type` and `error_message`. Failed rows have an
error and a null payload. For skipped rows, both columns are null.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sluiceway.errors import require_one_of
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import (
    ColumnOrName,
    column,
    first_match,
    record,
    sort_key,
    with_computed,
)
from sluiceway.functions.text import utf8_text
from sluiceway.operators.keyed import join_per_key

Mapper = Callable[[DataFrame], DataFrame]

ERROR_SCHEMA = "struct<error_type: string, error_message: string>"
RECORD_POLICIES = ("fail_closed", "log_and_continue")


def failure(error_type: str, message: Column | str) -> Column:
    """Build the struct for a mapper's `error` column."""
    return record(error_type=lit(error_type), error_message=lit(message))


def missing_field_error(required: Sequence[str]) -> Column:
    """Return a validation error for the first `required` field that is null in the payload, if any."""
    message = "{} is a required property, but is absent or malformed"
    rules = [
        (
            col("payload")[name].isNull(),
            failure("ValidationError", message.format(name)),
        )
        for name in required
    ]
    return first_match(rules)


def column_mapper(
    columns: Mapping[str, ColumnOrName],
    *,
    skip: Column | None = None,
    error: Column | None = None
) -> Mapper:
    """Create a mapper from column expressions. `error` may reference the mapped values as `payload`."""
    is_skipped = lit(False) if skip is None else skip.eqNullSafe(True)

    def apply(df: DataFrame) -> DataFrame:
        mapped = with_computed(df, payload=record(**columns))
        validated = with_computed(
            mapped, error=when(~is_skipped, error).cast(ERROR_SCHEMA)
        )
        return validated.withColumn(
            "payload", when(~is_skipped & col("error").isNull(), col("payload"))
        )

    return apply


def json_mapper(
    source: str,
    fields: Mapping[str, str],
    *,
    required: Sequence[str] = (),
    skip_null: bool = False
) -> Mapper:
    """Create a mapper that extracts `fields` (name to SQL type) from JSON in a string or binary column.

    A value of the wrong JSON type is treated as missing. A row fails if `source` is not a JSON object
    or lacks a required field. Null inputs also fail unless `skip_null` is set.
    """
    field_columns = {
        name: js.as_type(js.member("_document", name), data_type)
        for name, data_type in fields.items()
    }
    parse_error = first_match(
        [
            (col(source).isNull(), failure("MissingValue", "the payload is null")),
            (
                utf8_text(source).isNull(),
                failure("InvalidEncoding", "the payload is not valid UTF-8"),
            ),
            (
                col("_document").isNull(),
                failure("MalformedJson", "the payload is not valid JSON"),
            ),
        ],
        otherwise=failure("ValidationError", "the payload is not of type object"),
    )
    error = when(js.is_object("_document"), missing_field_error(required)).otherwise(
        parse_error
    )
    extract_fields = column_mapper(
        field_columns, skip=col(source).isNull() if skip_null else None, error=error
    )
    return lambda df: extract_fields(
        js.with_parsed(df, "_document", utf8_text(source))
    ).drop("_document")


def python_mapper(
    function: Callable[[dict], dict | None], payload_schema: str
) -> Mapper:
    """Create a mapper that calls `function` on each row as a dict, for logic that needs a Python UDF.

    Returning None skips the row. An exception or a result that does not match the schema fails the row.
    """
    result_type = (
        StructType()
        .add("payload", StructType.fromDDL(payload_schema))
        .add("error", StructType.fromDDL(ERROR_SCHEMA))
    )
    arrow_type = to_arrow_type(result_type)

    def map_row(row: dict) -> pa.Scalar:
        try:
            return pa.scalar({"payload": function(row)}, arrow_type)
        except Exception as exc:
            return pa.scalar(
                {
                    "error": {
                        "error_type": type(exc).__name__,
                        "error_message": str(exc),
                    }
                },
                arrow_type,
            )

    @arrow_udf(result_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array([map_row(row) for row in batch.to_pylist()], arrow_type)

    return lambda df: with_computed(df, _mapped=map_batch(struct("*"))).select(
        *df.columns, "_mapped.*"
    )


def apply_error_policy(
    mapped: DataFrame,
    policy: str,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply the error policy independently to each `partition_by` group and add an `outcome` column.

    Rows are `emitted` or `skipped` based on the mapper's output. Under `log_and_continue`, failed rows
    are marked `dropped`. Under `fail_closed`, the first is marked `stopped` and all later rows are removed.
    """
    require_one_of("policy", policy, RECORD_POLICIES)
    has_error = col("error").isNotNull()
    if policy == "fail_closed":
        position = sort_key(order_by)
        first_failures = (
            mapped.where(has_error)
            .groupBy(*partition_by)
            .agg(F.min(position).alias("_stop"))
        )
        mapped = (
            join_per_key(mapped, first_failures, partition_by)
            if partition_by
            else mapped.withColumn("_stop", first_failures.scalar())
        )
        mapped = mapped.where(col("_stop").isNull() | (position <= col("_stop"))).drop(
            "_stop"
        )
    failure_outcome = "stopped" if policy == "fail_closed" else "dropped"
    outcome = (
        when(has_error, failure_outcome)
        .when(col("payload").isNull(), "skipped")
        .otherwise("emitted")
    )
    return mapped.withColumn("outcome", outcome)


def outcome_counts(outcome: ColumnOrName = "outcome") -> dict[str, Column]:
    """Return aggregates that count read outcomes. `drops` includes both `skipped` and `dropped` rows."""
    outcome = column(outcome)
    return {
        "rows_seen": count("*"),
        "emitted": count_if(outcome == "emitted"),
        "errors": count_if(outcome.isin("dropped", "stopped")),
        "drops": count_if(outcome.isin("dropped", "skipped")),
    }
