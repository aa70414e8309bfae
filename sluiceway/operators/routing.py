"""Message routing and per-record overrides for publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_variant_null, lit, when

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import record
from sluiceway.functions.text import null_if_empty


@dataclass(frozen=True, eq=False)
class Route:
    """Mapping from records to message fields. A null or empty `routed_topic` falls back to `topic`."""

    topic: str
    value: Column
    key: Column | None = None
    routed_topic: Column | None = None
    partition: Column | None = None
    headers: Column | None = None
    timestamp: Column | None = None

    def messages(self, df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Convert records to messages. Offsets are assigned later by the destination log."""
        return df.select(
            coalesce(null_if_empty(lit(self.routed_topic)), lit(self.topic)).alias(
                "topic"
            ),
            lit(self.partition).cast("int").alias("partition_no"),
            lit(self.key).cast("string").cast("binary").alias("msg_key"),
            self.value.cast("binary").alias("msg_value"),
            lit(self.headers)
            .cast("array<struct<header_key:string,header_value:binary>>")
            .alias("headers"),
            lit(self.timestamp).cast("timestamp").alias("msg_ts"),
            *keep,
        )


def json_override(settings: Column, name: str, sql_type: str) -> Column:
    """Extract an override from a JSON field. It is set only if the value has the expected type or is JSON null."""
    raw_value = js.member(settings, name)
    value = js.as_type(raw_value, sql_type)
    return when(is_variant_null(raw_value) | value.isNotNull(), record(value=value))


def apply_overrides(df: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
    """Apply per-record column overrides and count them in `overridden`.

    An override is a struct with a `value` field, which distinguishes an explicit null from an unset override.
    """
    overrides_df = df.withColumn("_given", record(**overrides))
    is_set = {name: col("_given")[name].isNotNull() for name in overrides}
    resolved_cols = {
        name: when(is_set[name], col("_given")[name]["value"]).otherwise(col(name))
        for name in overrides
    }
    override_count = sum((flag.cast("int") for flag in is_set.values()), lit(0))
    return overrides_df.withColumns(
        {**resolved_cols, "overridden": override_count}
    ).drop("_given")
