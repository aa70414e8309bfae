"""Publish messages to a table-backed log or a Kafka cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sluiceway.execution import observe_metrics
from sluiceway.functions.columns import ColumnOrName
from sluiceway.operators.ordering import number_rows
from sluiceway.operators.routing import Route
from sluiceway.schemas import LOG_SCHEMA
from sluiceway.sinks.table import Batch, Staged, Table, empty_dataframe

PRODUCER_TIME = 0


class StoredLog:
    """A table-backed partitioned log that every log operator can read in place of Kafka.

    Offsets increase across the whole log, so individual partitions have gaps, as in a compacted topic.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 4):
        self.table = Table(spark, path)
        self.partitions = partitions

    def read(self) -> DataFrame:
        """Return the messages from all committed transactions."""
        return (
            self.table.read()
            if self.table.exists()
            else empty_dataframe(self.table.spark, StructType.fromDDL(LOG_SCHEMA))
        )

    def send(
        self,
        messages: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        batch: Batch | None = None,
    ) -> dict:
        """Append routed messages, ordered by `order_by` if provided."""
        return self.table.written(batch) or self.commit(
            self.stage(self.place(messages, order_by)), batch
        )

    def send_stored(
        self,
        df: DataFrame,
        route: Route,
        order_by: Sequence[ColumnOrName],
        batch: Batch | None = None,
    ) -> dict:
        """Append records read from storage, in order. Messages are larger, so they are built only after the sort."""
        if previous_result := self.table.written(batch):
            return previous_result
        numbered_df = number_rows(
            df, [], order_by, "_offset", start=self._end_offset(), are_stored=True
        )
        messages = route.messages(
            numbered_df, keep=[col("_offset").alias("log_offset")]
        )
        return self.commit(self.stage(self._partitioned(messages)), batch)

    def load(self, messages: DataFrame) -> None:
        """Import messages from another log, preserving their partitions and offsets."""
        self.commit(self.stage(messages))

    def place(self, messages: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Assign the next offsets, and fill in missing partitions by key hash, or round-robin for null keys."""
        if order_by:
            numbered_df = number_rows(
                messages, [], order_by, "log_offset", start=self._end_offset()
            )
        else:
            numbered_df = messages.withColumn(
                "log_offset", monotonically_increasing_id() + self._end_offset()
            )
        return self._partitioned(numbered_df)

    def _partitioned(self, numbered_df: DataFrame) -> DataFrame:
        partition_key = when(col("msg_key").isNull(), col("log_offset")).otherwise(
            F.hash("msg_key")
        )
        partition = coalesce(
            "partition_no", pmod(partition_key, lit(self.partitions)).cast("int")
        )
        return numbered_df.withColumns(
            {"partition_no": partition, "ts_type": lit(PRODUCER_TIME)}
        )

    def stage(self, df: DataFrame) -> Staged:
        """Stage messages in a new transaction. They are not visible to readers until it is committed."""
        messages = df.select(*StructType.fromDDL(LOG_SCHEMA).names)
        return self.table.stage(
            *observe_metrics(messages, end_offset=zeroifnull(F.max("log_offset") + 1))
        )

    def commit(
        self, staged: Staged, batch: Batch | None = None, **properties: object
    ) -> dict:
        """Atomically commit the staged messages together with `properties` such as source offsets."""
        end_offset = max(self._end_offset(), staged.figures["end_offset"])
        return self.table.publish(
            staged, batch, properties={**properties, "end_offset": end_offset}
        )

    def _end_offset(self) -> int:
        return self.table.properties().get("end_offset", 0)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert routed messages to the schema that `write.format("kafka")` expects."""
    return messages.select(
        "topic",
        col("partition_no").alias("partition"),
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        col("headers").cast("array<struct<key:string,value:binary>>"),
    )
