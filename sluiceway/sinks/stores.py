"""Table-backed key-value stores and capped lists."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, create_map, desc, explode, lit, row_number

from sluiceway.errors import ConfigurationError, require_one_of
from sluiceway.functions.columns import ColumnOrName, sort_key
from sluiceway.operators.keyed import top_per_key
from sluiceway.sinks.table import Batch, KeyedTable, Table

PUSH_MODES = ("lpush", "rpush")


def expiration_time(written_at: Column, ttl: timedelta | None) -> Column:
    """Return the expiration timestamp, or null (never expires) if there is no TTL."""
    return lit(None).cast("timestamp") if ttl is None else written_at + lit(ttl)


class KeyValueStore(KeyedTable):
    """Stores the latest value per `store_key`. `writes` counts the records accepted for each key."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["store_key"])

    def set(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        batch: Batch | None = None,
    ) -> dict:
        """Upsert the latest record per key. Return the counts of `accepted` records and changed keys (`rows`)."""
        return self.upsert(
            df.withColumn("writes", lit(1).cast("bigint")),
            order_by,
            batch,
            counters=["writes"],
        )

    def unexpired(self, now: datetime) -> DataFrame:
        """Return the entries that have not expired as of `now`. Use `read` to include expired entries."""
        return self.read().where(col("expires_at").isNull() | (col("expires_at") > now))


class CappedListStore(Table):
    """Stores the latest `max_length` items per `store_key`. `pushed` is an item's sort key in source order."""

    def __init__(self, spark: SparkSession, path: str, max_length: int):
        if max_length < 1:
            raise ConfigurationError("a capped list holds at least one item")
        super().__init__(spark, path)
        self.max_length = max_length

    def newest(self, df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Return the latest input records for each key, up to `max_length`."""
        return self._trimmed(df.withColumn("pushed", sort_key(order_by)))

    def push(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        batch: Batch | None = None,
    ) -> dict:
        """Append items. Records with the same `store_key` and sort key are treated as duplicates."""
        return self.append(self.newest(df, order_by), batch)

    def indexed(self, modes: Sequence[str]) -> DataFrame:
        """Return one row per item and `push_mode`. `list_index` 0 is the newest (`lpush`) or oldest (`rpush`) item."""
        map_args = []
        for mode in modes:
            require_one_of("push mode", mode, PUSH_MODES)
            order = desc("pushed") if mode == "lpush" else asc("pushed")
            map_args += [
                lit(mode),
                row_number().over(Window.partitionBy("store_key").orderBy(order)) - 1,
            ]
        items_df = self.read().withColumn("_places", create_map(*map_args))
        return items_df.select(
            "*", explode("_places").alias("push_mode", "list_index")
        ).drop("_places")

    def _combined(self, df: DataFrame, merge: dict | None) -> DataFrame:
        return self._trimmed(df)

    def _trimmed(self, items_df: DataFrame) -> DataFrame:
        """Cap each list. Duplicates share a rank, so tasks can trim before the shuffle and deduplicate after it."""
        latest_df = top_per_key(
            items_df, ["store_key"], [desc("pushed")], self.max_length, "_age"
        )
        return latest_df.drop("_age").dropDuplicates(["store_key", "pushed"])
