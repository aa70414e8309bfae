"""Streaming jobs that merge rows and files into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from sluiceway.execution import cached
from sluiceway.sinks.loads import TableLoad
from sluiceway.sinks.table import Batch, KeyedTable, Table
from sluiceway.sources.objects import ObjectSource
from sluiceway.streaming.jobs import StreamJob


def staged_merge(
    rows: DataFrame, load: TableLoad, *, staging: Table, checkpoint: str
) -> StreamJob:
    """Write each batch to `staging`, then merge it into the load's target in one commit.

    If the job restarts between the two steps, the staged rows are merged without being staged again.
    """

    def stage_batch(batch_df: DataFrame, batch: Batch) -> Callable[[], dict]:
        staging.overwrite(batch_df, batch)
        return lambda: load.write(staging.read(), batch)

    return StreamJob(rows, stage_batch, checkpoint)


def upsert_objects_to_table(
    source: ObjectSource, *, target: KeyedTable, objects: Table, checkpoint: str
) -> StreamJob:
    """Upsert records from JSON Lines objects as they arrive, writing valid and invalid line counts to `objects`.

    Conflicts resolve to the greatest object key, then to the last line within that object. A late-arriving
    file is therefore still read, but never overwrites data from a newer one.
    """
    target.add_columns(StructType.fromDDL(f"object_key string, {source.schema}"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if objects.written(batch):
            return
        # Each split is read sequentially by a single task, so the IDs follow line order within it.
        numbered = batch_df.withColumn("line", monotonically_increasing_id())
        order_by = ["object_key", "split_start", "line"]
        with cached(source.decode_lines(numbered).drop("value")) as decoded:
            valid_rows = decoded.where(col("error").isNull()).select(
                *order_by, "payload.*"
            )
            target.upsert(
                valid_rows, order_by, batch, columns=["object_key", *source.fields]
            )
            counts = [
                count("payload").alias("good_rows"),
                count("error").alias("bad_rows"),
            ]
            objects.append(decoded.groupBy("object_key").agg(*counts), batch)

    return StreamJob(source.stream_lines(), write_batch, checkpoint)
