"""Filter a Parquet table by a key set too large to broadcast, without shuffling full rows.

Only the keys and their row positions are joined. Matches are written to the shared scratch directory as row
markers (marks), bucketed by row range, and each task loads the marks for the ranges it scans. Filtering
therefore costs one extra scan and a few tens of shuffled bytes per row, regardless of row width.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from sluiceway import files
from sluiceway.execution import materialize_with_count, new_scratch_path
from sluiceway.llm import arrays

# A row range (the `stretch` column) covers 2**STRETCH_BITS consecutive rows of one file.
STRETCH_BITS = 16
# Target bucket size, about 2 MB. A task reads a whole bucket to get the marks for one row range.
MARKS_PER_BUCKET = 2**18


def has_row_positions(rows: DataFrame) -> bool:
    """Return whether Spark can resolve the source Parquet file and row index of each row."""
    try:
        rows.select(rows.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def is_in_keys(rows: DataFrame, key: Column, keys: DataFrame) -> Column:
    """Return a non-null predicate that tests whether `key` is in the single-column DataFrame `keys`.

    `rows` must satisfy `has_row_positions`. A mark stores the row's index within its range in the high bits
    and a hash of its key in the rest. The hash distinguishes rows derived from the same source row. Either
    side may contain duplicate keys or be empty.
    """
    metadata = rows.metadataColumn("_metadata")
    row_index = zeroifnull(metadata["row_index"])
    range_id = xxhash64(metadata["file_path"], shiftright(row_index, STRETCH_BITS))
    mark = shiftleft(row_index, 64 - STRETCH_BITS).bitwiseOR(
        shiftrightunsigned(xxhash64(key), STRETCH_BITS)
    )

    positions = rows.select(
        key.alias("key"), range_id.alias("stretch"), mark.alias("mark")
    )
    path, num_buckets = _write_buckets(
        positions.join(keys.toDF("key"), "key", "left_semi").drop("key")
    )

    @arrow_udf("boolean")
    def is_marked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fs, root = files.resolve_arrow_path(path)

        @lru_cache(maxsize=1)
        def load_marks(target_range: int) -> np.ndarray:
            bucket = parquet.read_table(
                f"{root}/bucket={target_range % num_buckets}",
                filesystem=fs,
                use_threads=False,
            )
            bucket = bucket.drop_null()
            return bucket["mark"].to_numpy()[
                bucket["stretch"].to_numpy() == target_range
            ]

        for range_ids, marks in batches:
            range_ids, marks, is_match = (
                range_ids.to_numpy(),
                marks.to_numpy(),
                np.empty(len(marks), bool),
            )
            order = np.argsort(range_ids, kind="stable")
            for start, end in pairwise(arrays.run_offsets(range_ids[order])):
                is_match[order[start:end]] = np.isin(
                    marks[order[start:end]], load_marks(int(range_ids[order[start]]))
                )
            yield pa.array(is_match)

    return is_marked(range_id, mark)


def _write_buckets(marks: DataFrame) -> tuple[str, int]:
    """Write the marks partitioned by bucket, and return the output path and bucket count.

    Every bucket gets a null sentinel row, so a missing partition raises an error instead of reading as empty.
    """
    marks, count = materialize_with_count(marks)
    spark = marks.sparkSession
    num_buckets = count // MARKS_PER_BUCKET + 1
    bucketed = marks.withColumn("bucket", pmod("stretch", lit(num_buckets)))
    with_sentinels = bucketed.unionByName(
        spark.range(num_buckets).toDF("bucket"), allowMissingColumns=True
    )
    path = new_scratch_path(spark, "marks")
    with_sentinels.repartition("bucket").write.partitionBy("bucket").parquet(
        path, compression="zstd"
    )
    return path, num_buckets
