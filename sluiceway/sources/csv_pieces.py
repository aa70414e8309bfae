"""Split large CSV objects on record boundaries so that multiple tasks can read one object in parallel.

A newline ends a record unless it is inside a quoted field, which depends on all preceding text. Each block of
lines is therefore scanned for both starting quote states, producing a few offsets per block. A sequential pass
over those offsets resolves the split points, and the splits are then read by byte range. No text is shuffled.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from sluiceway import files
from sluiceway.functions.arrow import iter_rows
from sluiceway.functions.delimited import complete_record_pattern
from sluiceway.sources.bucket import Bucket, file_name

PIECE_BYTES, PIECES_PER_TASK = 16 * 2**20, 8
# Encodings in which a byte in the ASCII range always represents that ASCII character.
ASCII_COMPATIBLE_ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")

# A block's lines span `size` bytes from offset `first`. `if_plain` and `if_quoted` are the relative offsets of the
# last record boundary, assuming the block starts outside or inside a quoted field, respectively.
BLOCK_SCHEMA = """
    object_key string, length bigint, first bigint, size bigint, if_plain bigint, if_quoted bigint,
    header_bytes bigint"""
BYTE_RANGE_SCHEMA = "object_key string, header_bytes bigint, start bigint, end bigint"


def is_splittable(encoding: str, delimiter: str) -> bool:
    return encoding.upper() in ASCII_COMPATIBLE_ENCODINGS and delimiter.isascii()


def split_csv_objects(
    bucket: Bucket,
    objects: DataFrame,
    delimiter: str,
    has_header: bool,
    split_bytes: int,
) -> DataFrame:
    """Split the CSV objects in a `binaryFile` scan and return the `object_key` and `content` of each split.

    Objects larger than `split_bytes` produce splits of about that size, each including the header. Records
    are never divided, so everything after an unclosed quote stays in one split.
    """
    unsplit = objects.where(col("length") <= split_bytes).select(
        "object_key", "content"
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    blocks = objects.where(col("length") > split_bytes).select(
        "object_key", "length", starts
    )
    if not (num_blocks := blocks.count()):
        return unsplit
    folder = bucket.folder
    record_pattern = complete_record_pattern(delimiter).encode()
    records_re = re.compile(b"(?:%b)*+" % record_pattern)
    header_re = re.compile(rb"(?:\r?\n)*+%b" % record_pattern if has_header else b"")

    def open_object(key: str) -> pa.NativeFile:
        filesystem, root = files.resolve_arrow_path(folder)
        return filesystem.open_input_file(f"{root}/{file_name(key)}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, length, start in iter_rows(batch, "object_key", "length", "start"):
                with io.BufferedReader(open_object(key)) as source:
                    offset, lines = _read_block_lines(source, start, split_bytes)
                block = {
                    "object_key": key,
                    "length": length,
                    "first": offset,
                    "size": len(lines),
                }
                ends = {
                    "if_plain": records_re.match(lines).end(),
                    "if_quoted": records_re.match(b'"' + lines).end() - 1,
                }
                match = header_re.match(lines)
                yield pa.RecordBatch.from_pylist(
                    [{**block, **ends, "header_bytes": match.end() if match else -1}]
                )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, header_bytes, start, end in iter_rows(
                batch, "object_key", "header_bytes", "start", "end"
            ):
                with open_object(key) as source:
                    content = source.read_at(
                        header_bytes if start else 0, 0
                    ) + source.read_at(end - start, start)
                yield pa.record_batch({"object_key": [key], "content": [content]})

    # Set the partition count explicitly: these tiny rows describe large byte ranges, and Spark would coalesce them.
    num_tasks = max(
        bucket.spark.sparkContext.defaultParallelism, num_blocks // PIECES_PER_TASK
    )
    scanned = blocks.repartition(num_tasks, "object_key", "start").mapInArrow(
        scan_blocks, BLOCK_SCHEMA
    )
    ranges = scanned.groupBy("object_key").applyInArrow(
        _compute_split_ranges, BYTE_RANGE_SCHEMA
    )
    return unsplit.union(
        ranges.repartition(num_tasks, "object_key", "start").mapInArrow(
            read_splits, unsplit.schema.toNullable()
        )
    )


def _read_block_lines(
    source: io.BufferedReader, start: int, size: int
) -> tuple[int, bytes]:
    if start:
        source.seek(start - 1)
        source.readline(size + 1)
    offset = source.tell()
    lines = source.read(start + size - offset)
    return offset, (
        lines + source.readline() if lines and not lines.endswith(b"\n") else lines
    )


def _compute_split_ranges(blocks: pa.Table) -> pa.Table:
    """Compute one object's byte ranges. The object is not split if its header extends past the first block."""
    sorted_blocks = blocks.sort_by("first").to_pylist()
    boundaries, in_quotes, first_block = (
        {0, sorted_blocks[0]["length"]},
        False,
        sorted_blocks[0],
    )
    for block in sorted_blocks if first_block["header_bytes"] >= 0 else ():
        last_record_end = block["if_quoted" if in_quotes else "if_plain"]
        if last_record_end > 0:
            boundaries.add(block["first"] + last_record_end)
        in_quotes = last_record_end < block["size"]
    boundaries = sorted(boundaries)
    object_columns = {
        name: [first_block[name]] * (len(boundaries) - 1)
        for name in ("object_key", "header_bytes")
    }
    return pa.table({**object_columns, "start": boundaries[:-1], "end": boundaries[1:]})
