"""Store tokenized corpora as patched frame-of-reference (PFOR) files with random access to any token.

File layout, little-endian:

    data: `patched_blocks` blocks encoding the concatenated token ids of all documents
    block index: the start offset of each block and the end offset of the last, i64 each
    document index, per document: id i64 | id null flag u8 | token count i64
    footer: block count i64 | document count i64 | 8-byte MAGIC

Each task attempt writes to unique file names. Spark commits a `manifest` Parquet table alongside the
files that lists those from successful attempts, and readers load only the files in the manifest.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number

from sluiceway import files
from sluiceway.errors import ConfigurationError, WriteRefused
from sluiceway.llm import arrays, frames, patched_blocks
from sluiceway.llm.patched_blocks import BLOCK_SIZE
from sluiceway.llm.tokens import ID_TYPE, Tokenizer

MAGIC = b"PFORTOK1"
FOOTER_FORMAT = "<qq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
# Roll over to a new file after the batch that reaches this token count.
FILE_TOKENS = 2**25
# Encode and decode this many tokens at a time so the working set fits in the CPU cache.
CHUNK_TOKENS = 1024 * BLOCK_SIZE


class TokenFileWriter:
    """Streaming token file writer that buffers only the indexes and a partial block of token ids."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.stream, self.percentile = stream, percentile
        self.n_tokens = 0
        self._rest = np.empty(0, ID_TYPE)
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        ]
        self._documents.append(np.rec.fromarrays(columns, DOCUMENT_DTYPE))
        self.n_tokens += len(ids)
        ids = np.concatenate([self._rest, ids])
        full_blocks, self._rest = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._rest)
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self.stream.write(
            arrays.lengths_to_offsets(sizes).astype("<i8").tobytes()
            + documents.tobytes()
        )
        self.stream.write(struct.pack(FOOTER_FORMAT, len(sizes), len(documents), MAGIC))

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), CHUNK_TOKENS):
            data, sizes = patched_blocks.encode(
                ids[start : start + CHUNK_TOKENS], self.percentile
            )
            self.stream.write(data)
            self._block_sizes.append(sizes)


class TokenFile:
    """Random-access token file reader. Document `doc_ids[i]` spans tokens `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        num_blocks, num_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        index_bytes = 8 * (num_blocks + 1) + DOCUMENT_DTYPE.itemsize * num_documents
        indexes = source.read_at(index_bytes, footer_offset - index_bytes)
        doc_index = np.frombuffer(indexes, DOCUMENT_DTYPE, offset=8 * (num_blocks + 1))
        self.source = source
        self.block_starts = np.frombuffer(indexes, "<i8", num_blocks + 1)
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["is_null"].copy()
        )
        self.offsets = arrays.lengths_to_offsets(doc_index["n_tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the blocks that contain them."""
        block_offsets = self.block_starts[
            start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self.source.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return patched_blocks.decode(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each `text` without truncation and write the token ids to a new directory in ascending `doc_id` order.

    Each block uses the bit width that fits `percentile` percent of its values. A null or empty text produces
    only the end token. Null ids sort first, ties on id are broken by text hash, and duplicate rows are
    preserved. Documents never span files. Empty input writes no token files.
    """
    if not 0 < percentile <= 100:
        raise ConfigurationError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    path = files.qualify_path(spark, path)
    if files.exists(spark, path):
        raise WriteRefused(f"{path} exists already")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = files.resolve_arrow_path(path)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        encoded = tokenizer.encode(batches)
        for file_index, first_batch in enumerate(encoded):
            file_name = f"{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for batch, ids, offsets in chain([first_batch], encoded):
                    writer.add(batch["doc_id"], ids, offsets)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})

    sort_keys = ["doc_id", "text_hash"]
    num_tasks = frames.estimate_task_count(
        documents, frames.measure_text_volume(documents)[1]
    )
    partitioned = documents.select(
        *frames.identity(), frames.valid_text()
    ).repartitionByRange(num_tasks, *sort_keys)
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, "file string, n_tokens bigint"
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    path = files.qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = files.resolve_arrow_path(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _documents(TokenFile(source), entry["start"])

    # A single-partition running total is cheap here: the manifest has one small row per tens of millions of tokens.
    window = Window.partitionBy(isnull("file")).orderBy("file")
    manifest = spark.read.schema("file string, n_tokens bigint").parquet(
        f"{path}/manifest"
    )
    start = F.sum("n_tokens").over(window) - col("n_tokens")
    file_offsets = manifest.select(
        "file", start.alias("start"), row_number().over(window).alias("number")
    )
    partitioned_by_file = file_offsets.repartitionById(
        max(1, manifest.count()), "number"
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _documents(file: TokenFile, base_offset: int) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(arrays.run_offsets(file.offsets[:-1] // CHUNK_TOKENS)):
        offsets = file.offsets[start : end + 1]
        ids = arrays.to_binary(
            file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        columns = {"start": base_offset + offsets[:-1], "n_tokens": np.diff(offsets)}
        yield pa.record_batch(
            {"doc_id": file.doc_ids[start:end], **columns, "ids": ids}
        )
