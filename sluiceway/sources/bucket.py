"""An object store backed by a folder, with each object stored as a file under its key.

All listing and writing runs on the executors.
"""

import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway import files
from sluiceway.execution import repartition_if_small

# Characters that make Spark's file index hide or misread a path, or that some file systems cannot store.
_UNSAFE_KEY_PATTERN = re.compile(r"^[._]|[%:*?\[\]{}\\]|[^ -~]")
_UNCOMPRESSED_EXTENSIONS = (".jsonl", ".json", ".csv", ".txt", ".parquet")
_SCHEME_AND_HOST = r"^[\w+.-]+:(//[^/]*)?"


def file_name(key: str) -> str:
    """Convert an object key to a file path, percent-encoding unsafe characters.

    A name is padded with bare percent signs if it would be empty, could collide with a folder name,
    or would make Spark expect compression.
    """
    parts = [
        _UNSAFE_KEY_PATTERN.sub(lambda match: "%" + match[0].encode().hex("%"), part)
        for part in key.split("/")
    ]
    basename = (
        parts[-1] if parts[-1].endswith(_UNCOMPRESSED_EXTENSIONS) else f"{parts[-1]}%"
    )
    return "/".join([*(part or "%%" for part in parts[:-1]), basename])


def _key(path: Column) -> Column:
    """Convert a file path back to its object key; the inverse of `file_name`."""
    return _percent_decode(regexp_replace(path, "%+(?=/|$)", ""))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class Bucket:
    """The objects under a folder on any file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def put(self, objects: DataFrame) -> None:
        """Write each `body` as a file under its `object_key`; a file appears only once it is complete."""
        folder = self.folder

        def write_objects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = files.resolve_arrow_path(folder)
            for batch in batches:
                for key, body in zip(
                    batch["object_key"].to_pylist(), batch["body"], strict=True
                ):
                    path = f"{root}/{file_name(key)}"
                    parent = path.rpartition("/")[0]
                    temp_path = f"{parent}/.{uuid.uuid4().hex}"
                    filesystem.create_dir(parent)
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(body.as_buffer())
                    filesystem.move(temp_path, path)
                yield batch.select(["object_key"])

        written = (
            repartition_if_small(objects)
            .select("object_key", "body")
            .mapInArrow(write_objects, "object_key string")
        )
        written.write.format("noop").mode("append").save()

    def folders(self, prefix: str) -> list[str]:
        """Return the folder containing all keys with this prefix, or an empty list if it does not exist."""
        folder = self.folder_of(prefix)
        return [folder] if files.exists(self.spark, folder) else []

    def folder_of(self, prefix: str) -> str:
        return f"{self.folder}/{file_name(prefix)}".rpartition("/")[0]

    def scanned_key(self) -> Column:
        """Return the source object key of each row in a scan of this bucket's files."""
        depth = re.sub(_SCHEME_AND_HOST, "", self.folder).count("/")
        return _key(
            _percent_decode(
                regexp_replace(
                    "_metadata.file_path", f"{_SCHEME_AND_HOST}(/[^/]*){{{depth}}}/", ""
                )
            )
        )

    def listing(self, prefix: str) -> DataFrame:
        """List the `object_key` and `file` of every object under the prefix, including empty ones that scans skip."""
        folder = self.folder

        def make_lister(recursive: bool) -> Callable:
            def list_children(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                filesystem, root = files.resolve_arrow_path(folder)
                for batch in batches:
                    yield batch.filter(batch["is_file"])
                    for parent in (
                        row["file"] for row in batch.to_pylist() if not row["is_file"]
                    ):
                        infos = filesystem.get_file_info(
                            fs.FileSelector(
                                f"{root}/{parent}".rstrip("/"), True, recursive
                            )
                        )
                        entries = [
                            {
                                "file": info.path[len(root) + 1 :],
                                "is_file": info.is_file,
                            }
                            for info in infos
                            if info.is_file or not recursive
                        ]
                        yield pa.RecordBatch.from_pylist(entries, batch.schema)

            return list_children

        schema = "file string, is_file boolean"
        prefix_folder = self.spark.range(1, numPartitions=1).select(
            lit(file_name(prefix).rpartition("/")[0]).alias("file"),
            lit(False).alias("is_file"),
        )
        first_level = prefix_folder.mapInArrow(make_lister(recursive=False), schema)
        repartitioned = first_level.repartition(
            self.spark.sparkContext.defaultParallelism, "file"
        )
        visible = repartitioned.mapInArrow(make_lister(recursive=True), schema).where(
            ~col("file").rlike("(^|/)[._]")
        )
        return visible.select(_key(col("file")).alias("object_key"), "file").where(
            col("object_key").startswith(prefix)
        )

    def parquet_row_count(self) -> Column:
        """Return the Parquet footer row count of each file in a listing, or null if it has no readable footer."""
        folder = self.folder

        @arrow_udf("bigint")
        def read_footer_row_counts(names: pa.Array) -> pa.Array:
            filesystem, root = files.resolve_arrow_path(folder)

            def read_row_count(name: str) -> int | None:
                # Some corruption also raises OSError; `confirm_unreadable` distinguishes it from storage failures.
                try:
                    return parquet.read_metadata(
                        f"{root}/{name}", filesystem=filesystem
                    ).num_rows
                except (pa.ArrowInvalid, OSError):
                    return None

            return pa.array(
                [read_row_count(name) for name in names.to_pylist()], pa.int64()
            )

        return read_footer_row_counts("file")

    def confirm_unreadable(self, objects: DataFrame, schema: StructType) -> None:
        """Raise unless every given Parquet object is invalid, so storage errors are not mistaken for corruption."""
        folder = self.folder
        expected_schema = to_arrow_schema(schema)

        def verify_invalid(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = files.resolve_arrow_path(folder)
            for batch in batches:
                for key in batch["object_key"].to_pylist():
                    with filesystem.open_input_file(
                        f"{root}/{file_name(key)}"
                    ) as source:
                        if _is_valid_parquet(
                            _ErrorTrackingFile(source), expected_schema
                        ):
                            raise OSError(
                                f"{key} is intact, but could not be read a moment ago"
                            )
                yield batch

        objects.select("object_key").mapInArrow(
            verify_invalid, "object_key string"
        ).write.format("noop").mode("append").save()


class _ErrorTrackingFile(io.RawIOBase):
    """A file wrapper that records read errors from the underlying storage."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.seek = source.seek
        self.tell = source.tell
        self.failure = None

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self.source.read(size)
        except OSError as error:
            self.failure = error
            raise


def _is_valid_parquet(file: _ErrorTrackingFile, expected_schema: pa.Schema) -> bool:
    """Check that a Parquet file is not corrupt and that columns shared with `expected_schema` match its types."""
    try:
        parquet_file = parquet.ParquetFile(file)
        common_fields = [
            field
            for field in parquet_file.schema_arrow
            if field.name in expected_schema.names
        ]
        for _ in parquet_file.iter_batches(
            columns=[field.name for field in common_fields]
        ):
            pass
    except (pa.ArrowException, OSError):
        if file.failure:
            raise file.failure from None
        return False
    return all(
        field.type == expected_schema.field(field.name).type for field in common_fields
    )
