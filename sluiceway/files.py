"""Helpers for small control files (commits, checkpoints, reports) on any file system Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from sluiceway.errors import WriteRefused


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _encode_json(document: dict) -> bytes:
    return json.dumps(document, default=str).encode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and authority."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` URI. Unlike Hadoop's, it is usable inside tasks."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise WriteRefused(f"{path} could not be renamed to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory named `prefix` plus a random suffix and delete it on exit."""
    temp_dir = qualify_path(spark, f"{prefix}-{uuid.uuid4().hex}")
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        hadoop_fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> dict:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = hadoop_fs.create(temp_path, False)
    try:
        stream.write(_encode_json(document))
    finally:
        stream.close()
    if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(temp_path, hadoop_path):
        raise WriteRefused(f"{path} was written by another job in the meantime")


class Journal:
    """A directory of JSON documents with consecutive version numbers. The highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: tuple[int, dict | None] = (0, None)

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its document, or (0, None) if the journal is empty."""
        version = self._known[0]
        step = 1
        is_growing = True
        # Exponential search avoids listing the directory: double the step until it overshoots, then halve it.
        while step:
            found = exists(self.spark, self._path(version + step))
            version = version + step * found
            is_growing = is_growing and found
            step = 2 * step if is_growing else step // 2
        if version > self._known[0]:
            self._known = (version, read_json(self.spark, self._path(version)))
        return self._known

    def write(self, version: int, document: dict) -> None:
        """Write the document as `version`, failing if another writer has already committed that version."""
        create_json(self.spark, self._path(version), document)
        self._known = (version, json.loads(_encode_json(document)))

    def append(self, document: dict) -> None:
        self.write(self.latest()[0] + 1, document)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
