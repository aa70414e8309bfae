"""Read and write WACZ web archives: ZIP files with WARC members under `archive/` and indexes under `indexes/`.

Reading takes two steps and never extracts the archive. `read_index` parses the ZIP directories and loads the
indexes as a DataFrame of byte ranges. `read_records` fetches the ranges that remain after filtering it, so
looking up one URL in a large archive costs one small read, and one archive can be split across many tasks.
"""

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway import files
from sluiceway.errors import WriteRefused
from sluiceway.llm import frames, warc
from sluiceway.llm.zip_directory import STORED, ZipDirectory
from sluiceway.operators.keyed import first_per_key, join_per_key

# Roll over to a new archive at either limit. The record limit bounds the index, which is sorted in memory.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 2**30, 200_000
# Read tasks receive archive splits of STRETCH_BYTES and coalesce nearby records into a single read.
STRETCH_BYTES = 4 * 2**20
READ_BYTES = 2**20
LONGEST_GAP = 64 * 2**10
INDEX_BATCH_ROWS = 10_000
PAGE_ID_HEADER = "Page-ID"

INDEX_SCHEMA = "archive string, member string, offset bigint, length bigint, url string, timestamp string, mime string"
RECORD = """
    page_id bigint, url string, record_type string, record_id string, refers_to_record string,
    stated_digest string, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame, output_dir: str, archive_records: int = ARCHIVE_RECORDS
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory and return the `archive` paths.

    The payload is the full HTML in UTF-8, or empty if it is null. Payloads are deduplicated: the page with the
    lowest ID becomes the response record and the rest become revisit records. Null IDs sort last, ties are broken
    by the lowest URL, and duplicate rows also become revisits. A null URL is written as `about:blank`. Empty input
    produces no archives.

    Each task attempt writes to unique file names. The returned DataFrame, also saved as `manifest` in
    `output_dir`, lists only the files from successful attempts.
    """
    spark, now = pages.sparkSession, datetime.now(UTC)
    output_dir = files.qualify_path(spark, output_dir)
    if files.exists(spark, output_dir):
        raise WriteRefused(f"{output_dir} exists already")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = files.resolve_arrow_path(output_dir)
        fs.create_dir(root)
        captures = (row for row in _rows(batches) for _ in range(row["copies"]))
        for first in captures:
            filename = f"{uuid.uuid4().hex}.wacz"
            with fs.open_output_stream(
                f"{root}/{filename}", buffer_size=READ_BYTES
            ) as stream:
                _write_package(
                    stream, islice(chain([first], captures), archive_records), now
                )
            yield pa.record_batch({"archive": [f"{output_dir}/{filename}"]})

    _build_captures(pages).mapInArrow(write_partition, "archive string").write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema("archive string").parquet(f"{output_dir}/manifest")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build response rows with their payloads and revisit rows that reference the original page.

    Duplicate payloads are dropped before the shuffle, and revisits are computed without the payload column.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8("url").alias("url")
    hashed = pages.select(
        "page_id", url, payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    order_by = [isnull("page_id"), "page_id", "url"]
    deduplicated = first_per_key(hashed, ["sha1"], order_by)
    responses = deduplicated.selectExpr(
        "*", "octet_length(payload) AS bytes", "1 AS copies"
    )

    visits = hashed.groupBy(
        "sha1", "page_id", "url", octet_length("payload").alias("bytes")
    ).count()
    visits = frames.stored(
        visits.withColumn("page", struct("page_id", "url")), "visits"
    )
    originals = first_per_key(visits, ["sha1"], order_by, visits=F.sum("count")).where(
        "visits > 1"
    )
    duplicates = join_per_key(
        visits, originals.selectExpr("sha1", "page AS original"), ["sha1"], "inner"
    )
    revisits = duplicates.withColumn(
        "copies", expr("count - int(page <=> original)")
    ).drop("page", "count")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _write_package(
    stream: pa.NativeFile, captures: Iterable[dict], now: datetime
) -> None:
    date = now.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = now.strftime("%Y%m%d%H%M%S")
    index_lines, resources = [], []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            headers = _build_warc_headers(capture, date)
            record = warc.format_record(
                headers,
                warc.build_http_headers(capture["bytes"]) + (capture["payload"] or b""),
            )
            metadata = {
                "mime": "warc/revisit" if capture["original"] else "text/html",
                "status": 200,
            }
            location = {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            fields = {**metadata, "digest": headers["WARC-Payload-Digest"], **location}
            index_lines.append(
                warc.format_index_line(headers["WARC-Target-URI"], timestamp, fields)
            )
            yield record
            offset += len(record)
            if offset >= ARCHIVE_BYTES:
                return

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:

        def write_member(path: str, chunks: Iterable[bytes]) -> None:
            digest, size = hashlib.sha256(), 0
            with package.open(path, "w", force_zip64=True) as member:
                for chunk in chunks:
                    digest.update(chunk)
                    size += member.write(chunk)
            name = path.rpartition("/")[2]
            resources.append(
                {
                    "name": name,
                    "path": path,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": size,
                }
            )

        write_member("archive/data.warc.gz", serialize_records())
        write_member("indexes/index.cdxj", sorted(index_lines))
        write_member(
            "pages/pages.jsonl",
            [b'{"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}\n'],
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _build_warc_headers(capture: dict, date: str) -> dict[str, object]:
    """Build the WARC headers for a response or revisit record.

    Each payload has one response, whose record ID is derived from the digest so that revisits can compute it.
    """

    def get_target_uri(page: dict) -> str:
        return warc.escape_header_url(page["url"] or "about:blank")

    response_id = f"<{uuid.UUID(bytes=capture['sha1'][:16], version=5).urn}>"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
        PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not capture["original"]:
        return headers
    return headers | {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
        "WARC-Refers-To-Target-URI": get_target_uri(capture["original"]),
        "WARC-Refers-To-Date": date,
    }


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record in the packages listed in `archive`, with its byte range in the package.

    Indexes may be uncompressed, deflated or gzipped. The job fails, rather than skipping the package, if a package
    is corrupt, has no index, or has ZIP-compressed WARC members, which do not support range reads.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            with _open(row["archive"]) as source:
                entries = _iter_index_entries(row["archive"], ZipDirectory(source))
                while entry_batch := list(islice(entries, INDEX_BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(entry_batch, arrow_schema)

    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    return (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .mapInArrow(read_partition, INDEX_SCHEMA)
    )


def _iter_index_entries(archive: str, directory: ZipDirectory) -> Iterator[dict]:
    members = directory.members
    index_names = [
        name for name in members if name.startswith("indexes/") and ".cdx" in name
    ]
    if not index_names:
        raise ValueError(f"{archive} has no index")
    data_offsets = {}
    for index_name in index_names:
        chunks = directory.chunks(members[index_name])
        lines = _iter_lines(
            _decompress_gzip_chunks(chunks) if index_name.endswith(".gz") else chunks
        )
        for entry in filter(None, map(warc.parse_index_line, lines)):
            name, offset, length = (
                f"archive/{entry['filename']}",
                int(entry["offset"]),
                int(entry["length"]),
            )
            if (
                name not in members
                or members[name].method != STORED
                or offset + length > members[name].stored_bytes
            ):
                raise ValueError(
                    f"{archive} has no stored member {name} with bytes {offset} to {offset + length}"
                )
            if name not in data_offsets:
                data_offsets[name] = directory.data_offset(members[name])
            yield entry | {
                "archive": archive,
                "member": name,
                "offset": data_offsets[name] + offset,
                "length": length,
            }


def _decompress_gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(warc.GZIP)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(warc.GZIP)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC records referenced by `read_index` rows, computing each response's digest from the bytes read.

    `stated_digest` is the digest in the record header. A revisit has no payload and references its response by
    `refers_to_record` or by that digest alone. Bodies with chunked transfer encoding are reassembled.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, entries in groupby(_rows(batches), itemgetter("archive")):
            with _open(archive) as source:
                for ranges in _group_nearby_ranges(
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in entries
                ):
                    base_offset = ranges[0][0]
                    data = source.read_at(ranges[-1][1] - base_offset, base_offset)
                    records = [
                        _record(data[start - base_offset : end - base_offset])
                        for start, end in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Set the partition count explicitly: index rows are tiny compared with the data they reference,
    # so Spark would otherwise coalesce the partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_id = expr(f"offset div {STRETCH_BYTES}")
    partitioned = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", split_id
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD
    )


def _group_nearby_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > LONGEST_GAP or end - group[0][0] > READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _record(data: bytes) -> dict:
    headers, payload = warc.parse_record(data)
    is_revisit = headers.get("warc-type") == "revisit"
    page_id = headers.get(PAGE_ID_HEADER.lower())
    stated_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "stated_digest": stated_digest or None,
        "payload_digest": stated_digest if is_revisit else warc.payload_digest(payload),
        "payload": None if is_revisit else payload,
    }


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to its response, copying `inherited_cols` and adding the response's page ID as `refers_to`.

    A revisit without `refers_to_record` matches the response with the same stated digest and the lowest page ID.
    Unmatched revisits get nulls. The input is materialized once, so drop the payload first if it is not needed.
    """
    records = frames.stored(records, "records")
    response_key = explode(array_compact(array("record_id", "stated_digest")))
    responses = records.where("record_type = 'response'").withColumn(
        "_response", response_key
    )
    originals = responses.groupBy("_response").agg(
        F.min(struct("page_id", *inherited_cols)).alias("original")
    )
    revisit_key = coalesce("refers_to_record", "stated_digest")
    revisits = records.where("record_type = 'revisit'").withColumn(
        "_response", revisit_key
    )
    revisits = join_per_key(revisits, originals, ["_response"]).drop("_response")
    resolved_cols = {name: col("original")[name] for name in inherited_cols} | {
        "refers_to": col("original.page_id")
    }
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits.unionByName(
        revisits.withColumns(resolved_cols).drop("original"), allowMissingColumns=True
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _open(uri: str) -> pa.NativeFile:
    fs, path = files.resolve_arrow_path(uri)
    return fs.open_input_file(path)
