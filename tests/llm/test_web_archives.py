import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from sluiceway.llm import jobs, warc
from sluiceway.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from sluiceway.llm.zip_directory import ZipDirectory
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, read_rows, collect_tuples

MEMBERS = {
    "first.txt": b"PK\x05\x06" * 50,
    "größe/second.bin": bytes(range(256)) * 20,
    "empty": b"",
}


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_zip(members, method=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name.endswith(".cdxj") else None
            )
    return buffer.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_standard_and_zip64_directories(monkeypatch, method, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    data = make_zip(
        MEMBERS,
        method,
        comment=b"PK\x05\x06 looks like the end, but it is only a comment",
    )
    assert (b"PK\x06\x06" in data) == zip64
    directory = ZipDirectory(pa.BufferReader(data))
    assert {
        name: b"".join(directory.chunks(member))
        for name, member in directory.members.items()
    } == MEMBERS


def test_rejects_corrupt_zip_files():
    # The archive is deliberately corrupted for this test.
    data = make_zip(MEMBERS)
    for corrupt_data in (
        b"",
        data[:-1],
        data[300:],
        data.replace(b"PK\x01\x02", b"PK??"),
    ):
        with pytest.raises(ValueError):
            ZipDirectory(pa.BufferReader(corrupt_data))
    directory = ZipDirectory(pa.BufferReader(data.replace(b"\x10\x11\x12", b"???")))
    with pytest.raises(ValueError, match="checksum"):
        list(directory.chunks(directory.members["größe/second.bin"]))


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (5, "https://a.net/5", "same"),
        (3, "https://a.net/3", "same"),
        (3, "https://a.net/3", "same"),
        (None, "https://a.net/0", "same"),
        (7, None, None),
        (8, "", ""),
        (9, "https://a.net/x y\r\nWARC-Type: revisit", warc_like_html),
        (0, "!odd\u2028", generate_text(1, 400_000)),
    ]
    archives_df = write_archives(
        pages(spark, rows), str(tmp_path / "crawl"), archive_records=3
    )
    records_df = resolve_revisits(read_records(read_index(archives_df)), "payload")
    assert archives_df.count() >= 3
    assert collect_tuples(records_df, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 3),
        (0, "response", None),
        (3, "response", None),
        (3, "revisit", 3),
        (5, "revisit", 3),
        (7, "response", None),
        (8, "revisit", 7),
        (9, "response", None),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for page_id, payload, payload_digest in collect_tuples(
        records_df, "page_id", "payload", "payload_digest"
    ):
        assert (payload, payload_digest) == (
            payloads[page_id],
            digest(payloads[page_id]),
        )


def test_written_archives_open_with_standard_tools(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "https://www.a.net/x", "<p>hello</p>")]),
        str(tmp_path / "crawl"),
    )
    (path,) = tmp_path.glob("crawl/*.wacz")
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read("archive/data.warc.gz")).endswith(
            b"\r\n\r\n<p>hello</p>\r\n\r\n"
        )
        assert archive.read("indexes/index.cdxj").startswith(b"net,a)/x ")
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )


def test_reads_only_requested_record_from_third_party_zip64_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n a:good\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"

    def make_index_line(url, offset, length):
        fields = {
            "url": url,
            "filename": "b.warc",
            "offset": str(offset),
            "length": str(length),
        }
        return f"{url} 20250101000000 {json.dumps(fields)}\n".encode()

    members = {
        "archive/b.warc": b"not a record" + record,
        "indexes/one.cdxj": b"!meta 0 {}\n" + make_index_line("a:bad", 0, 12),
        "indexes/two.cdx.gz": gzip.compress(make_index_line("a:bad", 0, 12))
        + gzip.compress(make_index_line("a:good", 12, len(record))),
    }
    (tmp_path / "stored.wacz").write_bytes(make_zip(members))
    (tmp_path / "deflated.wacz").write_bytes(make_zip(members, zipfile.ZIP_DEFLATED))

    def read_archive_index(name):
        return read_index(
            make_df(spark, "archive STRING", [(str(tmp_path / name),), (None,)])
        )

    index_df = read_archive_index("stored.wacz")
    assert index_df.count() == 3
    assert collect_tuples(
        read_records(index_df.where("url = 'a:good'")), "url", "payload"
    ) == [("a:good", b"hi")]
    with pytest.raises(PythonException, match="not a complete WARC record"):
        read_records(index_df).count()
    with pytest.raises(PythonException, match="no stored member"):
        read_archive_index("deflated.wacz").count()


@pytest.mark.parametrize(
    ("message", "body"),
    [
        (
            b"Transfer-Encoding: chunked\r\n\r\n2;a=b\r\nhi\r\nB\r\n\r\n0\r\n\r\nmore\r\n0\r\n\r\n",
            b"hi\r\n0\r\n\r\nmore",
        ),
        (b"transfer-encoding:Chunked\n\n2\nhi\n0\nTrailer: x\n\n", b"hi"),
        (
            b"Transfer-Encoding: chunked\r\n\r\nface\r\nalready joined",
            b"face\r\nalready joined",
        ),
        (
            b"\r\n0\r\n\r\nTransfer-Encoding: chunked",
            b"0\r\n\r\nTransfer-Encoding: chunked",
        ),
        (b"Server: old\n\none\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (b"Server: cut", b""),
    ],
)
def test_payload_is_http_body_regardless_of_transfer_encoding(message, body):
    record = warc.format_record(
        {"Content-Type": "application/http"}, b"HTTP/1.1 200 OK\r\n" + message
    )
    assert warc.parse_record(record)[1] == body


def test_resolves_third_party_revisit_by_payload_digest_alone(spark, tmp_path):
    # The digests are dummy test values.
    captures = [
        ("response", "sha256:aa"),
        ("revisit", "sha256:aa"),
        ("revisit", "sha256:bb"),
    ]
    captures += [("response", None), ("revisit", None)]
    data = index = b""
    for page_id, (record_type, payload_digest) in enumerate(captures):
        headers = {
            "WARC-Type": record_type,
            "Page-ID": page_id,
            "WARC-Payload-Digest": payload_digest,
        }
        record = warc.format_record(headers, b"hi" * (record_type == "response"))
        index += warc.format_index_line(
            "a:b",
            "20250101",
            {"filename": "b.warc", "offset": len(data), "length": len(record)},
        )
        data += record
    (tmp_path / "crawl.wacz").write_bytes(
        make_zip({"archive/b.warc": data, "indexes/index.cdxj": index})
    )
    records_df = read_records(
        read_index(make_df(spark, "archive STRING", [(str(tmp_path / "crawl.wacz"),)]))
    )
    revisits_df = resolve_revisits(records_df, "payload").where(
        "record_type = 'revisit'"
    )
    assert collect_tuples(revisits_df, "page_id", "refers_to", "payload") == [
        (1, 0, b"hi"),
        (2, None, None),
        (4, None, None),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(pages(spark, []), str(tmp_path / "crawl"))
    assert (
        archives_df.count()
        == resolve_revisits(read_records(read_index(archives_df))).count()
        == 0
    )


def test_job_round_trips_all_pages(spark, sample_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(sample_dir, "pages")
    }
    assert collect_tuples(jobs.archived_pages(spark, sample_dir)) == sorted(
        (page_id, len(payload), digest(payload), "response", None)
        for page_id, payload in payloads.items()
    )
