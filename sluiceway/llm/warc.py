"""Format and parse individually compressed WARC records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from urllib.parse import quote

GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 3
HEADER_TERMINATOR = b"\r\n\r\n"
HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?i)\ntransfer-encoding:[^\n]*\bchunked\b")
CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*|\r?)\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so that the URL cannot terminate a header or an index key."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def build_http_headers(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        COMPRESSION_LEVEL,
        GZIP,
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into headers (keyed by lowercase name) and payload (without HTTP headers)."""
    header_bytes, _, rest = (
        zlib.decompress(data, GZIP) if data.startswith(GZIP_MAGIC) else data
    ).partition(HEADER_TERMINATOR)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("not a complete WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, extract_http_body(rest[:length]) if is_http else rest[:length]


def extract_http_body(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding. Bare LF line endings are accepted."""
    separator = HEADER_END_PATTERN.search(message)
    if not separator:
        return b""
    body = message[separator.end() :]
    return (
        _decode_chunked_body(body)
        if CHUNKED_ENCODING_PATTERN.search(message, 0, separator.end())
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not a complete sequence of chunks.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while match := CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = match.end() + size
        chunks.append(body[match.end() : offset])
    return body


def format_index_line(url: str, timestamp: str, fields: dict) -> bytes:
    """Format a CDXJ line with a SURT-style sort key (the URL with its host labels reversed)."""
    host, path_and_query = re.fullmatch(
        r"(?:.*?://)?([^/?#]*)([^#]*).*", url.lower()
    ).groups()
    key = f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path_and_query or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line into its fields and `timestamp`. Return None for blank and metadata lines."""
    if (
        not line.strip()
        or line.startswith(b"!")
        and b")" not in line.partition(b" ")[0]
    ):
        return None
    _, timestamp, fields = line.split(b" ", 2)
    return {"timestamp": timestamp.decode(), **json.loads(fields)}
