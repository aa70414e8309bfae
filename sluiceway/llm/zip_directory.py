"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting it.

Record layouts follow the ZIP specification (APPNOTE), with unused fields skipped.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def is_at(self, data: bytes, pos: int) -> bool:
        return 0 <= pos <= len(data) - self.size and data.startswith(
            self.signature, pos
        )

    def fields(self, data: bytes, pos: int = 0) -> tuple[int, ...]:
        if not self.is_at(data, pos):
            raise ValueError("a ZIP record is damaged")
        return struct.unpack_from(self.layout, data, pos + len(self.signature))


# End of central directory (EOCD) record: directory size, directory offset, comment length.
END = _RecordLayout(b"PK\x05\x06", "<8xIIH")
# Offset of the ZIP64 EOCD record.
ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
# Directory size, directory offset.
ZIP64_EOCD_RECORD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
# Flags, method, CRC, compressed size, uncompressed size, lengths of name, extra field and comment, header offset.
CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
# Lengths of name and extra field.
LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_EXTRA, IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
READ_BYTES = 2**20


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc: int
    stored_bytes: int
    header_offset: int


class ZipDirectory:
    """The central directory of an open ZIP file, with `members` keyed by name.

    Raises ValueError if the file is truncated or corrupt.
    """

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()
        self.members = {
            member.name: member
            for member in _parse_central_directory(self.read(*self._directory_range()))
        }

    def read(self, length: int, offset: int) -> bytes:
        if offset < 0 or offset + length > self.size:
            raise ValueError("the ZIP file is cut short")
        return self.source.read_at(length, offset)

    def _directory_range(self) -> tuple[int, int]:
        """Return the size and offset of the central directory.

        The archive comment may contain the EOCD signature, so use the last record whose comment ends at EOF.
        """
        tail_bytes = min(
            self.size, ZIP64_EOCD_LOCATOR.size + END.size + MAX_COMMENT_BYTES
        )
        tail = self.read(tail_bytes, self.size - tail_bytes)
        pos = tail.rfind(
            END.signature, 0, max(0, len(tail) - END.size + len(END.signature))
        )
        while pos >= 0 and pos + END.size + END.fields(tail, pos)[-1] != len(tail):
            pos = tail.rfind(END.signature, 0, pos)
        if pos < 0:
            raise ValueError("no end of a ZIP directory was found")
        if ZIP64_EOCD_LOCATOR.is_at(tail, pos - ZIP64_EOCD_LOCATOR.size):
            (offset,) = ZIP64_EOCD_LOCATOR.fields(tail, pos - ZIP64_EOCD_LOCATOR.size)
            return ZIP64_EOCD_RECORD.fields(self.read(ZIP64_EOCD_RECORD.size, offset))
        return END.fields(tail, pos)[:2]

    def data_offset(self, member: Member) -> int:
        """Return the offset of a member's data. Its local header and directory entry may differ in length."""
        lengths = LOCAL_FILE_HEADER.fields(
            self.read(LOCAL_FILE_HEADER.size, member.header_offset)
        )
        return member.header_offset + LOCAL_FILE_HEADER.size + sum(lengths)

    def chunks(self, member: Member) -> Iterator[bytes]:
        """Yield the uncompressed content of a stored or deflated member in chunks, then verify its CRC."""
        if member.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{member.name} is compressed by the unknown method {member.method}"
            )
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        start = self.data_offset(member)
        crc = 0
        for bytes_read in range(0, member.stored_bytes, READ_BYTES):
            chunk = self.read(
                min(READ_BYTES, member.stored_bytes - bytes_read), start + bytes_read
            )
            chunk = chunk if member.method == STORED else decompressor.decompress(chunk)
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != member.crc:
            raise ValueError(f"{member.name} fails its checksum")


def _parse_central_directory(directory: bytes) -> Iterator[Member]:
    pos = 0
    while pos < len(directory):
        fields = CENTRAL_DIRECTORY_HEADER.fields(directory, pos)
        (
            flags,
            method,
            crc,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = fields
        name_end = pos + CENTRAL_DIRECTORY_HEADER.size + name_len
        name = directory[pos + CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, offset = _resolve_zip64_values(
            [file_size, compressed_size, offset],
            directory[name_end : name_end + extra_len],
        )
        yield Member(name, method, crc, compressed_size, offset)
        pos = name_end + extra_len + comment_len


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sentinel values from the ZIP64 extra field, which lists, in order, only those that overflow 32 bits."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{min(length, len(extra) - 4) // 8}Q", extra, 4)
            )
            return [
                next(zip64_values, value) if value == IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
