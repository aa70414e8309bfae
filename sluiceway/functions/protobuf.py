"""Encode and decode flat proto3 messages in deployments without Spark's Protobuf module.

Encoding uses column expressions. Decoding is vectorized: each step reads one field from every message in a batch.
"""

import re
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, when

from sluiceway.functions.cursors import Cursors
from sluiceway.functions.wire import ieee_bytes, varint

# A message's scalar fields: field number -> (name, type).
Fields = Mapping[int, tuple[str, str]]

VARINT, FIXED64, LENGTH, GROUP_START, GROUP_END, FIXED32 = range(6)

# Scalar type -> (wire type, SQL type, default value).
SCALARS = {
    "int64": (VARINT, "bigint", 0),
    "int32": (VARINT, "int", 0),
    "bool": (VARINT, "boolean", False),
    "double": (FIXED64, "double", 0.0),
    "float": (FIXED32, "float", 0.0),
    "string": (LENGTH, "string", ""),
    "bytes": (LENGTH, "binary", b""),
}

_COMMENT_OR_STRING = re.compile(
    r"""//[^\n]*|/\*.*?\*/|"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'""", re.DOTALL
)


def message_indexes(schema_text: str, full_name: str) -> tuple[int, ...] | None:
    """Return the index path identifying a declaration in framed messages: its sibling index at each depth."""
    code = _COMMENT_OR_STRING.sub(" ", schema_text)
    package = re.search(r"\bpackage\s+([\w.]+)\s*;", code)
    # Stack of open scopes: (name, index path, messages declared so far).
    scopes = [(package[1] if package else "", (), [])]
    for token in re.finditer(r"\bmessage\s+(\w+)\s*\{|[{}]", code):
        name, path, children = scopes[-1]
        if token[0] == "}":
            scopes = scopes[:-1] or scopes
        elif token[1]:
            scopes.append(
                (f"{name}.{token[1]}".lstrip("."), (*path, len(children)), [])
            )
            children.append(token[1])
            if scopes[-1][0] == full_name:
                return scopes[-1][1]
        else:
            scopes.append((name, path, []))
    return None


def matches_message_indexes(
    cursors: Cursors, rows: np.ndarray, path: tuple[int, ...]
) -> np.ndarray:
    """Read the message indexes at the start of each framed body and return whether they match `path`.

    A count of zero is shorthand for the first declaration.
    """
    counts = cursors.zigzag(rows)
    cursors.fail(rows[counts < 0], "a varint of the message indexes is negative")
    matches = np.where(counts == 0, path == (0,), counts == len(path))
    active, depth = np.flatnonzero(counts > 0), 0
    while len(active):
        indexes = cursors.zigzag(rows[active])
        cursors.fail(
            rows[active[indexes < 0]], "a varint of the message indexes is negative"
        )
        matches[active] &= np.isin(indexes, path[depth : depth + 1])
        depth += 1
        active = active[(counts[active] > depth) & cursors.ok[rows[active]]]
    return matches


def sql_type(fields: Fields) -> str:
    """Return the SQL struct type of a decoded message."""
    return (
        "struct<"
        + ",".join(
            f"`{name}`:{SCALARS[proto_type][1]}" for name, proto_type in fields.values()
        )
        + ">"
    )


def decode(cursors: Cursors, rows: np.ndarray, fields: Fields) -> pa.Array:
    """Decode each row's entire message, skipping unknown fields and keeping the last value of duplicate fields."""
    raw_by_field = {number: np.zeros((2, len(rows)), np.int64) for number in fields}
    open_groups = defaultdict(list)
    depths = np.zeros(len(rows), int)
    active = np.arange(len(rows))
    while len(active := active[cursors.remaining(rows[active]) > 0]):
        field_numbers, wire_types = np.divmod(cursors.varint(rows[active]), 8)
        is_invalid = (
            (field_numbers <= 0) | (field_numbers >= 2**29) | (wire_types > FIXED32)
        )
        # Only legacy writers emit groups, so nesting is tracked row by row.
        for i in np.flatnonzero(
            (wire_types == GROUP_START) | (wire_types == GROUP_END)
        ):
            group_stack = open_groups[active[i]]
            if wire_types[i] == GROUP_START:
                group_stack.append(field_numbers[i])
            else:
                is_invalid[i] |= (
                    not group_stack or group_stack.pop() != field_numbers[i]
                )
            depths[active[i]] = len(group_stack)
        cursors.fail(
            rows[active[is_invalid]],
            "the payload has a stray field number or wire type",
        )

        raw = _read_raw(cursors, rows[active], wire_types)
        for number, (_, proto_type) in fields.items():
            is_field = (
                (field_numbers == number)
                & (wire_types == SCALARS[proto_type][0])
                & (depths[active] == 0)
            )
            raw_by_field[number][:, active[is_field]] = raw[:, is_field]
            if proto_type == "string":
                cursors.as_text(
                    rows[active[is_field]], cursors.bytes_at(*raw[:, is_field])
                )
    cursors.fail(rows[depths > 0], "the payload ends within a group")
    columns = [
        _decode_scalars(cursors, raw_by_field[number] * cursors.ok[rows], proto_type)
        for number, (_, proto_type) in fields.items()
    ]
    return pa.StructArray.from_arrays(columns, [name for name, _ in fields.values()])


def _read_raw(cursors: Cursors, rows: np.ndarray, wire_types: np.ndarray) -> np.ndarray:
    """Read each value as (bits, 0) if it is numeric, or (offset, length) if it is length-delimited."""
    raw = np.zeros((2, len(rows)), np.int64)
    raw[0, wire_types == VARINT] = cursors.varint(rows[wire_types == VARINT])
    raw[0, wire_types == FIXED64] = cursors.numbers(rows[wire_types == FIXED64], "<i8")
    raw[0, wire_types == FIXED32] = cursors.numbers(rows[wire_types == FIXED32], "<i4")
    delimited_rows = rows[wire_types == LENGTH]
    raw[:, wire_types == LENGTH] = cursors.skip(
        delimited_rows, cursors.varint(delimited_rows)
    )
    return raw


def _decode_scalars(cursors: Cursors, raw: np.ndarray, proto_type: str) -> pa.Array:
    if proto_type in ("string", "bytes"):
        return cursors.bytes_at(*raw).cast(
            pa.string() if proto_type == "string" else pa.binary()
        )
    bits = raw[0].astype(np.int32) if proto_type in ("int32", "float") else raw[0]
    return pa.array(
        bits != 0
        if proto_type == "bool"
        else bits.view({"double": "f8", "float": "f4"}.get(proto_type, proto_type))
    )


def encode(value: Column, fields: Fields) -> Column:
    """Serialize a struct in field number order, omitting null and default-valued fields."""
    parts = []
    for number, (name, proto_type) in sorted(fields.items()):
        wire_type, column_type, default = SCALARS[proto_type]
        field = value[name]
        if wire_type == LENGTH:
            payload = concat(varint(octet_length(field)), field.cast("binary"))
        else:
            payload = (
                varint(field) if wire_type == VARINT else ieee_bytes(field, column_type)
            )
        encoded_field = concat(lit(encode_varint(8 * number + wire_type)), payload)
        parts.append(when(field != lit(default), encoded_field).otherwise(lit(b"")))
    return concat(*parts)


def encode_varint(number: int) -> bytes:
    """Encode a non-negative integer known at planning time as a varint."""
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_indexes(indexes: tuple[int, ...]) -> bytes:
    """Encode message indexes in the format read by `matches_message_indexes`."""
    return (
        b"\x00"
        if indexes == (0,)
        else b"".join(encode_varint(2 * number) for number in (len(indexes), *indexes))
    )
