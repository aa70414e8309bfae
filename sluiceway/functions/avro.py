"""Binary encoding and decoding of single Avro records, for deployments without Spark's Avro module.

Encoding is a column expression. Decoding is vectorized and traverses the schema once per batch of messages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, concat, lit, octet_length, size, when

from sluiceway.errors import ConfigurationError
from sluiceway.functions.cursors import Cursors
from sluiceway.functions.wire import ieee_bytes, zigzag_varint

Schema = dict | list | str

# Maps each writer type to the other reader types it can be promoted to.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
SQL_TYPES = {
    "null": "void",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "enum": "string",
    "bytes": "binary",
    "fixed": "binary",
}
FIXED_WIDTHS = {"null": 0, "float": 4, "double": 8}
# Zero-width items can be skipped by count alone, but decoding must materialize each one, so cap their number.
MAX_ZERO_WIDTH_ITEMS = 2**20


def resolve_schema(schema: Schema, named_types: dict | None = None) -> dict:
    """Normalize every type in the schema to a dict and replace named references with their definitions."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [resolve_schema(branch, named_types) for branch in schema],
        }
    if isinstance(schema, str):
        return named_types.get(schema.rpartition(".")[2], {"type": schema})
    if schema["type"] not in ("record", "enum", "fixed", "array", "map"):
        return resolve_schema(schema["type"], named_types)
    node = dict(schema)
    if "name" in node:
        node["name"] = node["name"].rpartition(".")[2]
        named_types[node["name"]] = node
    for key in {"items", "values"} & node.keys():
        node["items"] = resolve_schema(schema[key], named_types)
    node["fields"] = {
        field["name"]: {**field, "type": resolve_schema(field["type"], named_types)}
        for field in schema.get("fields", ())
    }
    return node


def sql_type(schema: dict) -> str:
    """Return the SQL type of a resolved schema. Unions must have exactly one non-null branch."""
    avro_type = schema["type"]
    if avro_type == "record":
        fields = ",".join(
            f"`{name}`:{sql_type(field['type'])}"
            for name, field in schema["fields"].items()
        )
        return f"struct<{fields}>"
    if avro_type in ("array", "map"):
        return {"array": "array<{}>", "map": "map<string,{}>"}[avro_type].format(
            sql_type(schema["items"])
        )
    return (
        sql_type(_get_non_null_branch(schema))
        if avro_type == "union"
        else SQL_TYPES[avro_type]
    )


def _get_non_null_branch(union: dict) -> dict:
    branches = [branch for branch in union["branches"] if branch["type"] != "null"]
    if len(branches) != 1:
        raise ConfigurationError(
            "a column can only be a union of null and one other type"
        )
    return branches[0]


def _match_reader_type(writer: dict, reader: dict) -> dict | None:
    """Return the reader type or first union branch compatible with the writer type, or None."""
    for branch in reader.get("branches", [reader]):
        name_matches = writer.get("name") in (
            branch.get("name"),
            *branch.get("aliases", ()),
        )
        is_same_type = branch["type"] == writer["type"] and name_matches
        if is_same_type or branch["type"] in PROMOTIONS.get(writer["type"], ()):
            return branch
    return None


def decode(
    cursors: Cursors, rows: np.ndarray, writer: dict, reader: dict, dtype: pa.DataType
) -> pa.Array:
    """Decode one value per row using the resolved writer and reader schemas. `dtype` is the reader's Arrow type."""
    if not len(rows):
        return pa.array([], dtype)
    if writer["type"] == "union":
        tags = _read_indexes(cursors, rows, writer["branches"])
        arrays = [
            decode(cursors, rows[tags == i], branch, reader, dtype)
            for i, branch in enumerate(writer["branches"])
        ]
        return pa.concat_arrays(arrays).take(
            np.argsort(np.argsort(tags, kind="stable"))
        )
    target = _match_reader_type(writer, reader)
    if target is None:
        cursors.fail(
            rows,
            f"the writer schema's {writer.get('name', writer['type'])} does not match the reader's",
        )
        return pa.nulls(len(rows), dtype)
    match target["type"]:
        case "record":
            return _decode_record(cursors, rows, writer, target, dtype)
        case "array" | "map":
            return _decode_items(cursors, rows, writer, target, dtype)
        case "enum":
            lookup = [
                symbol if symbol in target["symbols"] else target.get("default")
                for symbol in writer["symbols"]
            ]
            symbols = pa.array(lookup, dtype).take(_read_indexes(cursors, rows, lookup))
            cursors.fail(
                rows[symbols.is_null().to_numpy(zero_copy_only=False)],
                "the reader schema lacks the symbol",
            )
            return symbols
        case "string":
            return cursors.as_text(rows, _decode_scalars(cursors, rows, writer))
    return _decode_scalars(cursors, rows, writer).cast(dtype, safe=False)


def _read_indexes(cursors: Cursors, rows: np.ndarray, options: list) -> np.ndarray:
    indexes = cursors.zigzag(rows)
    cursors.fail(
        rows[(indexes < 0) | (indexes >= len(options))],
        f"the payload selects none of {len(options)} options",
    )
    return indexes * cursors.ok[rows]


def _decode_scalars(cursors: Cursors, rows: np.ndarray, writer: dict) -> pa.Array:
    match writer["type"]:
        case "null":
            return pa.nulls(len(rows))
        case "long":
            return pa.array(cursors.zigzag(rows))
        case "int":
            values = cursors.zigzag(rows)
            cursors.fail(
                rows[values != values.astype(np.int32)], "the payload holds no int"
            )
            return pa.array(values)
        case "boolean":
            flags = cursors.numbers(rows, "u1")
            cursors.fail(rows[flags > 1], "the payload holds no boolean")
            return pa.array(flags == 1)
        case "float" | "double":
            return pa.array(cursors.numbers(rows, f"<f{FIXED_WIDTHS[writer['type']]}"))
        case "string" | "bytes":
            return cursors.bytes_at(*cursors.skip(rows, cursors.zigzag(rows)))
        case "fixed":
            return cursors.bytes_at(*cursors.skip(rows, writer["size"]))
        case "enum":
            return pa.array(_read_indexes(cursors, rows, writer["symbols"]))
    cursors.fail(rows, f"the payload holds no {writer['type']}")
    return pa.nulls(len(rows))


def _decode_record(
    cursors: Cursors, rows: np.ndarray, writer: dict, reader: dict, dtype: pa.StructType
) -> pa.Array:
    reader_fields, values = reader["fields"], {}
    for name, field in writer["fields"].items():
        if name in reader_fields:
            values[name] = decode(
                cursors,
                rows,
                field["type"],
                reader_fields[name]["type"],
                dtype[name].type,
            )
        else:
            _skip(cursors, rows, field["type"])
    for name in [name for name in reader_fields if name not in values]:
        if "default" not in reader_fields[name]:
            cursors.fail(rows, f"the writer schema lacks {name}")
        values[name] = pa.repeat(
            pa.scalar(reader_fields[name].get("default"), dtype[name].type), len(rows)
        )
    return pa.StructArray.from_arrays(
        [values[name] for name in reader_fields], fields=list(dtype)
    )


def _decode_items(
    cursors: Cursors, rows: np.ndarray, writer: dict, reader: dict, dtype: pa.DataType
) -> pa.Array:
    """Decode arrays or maps one item position at a time across all rows, then regroup the items by row."""
    is_map = writer["type"] == "map"
    item_type = dtype.item_type if is_map else dtype.value_type
    parent_ids = [np.empty(0, int)]
    keys = [pa.array([], pa.string())]
    items = [pa.array([], item_type)]
    for indexes, counts in _iter_blocks(cursors, rows):
        if is_map or _width(writer["items"]) != 0:
            batches = _iter_block_items(cursors, rows, indexes, counts)
        else:
            cursors.fail(
                rows[indexes[counts > MAX_ZERO_WIDTH_ITEMS]],
                "the payload counts more items than a column holds",
            )
            batches = [np.repeat(indexes, counts * cursors.ok[rows[indexes]])]
        for batch in batches:
            if is_map:
                keys.append(
                    decode(
                        cursors,
                        rows[batch],
                        {"type": "string"},
                        {"type": "string"},
                        pa.string(),
                    )
                )
            items.append(
                decode(
                    cursors, rows[batch], writer["items"], reader["items"], item_type
                )
            )
            parent_ids.append(batch)
    parent_ids = np.concatenate(parent_ids)
    order = np.argsort(parent_ids, kind="stable")
    offsets = np.searchsorted(parent_ids[order], np.arange(len(rows) + 1))
    items = pa.concat_arrays(items).take(order)
    if is_map:
        return pa.MapArray.from_arrays(
            offsets, pa.concat_arrays(keys).take(order), items, dtype
        )
    return pa.ListArray.from_arrays(offsets, items, dtype)


def _iter_blocks(
    cursors: Cursors, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes into `rows` whose array or map has another block, along with each block's item count."""
    indexes = np.arange(len(rows))
    while len(indexes):
        counts = cursors.zigzag(rows[indexes])
        # A negative count is followed by the block's size in bytes.
        cursors.zigzag(rows[indexes[counts < 0]])
        cursors.fail(
            rows[indexes[np.abs(counts) < 0]],
            "a block counts more items than the payload can hold",
        )
        has_more = (counts != 0) & cursors.ok[rows[indexes]]
        indexes = indexes[has_more]
        yield indexes, np.abs(counts[has_more])


def _iter_block_items(
    cursors: Cursors, rows: np.ndarray, indexes: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """For each item position, yield the indexes into `rows` whose block still has an item to read."""
    while len(indexes):
        yield indexes
        has_more = (counts > 1) & cursors.ok[rows[indexes]]
        indexes = indexes[has_more]
        counts = counts[has_more] - 1


def _width(schema: dict, ancestors: tuple[str, ...] = ()) -> int | None:
    """Return the size in bytes of a fixed-width type that needs no validation, or None for any other type."""
    if schema["type"] != "record":
        return schema.get("size", FIXED_WIDTHS.get(schema["type"]))
    if schema["name"] in ancestors:
        return None
    widths = [
        _width(field["type"], (*ancestors, schema["name"]))
        for field in schema["fields"].values()
    ]
    return None if None in widths else sum(widths)


def _skip(cursors: Cursors, rows: np.ndarray, writer: dict) -> None:
    """Skip one value per row. Uses an explicit stack because recursive types can nest to any depth."""
    stack = [_iter_children_to_skip(cursors, rows, writer, ())]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(_iter_children_to_skip(cursors, *child))


def _iter_children_to_skip(
    cursors: Cursors, rows: np.ndarray, writer: dict, ancestors: tuple[str, ...]
) -> Iterator[tuple]:
    """Skip a value's own bytes and yield its children. `ancestors` names records entered since the last byte read."""
    rows = rows[cursors.ok[rows]]
    if not len(rows):
        return
    if writer["type"] == "record" and writer["name"] in ancestors:
        cursors.fail(rows, f"the writer schema's {writer['name']} never ends")
    elif writer["type"] == "record":
        yield from (
            (rows, field["type"], (*ancestors, writer["name"]))
            for field in writer["fields"].values()
        )
    elif writer["type"] == "union":
        tags = _read_indexes(cursors, rows, writer["branches"])
        yield from (
            (rows[tags == i], branch, ()) for i, branch in enumerate(writer["branches"])
        )
    elif writer["type"] == "array" and (width := _width(writer["items"])) is not None:
        for indexes, counts in _iter_blocks(cursors, rows):
            cursors.skip(rows[indexes], np.minimum(counts, len(cursors.data)) * width)
    elif writer["type"] in ("array", "map"):
        children = (
            [{"type": "string"}, writer["items"]]
            if writer["type"] == "map"
            else [writer["items"]]
        )
        for indexes, counts in _iter_blocks(cursors, rows):
            yield from (
                (rows[batch], child, ())
                for batch in _iter_block_items(cursors, rows, indexes, counts)
                for child in children
            )
    elif writer["type"] in ("string", "bytes"):
        cursors.skip(rows, cursors.zigzag(rows))
    else:
        _decode_scalars(cursors, rows, writer)


def encode(value: Column, schema: dict) -> Column:
    """Encode a column as Avro binary using a resolved schema. Returns null if a non-nullable value is null."""
    match schema["type"]:
        case "int" | "long":
            return zigzag_varint(value)
        case "string" | "bytes":
            return concat(zigzag_varint(octet_length(value)), value.cast("binary"))
        case "float" | "double":
            return ieee_bytes(value, schema["type"])
        case "boolean":
            return when(value, lit(b"\x01")).when(~value, lit(b"\x00"))
        case "record":
            return concat(
                *[
                    encode(value[name], field["type"])
                    for name, field in schema["fields"].items()
                ]
            )
        case "array":
            items = aggregate(
                value,
                lit(b""),
                lambda acc, item: concat(acc, encode(item, schema["items"])),
            )
            terminator = when(size(value) > 0, lit(b"\x00")).otherwise(lit(b""))
            return concat(zigzag_varint(size(value)), items, terminator)
        case "union":
            tags = {
                branch["type"] == "null": bytes([2 * index])
                for index, branch in enumerate(schema["branches"])
            }
            non_null_bytes = concat(
                lit(tags[False]), encode(value, _get_non_null_branch(schema))
            )
            return when(value.isNull(), lit(tags.get(True))).otherwise(non_null_bytes)
    raise ConfigurationError(f"Avro type {schema['type']} cannot be written")
