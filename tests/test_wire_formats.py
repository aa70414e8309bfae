"""Test wire format handling against the Avro Java library and known encodings."""

import json
import struct

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sluiceway.functions import avro, protobuf
from sluiceway.functions.cursors import Cursors
from sluiceway.schemas import REGISTRY_SCHEMA
from tests import brute_force
from tests.support import make_df, message, rows_of, read_rows

DEPOT_PROTO = """
syntax = "proto3"; package depot;
option note = "message Fake { // }";
/* message Sack {} */
enum Kind { BOX = 0; }
message Crate { oneof size { int32 small = 1; } message Parcel {} }
message Parcel { message Seal {} }
"""


def with_wire_header(schema_id, payload):
    return b"\x00" + schema_id.to_bytes(4, "big") + payload


def decode_avro_with_java(spark, payload, writer_schema, reader_schema):
    """Decode a payload with the Avro Java library, returning None if decoding fails."""
    java_avro = spark._jvm.org.apache.avro
    schemas = [
        java_avro.Schema.parse(json.dumps(schema))
        for schema in (writer_schema, reader_schema)
    ]
    try:
        decoder = java_avro.io.DecoderFactory.get().binaryDecoder(
            spark._jvm.java.io.ByteArrayInputStream(payload), None
        )
        return json.loads(
            java_avro.generic.GenericDatumReader(*schemas)
            .read(None, decoder)
            .toString()
        )
    except (Py4JJavaError, ArrayIndexOutOfBoundsException):
        return None


def decode_avro_with_sluiceway(payloads, writer_schema, reader_schema):
    """Decode payloads as a single batch with sluiceway, returning None for each one that fails."""
    cursors = Cursors(pa.array(payloads, pa.binary()))
    reader_schema = avro.resolve_schema(reader_schema)
    arrow_type = to_arrow_type(DataType.fromDDL(avro.sql_type(reader_schema)))
    records = avro.decode(
        cursors,
        np.arange(len(payloads)),
        avro.resolve_schema(writer_schema),
        reader_schema,
        arrow_type,
    )
    return [
        record.as_py(maps_as_pydicts="strict") if ok else None
        for record, ok in zip(records, cursors.ok, strict=True)
    ]


def make_record_schema(name, **field_types):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": field_type}
            for field_name, field_type in field_types.items()
        ],
    }


def get_registered_schemas(data_dir, schema_type):
    versions = read_rows(data_dir, "schema_versions")
    return {
        row["schema_id"]: row["schema_text"]
        for row in versions
        if row["schema_type"] == schema_type
    }


def framed_messages(data_dir, topic):
    for row in brute_force.messages(data_dir, topic):
        value = row["msg_value"] or b""
        schema_id = (
            int.from_bytes(value[1:5], "big")
            if len(value) >= 5 and value[0] == 0
            else None
        )
        yield {
            **brute_force.only(row, "partition_no", "log_offset"),
            "schema_id": schema_id,
        }, value[5:]


def test_spark_encoded_avro_round_trips_through_both_decoders(spark):
    nested_schema = {
        "type": "record",
        "name": "x.Inner",
        "fields": [{"name": "f", "type": "float"}, {"name": "b", "type": "boolean"}],
    }
    field_types = {
        "n": "long",
        "s": ["string", "null"],
        "d": "double",
        "a": {"type": "array", "items": "int"},
        "r": nested_schema,
    }
    schema = {
        "type": "record",
        "name": "Row",
        "fields": [
            {"name": name, "type": field_type}
            for name, field_type in field_types.items()
        ],
    }
    rows = [
        {"n": -(2**63), "s": None, "d": -1e300, "a": [], "r": {"f": -0.5, "b": True}},
        {
            "n": 2**63 - 1,
            "s": "é" * 64,
            "d": 0.1,
            "a": [0, -64, 64, 2**31 - 1],
            "r": {"f": 3.0, "b": False},
        },
    ]
    resolved_schema = avro.resolve_schema(schema)
    encoded_df = (
        make_df(spark, avro.sql_type(resolved_schema), rows)
        .orderBy("n")
        .select(avro.encode(F.struct(*field_types), resolved_schema))
    )
    payloads = [bytes(payload) for (payload,) in encoded_df.collect()]
    assert (
        [decode_avro_with_java(spark, payload, schema, schema) for payload in payloads]
        == decode_avro_with_sluiceway(payloads, schema, schema)
        == rows
    )


def test_avro_skips_deeply_nested_records_and_large_null_arrays(spark):
    recursive_schema = make_record_schema("Node", next=["null", "Node"])
    writer_schema = make_record_schema(
        "Row",
        chain=recursive_schema,
        nulls={"type": "array", "items": "null"},
        id="long",
    )
    payload = (
        b"\x02" * 5_000 + b"\x00" + protobuf.encode_varint(2 * 10**15) + b"\x00\x0e"
    )
    assert decode_avro_with_sluiceway(
        [payload, b"\x00\x00\x02"], writer_schema, make_record_schema("Row", id="long")
    ) == [{"id": 7}, {"id": 1}]
    assert decode_avro_with_sluiceway(
        [b"\x00"],
        make_record_schema("Row", again="Row", id="long"),
        make_record_schema("Row", id="long"),
    ) == [None]


def test_avro_batch_schema_resolution_matches_java_for_collections_and_enums(spark):
    def make_row_schema(item_type, symbols, **enum_attrs):
        enum_schema = {"type": "enum", "name": "Mood", "symbols": symbols, **enum_attrs}
        return make_record_schema(
            "Row",
            lists={"type": "map", "values": {"type": "array", "items": item_type}},
            mood=enum_schema,
        )

    writer_schema = make_row_schema(["null", "int"], ["A", "B"])
    reader_schema = make_row_schema(["null", "long"], ["B", "C"], default="C")
    payloads = [
        b"\x00\x00",
        b"\x04\x02k\x04\x00\x02\x06\x01\x04\x02\x08\x00\x02j\x00\x00\x02",
        b"\x02\x02k\x02\x04",
        b"\x02\x02m\x02\x02\x01\x00\x02\x00\x00\x00\x00",
    ]
    expected = [
        {"lists": {}, "mood": "C"},
        {"lists": {"k": [None, 3, 4], "j": []}, "mood": "B"},
        None,
    ]
    assert decode_avro_with_sluiceway(payloads, writer_schema, reader_schema) == [
        decode_avro_with_java(spark, payload, writer_schema, reader_schema)
        for payload in payloads
    ]
    assert (
        decode_avro_with_sluiceway(payloads, writer_schema, reader_schema)[:3]
        == expected
    )


def test_message_indexes_count_only_message_declarations():
    expected_indexes = {
        "Crate": (0,),
        "Crate.Parcel": (0, 0),
        "Parcel": (1,),
        "Parcel.Seal": (1, 0),
        "Sack": None,
        "Fake": None,
    }
    assert {
        name: protobuf.message_indexes(DEPOT_PROTO, f"depot.{name}")
        for name in expected_indexes
    } == expected_indexes
    index_paths = [(0,), (0, 0), (70, 1), (70, 2)]
    for path in index_paths:
        cursors = Cursors(pa.array(map(protobuf.encode_indexes, index_paths)))
        assert protobuf.matches_message_indexes(
            cursors, np.arange(len(index_paths)), path
        ).tolist() == [other == path for other in index_paths]


def is_valid(value, schema):
    """Recursively validate a value against the six supported JSON Schema keywords."""
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "number",
    }
    json_type = json_types.get(type(value), "null")
    if json_type not in schema.get("type", json_type) or value not in schema.get(
        "enum", [value]
    ):
        return False
    if json_type == "object":
        property_checks = (
            is_valid(value[name], subschema)
            for name, subschema in schema.get("properties", {}).items()
            if name in value
        )
        return all(property_checks) and set(schema.get("required", ())) <= set(value)
    if json_type == "array":
        return all(is_valid(item, schema.get("items", {})) for item in value)
    return json_type not in ("integer", "number") or value >= schema.get(
        "minimum", value
    )


@pytest.fixture(scope="module")
def accounts():
    values = [
        (0, "", 0),
        (1, 'q"\\/\x1f\x7f\n🙂', None),
        (150, "\x0b" * 130, 1),
        (-1, "n", -1),
    ]
    return [
        {"account_id": account_id, "tenant": "t", "display_name": name, "seats": seats}
        for account_id, name, seats in values
    ]
