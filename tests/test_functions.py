"""Tests for column functions on edge cases that lenient parsers mishandle."""

import json
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, lit

from sluiceway.functions import failures, text
from sluiceway.functions import json_values as js
from sluiceway.functions.cron import parse_cron
from sluiceway.functions.messages import entry_order, entry_text, header_text
from sluiceway.schemas import ENTRY_SCHEMA, LOG_SCHEMA
from tests.support import at, make_df, message, rows_of


def applied(spark, expression, values, data_type="string"):
    """Evaluate an expression with `values` as column `v` and return the results in input order."""
    result_df = (
        make_df(spark, f"n int, v {data_type}", enumerate(values))
        .orderBy("n")
        .select(expression.alias("result"))
    )
    return [row["result"] for row in rows_of(result_df)]


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert (
        dict(
            zip(expected, applied(spark, expression, expected, data_type), strict=True)
        )
        == expected
    )


def test_is_valid_requires_single_strict_json_value(spark):
    valid = ["null", ' {"a" : 1}\r\n', '""', "-0.0e+1", "[]", "[" * 500 + "]" * 500]
    invalid = [
        None,
        "",
        " ",
        '{"a":1} x',
        '{"a":1}}',
        "[1]]",
        "1,2",
        "1 2",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        "+1",
        "1.",
    ]
    invalid += ['"a\tb"', '"\\x"', "\ufeff{}", "{a:1}", "[1", "/**/1", "True"]
    assert_expression_results(
        spark,
        js.is_valid("v"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_is_valid_enforces_grammar_beyond_spark_parser_limits(spark):
    valid = [
        "",
        "null",
        ' {"a" : [1, {}], "[" : "\\"]\\u00e9"}\r\n',
        '"é"',
        "-0.0e+1",
        "1,2",
        "9" * 2_000,
    ]
    invalid = [
        "1 2",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        "+1",
        "1.",
        '"a\tb"',
        '"\\x"',
        "{a:1}",
        "[1",
        "]",
        "[}",
        "s",
        '"',
    ]
    invalid += [
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        "True",
        "é",
        "😀",
        ",",
        "tru",
        "-",
        "\x0b",
    ]
    nested = {
        "[" * 3_000 + inner + "]" * 3_000: inner in valid for inner in valid + invalid
    }
    assert_expression_results(
        spark,
        js.is_valid("v"),
        nested | {"1" * 1_001: True, "1" * 1_001 + " x": False, " " * 2_000: False},
    )


def test_deeply_nested_values_and_long_numbers_round_trip(spark):
    nested_json = '{"k":[' * 2_500 + '"~|\\"~",1.50,' + "7" * 1_500 + "]}" * 2_500
    source = f'{{"big":{"8" * 2_000},"deep":{nested_json},"id":7,"z":"~41"}}'
    assert applied(spark, js.integer_at(js.parse("v"), "id"), [source]) == [7]
    assert applied(spark, js.as_number(js.member(js.parse("v"), "big")), [source]) == [
        float("inf")
    ]
    assert applied(spark, js.compact("v"), [source.replace(",", " , ")]) == [source]
    assert applied(spark, js.compact_members("v")["deep"], [source]) == [nested_json]


def test_canonical_json_matches_iff_values_are_equal(spark):
    groups = [
        ["0.00001", "1e-05", "10E-6", "0.000010"],
        ["100", "1e2", "1E+2", "100.0"],
        ["-100"],
        ['"100"', '"\\u003100"'],
        ['"1e2|"'],
        ["0", "-0.0", "0e9"],
        ["1" + "0" * 39 + "1"],
        ["1" + "0" * 39 + "2"],
        ["1e400", "10e399"],
        ["1e401"],
        ['{"a":[1.0,"\\"2"],"b":2}', '{ "b": 2.0, "a": [1, "\\"2"] }'],
        ['{"a":[1.0,"\\"2.0"],"b":2}'],
    ]
    values = [value for group in groups for value in group]
    canonical = dict(
        zip(values, applied(spark, js.canonicalize("v"), values), strict=True)
    )
    assert [
        [value for value in values if canonical[value] == canonical[group[0]]]
        for group in groups
    ] == groups


def test_as_integer_accepts_only_int64_without_fraction_or_exponent(spark):
    expected = {
        "7": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "7e0": None,
        '"7"': None,
        "true": None,
    }
    assert_expression_results(spark, js.as_integer(js.parse("v")), expected)


def test_key_lookup_is_case_sensitive_and_uses_last_duplicate(spark):
    assert_expression_results(
        spark,
        js.integer_at(js.parse("v"), "id"),
        {'{"id":1,"id":2}': 2, '{"id":1,"id":null}': None, '{"ID":1}': None},
    )


def test_compact_json_sorts_keys_and_preserves_numeric_precision(spark):
    digits = "0." + "123456789" * 7
    source = f'{{"z": [1.50, 1e400, {digits}], "a": "7| \\" 8", "": {{"|": -0}}}}'
    assert_expression_results(
        spark,
        js.compact("v"),
        {source: f'{{"":{{"|":-0}},"a":"7| \\" 8","z":[1.50,1e400,{digits}]}}'},
    )


def test_long_strings_do_not_overflow_regex_stack(spark):
    long_json = json.dumps({"note": 'a"\\\n' * 200_000}, separators=(",", ":"))
    assert applied(spark, js.compact("v"), [long_json]) == [long_json]


def test_control_character_escaping_matches_json_dumps(spark):
    values = ["".join(map(chr, range(128))), "\\u001F\\\x1f\\\\u000B", "é😀\u2028"]
    expected = {value: json.dumps(value, ensure_ascii=False) for value in values}
    assert_expression_results(
        spark, js.lowercase_escapes(js.to_json_string("v")), expected
    )


def test_portable_bytes_round_trip(spark):
    values = [None, b"", "é".encode(), b"a\x00b", b"\xed\xa0\x80", bytes(range(256))]
    encoded = applied(spark, text.to_portable_bytes("v"), values, "binary")
    assert [item and item["encoding"] for item in encoded] == [
        None,
        "utf-8",
        "utf-8",
        "base64",
        "base64",
        "base64",
    ]
    assert "\n" not in encoded[-1]["data"]
    assert (
        applied(
            spark,
            text.from_portable_bytes(text.to_portable_bytes("v")),
            values,
            "binary",
        )
        == values
    )


def test_password_is_masked_only_in_url_authority(spark):
    # The credentials are dummy test values.
    masked = {
        "db://me:pw@host:1/x": "db://me:***@host:1/x",
        "db://:p:w@d@host": "db://:***@host",
        "db://me:@h": "db://me:***@h",
    }
    unchanged = [
        "db://me@host:1/a:b@c",
        "db://host?u=x://a:b@c",
        "me:pw@host",
        "",
        None,
    ]
    assert_expression_results(
        spark, text.mask_password("v"), masked | {url: url for url in unchanged}
    )


def test_percent_encoding_follows_rfc_3986(spark):
    value = "".join(map(chr, range(128))) + "é%7E😀"
    assert_expression_results(
        spark, text.percent_encode("v"), {value: quote(value, safe="")}
    )


def test_parse_strict_integer(spark):
    invalid = ["", " 1", "1\n", "+1", "1.0", "١", "-", str(2**63), None]
    assert_expression_results(
        spark,
        text.parse_strict_integer(col("v")),
        {"-007": -7, "0" * 30 + "1": 1} | dict.fromkeys(invalid),
    )


def test_iso_timestamp_omits_zero_fractional_seconds(spark):
    assert_expression_results(
        spark,
        text.iso_timestamp("v"),
        {ts: ts.isoformat() for ts in (at(0), at(0.25))},
        "timestamp",
    )


def test_duplicate_names_resolve_to_first_header_and_last_entry_field(spark):
    headers = [
        [("a", None), ("a", b"2")],
        [("A", b"1"), ("a", b"2"), ("a", b"3")],
        [("a", b"\xff")],
        [],
    ]
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [message(offset, None, headers=pairs) for offset, pairs in enumerate(headers)],
    )
    assert [
        row[0]
        for row in log_df.orderBy("log_offset").select(header_text("a")).collect()
    ] == [None, "2", None, None]
    entry_df = make_df(
        spark,
        ENTRY_SCHEMA,
        [("s", "1-0", [("id", b"1"), None, ("id", b"2"), ("qty", b"\xff")])],
    )
    assert tuple(entry_df.select(*map(entry_text, ("id", "qty", "note"))).first()) == (
        "2",
        None,
        None,
    )


def test_entry_ids_sort_numerically(spark):
    ids = ["5-9", "5-10", "999-0", "1000-0"]
    entries_df = make_df(
        spark, "message_id string", [(entry_id,) for entry_id in sorted(ids)]
    )
    assert [
        row.message_id for row in entries_df.orderBy(entry_order()).collect()
    ] == ids


def test_poison_class_uses_first_matching_rule(spark):
    expected = {
        "Protobuf BINDING MISMATCH in schema payload": "schema_registry_binding_mismatch",
        "schema mismatch: x is not of type y": "schema_evolution",
        "payload is not of type object": "schema_validation",
        "bad Magic Byte": "deserialization",
        "binding mismatch": "unknown",
    }
    assert_expression_results(spark, failures.poison_class(lit("Error"), "v"), expected)


def test_sqlstate_takes_precedence_over_error_message(spark):
    expected = {
        "28P01": "authorization",
        "23505": "constraint_violation",
        "57014": "timeout",
        "40P01": "connectivity",
    }
    failure_class = failures.database_failure_class(
        "v", lit("Fault"), lit("statement timeout")
    )
    assert_expression_results(
        spark, failure_class, expected | {"40p01": "timeout", None: "timeout"}
    )


def test_cron_fields():
    assert parse_cron("0,30 9-17/4 * Jan-feb 5-7") == {
        "minutes": [0, 30],
        "hours": [9, 13, 17],
        "days": list(range(1, 32)),
        "months": [1, 2],
        "weekdays": [0, 5, 6],
        "either_day": False,
    }
    for invalid in (
        "* * * * * *",
        "60 * * * *",
        "*/0 * * * *",
        "* * * * fri-mon",
        "٣ * * * *",
        "*\t* * * *",
        "@daily",
    ):
        assert parse_cron(invalid) is None
