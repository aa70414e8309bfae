"""Tests for dead letter redaction, encryption, storage and replay. All secrets are dummy test values."""

import json
import secrets
from pathlib import Path

import pytest
from pyspark.sql.functions import array, array_compact, array_size, col

from sluiceway.deadletters.encryption import Encryption
from sluiceway.deadletters.log import DeadLetterLog, decode_events, with_letter_keys
from sluiceway.deadletters.records import from_text_fields, to_text_fields
from sluiceway.deadletters.redaction import Redaction
from sluiceway.deadletters.stores import (
    IDENTITY_COLUMNS,
    IndexedDeadLetterStore,
    LetterTable,
)
from sluiceway.errors import ConfigurationError
from sluiceway.operators.mapping import json_mapper
from sluiceway.plans import dead_letters
from sluiceway.plans.run import TABLE_SCHEMAS
from sluiceway.schemas import DEAD_LETTER_FIELDS, DEAD_LETTER_JSON_FIELDS, LOG_SCHEMA
from sluiceway.sinks.log import StoredLog
from sluiceway.sinks.table import KeyedTable
from tests.support import (
    at,
    make_df,
    letter,
    message,
    rows_of,
    read_rows,
    collect_tuples,
)

MASKED_HEADER = {"encoding": "redacted", "data": "[REDACTED]"}


def letters(spark, *rows):
    return make_df(spark, TABLE_SCHEMAS["dead_letters"], rows)


def redacted(value, counts, field_name=None, in_headers=False):
    """Recursively apply the sample job's redaction rules, updating `counts` in place."""
    fields = "access_token api_key authorization client_secret cookie password private_key refresh_token secret"
    fields = f"{fields} set-cookie token x-api-key x_api_key tax_no".split()
    headers = "api-key authorization cookie proxy-authorization set-cookie x-api-key x-auth-token x-session".split()
    if field_name in fields and not in_headers:
        counts["masked_fields"] += 1
        return "[REDACTED]"
    if isinstance(value, dict):
        return {
            key: redacted(item, counts, key.strip().lower(), in_headers)
            for key, item in value.items()
        }
    if not isinstance(value, list):
        return value
    items = [
        redacted(item, counts, None, in_headers or field_name == "headers")
        for item in value
    ]
    for item in items:
        if (
            field_name == "headers"
            and isinstance(item, dict)
            and str(item.get("key")).strip().lower() in headers
        ):
            counts["masked_headers"] += 1
            item["value"] = MASKED_HEADER
    return items


def parse_json_or_text(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return text


def test_sample_redaction_matches_reference_implementation(spark, sample_dir):
    rows_by_id = {
        row["letter_id"]: row
        for row in rows_of(dead_letters.dlq_redacted_store(spark, sample_dir))
    }
    for source in read_rows(sample_dir, "dead_letters"):
        expected = {
            "letter_id": source["letter_id"],
            "masked_fields": 0,
            "masked_headers": 0,
        }
        record, *_ = [
            redacted(parse_json_or_text(source[name]), expected)
            for name in DEAD_LETTER_JSON_FIELDS
        ]
        row = rows_by_id.pop(source["letter_id"])
        assert {**row, "record": parse_json_or_text(row["record"])} == {
            **expected,
            "record": record,
        }
    assert not rows_by_id


def test_redaction_handles_escaped_and_duplicate_keys_and_preserves_other_content(
    spark,
):
    expected = {
        '{"a":[{" PassWord ":{"token":1}}],"n":1.10e+999}': '{"a":[{" PassWord ":"*"}],"n":1.10e+999}',
        '{"\\u0074oken":null,"s":"\\ud800é"}': '{"token":"*","s":"\\ud800é"}',
        '{"a":{"pin":"1234"},"a":2}': '{"a":2}',
        '{"Headers":[{"key":"Cookie"},{"key":"t","token":"x"},3]}': (
            '{"Headers":[{"key":"Cookie","value":{"encoding":"redacted","data":"*"}},{"key":"t","token":"x"},3]}'
        ),
        '{"headers":{"token":"x"}}': '{"headers":{"token":"*"}}',
        '{"token":"x"': '{"token":"x"',
        '{"token":NaN}': '{"token":NaN}',
        "[" * 5000
        + '{"token":"x"}'
        + "]" * 5000: "[" * 5000
        + '{"token":"*"}'
        + "]" * 5000,
    }
    redaction = Redaction(extra_fields=[" PIN"], mask="*")
    redacted_df = redaction.protect(
        letters(spark, *[letter(n, record=text) for n, text in enumerate(expected)])
    )
    assert collect_tuples(redacted_df, "letter_id", "record") == list(
        enumerate(expected.values())
    )
    assert collect_tuples(
        redaction.protect(redacted_df), "letter_id", "record"
    ) == list(enumerate(expected.values()))


def test_encrypted_store_requires_key_and_does_not_leak_key_or_plaintext(
    spark, tmp_path
):
    key = secrets.token_bytes(32)
    source_df = letters(
        spark,
        letter(
            1,
            record='{"card":"hush',
            details="",
            original_record="null",
            created_at=at(0.000001),
        ),
    )
    store = LetterTable(spark, str(tmp_path), Encryption(key, "k1"))
    store.load(source_df)
    assert collect_tuples(store.read(), *source_df.columns) == collect_tuples(source_df)
    assert "hush" not in str(store.table.read().collect())
    assert not any(
        key in path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert key.hex() not in store.read()._jdf.queryExecution().toString().lower()

    with pytest.raises(ConfigurationError, match="need encryption key k1"):
        LetterTable(spark, str(tmp_path)).read()
    with pytest.raises(Exception, match="cannot be decrypted"):
        LetterTable(
            spark, str(tmp_path), Encryption(secrets.token_bytes(32), "k1")
        ).read().collect()


def test_insert_deduplicates_identical_failures(spark, tmp_path):
    store = LetterTable(spark, str(tmp_path), Encryption(secrets.token_bytes(16), "k"))
    source_df = letters(
        spark,
        letter(2, storage_key="x"),
        letter(1),
        letter(3, attempt=1),
        letter(4, record=""),
    )
    assert store.insert(source_df) == {"inserted": 3, "repeated": 1}
    assert store.insert(source_df) == {"inserted": 0, "repeated": 4}
    assert collect_tuples(
        store.page(job_name="loader", limit=2), "page_pos", "letter_id", "repeats"
    ) == [(1, 1, 1), (2, 3, 0)]


def test_replay_saves_attempts_before_upsert_and_deletes_after(
    spark, tmp_path, monkeypatch
):
    store = LetterTable(spark, str(tmp_path / "letters"))
    target = KeyedTable(spark, str(tmp_path / "target"), ["letter_id"])
    valid_json = '{"id":7}'
    store.load(
        letters(
            spark,
            letter(1, record=valid_json),
            letter(2, max_attempts=2),
            letter(3, record=valid_json, max_attempts=0),
        )
    )
    mapper = json_mapper("record", {"id": "bigint"}, required=["id"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(target, "upsert", None)
        store.replay(mapper, target)
    assert collect_tuples(store.read(), "letter_id", "attempt") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]

    outcomes_df, totals = store.replay(mapper, target)
    assert totals == {"replayed": 2, "acknowledged": 1, "exhausted": 1}
    assert outcomes_df.where("replayable").isEmpty()
    assert collect_tuples(store.read(), "letter_id", "attempt") == [(2, 2), (3, 0)]
    assert collect_tuples(target.read()) == [(1, 7)]


def test_each_acknowledgement_deletes_at_most_one_dead_letter(spark, tmp_path):
    store = LetterTable(spark, str(tmp_path))
    store.load(letters(spark, letter(3), letter(1), letter(2), letter(4, stage="read")))
    acks_df = letters(
        spark,
        letter(0),
        letter(0),
        *[letter(0, stage=stage) for stage in ("read", "read", "unknown")],
    )
    assert store.acknowledge_by_identity(acks_df.select(*IDENTITY_COLUMNS)) == 3
    assert collect_tuples(store.read(), "letter_id") == [(3,)]


def test_overwriting_dead_letter_updates_index_entry(spark, tmp_path):
    store = IndexedDeadLetterStore(spark, str(tmp_path))
    store.put(
        letters(spark, letter(1, storage_key="a"), letter(2, storage_key=""), letter(3))
    )
    store.put(letters(spark, letter(4, storage_key="a", job_name="b c:d")))
    assert collect_tuples(store.page(job_name="loader"), "letter_id") == [(2,), (3,)]
    assert collect_tuples(
        store.page(stage="write", limit=1), "letter_id", "writes", "index_key"
    ) == [(4, 2, "b%20c%3Ad:write")]
    assert store.page(job_name="b c:d", stage="read", limit=5).isEmpty()


@pytest.mark.parametrize(
    "protection",
    [None, Encryption(secrets.token_bytes(24), "k")],
    ids=["plain", "encrypted"],
)
def test_log_round_trips_dead_letters_and_deletes_them_on_replay(
    spark, tmp_path, protection
):
    log = DeadLetterLog(StoredLog(spark, str(tmp_path / "log")), "letters", protection)
    source_df = letters(
        spark,
        letter(1, max_attempts=0, storage_key="spent"),
        letter(
            2,
            record='{"n":0.1234567890123456789012345678901234567890123}',
            middleware="",
            created_at=at(0.5),
        ),
        letter(3, details="[]"),
    )
    log.put(with_letter_keys(source_df, "letter_id"), ["letter_id"])
    assert collect_tuples(log.page(), *DEAD_LETTER_FIELDS) == collect_tuples(
        source_df, *DEAD_LETTER_FIELDS
    )
    assert DeadLetterLog(log.log, "letters").page().count() == (0 if protection else 3)

    target = KeyedTable(spark, str(tmp_path / "target"), ["letter_key"])
    _, totals = log.replay(target, job_name="loader", limit=2)
    assert totals == {"replayed": 1, "held_back": 1}
    assert collect_tuples(target.read(), "attempt") == [(1,)]
    events_df = decode_events(log.log.read(), protection).orderBy("log_offset")
    assert [(row.op, row.attempt) for row in events_df.collect()[3:]] == [
        ("put", 1),
        ("delete", None),
    ]
    assert collect_tuples(log.page(), "page_pos", "details") == [(1, None), (2, "[]")]


def test_legacy_events_share_key_iff_json_values_are_equal(spark):
    values = [
        '{"stage":"é","n":[1]}',
        '{ "n":[1], "stage":"\\u00e9" }',
        '{"stage":"é","n":[2]}',
        '{"op":null}',
        "[]",
    ]
    events = rows_of(
        decode_events(
            make_df(
                spark, LOG_SCHEMA, [message(n, text) for n, text in enumerate(values)]
            )
        ).orderBy("log_offset")
    )
    assert [event["form"] for event in events] == ["legacy"] * 3 + ["unreadable"] * 2
    assert (
        events[0]["derived_key"] == events[1]["derived_key"] != events[2]["derived_key"]
    )
    assert events[0]["derived_key"].startswith("::é::")


def test_published_envelopes_embed_json_fields_under_distinct_keys(spark, sample_dir):
    sources_by_id = {
        row["letter_id"]: row for row in read_rows(sample_dir, "dead_letters")
    }
    published = rows_of(dead_letters.dlq_log_publish(spark, sample_dir))
    generated_keys = [
        row["storage_key"] for row in published if row["kept_key"] is None
    ]
    assert len(set(generated_keys)) == len(generated_keys) > 0
    for row in published:
        source = sources_by_id[row["letter_id"]]
        payload = {name: source[name] for name in DEAD_LETTER_FIELDS} | {
            "created_at": source["created_at"].isoformat()
        }
        payload |= {
            name: parse_json_or_text(source[name] or None)
            for name in DEAD_LETTER_JSON_FIELDS
        }
        assert json.loads(row["envelope"]) == {
            "op": "put",
            "storage_key": row["storage_key"],
            "payload": payload,
        }
        assert row["storage_key"].startswith(
            row["kept_key"] or ":".join(payload[name] for name in IDENTITY_COLUMNS)
        )


def test_text_fields_are_non_null_and_round_trip(spark):
    source_df = letters(
        spark,
        letter(
            1,
            record="{broken",
            details="",
            original_record=" null ",
            sink_name="",
            error_message="",
        ),
    )
    text_df = to_text_fields(source_df)
    assert (
        text_df.where(
            array_size(array_compact(array(*DEAD_LETTER_FIELDS))) == 16
        ).count()
        == 1
    )
    assert collect_tuples(from_text_fields(text_df)) == collect_tuples(
        letters(spark, letter(1, record='"{broken"', error_message=""))
    )


def test_replay_acknowledge_and_overwrite_write_only_affected_rows(spark, tmp_path):
    source_df = letters(
        spark,
        *[letter(n, storage_key=f"k{n}", record=f'{{"id":{n}}}') for n in range(200)],
    )
    table = LetterTable(spark, str(tmp_path / "table"))
    indexed_store = IndexedDeadLetterStore(spark, str(tmp_path / "keyed"))
    table.load(source_df)
    assert table.acknowledge(spark.range(-5, 3).toDF("letter_id")) == 3
    recovered = KeyedTable(spark, str(tmp_path / "recovered"), ["letter_id"])
    table.replay(
        json_mapper("record", {"id": "bigint"}), recovered, only=col("letter_id") < 5
    )
    indexed_store.put(source_df)
    indexed_store.put(letters(spark, letter(900, storage_key="k1", stage="moved")))

    assert (table.read().count(), indexed_store.read().count()) == (195, 200)
    assert collect_tuples(
        indexed_store.read().where("storage_key = 'k1'"),
        "stage",
        "first_letter_id",
        "writes",
    ) == [("moved", 1, 2)]
    rows_written = [
        spark.read.parquet(str(tmp_path / name / "data/*")).count()
        for name in ("table", "keyed")
    ]
    assert rows_written == [200 + 3 + 2 + 2, 200 + 1]
