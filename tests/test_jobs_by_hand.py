"""Tests that run jobs on small boundary-case inputs and check hand-computed results."""

import base64
import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_encrypt, count_if, lit

from sluiceway.plans import (
    completions,
    dead_letters,
    entries,
    log_delivery,
    log_reads,
    operations,
    triage,
)
from sluiceway.plans import warehouse as warehouse_jobs
from tests.support import LETTER_KEY, at, make_data_dir, letter, message, collect_tuples

PROFILE = '{"id": 1, "name": "a"}'
DEEPLY_NESTED_JSON = "[" * 5_000 + "]" * 5_000
# Two pairs of equal numbers in different notations, then two distinct numbers that round to the same double.
NUMBERS = ["0.00001", "1e-05", "100", "1e2", "1" + "0" * 39 + "1", "1" + "0" * 39 + "2"]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *options, **tables: job(
        spark, make_data_dir(tmp_path, **tables), *options
    )


def report(run_no, **fields):
    return {
        "run_no": run_no,
        "job_name": "j",
        "started_at": at(run_no),
        "source_kind": "log",
        "config": "{}",
        **fields,
    }


def test_redelivery_recovers_only_integer_ids(run):
    ids = ["-42", "not a number", "", " 7", "9" * 20]
    log = [
        message(offset, json.dumps({"id": raw_id, "name": "a"}))
        for offset, raw_id in enumerate(ids)
    ]
    assert collect_tuples(
        run(log_reads.log_poison_redelivery, log_messages=[*log, message(9, PROFILE)])
    ) == [
        ("profiles:0:0", "acknowledged", 1, -42, "a"),
        *[(f"profiles:0:{offset}", "failed", 1, None, None) for offset in range(1, 5)],
    ]


def test_page_returns_twenty_oldest_dead_letters(run):
    letters = [
        letter(i, created_at=at(-(i // 2)), max_attempts=i % 2) for i in range(24)
    ]
    actual = collect_tuples(
        run(dead_letters.dlq_table_oldest_page, dead_letters=letters),
        "page_pos",
        "letter_id",
        "replayable",
    )
    assert actual == [(i + 1, 22 - i // 2 * 2 + i % 2, i % 2 == 1) for i in range(20)]


def test_poison_message_fails_only_its_batch(run):
    log = [message(3 * i, "poison" if i == 500 else PROFILE) for i in range(1_001)]
    batches = run(log_reads.batch_decode_poisoning, log_messages=log).groupBy(
        "batch_no", "batch_size", "outcome"
    )
    assert collect_tuples(
        batches.agg(F.min("log_offset"), F.max("batch_index"), count_if("is_good"))
    ) == [
        (0, 500, "delivered", 0, 499, 500),
        (1, 500, "dead_letter", 1_500, 499, 499),
        (2, 1, "delivered", 3_000, 0, 1),
    ]


def test_reclaim_uses_batches_of_100_in_numeric_id_order(run):
    stream_entries = [("s", f"1-{i}", []) for i in range(102)]
    events = [("s", "g", f"1-{i}", "read", "c", at(0)) for i in range(103)]
    events.append(("s", "g", "1-5", "ack", "c", at(1)))
    result_df = run(
        entries.entries_reclaim_pending,
        stream_entries=stream_entries,
        stream_deliveries=events,
    )
    assert collect_tuples(result_df.where("batch_no = 1")) == [
        ("s", "g", "1-101", "c", 30 * 86_400_000, 1, 1)
    ]
    assert result_df.count() == 101


def test_publish_overrides_apply_nulls_and_ignore_wrong_types(run):
    overrides = [
        {},
        {"topic": "", "key": None, "partition": 7, "timestamp_ms": 5},
        {"topic": 1, "partition": "7"},
    ]
    log = [
        message(offset, json.dumps({"publish": override}), msg_ts=None)
        for offset, override in enumerate(overrides)
    ]
    assert collect_tuples(
        run(log_reads.publish_overrides, log_messages=[*log, message(9, "[]")])
    ) == [
        ("profiles:0:0", "profiles.out", "k", 0, None, 0),
        ("profiles:0:1", "", None, 7, 5, 4),
        ("profiles:0:2", "profiles.out", "k", 0, None, 0),
    ]


def test_backlog_counts_messages_not_offsets(run):
    saved_offsets = [
        {"topic": "profiles", "partition": partition, "offset": 10}
        for partition in (0, 1)
    ]
    checkpoints = [
        json.dumps({**saved_offsets[0], "offset": 0}),
        json.dumps({"offsets": saved_offsets}),
        None,
    ]
    reports = [
        report(run_no, saved_checkpoint=checkpoint)
        for run_no, checkpoint in enumerate(checkpoints)
    ]
    log = [
        message(10, "x"),
        message(11, None),
        message(5_000, "abc"),
        message(5_000, "abc"),
    ]
    assert collect_tuples(
        run(operations.resume_backlog_by_job, job_runs=reports, log_messages=log)
    ) == [
        ("j", "profiles", 0, 10, 2, 3, at(11)),
        ("j", "profiles", 1, 10, 0, 0, None),
    ]


def test_latency_bucket_upper_bounds_are_inclusive(run):
    latencies = [
        ("write", "ok", seconds)
        for seconds in (0.25, 0.25, 0.5, 9.0, float("inf"), None)
    ]
    result_df = run(
        operations.latency_histogram,
        job_runs=[report(1, latencies=[*latencies, (None, "ok", 1.0)])],
    )
    assert [
        count for _, count in collect_tuples(result_df, "bucket_no", "bucket_count")
    ] == [0, 0, 0, 0, 0, 0, 2, 3, 3, 3, 3]
    assert set(collect_tuples(result_df, "total_count", "sum_s")) == {(4, 10.0)}


def test_flow_counters_use_last_metric_value_per_run(run):
    run1_metrics = [
        ("rows_seen", 1.0),
        ("rows_seen", 5.0),
        ("record_error_count", 2.0),
        ("sink_retry_count", float("nan")),
    ]
    run2_metrics = [
        ("rows_seen", 3.0),
        ("record_error_count", 4.0),
        ("record_error_count", None),
        ("record_drop_count", 1.0),
    ]
    reports = [
        report(1, metrics=run1_metrics),
        report(2, metrics=run2_metrics),
        report(3),
    ]
    assert collect_tuples(run(operations.flow_counters, job_runs=reports)) == [
        ("j", "log", 3, 8, 0, 0, 2, 1, 0, 1, at(3))
    ]


def test_rebalance_drops_revoked_partitions(run):
    def make_position(partition_no, **fields):
        return {
            "topic": "t",
            "partition_no": partition_no,
            "processed_offset": 9,
            "committable_offset": 7,
            **fields,
        }

    positions = [
        make_position(0),
        make_position(1),
        make_position(1, revoked=True),
        make_position(2, committable_offset=None),
    ]
    result_df = run(
        operations.rebalance_checkpoints, job_runs=[report(1, positions=positions)]
    )
    ((checkpoint, commits),) = collect_tuples(result_df, "checkpoint", "commits")
    assert json.loads(checkpoint) == {
        "offsets": [{"topic": "t", "partition": n, "offset": 9} for n in (0, 2)]
    }
    assert commits == [{"topic": "t", "partition_no": 0, "commit_offset": 8}]


def reply(custom_id, **fields):
    return {"batch_id": 1, "custom_id": custom_id, "result_type": "succeeded", **fields}


def make_prompts(*custom_ids):
    common_fields = {"batch_id": 1, "model_name": "m", "asked_at": at(0)}
    return [
        {"prompt_id": 10 + i, "custom_id": custom_id, **common_fields}
        for i, custom_id in enumerate(custom_ids)
    ]


def test_batch_reconciliation_classifies_each_mismatch_type(run):
    replies = [
        reply("ok"),
        reply("twice"),
        reply("twice"),
        reply("failed", result_type=None),
        reply(None),
    ]
    replies += [reply("cut", stop_reason="max_tokens"), reply("extra", batch_id=2)]
    prompts = make_prompts("ok", "twice", "failed", "cut", "lost")
    assert collect_tuples(
        run(
            completions.completion_batch_reconcile, prompts=prompts, completions=replies
        )
    ) == [
        (1, "", None, None, 1, "blank_id", False),
        (1, "cut", 13, 3, 1, "truncated", False),
        (1, "failed", 12, 2, 1, "failed", False),
        (1, "lost", 14, 4, 0, "missing", False),
        (1, "ok", 10, 0, 1, "ok", False),
        (1, "twice", 11, 1, 2, "duplicate", False),
        (2, "extra", None, None, 1, "unexpected", True),
    ]


def test_token_usage_deduplicates_identical_results(run):
    cached = reply(
        "a",
        input_tokens=1,
        cache_read_input_tokens=20,
        cache_creation_input_tokens=300,
        output_tokens=4,
    )
    replies = [cached, cached, reply("a", output_tokens=50, stop_reason="max_tokens")]
    replies += [
        reply("a", result_type="errored", input_tokens=9),
        reply("unasked", input_tokens=9),
    ]
    result_df = run(
        completions.completion_token_usage,
        prompts=make_prompts("a"),
        completions=replies,
    )
    assert collect_tuples(result_df) == [("m", date(2025, 3, 8), 2, 321, 20, 54, 1)]


def test_broker_failure_uses_first_matching_rule_for_its_backend(run):
    letters = [
        letter(1, sink_name="kafka", error_message="SASL timeout"),
        letter(2, source_name="kafka", error_type="SerializationError"),
        letter(
            3,
            sink_name="redis",
            source_name="kafka",
            error_message="LOADING the broker",
        ),
        letter(4, sink_name="redis", error_type="SerializationError"),
        letter(5, sink_name="postgres", source_name="kafka", error_message="timeout"),
    ]
    assert collect_tuples(
        run(triage.broker_failure_decisions, dead_letters=letters)
    ) == [
        (1, "kafka", "authorization", False, False, "critical"),
        (2, "kafka", "serialization", False, True, "error"),
        (3, "redis", "connectivity", True, False, "warning"),
        (4, "redis", "unknown", None, None, None),
    ]


def test_invalid_entry_fields_are_rendered_as_text_or_hex(run):
    valid_fields = [("id", b"x"), ("qty", b"-1")]
    stream_entries = [
        ("s", "1-0", valid_fields),
        ("s", "2-0", [*valid_fields, ("id", b"\xff\x0a")]),
        ("s", "3-0", []),
    ]
    assert collect_tuples(
        run(entries.entry_error_fields, stream_entries=stream_entries * 2)
    ) == [
        ("s", "2-0", "id", "ff0a", True),
        ("s", "2-0", "qty", "-1", False),
    ]


def test_profile_with_deeply_nested_field_is_delivered(run):
    log = [
        message(n, f'{{"id": {n}, "tree": {tree}, "name": "a"}}')
        for n, tree in ((1, DEEPLY_NESTED_JSON), (2, DEEPLY_NESTED_JSON[:-1]))
    ]
    assert collect_tuples(
        run(log_delivery.log_to_table_delivery, log_messages=log), "account_id"
    ) == [(1,)]


def test_coercion_preserves_long_numbers_and_deeply_nested_values(run):
    trip = message(
        0,
        f'{{"big": {"7" * 2_000}, "extra": {DEEPLY_NESTED_JSON}, "fare": 1.5}}',
        topic="trips",
    )
    result_df = run(warehouse_jobs.coerce_decimal_json_geography, log_messages=[trip])
    assert collect_tuples(result_df, "field_name", "status", "as_text", "as_json") == [
        ("big", "ok", "7" * 2_000, None),
        ("extra", "ok", None, DEEPLY_NESTED_JSON),
        ("fare", "rejected", None, None),
        ("place", "null", None, None),
    ]


def test_redaction_masks_only_secrets_in_deeply_nested_record(run):
    # The secret is a dummy test value.
    record = '{"a":[' * 2_500 + '{"n":1.50,"t\\u006fken":"s3cret"}' + "]}" * 2_500
    result_df = run(
        dead_letters.dlq_redacted_store, dead_letters=[letter(1, record=record)]
    )
    assert collect_tuples(result_df) == [
        (1, 1, 0, record.replace('t\\u006fken":"s3cret', 'token":"[REDACTED]'))
    ]


def test_source_identity_matches_iff_config_numbers_are_equal(run):
    common_fields = {"source_url": "db://h", "saved_checkpoint": "{}"}
    reports = [
        report(run_no, config=f'{{"n": {number}}}', **common_fields)
        for run_no, number in enumerate(NUMBERS)
    ]
    actual = collect_tuples(
        run(operations.source_identity_check, job_runs=reports), "run_no", "decision"
    )
    assert [decision for _, decision in actual] == [
        "fresh",
        "resume",
        "error",
        "resume",
        "error",
        "error",
    ]


def test_legacy_dead_letters_share_key_iff_numbers_are_equal(run):
    log = [
        message(offset, f'{{"n": {number}}}', topic="deadletters")
        for offset, number in enumerate(NUMBERS)
    ]
    assert collect_tuples(
        run(dead_letters.dlq_log_compaction, log_messages=log), "log_offset"
    ) == [(1,), (3,), (4,), (5,)]


def test_encrypted_log_scan_returns_active_decryptable_dead_letters(spark, run):
    def make_put_event(storage_key, attempt, key=LETTER_KEY):
        payload = json.dumps({"job_name": "j", "stage": "s", "attempt": attempt})
        ciphertext = base64.b64encode(
            spark.range(1).select(aes_encrypt(lit(payload), lit(key))).first()[0]
        )
        return {
            "op": "put",
            "storage_key": storage_key,
            "payload_encoding": "",
            "payload_ciphertext": ciphertext.decode(),
        }

    events = [
        make_put_event("a", 1),
        make_put_event("a", 2),
        make_put_event("a", 3, bytes(32)),
        make_put_event("b", 1),
        {"op": "delete", "storage_key": "b"},
    ]
    log = [message(offset, json.dumps(event)) for offset, event in enumerate(events)]
    result_df = run(dead_letters.dlq_sealed_log_scan, LETTER_KEY, sealed_log=log)
    assert collect_tuples(result_df) == [(0, 1, "a", "encrypted", "j", "s", 2)]
