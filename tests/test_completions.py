"""Tests for LLM requests and responses. All prompts and replies are synthetic test data."""

import io
import json
import time
import urllib.error
import urllib.request
from datetime import timedelta

import pytest

from sluiceway.operators import completions
from sluiceway.plans.completions import REPLY_SCHEMA
from sluiceway.schemas import COMPLETION_SCHEMA, PROMPT_SCHEMA
from sluiceway.sinks.model import HttpEndpoint, ModelClient, ModelError
from sluiceway.sinks.table import KeyedTable
from tests.support import at, make_df, collect_tuples


def prompts(spark, *rows):
    defaults = {
        "batch_id": 1,
        "model_name": "m",
        "prompt_text": "hi",
        "reply_mode": "text",
    }
    return make_df(
        spark,
        PROMPT_SCHEMA,
        [
            {"prompt_id": n, "custom_id": f"c{n}", **defaults, **row}
            for n, row in enumerate(rows)
        ],
    )


def results(spark, *block_lists):
    rows = [
        {
            "batch_id": 1,
            "custom_id": f"c{n}",
            "result_type": "succeeded",
            "blocks": blocks,
        }
        for n, blocks in enumerate(block_lists)
    ]
    return make_df(spark, COMPLETION_SCHEMA, rows)


def test_builds_request_bodies(spark):
    prompts_df = prompts(
        spark,
        {"prompt_text": "", "system_text": "", "cache_system": True},
        {
            "reply_mode": "json",
            "system_text": "be brief",
            "cache_system": True,
            "cache_prompt": True,
        },
        {"reply_mode": "tool", "system_text": 'say "x"'},
        {"reply_mode": "json"},
    )
    request_rows = collect_tuples(
        completions.build_requests(
            prompts_df, completions.build_request_params(REPLY_SCHEMA)
        ),
        "request_pos",
        "request",
    )
    text_body, cached_body, tool_body, json_body = (
        json.loads(request)["params"] for _, request in request_rows
    )

    cache_control = {"cache_control": {"type": "ephemeral"}}
    assert text_body == {
        "model": "m",
        "max_tokens": 4096,
        "temperature": 0,
        "messages": [{"role": "user", "content": ""}],
    }
    assert cached_body["messages"][0]["content"] == [
        {"type": "text", "text": "hi", **cache_control}
    ]
    assert cached_body["system"] == [
        {"type": "text", "text": "be brief", **cache_control},
        {"type": "text", "text": json_body["system"]},
    ]
    assert json.dumps(REPLY_SCHEMA) in json_body["system"]
    assert (tool_body["system"], tool_body["tools"][0]["input_schema"]) == (
        'say "x"',
        REPLY_SCHEMA,
    )
    assert tool_body["tool_choice"] == {
        "type": "tool",
        "name": tool_body["tools"][0]["name"],
    }


def test_extracts_content_from_edge_case_blocks(spark):
    prompts_df = prompts(
        spark, {}, {}, {}, {"reply_mode": "tool"}, {"reply_mode": "tool"}
    )
    tool_blocks = [
        ("tool_use", None, "[1]"),
        ("text", None, "{}"),
        None,
        ("tool_use", None, '{"b": 1.50}'),
    ]
    content_df = completions.extract_content(
        prompts_df,
        results(
            spark,
            None,
            [("thinking", None, None)],
            [(None, " a", None), None, ("x", "b ", None)],
            tool_blocks,
            tool_blocks[:3],
        ),
    )
    assert [row[1:] for row in collect_tuples(content_df)] == [
        ("text", "", None),
        ("no_text", None, None),
        ("text", " ab ", None),
        ("tool", None, '{"b":1.50}'),
        ("no_tool_call", None, None),
    ]


def test_json_is_recovered_only_from_the_outermost_braces(spark):
    valid_json = '{"label":"}","score":1}'
    expected_by_reply = {
        f" {valid_json}\n": ("ok", False),
        f"```json\n{valid_json}\n```": ("ok", True),
        f"[{valid_json}]": ("wrong_shape", False),
        '{"label":"a","score":"1"} done': ("wrong_shape", True),
        f"{valid_json} {valid_json}": ("unparsable", False),
        "} {": ("unparsable", False),
    }
    results_df = results(
        spark,
        *[
            [("text", reply[:3], None), ("text", reply[3:], None)]
            for reply in expected_by_reply
        ],
    )
    parsed_df = completions.parse_structured(
        prompts(spark, *[{"reply_mode": "json"}] * len(expected_by_reply)),
        results_df,
        REPLY_SCHEMA,
    )
    assert [
        row[1:] for row in collect_tuples(parsed_df, "prompt_id", "status", "repaired")
    ] == list(expected_by_reply.values())


def test_cache_serves_later_runs_until_ttl_expires(spark):
    ttl = timedelta(seconds=10)
    results_df = results(spark, [("text", "hello", None)])
    _, cache_df = completions.serve_from_cache(
        prompts(spark, {"asked_at": at(0)}), results_df, ttl
    )
    assert collect_tuples(cache_df, "reply_text", "expires_at") == [("hello", at(10))]
    later_prompts_df = prompts(
        spark,
        *[
            {"prompt_id": offset_s, "batch_id": 2, "asked_at": at(offset_s)}
            for offset_s in (9, 10)
        ],
    )
    outcomes_df, _ = completions.serve_from_cache(
        later_prompts_df, results_df, ttl, cache_df
    )
    assert collect_tuples(outcomes_df) == [(9, "hit", 0), (10, "miss", None)]


def test_requests_are_rate_limited_retried_and_not_resent_after_success(
    spark, tmp_path
):
    calls = []

    def fake_endpoint(body):
        text = json.loads(body)["messages"][0]["content"]
        calls.append(text)
        if text in ("refused", "overloaded") or (
            text == "flaky" and calls.count(text) == 1
        ):
            raise ModelError(text, retryable=text != "refused")
        return json.dumps(
            {
                "content": [{"type": "text", "text": str(time.monotonic())}],
                "usage": {"output_tokens": 1},
            }
        )

    prompts_df = prompts(
        spark,
        *[
            {"prompt_text": text}
            for text in ("fine", "flaky", "refused", "overloaded", None)
        ],
    )
    replies_table = KeyedTable(spark, str(tmp_path), completions.REQUEST_KEY)
    params = completions.build_request_params(REPLY_SCHEMA)
    client = ModelClient(
        fake_endpoint,
        requests_per_second=10,
        concurrency=1,
        max_attempts=3,
        first_pause_s=0,
    )
    client.complete(prompts_df, params, replies_table)

    assert collect_tuples(
        replies_table.read(), "custom_id", "result_type", "attempts", "error_text"
    ) == [
        ("c0", "succeeded", 1, None),
        ("c1", "succeeded", 2, None),
        ("c2", "errored", 1, "refused"),
        ("c3", "errored", 3, "overloaded"),
    ]
    first_ts, second_ts = (
        float(row.blocks[0].block_text)
        for row in replies_table.read().where("output_tokens = 1").collect()
    )
    assert abs(second_ts - first_ts) >= 0.09
    assert client.complete(prompts_df, params, replies_table)["accepted"] == 2


def test_http_status_determines_whether_error_is_retryable(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.data == b"200":
            return io.BytesIO(b"{}")
        raise urllib.error.HTTPError(
            request.full_url, int(request.data), "no", {"retry-after": "7"}, None
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = HttpEndpoint("https://model.example/messages")
    assert endpoint("200") == "{}"
    for status, retryable in (("400", False), ("429", True), ("529", True)):
        with pytest.raises(ModelError) as exc_info:
            endpoint(status)
        assert (exc_info.value.retryable, exc_info.value.retry_after) == (retryable, 7)


def test_failed_run_preserves_committed_replies(spark, tmp_path, monkeypatch):
    prompts_df = prompts(spark, *[{"prompt_text": "any"}] * 30)
    replies_table = KeyedTable(spark, str(tmp_path), completions.REQUEST_KEY)
    params = completions.build_request_params({})
    client = ModelClient(
        lambda _: '{"content": []}',
        requests_per_second=1e6,
        concurrency=2,
        prompts_per_commit=10,
    )

    def upsert_once(*args):
        if replies_table.exists():
            raise OSError("the job is killed here")
        return KeyedTable.upsert(replies_table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(replies_table, "upsert", upsert_once)
        client.complete(prompts_df, params, replies_table)
    committed_count = replies_table.read().count()
    assert (
        0 < committed_count < 30
        and client.complete(prompts_df, params, replies_table)["accepted"]
        == 30 - committed_count
    )
