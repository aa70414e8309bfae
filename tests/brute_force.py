"""Row-by-row reference implementations of the sequential jobs, for tables that fit in memory."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pyarrow as pa
from pyarrow import parquet

from tests.support import read_rows

NOW = datetime(2025, 4, 7, tzinfo=UTC)
CUTOFF = datetime(2025, 3, 23, tzinfo=UTC)
THRESHOLD = 0.92


def by(*columns):
    return lambda row: tuple(row[name] for name in columns)


def only(row, *columns):
    return {name: row[name] for name in columns}


def messages(data_dir, topic=None):
    distinct = {
        by("topic", "partition_no", "log_offset")(row): row
        for row in read_rows(data_dir, "log_messages")
    }
    return [
        distinct[position]
        for position in sorted(distinct)
        if topic in (None, position[0])
    ]


def decode_or_none(data):
    try:
        return data.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


def packed_requests(data_dir, limits=(8_000_000, 16_384)):
    requests_by_writer = defaultdict(list)
    for limit in limits:
        for row in messages(data_dir):
            size, requests = (
                len(row["msg_value"] or b""),
                requests_by_writer[limit, row["topic"], row["partition_no"]],
            )
            if size > limit:
                continue
            if not requests or requests[-1]["byte_count"] + size > limit:
                writer = {"limit_bytes": limit, **only(row, "topic", "partition_no")}
                requests.append(
                    {
                        **writer,
                        "request_no": len(requests),
                        "first_offset": row["log_offset"],
                    }
                )
                requests[-1].update(row_count=0, byte_count=0)
            requests[-1].update(
                last_offset=row["log_offset"],
                row_count=requests[-1]["row_count"] + 1,
                byte_count=requests[-1]["byte_count"] + size,
            )
    return [request for requests in requests_by_writer.values() for request in requests]


def csv_records(data_dir, prefix="csv/", encoding="utf-8", delimiter=",", columns=None):
    for obj in read_rows(data_dir, "bucket_objects"):
        if obj["object_key"].startswith(prefix):
            records = filter(
                None,
                csv.reader(
                    io.StringIO(obj["body"].decode(encoding), ""), delimiter=delimiter
                ),
            )
            header = columns or next(records, [])
            for cells in (cells for cells in records if len(cells) == len(header)):
                row = dict(zip(header, cells, strict=True))
                if (
                    re.fullmatch("-?[0-9]+", row.get("id", ""))
                    and -(2**63) <= int(row["id"]) < 2**63
                ):
                    string_fields = {
                        name: row.get(name) or None for name in ("name", "dt")
                    }
                    yield {
                        "object_key": obj["object_key"],
                        "id": int(row["id"]),
                        **string_fields,
                    }


def legacy_records(data_dir):
    return csv_records(data_dir, "legacy/", "latin-1", ";", ["id", "name", "dt"])


def parquet_records(data_dir):
    for obj in read_rows(data_dir, "bucket_objects"):
        if obj["object_key"].startswith("parquet/"):
            for row in parquet.read_table(pa.BufferReader(obj["body"])).to_pylist():
                yield {
                    "object_key": obj["object_key"],
                    **{name: row.get(name) for name in ("id", "name", "dt", "score")},
                }


def insert_outcomes(data_dir):
    accounts = read_rows(data_dir, "accounts")
    ids, emails, tenants = (
        {row[name] for row in accounts} for name in ("account_id", "email", "tenant")
    )
    for row in sorted(read_rows(data_dir, "account_writes"), key=by("seq")):
        if None in by("account_id", "tenant", "display_name")(row):
            outcome = "not_null_violation", "23502"
        elif row["seats"] is not None and row["seats"] <= 0:
            outcome = "check_violation", "23514"
        elif row["account_id"] in ids:
            outcome = "skipped", None
        elif row["email"] is not None and row["email"] in emails:
            outcome = "unique_violation", "23505"
        elif row["tenant"] not in tenants:
            outcome = "foreign_key_violation", "23503"
        else:
            outcome = "inserted", None
            ids.add(row["account_id"])
            emails.add(row["email"])
        yield {"seq": row["seq"], "outcome": outcome[0], "sqlstate": outcome[1]}


def _replay_state_calls(data_dir):
    store, results = {}, []
    for call in sorted(read_rows(data_dir, "state_ops"), key=by("op_at", "seq")):
        entry = store.get(call["state_key"])
        if (
            entry
            and entry["expires_at"] is not None
            and entry["expires_at"] <= call["op_at"]
        ):
            entry = None
        applied = call["op"] in ("set", "delete")
        if call["expires_at"] is None or call["expires_at"] > call["op_at"]:
            if call["op"] == "set_if_absent" or (
                call["op"] == "compare_and_set" and call["expected"] is None
            ):
                applied = entry is None
            elif call["op"] == "compare_and_set" and entry:
                applied = by("new_value", "expires_at")(entry) == by(
                    "old_value", "old_expires_at"
                )(call["expected"])
        lookup_result = {
            "found": entry is not None,
            "found_value": entry and entry["new_value"],
        }
        results.append({"seq": call["seq"], **lookup_result, "applied": applied})
        if applied:
            store[call["state_key"]] = None if call["op"] == "delete" else call
    return results, [
        call
        for call in store.values()
        if call and (call["expires_at"] or NOW + timedelta(1)) > NOW
    ]


def state_results(data_dir):
    return _replay_state_calls(data_dir)[0]


def live_state(data_dir):
    return [
        {
            **only(call, "state_key", "expires_at"),
            "state_value": call["new_value"],
            "written_seq": call["seq"],
        }
        for call in _replay_state_calls(data_dir)[1]
    ]


def prefix_counts(data_dir):
    live_keys = [entry["state_key"] for entry in live_state(data_dir)]
    for prefix in ("", "cache:", "cache:page:", "cache_", "lock:", "none:"):
        matching_keys = [key for key in live_keys if key.startswith(prefix)]
        remaining_count = sum(
            not key.startswith("cache:page:") for key in matching_keys
        )
        yield {
            "key_prefix": prefix,
            "live_before": len(matching_keys),
            "live_after": remaining_count,
        }


def unmarked_messages(data_dir):
    emitted, last_emitted = [], {}
    sorted_messages = sorted(
        messages(data_dir),
        key=lambda row: (row["msg_ts"] or NOW, row["partition_no"], row["log_offset"]),
    )
    for row in sorted_messages:
        can_deduplicate = row["msg_key"] is not None and row["msg_ts"] is not None
        previous = can_deduplicate and last_emitted.get((row["topic"], row["msg_key"]))
        if previous and row["msg_ts"] < previous["msg_ts"] + timedelta(hours=1):
            previous["suppressed"] += 1
            continue
        emitted.append(
            {
                **only(row, "topic", "partition_no", "log_offset", "msg_ts"),
                "suppressed": 0,
            }
        )
        if can_deduplicate:
            last_emitted[row["topic"], row["msg_key"]] = emitted[-1]
    return emitted


def push_verdicts(data_dir):
    valid_messages = [
        row
        for row in messages(data_dir, "profiles")
        if row["msg_key"] is not None and row["msg_ts"]
    ]
    applied_at = {}
    for row in sorted(valid_messages, key=by("msg_ts", "partition_no", "log_offset")):
        values = [
            header["header_value"]
            for header in row["headers"] or ()
            if header and header["header_key"] == "op_id"
        ]
        op_id = decode_or_none(values[0]) if values else None
        if op_id is not None:
            key = row["msg_key"], op_id
            applied = key not in applied_at or row["msg_ts"] - applied_at[
                key
            ] >= timedelta(hours=24)
            if applied:
                applied_at[key] = row["msg_ts"]
            verdict = {
                "op_id": op_id,
                "applied": applied,
                "applied_at": applied_at[key],
            }
            yield {**only(row, "partition_no", "log_offset"), **verdict}


def cache_outcomes(data_dir):
    results, cache = defaultdict(list), {}
    for row in read_rows(data_dir, "completions"):
        results[row["batch_id"], row["custom_id"]].append(
            row["result_type"] == "succeeded" and row["stop_reason"] != "max_tokens"
        )
    for row in sorted(read_rows(data_dir, "prompts"), key=by("asked_at", "prompt_id")):
        key = by("model_name", "system_text", "prompt_text", "reply_mode")(row)
        if key in cache and row["asked_at"] - cache[key]["asked_at"] < timedelta(
            days=1
        ):
            yield {
                "prompt_id": row["prompt_id"],
                "outcome": "hit",
                "served_by": cache[key]["prompt_id"],
            }
            continue
        is_cacheable = results[row["batch_id"], row["custom_id"]] == [True]
        if is_cacheable:
            cache[key] = row
        yield {
            "prompt_id": row["prompt_id"],
            "outcome": "filled" if is_cacheable else "miss",
            "served_by": None,
        }


def _parse_cron(expression):
    """Parse a cron expression into (day, time) predicates, or return None if it is invalid."""
    aliases = (
        "jan feb mar apr may jun jul aug sep oct nov dec".split(),
        "sun mon tue wed thu fri sat".split(),
    )
    fields = (expression or "").lower().split()
    if len(fields) != 5:
        return None
    for index, names, start in ((3, aliases[0], 1), (4, aliases[1], 0)):
        for number, name in enumerate(names, start):
            fields[index] = re.sub(rf"\b{name}\b", str(number), fields[index])
    allowed = []
    for field, (lowest, highest) in zip(
        fields, ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7)), strict=True
    ):
        allowed.append(set())
        for item in field.split(","):
            range_expr = (
                f"{item}-{item}"
                if item.isdigit()
                else re.sub(r"^\*(?=/|$)", f"{lowest}-{highest}", item)
            )
            parts = re.fullmatch(r"(\d+)-(\d+)(?:/(0*[1-9]\d*))?", range_expr)
            if not parts or not lowest <= int(parts[1]) <= int(parts[2]) <= highest:
                return None
            allowed[-1] |= set(
                range(int(parts[1]), int(parts[2]) + 1, int(parts[3] or 1))
            )

    def day_matches(day):
        matches = day.day in allowed[2], bool(
            {day.isoweekday(), day.isoweekday() % 7} & allowed[4]
        )
        return day.month in allowed[3] and (
            all(matches) if "*" in (fields[2], fields[4]) else any(matches)
        )

    return (
        day_matches,
        lambda timestamp: timestamp.minute in allowed[0]
        and timestamp.hour in allowed[1],
    )


def _iter_fire_times(predicates, after, until, zone):
    candidate = after.astimezone(UTC).replace(second=0, microsecond=0)
    while (candidate := candidate + timedelta(minutes=1)) <= until:
        local = candidate.astimezone(zone)
        if predicates[0](local) and predicates[1](local):
            yield candidate
        elif (
            not predicates[0](local)
            and not predicates[0](local + timedelta(days=1))
            and local.hour > 0
        ):
            candidate += timedelta(hours=20)


def missed_fire_times(data_dir):
    runs = sorted(
        read_rows(data_dir, "job_runs"), key=by("job_name", "started_at", "run_no")
    )
    for previous, run in pairwise(runs):
        if previous["job_name"] == run["job_name"] and (
            predicates := _parse_cron(run["cron"])
        ):
            times = list(
                _iter_fire_times(
                    predicates, previous["started_at"], run["started_at"], UTC
                )
            )
            for fire_no, fire_at in enumerate(times[:100], 1):
                yield {
                    "run_no": run["run_no"],
                    "fire_no": fire_no,
                    "fire_at": fire_at,
                    "truncated": len(times) > 100,
                }


def next_fire_times(data_dir):
    zones = available_timezones() | {None}
    for run in read_rows(data_dir, "job_runs"):
        start = run["started_at"]
        predicates = _parse_cron(run["cron"])
        status = "invalid"
        next_at = None
        if predicates and run["time_zone"] in zones:
            next_at = next(
                _iter_fire_times(
                    predicates,
                    start,
                    start + timedelta(days=3000),
                    ZoneInfo(run["time_zone"] or "UTC"),
                ),
                None,
            )
            status = "ok" if next_at else "never"
        wait_seconds = next_at and (next_at - start).total_seconds()
        yield {
            "run_no": run["run_no"],
            "status": status,
            "next_at": next_at,
            "wait_s": wait_seconds,
        }


def load_normalized_embeddings(data_dir, *order_by):
    """Return the prompts with a valid embedding and a matrix of their L2-normalized embeddings."""

    def is_valid(values):
        return (
            values
            and len(values) == 64
            and None not in values
            and all(map(math.isfinite, values))
            and any(values)
        )

    rows = sorted(
        (row for row in read_rows(data_dir, "prompts") if is_valid(row["embedding"])),
        key=by(*order_by, "prompt_id"),
    )
    matrix = np.array([row["embedding"] for row in rows]).reshape(-1, 64)
    return rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def kept_prompts(data_dir, ttl=None):
    rows, embeddings = load_normalized_embeddings(
        data_dir, *(["asked_at"] if ttl else [])
    )
    kept_indices = []
    for index, row in enumerate(rows):
        live_indices = [
            i
            for i in kept_indices
            if ttl is None or row["asked_at"] < rows[i]["asked_at"] + ttl
        ]
        is_kept = not (embeddings[live_indices] @ embeddings[index] >= THRESHOLD).any()
        kept_indices = live_indices + [index] * is_kept
        expiry = (
            {"expires_at": row["asked_at"] + ttl if is_kept else None} if ttl else {}
        )
        yield {"prompt_id": row["prompt_id"], "kept": is_kept, **expiry}


def kept_prompts_with_expiry(data_dir):
    return kept_prompts(data_dir, timedelta(days=1))


def similar_pairs(data_dir):
    rows, embeddings = load_normalized_embeddings(data_dir)
    embedding_counts = Counter(tuple(row["embedding"]) for row in rows)
    first_indices = sorted(
        {
            tuple(row["embedding"]): index
            for index, row in reversed(list(enumerate(rows)))
        }.values()
    )
    similarity = embeddings[first_indices] @ embeddings[first_indices].T
    for left, right in zip(
        *np.nonzero(np.triu(similarity, 1) >= THRESHOLD), strict=True
    ):
        pair = {"similarity": float(similarity[left, right])}
        for side, row in (
            ("left", rows[first_indices[left]]),
            ("right", rows[first_indices[right]]),
        ):
            pair |= {
                f"{side}_id": row["prompt_id"],
                f"{side}_copies": embedding_counts[tuple(row["embedding"])],
            }
        yield pair


def nearest_vectors(data_dir):
    rows, embeddings = load_normalized_embeddings(data_dir)
    candidates = [index for index, row in enumerate(rows) if row["asked_at"] < CUTOFF]
    for index, row in enumerate(rows):
        if row["asked_at"] >= CUTOFF:
            scores = embeddings[candidates] @ embeddings[index]
            best_score = float(scores.max()) if candidates else None
            nearest_id = (
                rows[candidates[np.argmax(scores >= best_score - 1e-9)]]["prompt_id"]
                if candidates
                else None
            )
            is_hit = bool(candidates) and best_score >= THRESHOLD
            yield {
                "prompt_id": row["prompt_id"],
                "nearest_id": nearest_id,
                "similarity": best_score,
                "is_hit": is_hit,
            }
