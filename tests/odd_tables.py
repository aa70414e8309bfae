"""Small randomized tables of synthetic test data with many ties, nulls, duplicates and hot keys."""

import math
import random

import numpy as np

from tests.support import at, message

HOUR, DAY = 3600, 86_400


def log_messages(rng: random.Random, count: int = 600) -> list[dict]:
    rows = [
        message(
            3 * offset + rng.randrange(3),
            rng.choice(
                [
                    None,
                    b"",
                    b"x" * rng.randrange(9_000),
                    b"x" * 16_384,
                    b"x" * 16_385,
                    b"x" * 8_192,
                ]
            ),
            key=rng.choice([b"hot", b"hot", b"hot", b"", b"\xff", None]),
            partition_no=rng.choice([0, 0, 0, 1]),
            topic=rng.choice(["profiles", "profiles", "other"]),
            msg_ts=rng.choice([None, *[at(1800 * rng.randrange(200))] * 9]),
            headers=[
                ("op_id", rng.choice([b"a", b"a", b"", b"\xff", None])),
                ("op_id", b"b"),
            ][: rng.randrange(6)],
        )
        for offset in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def account_tables(rng: random.Random) -> dict[str, list[dict]]:
    accounts = [
        {
            "account_id": account_id,
            "tenant": "t",
            "display_name": "",
            "email": rng.choice([None, "e0", "e1"]),
        }
        for account_id in range(4)
    ]
    writes = [
        {
            "account_id": rng.choice([None, 7, 7, *rng.choices(range(60), k=9)]),
            "tenant": rng.choice([None, "T", *"t" * 9]),
            "email": rng.choice(
                [None, "e7", *[f"e{n}" for n in rng.choices(range(40), k=9)]]
            ),
            "seats": rng.choice([None, 0, *range(1, 9)]),
        }
        for _ in range(200)
    ]
    # Each write conflicts with the previous one on ID or email, so they are alternately accepted and rejected.
    conflict_chain = [
        {"account_id": 100 + n // 2, "tenant": "t", "email": f"c{(n + 1) // 2}"}
        for n in range(24)
    ]
    common_fields = {"flush_id": 1, "display_name": "n", "sent_columns": []}
    return {
        "accounts": accounts,
        "account_writes": [
            {"seq": n - 9, **common_fields, **row}
            for n, row in enumerate(writes + conflict_chain)
        ],
    }


def state_ops(rng: random.Random, count: int = 700) -> list[dict]:
    def choose_expiry() -> object:
        return rng.choice(
            [None, None, at(30 * DAY), at(31 * DAY), at(rng.randrange(0, 110, 5))]
        )

    def make_op(seq: int) -> dict:
        key = rng.choice(["lock:a", "counter", "cache:page:1", "cache_x", "cache:%"])
        offset_s = rng.randrange(100)
        conditional_ops = ["set_if_absent", "compare_and_set", "compare_and_set", "get"]
        return {
            "seq": seq,
            "op": rng.choice(
                conditional_ops
                if key in ("lock:a", "counter")
                else [*conditional_ops, "set", "delete", "SET"]
            ),
            "state_key": key,
            "new_value": rng.choice([None, "", "a"]),
            "expires_at": {
                "lock:a": at(offset_s + rng.randrange(-1, 6)),
                "counter": None,
            }.get(key, choose_expiry()),
            "expected": rng.choice(
                [
                    None,
                    *[
                        {
                            "old_value": rng.choice([None, "", "a"]),
                            "old_expires_at": choose_expiry(),
                        }
                    ]
                    * 4,
                ]
            ),
            "op_at": at(offset_s),
        }

    return [make_op(seq) for seq in rng.sample(range(-count, count), count)]


def prompt_tables(rng: random.Random, count: int = 500) -> dict[str, list[dict]]:
    np_rng = np.random.default_rng(rng.randrange(1000))
    centroids = np_rng.normal(size=(12, 64))
    invalid_embeddings = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [math.nan] * 64,
        [-math.inf, *[1.0] * 63],
        [None, *[1.0] * 63],
    ]

    def make_embedding(prompt_id: int) -> list | None:
        on_circle = (
            math.cos(prompt_id / 25) * centroids[1]
            + math.sin(prompt_id / 25) * centroids[2]
        )
        near_centroid = rng.choice([centroids[0], *centroids]) + rng.choice(
            [0, 0.1, 0.3, 0.4]
        ) * np_rng.normal(size=64)
        candidates = [
            on_circle,
            near_centroid,
            near_centroid,
            centroids[0] * rng.choice([1, 2, 4]),
            np_rng.normal(size=64),
        ]
        return (
            invalid_embeddings[prompt_id]
            if prompt_id < len(invalid_embeddings)
            else list(rng.choice(candidates))
        )

    prompts = [
        {
            "prompt_id": prompt_id,
            "batch_id": prompt_id % 3,
            "custom_id": f"c{prompt_id}",
            "model_name": "m",
            "system_text": rng.choice([None, ""]),
            "prompt_text": rng.choice([None, "", "hot", "hot", "hot"]),
            "reply_mode": "text",
            "asked_at": at(12 * DAY + 6 * HOUR * rng.randrange(24)),
            "embedding": make_embedding(prompt_id),
        }
        for prompt_id in range(count)
    ]
    completions = [
        {
            "batch_id": prompt_id % 3,
            "custom_id": f"c{prompt_id}",
            "result_type": rng.choice(["succeeded", "errored", None]),
            "stop_reason": rng.choice([None, "end_turn", "max_tokens"]),
        }
        for prompt_id in rng.choices(range(count), k=count)
    ]
    return {"prompts": prompts, "completions": completions}


def job_runs(rng: random.Random, count: int = 160) -> list[dict]:
    valid_crons = [
        "30 2 * * *",
        "*/20 * * * *",
        "0,59 0-2,23 * * *",
        " 15 1-3/2 8-31 Mar-APR sun ",
        "0 0 */2 * 7",
        "0 0 29 2 *",
    ]
    invalid_crons = [
        None,
        "",
        "* * * *",
        "5/2 * * * *",
        "3-1 * * * *",
        "* * 0 * *",
        "*/0 * * * *",
        "* * * mon *",
        "1,,2 * * * *",
    ]
    time_zones = [
        None,
        "Europe/Berlin",
        "America/New_York",
        "Australia/Lord_Howe",
        "America/Santiago",
        "Asia/Kathmandu",
    ]
    # Some of the time zones have a DST transition within a day of these offsets.
    dst_transitions = [1 * DAY, 22 * DAY, 28 * DAY + 15 * HOUR, 29 * DAY + 3 * HOUR]
    runs = [
        {
            "started_at": at(
                rng.choice(dst_transitions)
                + 600 * rng.randrange(-12, 48)
                + rng.choice([0, 0, 0.5])
            ),
            "cron": rng.choice(valid_crons * 6 + invalid_crons),
            "time_zone": rng.choice(
                time_zones * 6 + ["", "PST", "+02:00", "europe/berlin"]
            ),
        }
        for _ in range(count)
    ]
    runs.append({"started_at": at(0), "cron": "0 0 30 2 *"})
    return [
        {
            "run_no": n,
            "job_name": f"job{n % 25}",
            "source_kind": "log",
            "config": "{}",
            **run,
        }
        for n, run in enumerate(runs)
    ]


def delimited_objects() -> list[dict]:
    bodies = {
        "csv/plain.csv": 'id,name,dt\n1,"a,""b""\r\nc", x \r\n\r\n2,null,\n3,a\n4,a,b,c\n 5,a,b\n+6,a,b\n-007,\\,""',
        "csv/_hidden/a b+%41:[é]=*.csv": "dt,extra,id\n\nd,e,8\nd,e,8\nd,e,9223372036854775808\n,,\n",
        "csv//.no id": "ID,name\n1,a\n",
        "csv/empty.csv": "",
        "csv/only header.csv": "\r\nid,name,dt",
        "csv2/elsewhere.csv": "id\n1\n",
    }
    encoded = {key: text.encode() for key, text in bodies.items()}
    encoded["legacy/a.csv"] = (
        '1;"Zé;\nØ";d\r\n2;a,b;\n3;x\nid;name;dt\n4;\x85\xa0;""""'.encode("latin-1")
    )
    return [
        {"object_key": key, "body": body, "modified_at": at(0)}
        for key, body in encoded.items()
    ]


def all_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "log_messages": log_messages(rng),
        "state_ops": state_ops(rng),
        "job_runs": job_runs(rng),
        "bucket_objects": delimited_objects(),
        **account_tables(rng),
        **prompt_tables(rng),
    }
