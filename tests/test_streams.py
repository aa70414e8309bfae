"""Tests for streaming jobs under redelivery, late data, interruptions and restarts."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from sluiceway.deadletters.poison import SKIP_POLICY, PoisonPolicy
from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.errors import ConfigurationError, RecordFailure, WriteRefused
from sluiceway.functions.messages import entry_text
from sluiceway.operators.entries import GROUP_ENTRY_KEY, summarize_pending
from sluiceway.operators.mapping import column_mapper, failure
from sluiceway.plans.domain import PROFILES_SUBSCRIPTION
from sluiceway.schemas import ENTRY_SCHEMA, ENTRY_EVENT_SCHEMA, LOG_SCHEMA
from sluiceway.sinks import table as tables
from sluiceway.sinks.loads import TableLoad
from sluiceway.sinks.stores import KeyValueStore
from sluiceway.sinks.table import Batch, KeyedTable, Table
from sluiceway.sinks.warehouse import WarehouseLoad
from sluiceway.sources.tables import TableStream, stream_parquet
from sluiceway.streaming import jobs
from sluiceway.streaming.backlog import monitor_backlog
from sluiceway.streaming.entry_delivery import EntryConsumer, monitor_consumer_groups
from sluiceway.streaming.jobs import Backfill, StreamJob
from sluiceway.streaming.ledgers import Acknowledgements, OffsetLedger
from sluiceway.streaming.stateful import deduplicate_by_key, deduplicate_within_window
from sluiceway.streaming.table_delivery import staged_merge
from tests.support import (
    add_parquet_file,
    at,
    make_df,
    message,
    rows_of,
    collect_tuples,
)


class SourceFolder:
    """A Parquet streaming source directory that tests populate one batch at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.schema = None
        self.checkpoint = self.path("checkpoint")

    def path(self, name):
        return str(self.folder / name)

    def stream(self, schema=LOG_SCHEMA):
        self.schema = schema
        (self.folder / "source").mkdir(exist_ok=True)
        return stream_parquet(self.spark, self.path("source"), schema)

    def add(self, rows):
        add_parquet_file(self.folder / "source", self.schema, rows)

    def run(self, job, *batches):
        """Deliver each batch twice by restarting the job between the write and the commit."""
        for rows in batches:
            self.add(rows)
            job.drain_with_restart()


@pytest.fixture
def feed(spark, tmp_path):
    return SourceFolder(spark, tmp_path)


def profile(offset, profile_id, name, **fields):
    return message(offset, json.dumps({"id": profile_id, "name": name}), **fields)


# The second batch has two redelivered messages and a late arrival. The poison message is intentionally malformed.
POISON_MESSAGE = message(
    2, b"\xff\x00", key=None, headers=[("a", b"\xfe"), ("a", None)], ts_type=1
)
FIRST_BATCH = [
    profile(1, 7, "old"),
    POISON_MESSAGE,
    profile(70, 7, "new"),
    profile(70, 7, "new"),
]
SECOND_BATCH = [
    profile(1, 7, "old"),
    POISON_MESSAGE,
    profile(3, 7, "late"),
    profile(3, 8, "other", partition_no=1, key=b"j"),
]


def test_dlq_policy_requires_dead_letter_store():
    with pytest.raises(ConfigurationError, match="dead-letter store"):
        PoisonPolicy("dlq_and_continue")


def test_drain_with_restart_writes_first_batch_twice_and_finalizes_once(feed):
    calls = []

    def write_batch(batch_df, batch):
        calls.append(
            (
                "write",
                batch.number,
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )
        return lambda: calls.append(("finish", batch.number))

    job = StreamJob(feed.stream("n int"), write_batch, feed.checkpoint)
    feed.run(job, [(1,)])
    job.drain_with_restart()
    assert calls == [("write", 0, "true"), ("write", 0, "true"), ("finish", 0)]


def test_offset_ledger_distinguishes_adjacent_offsets(spark, feed):
    offsets = [-(2**63), -1, 0, 63, 64, 127, 2**63 - 1]
    log_df = make_df(
        spark,
        "topic string, partition_no int, log_offset bigint",
        [("t", 0, offset) for offset in offsets],
    )
    ledger = OffsetLedger(spark, feed.path("ledger"))
    ledger.record(log_df.where(col("log_offset").isin(offsets[1::2])), Batch("w", 0))
    assert collect_tuples(ledger.unseen(log_df), "log_offset") == [
        (offset,) for offset in offsets[::2]
    ]


def test_entries_are_acknowledged_only_after_write(spark, feed):
    acknowledgements = Acknowledgements(spark, feed.path("acks"))
    decoder = column_mapper(
        {"id": entry_text("id")},
        error=when(col("payload.id").isNull(), failure("BadField", "no id")),
    )
    consumer = EntryConsumer(
        feed.stream(ENTRY_SCHEMA),
        "g",
        decoder,
        acknowledgements,
        feed.checkpoint,
        ["a"],
        SKIP_POLICY,
    )
    with pytest.raises(ConfigurationError, match="lacks delivery_key"):
        consumer.to_table(
            {"id": "payload.id"}, KeyedTable(spark, feed.path("table"), ["id"])
        )

    store = KeyValueStore(spark, feed.path("store"))
    job = consumer.to_store({"store_key": "payload.id"}, store)
    latest_entry = ("a", "5-10", [("id", b"x")])
    feed.run(
        job,
        [latest_entry, ("a", "6-0", []), ("b", "9-0", [("id", b"x")])],
        [latest_entry, ("a", "5-9", [("id", b"x")])],
    )
    assert collect_tuples(store.read(), "delivery_key", "writes") == [("a:5-10", 2)]
    assert acknowledgements.summary("g") == {"written": 2, "dropped": 1, "errored": 1}

    job.write(
        make_df(spark, ENTRY_SCHEMA, [("a", "7-0", [("id", b"y")])]),
        Batch("stopped", 0),
    )
    assert (store.read().count(), acknowledgements.table.read().count()) == (2, 3)


def test_late_read_event_does_not_mark_acknowledged_entry_pending(spark, feed):
    def make_events(*pairs):
        return [
            ("s", "g", message_id, event_type, "c", at(0))
            for message_id, event_type in pairs
        ]

    progress = KeyedTable(spark, feed.path("progress"), GROUP_ENTRY_KEY)
    job = monitor_consumer_groups(
        feed.stream(ENTRY_EVENT_SCHEMA), progress=progress, checkpoint=feed.checkpoint
    )
    feed.run(
        job,
        make_events(("1-0", "ack"), ("10-0", "read")),
        make_events(("1-0", "read"), ("9-0", "claim"), ("10-0", "read")),
    )
    assert collect_tuples(summarize_pending(progress.read())) == [
        ("s", "g", 3, 1, 0, 1, 2, "9-0")
    ]


def test_backlog_metrics_track_puts_and_deletes(spark, feed):
    def make_event(offset, op, key, **payload):
        return message(
            offset,
            json.dumps(
                {"op": op, "storage_key": key, "payload": {"job_name": "j", **payload}}
            ),
        )

    metrics = Table(spark, feed.path("figures"))
    job = monitor_backlog(
        feed.stream(),
        PROFILES_SUBSCRIPTION,
        job_name="j",
        figures=metrics,
        checkpoint=feed.checkpoint,
    )
    feed.run(
        job, [make_event(1, "put", "a"), make_event(5, "delete", "b"), POISON_MESSAGE]
    )
    assert collect_tuples(metrics.read()) == [(3, 1, 1, 1, 1, 1, 0, 1)]
    feed.run(
        job,
        [
            POISON_MESSAGE,
            make_event(3, "put", "b"),
            make_event(6, "put", "a", max_attempts=0),
            make_event(7, "put", "c", job_name="k"),
        ],
    )
    assert collect_tuples(metrics.read()) == [(6, 1, 1, 4, 2, 1, 1, 0)]


def test_deduplication_state_persists_across_restarts(spark, feed):
    target = Table(spark, feed.path("passed"))
    job = deduplicate_by_key(
        feed.stream("n int, text string"),
        ["text"],
        order="n",
        passed=target,
        checkpoint=feed.checkpoint,
    )
    feed.run(
        job,
        [(2, "a"), (1, "a"), (3, None), (4, "")],
        [(5, "a"), (6, None), (7, ""), (8, "A")],
    )
    assert collect_tuples(target.read(), "n") == [(1,), (3,), (4,), (6,), (8,)]


def test_operation_ids_expire_after_deduplication_window(spark, feed):
    target = Table(spark, feed.path("applied"))
    audit_table = Table(spark, feed.path("verdicts"))
    job = deduplicate_within_window(
        feed.stream(),
        ["msg_key"],
        window=timedelta(seconds=10),
        applied=target,
        verdicts=audit_table,
        checkpoint=feed.checkpoint,
    )
    feed.run(
        job,
        [message(0, "x"), message(1, "x", b"once"), message(9, "x")],
        [message(n, "x") for n in (9, 10, 19)],
    )
    assert collect_tuples(target.read(), "log_offset") == [(0,), (1,), (10,)]
    assert collect_tuples(
        audit_table.read().where("NOT applied"), "log_offset", "applied_at"
    ) == [(9, at(0)), (19, at(10))]
    assert collect_tuples(
        Table(spark, feed.path("applied/remembered")).read(), "log_offset"
    ) == [(10,)]


def test_staged_batch_is_merged_after_restart(spark, feed):
    target = KeyedTable(spark, feed.path("target"), ["a", "b"])
    staging = Table(spark, feed.path("staging"))
    load = TableLoad(target, "upsert", ["a", "b", "n"], "n")
    job = staged_merge(
        feed.stream("a int, b int, n int"),
        load,
        staging=staging,
        checkpoint=feed.checkpoint,
    )
    feed.run(job, [(1, 1, 5), (1, 2, 1)], [(1, 1, 2), (1, 2, 3)])
    assert collect_tuples(target.read()) == [(1, 1, 5), (1, 2, 3)]
    assert collect_tuples(staging.read()) == [(1, 1, 2), (1, 2, 3)]


def test_only_first_non_empty_flush_truncates(spark, feed):
    table = Table(spark, feed.path("table"))
    with pytest.raises(WriteRefused, match="turned off"):
        WarehouseLoad(table, "truncate", create=False)
    table.overwrite(make_df(spark, "n int", [(-1,)]))
    load = WarehouseLoad(table, "truncate", create=False)
    job = StreamJob(feed.stream("n int"), load.flush, feed.checkpoint)

    feed.run(job, [])
    assert collect_tuples(table.read()) == [(-1,)]
    feed.run(job, [(1,), (1,)], [(2,)])
    with pytest.raises(WriteRefused, match="no columns"):
        load.flush(make_df(spark, "m int", [(3,)]), Batch("next run", 0))
    assert collect_tuples(table.read()) == [(1,), (1,), (2,)]
    assert load.summary() == {"flushes": 2, "rows_loaded": 3}


def test_failed_entry_stream_stays_pending_without_blocking_other_streams(spark, feed):
    acknowledgements = Acknowledgements(spark, feed.path("acks"))
    dlq = DeadLetterInbox(spark, feed.path("letters"))
    target = KeyedTable(spark, feed.path("target"), ["delivery_key"])
    decoder = column_mapper(
        {"id": entry_text("id")},
        error=when(isnull("payload.id"), failure("Bad", "no id")),
    )

    def make_job(checkpoint_name, **options):
        consumer_args = (
            feed.stream(ENTRY_SCHEMA),
            "g",
            decoder,
            acknowledgements,
            feed.path(checkpoint_name),
        )
        return EntryConsumer(*consumer_args, **options).to_table({}, target)

    fail_fast_job = make_job("first")
    valid_fields = [("id", b"x")]
    invalid_fields = [("id", b"\xff"), ("note", b"n")]
    first_batch = [
        ("a", "1-9", valid_fields),
        ("a", "1-10", invalid_fields),
        ("a", "2-0", valid_fields),
    ]
    for entries in (
        first_batch,
        [("a", "3-0", valid_fields), ("b", "3-0", valid_fields)],
    ):
        feed.add(entries)
        with pytest.raises(RecordFailure) as exc_info:
            fail_fast_job.drain_with_restart()
    assert (
        exc_info.value.record["message_id"],
        exc_info.value.checkpoint["message_id"],
    ) == ("1-10", "1-9")
    assert collect_tuples(target.read(), "delivery_key") == [("a:1-9",), ("b:3-0",)]

    make_job("second", policy=PoisonPolicy("dlq_and_continue", dlq)).drain()
    assert acknowledgements.summary("g") == {"written": 4, "dropped": 1, "errored": 1}
    entry = json.loads(dlq.read().first().record)
    assert (entry["message_id"], entry["fields"]) == ("1-10", {"id": "ff", "note": "n"})


def test_table_stream_reads_commits_incrementally_and_skips_aborted_writes_and_compactions(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    source = Table(spark, feed.path("source_table"))
    target = Table(spark, feed.path("copy"))

    def write_batch(batch_df, batch):
        target.append(batch_df, batch)

    job = StreamJob(
        TableStream(source).where(col("id") != 1), write_batch, feed.checkpoint
    )
    job.drain()
    for start_id in (0, 3):
        source.stage(spark.range(100, 105))
        for row_id in range(start_id, start_id + 3):
            source.append(spark.range(row_id, row_id + 1))
        job.drain_with_restart()
    assert collect_tuples(target.read()) == [(0,), (2,), (3,), (4,), (5,)]
    with pytest.raises(ConfigurationError, match="TableStream"):
        stream_parquet(spark, source.path, "id long")


def test_backfill_emits_ordered_bounded_batches_and_replays_last_batch(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(jobs, "batch_bytes", lambda _: 8 * 250)
    backfill = Backfill(spark.range(999, -1, -1), "id", feed.path("landing"))
    batch_ranges = []

    def write_batch(batch_df, batch):
        batch_ranges.append(
            (batch.number, *batch_df.agg(F.min("id"), F.max("id")).first())
        )

    backfill.run(StreamJob(backfill.stream(), write_batch, feed.checkpoint))
    assert batch_ranges == [
        (0, 0, 249),
        (1, 250, 499),
        (2, 500, 749),
        (3, 750, 999),
        (3, 750, 999),
    ]
