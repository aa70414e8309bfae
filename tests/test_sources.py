"""Tests for resumable reads from tables, databases, logs and entry streams."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_repeat, col, explode, inline, lit, when
from sluiceway.errors import CheckpointError, ConfigurationError
from sluiceway.files import Journal
from sluiceway.operators import offsets
from sluiceway.operators.batching import decode_in_batches
from sluiceway.operators.entries import (
    build_claim_events,
    find_idle_entries,
    find_poison_loops,
)
from sluiceway.operators.offsets import (
    filter_after_offsets,
    parse_checkpoint_offsets,
    get_offset_ranges,
    filter_offset_ranges,
)
from sluiceway.plans.domain import profile_decoder
from sluiceway.schemas import ENTRY_SCHEMA, ENTRY_EVENT_SCHEMA, LOG_SCHEMA
from sluiceway.sinks.log import to_kafka
from sluiceway.sinks.table import Table
from sluiceway.sources.checkpoints import Checkpoint
from sluiceway.sources.entries import EntryReader, entry_source_identity
from sluiceway.sources.log import (
    OffsetCheckpoint,
    Subscription,
    drain,
    from_kafka,
    stream_kafka,
)
from sluiceway.transfer import transfer
from tests.support import (
    add_parquet_file,
    at,
    make_df,
    message,
    rows_of,
    collect_tuples,
)


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "target"))


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "checkpoint")


def crash(*_):
    raise OSError("the job is killed here")


def test_subscriptions_select_topics_and_partitions(spark):
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [
            message(0, None, topic=topic, partition_no=n)
            for topic in ("a.x", "ba.x")
            for n in (0, 1)
        ],
    )
    by_partition = Subscription(partitions={"ba.x": [1]})
    by_pattern = Subscription(pattern=r"a\..*")
    assert collect_tuples(by_partition.select(log_df), "topic", "partition_no") == [
        ("ba.x", 1)
    ]
    assert collect_tuples(by_pattern.select(log_df), "topic") == [("a.x",)] * 2
    assert by_partition.kafka_options() == {"assign": '{"ba.x": [1]}'}
    for options in ({}, {"topics": "a"}, {"topics": ["a"], "pattern": "a"}):
        with pytest.raises(ConfigurationError):
            Subscription(**options)


def test_messages_round_trip_through_kafka_connector_schema(spark):
    record = message(4, "v", headers=[("h", b"1")], ts_type=0)
    produced_df = to_kafka(make_df(spark, LOG_SCHEMA, [record]))
    assert produced_df.select(inline("headers")).columns == ["key", "value"]
    consumed_df = produced_df.withColumns(
        {"offset": lit(4), "timestamp": lit(at(4)), "timestampType": lit(0)}
    )
    assert rows_of(from_kafka(consumed_df)) == [record]

    # A stub reader captures the options, so this test does not need the Kafka connector JAR.
    captured = {}
    reader = SimpleNamespace(
        format=lambda name: reader,
        load=lambda **options: captured.update(options) or consumed_df,
    )
    session = SimpleNamespace(readStream=reader, sparkContext=spark.sparkContext)
    assert rows_of(
        stream_kafka(
            session,
            "broker.example:9092",
            Subscription(["a", "b"]),
            startingOffsets="latest",
        )
    ) == [record]
    assert (
        captured["subscribe"],
        captured["startingOffsets"],
        captured["includeHeaders"],
    ) == ("a,b", "latest", "true")


def test_checkpoint_parsing_skips_malformed_offsets_and_falls_back_to_legacy_format(
    spark,
):
    legacy_fields = '"topic":"old","partition":0,"offset":1'
    offset_items = '{"topic":"t","partition":0,"offset":9},null,7,{"topic":"t","partition":"1","offset":1}'
    payloads = [
        f'{{{legacy_fields},"offsets":[{offset_items},{{"topic":"t","partition":0,"offset":4}}]}}',
        f'{{{legacy_fields},"offsets":{{}}}}',
        f'{{{legacy_fields},"offsets":[{{"topic":"t","partition":0,"offset":1.0}}]}}',
        f"[{{{legacy_fields}}}]",
        f"{{{legacy_fields}",
        None,
    ]
    offsets_df = parse_checkpoint_offsets(
        make_df(spark, "n int, saved string", enumerate(payloads)), "saved", ["n"]
    )
    assert collect_tuples(offsets_df) == [
        (0, "t", 0, 4, False),
        (1, "old", 0, 1, True),
        (2, "old", 0, 1, True),
    ]


def test_scan_stops_at_high_watermark(spark):
    log_df = make_df(spark, LOG_SCHEMA, [message(offset, None) for offset in (3, 5, 6)])
    assert collect_tuples(
        filter_offset_ranges(log_df, get_offset_ranges(log_df.where("log_offset < 6"))),
        "log_offset",
    ) == [(3,), (5,)]


def test_drain_delivers_exactly_once_after_crash(spark, target, location, monkeypatch):
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [message(offset, None) for offset in (1, 1, 5, 6)]
        + [message(0, None, partition_no=1)],
    )
    checkpoint = OffsetCheckpoint(
        spark, location, Subscription(["profiles"]).identity("log://a")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(checkpoint, "advance", crash)
        drain(log_df, target, checkpoint, limit=2)
    assert [drain(log_df, target, checkpoint).count() for _ in range(3)] == [3, 1, 0]
    assert target.read().count() == 4
    checkpoint.revoke(log_df.where("partition_no = 1"))
    assert collect_tuples(checkpoint.load()) == [("profiles", 0, 6)]
    assert (
        checkpoint.starting_offsets({"profiles": [0, 1]})
        == '{"profiles": {"0": 7, "1": -2}}'
    )


def test_decoder_row_count_mismatch_fails_batch(spark):
    def faulty_decoder(messages_df):
        num_copies = (
            when(col("log_offset") == 0, 0).when(col("log_offset") == 2, 2).otherwise(1)
        )
        return profile_decoder()(messages_df).withColumn(
            "copy", explode(array_repeat(lit(0), num_copies))
        )

    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [message(offset, '{"id":1,"name":""}') for offset in range(5)],
    )
    result_df = decode_in_batches(log_df, faulty_decoder, 2).select(
        "log_offset", "batch_size", col("error").isNotNull()
    )
    assert collect_tuples(result_df) == [
        (0, 2, True),
        (1, 2, True),
        (2, 2, True),
        (3, 2, True),
        (4, 1, False),
    ]


def test_entry_reader_resumes_each_stream_from_checkpoint(spark, target, location):
    checkpoint = Checkpoint(spark, location, entry_source_identity("entries://a"))
    reader = EntryReader(checkpoint, "g", "c", start_after="5-9", batch_size=2)
    entries = [
        ("a", message_id, []) for message_id in ("5-9", "5-10", "5-10", "10-0", "9-0")
    ]
    assert reader.read_into(make_df(spark, ENTRY_SCHEMA, entries), target) == {
        "rows": 3
    }
    assert collect_tuples(target.read(), "read_no", "batch_no", "message_id") == [
        (1, 0, "5-10"),
        (2, 0, "9-0"),
        (3, 1, "10-0"),
    ]
    assert reader.read_into(
        make_df(spark, ENTRY_SCHEMA, [*entries, ("b", "6-0", [])]), target
    ) == {"rows": 1}
    assert reader.read_into(make_df(spark, ENTRY_SCHEMA, entries), target) == {
        "rows": 0
    }
    assert checkpoint.load() == {
        "group": "g",
        "consumer": "c",
        "last_ids": {"a": "10-0", "b": "6-0"},
    }
    with pytest.raises(CheckpointError, match="another source"):
        EntryReader(
            Checkpoint(spark, location, entry_source_identity("entries://b")), "g", "c"
        ).unread(make_df(spark, ENTRY_SCHEMA, []))


def test_claim_resets_idle_time_and_marks_later_failures_as_poison_loop(spark):
    history = [
        ("read", "a", 0),
        ("read", "b", 0),
        ("read", "b", 0),
        ("fail", "b", 5),
        ("fail", "c", 10),
    ]
    events_df = make_df(
        spark,
        ENTRY_EVENT_SCHEMA,
        [
            ("s", "g", "1-0", event_type, consumer, at(second))
            for event_type, consumer, second in history
        ],
    )
    idle_df = find_idle_entries(events_df, at(10), datetime.timedelta(seconds=10))
    assert collect_tuples(idle_df, "last_consumer", "idle_ms", "deliveries") == [
        ("b", 10_000, 2)
    ]
    claimed_df = events_df.union(build_claim_events(idle_df, "c", at(10)))
    assert find_idle_entries(
        claimed_df, at(10), datetime.timedelta(seconds=10)
    ).isEmpty()
    assert collect_tuples(find_poison_loops(events_df)) == [
        ("s", "g", 0, 0, None, None)
    ]
    assert collect_tuples(find_poison_loops(claimed_df)) == [
        ("s", "g", 1, 1, at(10), "1-0")
    ]


def test_transfer_validates_all_configs_before_running(spark, tmp_path):
    add_parquet_file(tmp_path / "in", "id string, n int", [("", 1), ("", 2), (None, 3)])
    source = {
        "name": "table",
        "path": str(tmp_path / "in"),
        "key": "id",
        "order_by": ["n"],
    }
    valid_config = {
        "source": source,
        "sink": {"name": "table", "path": str(tmp_path / "out")},
    }
    for invalid_sink in (
        {"name": "printer"},
        {"name": "table"},
        {**valid_config["sink"], "colour": "red"},
    ):
        with pytest.raises(ConfigurationError):
            transfer(spark, valid_config, {"source": source, "sink": invalid_sink})
    assert not (tmp_path / "out").exists()
    assert collect_tuples(transfer(spark, valid_config)) == [
        ("table", "table", 3, 1, 2, 1, "fresh")
    ]
    assert collect_tuples(Table(spark, str(tmp_path / "out")).read(), "id", "n") == [
        ("", 2)
    ]


@pytest.mark.parametrize(
    "sink",
    [{"name": "append_table"}, {"name": "log", "topic": "t"}, {"name": "keyed_store"}],
)
def test_transfer_writes_exactly_once_after_crash_before_checkpoint(
    spark, tmp_path, monkeypatch, sink
):
    source = {"name": "log", "path": str(tmp_path / "in"), "by_delivery_key": True}
    config = {
        "source": source,
        "sink": {**sink, "path": str(tmp_path / "out")},
        "state": str(tmp_path / "state"),
    }
    add_parquet_file(tmp_path / "in", LOG_SCHEMA, [message(1, "a"), message(2, "b")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Checkpoint, "save", crash)
        transfer(spark, config)
    add_parquet_file(tmp_path / "in", LOG_SCHEMA, [message(2, "b"), message(3, "c")])
    summaries = [
        collect_tuples(transfer(spark, config), "decision", "written", "stored")
        for _ in range(3)
    ]
    assert summaries == [[("fresh", 2, 2)], [("resume", 1, 3)], [("resume", 0, 3)]]


def test_checkpoint_omits_password_and_rejects_mismatched_or_missing_source_identity(
    spark, tmp_path, location
):
    # This is a dummy password used only for testing.
    source_identity = Subscription(["profiles"]).identity("log://user:hunter2@a")
    OffsetCheckpoint(spark, location, source_identity).advance(
        make_df(spark, LOG_SCHEMA, [message(5, None)])
    )
    assert "hunter2" not in str(Journal(spark, location).latest())
    with pytest.raises(CheckpointError):
        OffsetCheckpoint(
            spark, location, Subscription(["profiles"]).identity("log://b")
        ).load()
    Journal(spark, location).append({"position": {"offsets": {"profiles": {"0": 7}}}})
    with pytest.raises(CheckpointError):
        OffsetCheckpoint(spark, location, source_identity).load()
    assert collect_tuples(
        OffsetCheckpoint(spark, location, source_identity, "allow").load()
    ) == [("profiles", 0, 7)]


@pytest.mark.parametrize("pushed", [128, 0])
def test_offset_filters_are_pushed_down_within_partition_limit(
    spark, tmp_path, monkeypatch, pushed
):
    monkeypatch.setattr(offsets, "PUSHED_PARTITIONS", pushed)
    add_parquet_file(
        tmp_path / "log",
        LOG_SCHEMA,
        [message(offset, None, partition_no=offset % 2) for offset in range(8)],
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    schema = "topic string, partition_no long, saved_offset long, start_offset long, end_offset long"
    bounds_df = make_df(spark, schema, [("profiles", 0, 4, 2, 6)])
    for filtered_df, expected_offsets, expected_filters in (
        (
            filter_after_offsets(log_df, bounds_df),
            [1, 3, 5, 6, 7],
            ["GreaterThan(log_offset,4)"],
        ),
        (
            filter_offset_ranges(log_df, bounds_df),
            [2, 4],
            ["GreaterThanOrEqual(log_offset,2)", "LessThan(log_offset,6)"],
        ),
    ):
        assert collect_tuples(filtered_df, "log_offset") == [
            (offset,) for offset in expected_offsets
        ]
        plan = spark._jvm.PythonSQLUtils.explainString(
            filtered_df._jdf.queryExecution(), "formatted"
        )
        assert not pushed or all(
            predicate in plan.partition("PushedFilters")[2]
            for predicate in expected_filters
        )
