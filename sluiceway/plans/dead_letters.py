"""Jobs that store, redact, encrypt, publish and replay dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get_json_object, lit, struct, when

from sluiceway.deadletters.encryption import Encryption
from sluiceway.deadletters.log import (
    DeadLetterLog,
    decode_events,
    extract_dead_letters,
    get_live_events,
    with_letter_keys,
)
from sluiceway.deadletters.records import content_kind, from_text_fields, to_text_fields
from sluiceway.deadletters.redaction import Redaction
from sluiceway.deadletters.stores import (
    IDENTITY_COLUMNS,
    IndexedDeadLetterStore,
    LetterTable,
    select_oldest_pages,
)
from sluiceway.execution import materialize, run_concurrently, repartition_if_small
from sluiceway.functions.columns import named
from sluiceway.functions.messages import header_text
from sluiceway.functions.text import null_if_empty
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.mapping import json_mapper
from sluiceway.operators.offsets import (
    deduplicate_messages,
    get_offset_ranges,
    filter_offset_ranges,
)
from sluiceway.plans.domain import LOADER_JOB_NAME
from sluiceway.plans.run import Run
from sluiceway.schemas import DEAD_LETTER_FIELDS, DEAD_LETTER_JSON_FIELDS, LOG_POSITION
from sluiceway.sinks.dataset import Dataset
from sluiceway.sinks.log import StoredLog
from sluiceway.sources.log import Subscription
from sluiceway.streaming.backlog import monitor_backlog
from sluiceway.transfer import transfer
from sluiceway.transfer.sources import STORED_DEAD_LETTER_SCHEMA

DEAD_LETTER_TOPIC = "deadletters"


def _read_dead_letters(run: Run) -> DataFrame:
    return repartition_if_small(run.read("dead_letters"))


def _read_dead_letter_log(run: Run) -> DataFrame:
    return Subscription([DEAD_LETTER_TOPIC]).select(run.read("log_messages"))


def dlq_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dead letter to a log as a keyed put event, and return the contents of the events."""
    run = Run(spark, data_dir, "dlq_log_publish")
    dlq_df = with_letter_keys(_read_dead_letters(run), "letter_id").withColumn(
        "kept_key", null_if_empty("storage_key")
    )
    log = StoredLog(spark, run.path("log"))
    DeadLetterLog(log, DEAD_LETTER_TOPIC).put(
        dlq_df, ["letter_id"], extra_headers=["letter_id", "kept_key"]
    )
    published_df = log.read().select(
        header_text("letter_id").cast("bigint").alias("letter_id"),
        col("msg_key").cast("string").alias("storage_key"),
        header_text("kept_key").alias("kept_key"),
        col("msg_value").cast("string").alias("envelope"),
        "headers",
    )
    run.table("storage_keys").append(published_df.select("letter_id", "storage_key"))

    header_cols = {
        name: header_text(name) for name in ("job_name", "stage", "error_type")
    }
    routing_cols = {"op": header_text("dlq_operation"), **header_cols}
    envelope = from_json(
        "envelope",
        "payload STRUCT<created_at: TIMESTAMP, attempt: INT, max_attempts: INT>",
    )
    return published_df.withColumn("_payload", envelope["payload"]).select(
        "letter_id",
        "storage_key",
        "kept_key",
        *named(routing_cols),
        "_payload.*",
        "envelope",
    )


def dlq_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each dead-letter log event and return its format, key and payload summary."""
    df = decode_events(
        deduplicate_messages(
            _read_dead_letter_log(Run(spark, data_dir, "dlq_envelope_decode"))
        )
    )
    return df.select(
        "partition_no",
        "log_offset",
        "form",
        "op",
        "storage_key",
        "derived_key",
        "job_name",
        "stage",
        "created_at_text",
        "attempt",
    )


def dlq_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dead-letter log up to its end offsets at job start, and return the live dead letters."""
    run = Run(spark, data_dir, "dlq_log_compaction")
    log_df = _read_dead_letter_log(run)
    events_df = decode_events(
        deduplicate_messages(filter_offset_ranges(log_df, get_offset_ranges(log_df)))
    )
    # The message key and headers are only needed for quarantined events.
    unreadable = col("letter_key").isNull()
    events_df = materialize(
        events_df.withColumns(
            {c: when(unreadable, col(c)) for c in ("msg_key", "headers")}
        )
    )
    live_df, _ = run_concurrently(
        spark,
        lambda: run.store(
            "live_letters", extract_dead_letters(get_live_events(events_df))
        ),
        lambda: run.store(
            "quarantine", events_df.where(unreadable).select(*log_df.columns, "form")
        ),
    )
    return live_df.select(
        "partition_no",
        "log_offset",
        "storage_key",
        "job_name",
        "stage",
        "error_type",
        "attempt",
        "max_attempts",
    )


def dlq_log_replay(
    spark: SparkSession,
    data_dir: str,
    job_name: str = LOADER_JOB_NAME,
    stage: str = "kafka_deserialize",
    limit: int = 25,
) -> DataFrame:
    """Replay one page of a job's live dead letters on a copy of the log, and return the replayed records."""
    run = Run(spark, data_dir, "dlq_log_replay")
    log = StoredLog(spark, run.path("log"))
    log.load(_read_dead_letter_log(run))
    sink = run.keyed_table("replayed_records", ["letter_key"])
    replayed_df, totals = DeadLetterLog(log, DEAD_LETTER_TOPIC).replay(
        sink, job_name=job_name, stage=stage, limit=limit
    )
    run.report("replay", totals)
    return replayed_df.select(
        "page_pos",
        "partition_no",
        "log_offset",
        "storage_key",
        col("attempt").alias("new_attempt"),
    )


def dlq_log_encrypted_scan(
    spark: SparkSession, data_dir: str, key: bytes, key_id: str = "k1"
) -> DataFrame:
    """Publish encrypted dead letters to a log, then read back and decrypt the live ones."""
    run = Run(spark, data_dir, "dlq_log_encrypted_scan")
    log = DeadLetterLog(
        StoredLog(spark, run.path("log")), DEAD_LETTER_TOPIC, Encryption(key, key_id)
    )
    log.put(with_letter_keys(_read_dead_letters(run), "letter_id"), ["letter_id"])
    return log.live().select(
        *[name for name in DEAD_LETTER_FIELDS if name not in DEAD_LETTER_JSON_FIELDS]
    )


def dlq_sealed_log_scan(
    spark: SparkSession, data_dir: str, key: bytes, key_id: str = "k1"
) -> DataFrame:
    """Return the live dead letters from a log encrypted by another producer, quarantining undecryptable events."""
    run = Run(spark, data_dir, "dlq_sealed_log_scan")
    log_df = run.read("sealed_log").withColumn("topic", lit(DEAD_LETTER_TOPIC))
    events_df = materialize(
        decode_events(deduplicate_messages(log_df), Encryption(key, key_id))
    )
    run.table("quarantine").append(
        events_df.where(col("letter_key").isNull()).select(*log_df.columns, "form")
    )
    live_df = run.store(
        "live_letters", extract_dead_letters(get_live_events(events_df), "form")
    )
    return live_df.select(
        "partition_no",
        "log_offset",
        "storage_key",
        "form",
        "job_name",
        "stage",
        "attempt",
    )


def stream_dlq_backlog(
    spark: SparkSession,
    data_dir: str,
    job_name: str = LOADER_JOB_NAME,
    state_dir: str | None = None,
) -> DataFrame:
    """Stream the dead-letter log and count its events, live dead letters and those replayable by a job."""
    run = Run(spark, data_dir, "stream_dlq_backlog", state_dir)
    metrics_table = run.table("figures")
    monitor_backlog(
        run.stream("log_messages"),
        Subscription([DEAD_LETTER_TOPIC]),
        job_name=job_name,
        figures=metrics_table,
        checkpoint=run.path("offsets"),
    ).drain_with_restart()
    return metrics_table.read()


def dlq_table_dedupe_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dead letters on insert, and return one row per distinct failure with its duplicate count."""
    run = Run(spark, data_dir, "dlq_table_dedupe_insert")
    store = LetterTable(spark, run.path("letters"))
    run.report("insert", store.insert(_read_dead_letters(run)))
    return store.read().select(
        "letter_id", "job_name", "stage", "attempt", "repeats", "dedupe_key"
    )


def dlq_table_replay_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored dead letters once through a mapper that requires an integer id, and return each outcome."""
    run = Run(spark, data_dir, "dlq_table_replay_cycle")
    store = LetterTable(spark, run.path("letters"))
    store.load(_read_dead_letters(run))
    mapper = json_mapper("record", {"id": "bigint", "name": "string"}, required=["id"])
    outcomes_df, totals = store.replay(
        mapper, run.keyed_table("recovered", ["letter_id"])
    )
    run.report("replay", totals)
    return outcomes_df.select(
        "letter_id",
        "outcome",
        "attempt",
        col("payload.id").alias("account_id"),
        "replayable",
    )


def dlq_acknowledge_by_identity(
    spark: SparkSession, data_dir: str, acknowledgements: DataFrame
) -> DataFrame:
    """Acknowledge dead letters matched only on job, run, stage and timestamp, and return the remaining ones."""
    run = Run(spark, data_dir, "dlq_acknowledge_by_identity")
    store = LetterTable(spark, run.path("letters"))
    store.load(_read_dead_letters(run))
    run.report(
        "acknowledge", {"acknowledged": store.acknowledge_by_identity(acknowledgements)}
    )
    return store.read().select("letter_id", *IDENTITY_COLUMNS, "attempt")


def dlq_keyed_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dead letters by storage key, and return the latest per key with its job and stage index key."""
    run = Run(spark, data_dir, "dlq_keyed_store_upsert")
    store = IndexedDeadLetterStore(spark, run.path("letters"))
    store.put(run.read("dead_letters"))
    return store.read().select(
        "letter_id", "storage_key", "first_letter_id", "writes", "attempt", "index_key"
    )


def dlq_keyed_store_lookup(
    spark: SparkSession,
    data_dir: str,
    job_name: str | None = LOADER_JOB_NAME,
    stage: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Look up a job's dead letters through the keyed store's index, in replay order."""
    run = Run(spark, data_dir, "dlq_keyed_store_lookup")
    store = IndexedDeadLetterStore(spark, run.path("letters"))
    store.put(run.read("dead_letters"))
    return store.page(job_name=job_name, stage=stage, limit=limit).select(
        "page_pos", "letter_id", "storage_key", "stage", "attempt"
    )


def dlq_redacted_store(
    spark: SparkSession,
    data_dir: str,
    extra_fields: Sequence[str] = ("tax_no",),
    extra_headers: Sequence[str] = ("x-session",),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Store dead letters with secrets redacted, and return each record with its masked field and header counts."""
    run = Run(spark, data_dir, "dlq_redacted_store")
    store = LetterTable(
        spark, run.path("letters"), Redaction(extra_fields, extra_headers, mask)
    )
    store.load(_read_dead_letters(run))
    return store.read().select("letter_id", "masked_fields", "masked_headers", "record")


def dlq_encrypted_store(
    spark: SparkSession, data_dir: str, key: bytes, key_id: str = "k1"
) -> DataFrame:
    """Encrypt and store dead letters, and return each stored record alongside its decrypted fields."""
    run = Run(spark, data_dir, "dlq_encrypted_store")
    store = LetterTable(spark, run.path("letters"), Encryption(key, key_id))
    store.load(_read_dead_letters(run))
    encrypted_df = store.table.read().withColumns(
        {
            "stored_record": col("record"),
            "key_id": get_json_object("record", "$.payload_key_id"),
            "_clear": struct("job_name", "stage", "attempt"),
        }
    )
    return store.reveal(encrypted_df).select(
        "letter_id",
        "stored_record",
        "key_id",
        "_clear.*",
        *DEAD_LETTER_JSON_FIELDS,
        "created_at",
    )


def dlq_table_oldest_page(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the oldest dead letters per job and stage, which operators should triage first."""
    pages_df = select_oldest_pages(
        Run(spark, data_dir, "dlq_table_oldest_page").read("dead_letters"), limit
    )
    return pages_df.select(
        "letter_id",
        "job_name",
        "stage",
        "page_pos",
        "created_at",
        "error_type",
        "replayable",
        "matched",
    )


def dlq_layout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dead letters as string fields, and return the strings alongside their deserialized values."""
    run = Run(spark, data_dir, "dlq_layout_conversion")
    dlq_df = _read_dead_letters(run).withColumn("record_kind", content_kind("record"))
    serialized_df = run.store("text_letters", to_text_fields(dlq_df))
    text_cols = {
        "source_text": "source_name",
        "max_attempts_text": "max_attempts",
        "created_at_text": "created_at",
    }
    deserialized_df = from_text_fields(
        serialized_df.select("*", *named({**text_cols, "record_text": "record"}))
    )
    return deserialized_df.select(
        "letter_id",
        *text_cols,
        "record_kind",
        "record_text",
        "source_name",
        "middleware",
        "created_at",
        "attempt",
        "max_attempts",
    )


def dlq_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive dead letters as JSON Lines, restore them into each store type, and return each store's contents."""
    run = Run(spark, data_dir, "dlq_archive_restore")
    Dataset(spark, run.path("bucket/archive"), "jsonl").export(
        _read_dead_letters(run), "letters"
    )
    source = {
        "name": "objects",
        "path": run.path("bucket"),
        "prefix": "archive/",
        "schema": STORED_DEAD_LETTER_SCHEMA,
    }
    sinks = [
        {"name": "dlq_table"},
        {"name": "dlq_keyed_store"},
        {"name": "dlq_log", "topic": DEAD_LETTER_TOPIC},
    ]
    configs = [
        {"source": source, "sink": {**sink, "path": run.path(sink["name"])}}
        for sink in sinks
    ]
    run.report(
        "restore",
        {
            summary.sink_name: summary.asDict()
            for summary in transfer(spark, *configs).collect()
        },
    )

    log = StoredLog(spark, run.path("dlq_log"))
    ids_df = log.read().select(
        *LOG_POSITION, header_text("letter_id").cast("bigint").alias("letter_id")
    )
    stores = {
        "dlq_table": LetterTable(spark, run.path("dlq_table")).read(),
        "dlq_keyed_store": IndexedDeadLetterStore(
            spark, run.path("dlq_keyed_store")
        ).read(),
        "dlq_log": DeadLetterLog(log, DEAD_LETTER_TOPIC)
        .live()
        .join(ids_df, LOG_POSITION),
    }
    col_names = [
        "job_name",
        "run_id",
        "stage",
        "error_type",
        "error_message",
        "created_at",
        "attempt",
        "max_attempts",
    ]
    cols = [col(name).cast(DEAD_LETTER_FIELDS[name]) for name in col_names]
    return union_by_name(
        df.select(lit(name).alias("store_name"), "letter_id", *cols)
        for name, df in stores.items()
    )
