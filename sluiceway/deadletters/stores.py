"""Table-backed dead-letter stores, each with its own deduplication semantics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from sluiceway.deadletters.encryption import Encryption
from sluiceway.deadletters.records import is_replayable
from sluiceway.deadletters.redaction import Redaction
from sluiceway.errors import ConfigurationError
from sluiceway.execution import materialize, observe_metrics
from sluiceway.functions.columns import all_of
from sluiceway.functions.text import null_if_empty, percent_encode
from sluiceway.operators.dedup import content_digest
from sluiceway.operators.keyed import (
    first_per_key,
    join_per_key,
    last_per_key,
    union_by_name,
    top_per_key,
)
from sluiceway.operators.mapping import Mapper
from sluiceway.operators.ordering import number_rows
from sluiceway.schemas import DEAD_LETTER_FIELDS
from sluiceway.sinks.table import Batch, KeyedTable, Table

Protection = Redaction | Encryption | None

ROUTE_COLUMNS = ["job_name", "stage"]
# Columns used to match an acknowledgement to its dead letter when it has no storage id.
IDENTITY_COLUMNS = ["job_name", "run_id", "stage", "created_at"]


def select_page(
    dlq_df: DataFrame,
    order_by: Sequence[str],
    *,
    job_name: str | None,
    stage: str | None,
    limit: int | None,
) -> DataFrame:
    """Return the first `limit` dead letters, optionally filtered by job and stage, with a 1-based `page_pos`."""
    filters = {
        name: value
        for name, value in zip(ROUTE_COLUMNS, (job_name, stage), strict=True)
        if value is not None
    }
    matched_df = dlq_df.where(
        all_of(col(name) == value for name, value in filters.items())
    )
    if limit is None:
        return number_rows(matched_df, [], order_by, "page_pos")
    return top_per_key(matched_df, list(filters), order_by, limit, "page_pos")


def select_oldest_pages(dlq_df: DataFrame, limit: int) -> DataFrame:
    """Return the oldest `limit` dead letters per job and stage, with `page_pos`, `replayable` and the group size."""
    pages_df = top_per_key(
        dlq_df, ROUTE_COLUMNS, ["created_at", "letter_id"], limit, "page_pos"
    )
    counts_df = dlq_df.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("matched"))
    return pages_df.withColumn("replayable", is_replayable()).join(
        counts_df, ROUTE_COLUMNS
    )


class _ProtectedDeadLetterStore:
    """Base class for stores that optionally redact or encrypt dead letters on write."""

    def __init__(self, spark: SparkSession, path: str, protection: Protection = None):
        self.table = Table(spark, path)
        self.protection = protection

    def read(self) -> DataFrame:
        """Read the dead letters, decrypting them if needed. Use `table.read()` for the rows as stored."""
        return self.reveal(self.table.read())

    def reveal(self, stored_df: DataFrame) -> DataFrame:
        self._require_matching_key()
        return (
            self.protection.reveal(stored_df)
            if isinstance(self.protection, Encryption)
            else stored_df
        )

    def _redacted(self, dlq_df: DataFrame) -> DataFrame:
        return (
            self.protection.protect(dlq_df)
            if isinstance(self.protection, Redaction)
            else dlq_df
        )

    def _encrypted(self, dlq_df: DataFrame) -> DataFrame:
        self._require_matching_key()
        return (
            self.protection.protect(dlq_df)
            if isinstance(self.protection, Encryption)
            else dlq_df
        )

    def _key_id(self) -> str | None:
        return (
            self.protection.key_id if isinstance(self.protection, Encryption) else None
        )

    def _require_matching_key(self) -> None:
        stored_key_id = self.table.properties().get("key_id")
        if self.table.exists() and stored_key_id != self._key_id():
            requirement = (
                f"encryption key {stored_key_id}"
                if stored_key_id
                else "no encryption key"
            )
            raise ConfigurationError(
                f"the letters at {self.table.path} need {requirement}"
            )

    def _store(self, protected_df: DataFrame, batch: Batch | None = None) -> dict:
        properties = {"key_id": self._key_id()}
        return self.table.written(batch) or self.table.publish(
            self.table.stage(protected_df), batch, properties=properties
        )

    def _absent(self, dlq_df: DataFrame, key: str) -> DataFrame:
        """Return the dead letters whose `key` is not stored yet.

        Stored keys are filtered by the incoming keys first, to avoid shuffling the table for a small batch.
        """
        if self.table.is_empty():
            return dlq_df
        dlq_df = materialize(dlq_df)
        return dlq_df.join(
            self.table.read_keys(dlq_df.select(key)).select(key), key, "left_anti"
        )


class LetterTable(_ProtectedDeadLetterStore):
    """Stores dead letters by `letter_id` for inspection, replay and acknowledgement."""

    def load(self, dlq_df: DataFrame) -> dict:
        """Append dead letters without deduplicating them."""
        return self._store(self._encrypted(self._with_dedupe_key(dlq_df)))

    def insert(self, dlq_df: DataFrame, batch: Batch | None = None) -> dict:
        """Insert the first occurrence of each dead letter not already stored, with its duplicate count in `repeats`.

        Dead letters are duplicates if all sixteen fields are equal after redaction.
        """
        deduped_df = first_per_key(
            self._with_dedupe_key(dlq_df),
            ["dedupe_key"],
            ["letter_id"],
            repeats=count("*") - 1,
        )
        inserted_count = self._store(
            self._encrypted(self._absent(deduped_df, "dedupe_key")), batch
        )["rows"]
        return {"inserted": inserted_count, "repeated": dlq_df.count() - inserted_count}

    def page(
        self,
        *,
        job_name: str | None = None,
        stage: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Return a page of the oldest matching dead letters."""
        order_by = ["created_at", "letter_id"]
        return self.reveal(
            select_page(
                self.table.read(), order_by, job_name=job_name, stage=stage, limit=limit
            )
        )

    def replay(
        self,
        mapper: Mapper,
        target: KeyedTable | Callable[[DataFrame], object],
        only: Column | None = None,
    ) -> tuple[DataFrame, dict]:
        """Retry replayable dead letters through `mapper`, optionally filtered by `only`, and deliver those that succeed.

        Their `letter_id` and payload columns are upserted into `target`, or passed to it if it is a callable.
        Attempt counts are saved first and dead letters are deleted last, so a crash cannot cause infinite
        retries or data loss. Returns each dead letter's outcome and the replay metrics.
        """
        stored_df = self.table.read() if only is None else self.table.read().where(only)
        updated_attempt = col("attempt") + is_replayable().cast("int")
        replayable_df = self.reveal(stored_df.where(is_replayable()))
        self.table.replace(
            self._encrypted(replayable_df.withColumn("attempt", updated_attempt)),
            ["letter_id"],
        )

        retried_df = mapper(replayable_df)
        retry_outcome = when(col("error").isNull(), "acknowledged").otherwise("failed")
        exhausted_df = stored_df.where(~is_replayable()).withColumn(
            "outcome", lit("exhausted")
        )
        outcomes_df = union_by_name(
            [retried_df.withColumn("outcome", retry_outcome), exhausted_df]
        )
        outcome = col("outcome")
        outcomes_df, metrics = observe_metrics(
            outcomes_df.select(
                "letter_id",
                "outcome",
                updated_attempt.alias("attempt"),
                "max_attempts",
                "payload",
            ),
            replayed=count_if(outcome != "exhausted"),
            acknowledged=count_if(outcome == "acknowledged"),
            exhausted=count_if(outcome == "exhausted"),
        )
        outcomes_df = materialize(outcomes_df)

        deliver = (
            partial(target.upsert, order_by=["letter_id"])
            if isinstance(target, KeyedTable)
            else target
        )
        deliver(
            outcomes_df.where(col("payload").isNotNull()).select(
                "letter_id", "payload.*"
            )
        )
        self.table.delete(
            outcomes_df.where(outcome == "acknowledged").select("letter_id")
        )
        return (
            outcomes_df.withColumn(
                "replayable", (outcome == "failed") & is_replayable()
            ),
            metrics.get,
        )

    def acknowledge(self, dlq_df: DataFrame) -> int:
        """Delete dead letters by `letter_id` and return the number deleted."""
        return self.table.delete(
            self.table.read_keys(dlq_df.select("letter_id")).select("letter_id")
        )["rows"]

    def acknowledge_by_identity(self, acks_df: DataFrame) -> int:
        """For each acknowledgement, delete the first remaining dead letter that matches on `IDENTITY_COLUMNS`."""
        counts_df = acks_df.groupBy(*IDENTITY_COLUMNS).agg(
            count("*").alias("_acknowledged")
        )
        matched_df = join_per_key(
            self.table.read().select("letter_id", *IDENTITY_COLUMNS),
            counts_df,
            IDENTITY_COLUMNS,
            "inner",
        )
        ranked_df = number_rows(
            matched_df, IDENTITY_COLUMNS, ["letter_id"], "_place_in_line"
        )
        return self.acknowledge(
            ranked_df.where(col("_place_in_line") <= col("_acknowledged"))
        )

    def _with_dedupe_key(self, dlq_df: DataFrame) -> DataFrame:
        digest = content_digest(list(DEAD_LETTER_FIELDS))
        return self._redacted(dlq_df).withColumns(
            {"dedupe_key": digest, "repeats": lit(0).cast("bigint")}
        )


class DeadLetterInbox(LetterTable):
    """DLQ for running jobs. Uses `storage_key` as the `letter_id` and keeps the first dead letter per key."""

    def put(self, dlq_df: DataFrame, batch: Batch | None = None) -> dict:
        """Insert dead letters whose storage key is not stored yet. Input storage keys must be unique."""
        if existing_commit := self.table.written(batch):
            return existing_commit
        new_df = self._absent(dlq_df, "storage_key").withColumn(
            "letter_id", col("storage_key")
        )
        return self._store(self._encrypted(self._redacted(new_df)), batch)


class IndexedDeadLetterStore(_ProtectedDeadLetterStore):
    """Upserts dead letters by `storage_key` and supports lookups by job and stage.

    Each write is sorted by job and stage, which acts as the index: lookups use file statistics for data skipping.
    A write replaces the existing rows for its keys, so no stale row remains under a previous job or stage.
    """

    def put(self, dlq_df: DataFrame, batch: Batch | None = None) -> dict:
        """Upsert dead letters in `letter_id` order. Those without a storage key are keyed by `letter_id`."""
        fallback_key = concat(lit("id:"), "letter_id")
        updates_df = self._encrypted(self._redacted(dlq_df)).withColumns(
            {
                "storage_key": null_if_empty("storage_key"),
                "place": coalesce(
                    concat(lit("key:"), null_if_empty("storage_key")), fallback_key
                ),
                "first_letter_id": col("letter_id"),
                "writes": lit(1).cast("bigint"),
            }
        )
        if not self.table.is_empty():
            updates_df = union_by_name(
                [self.table.read_keys(updates_df.select("place")), updates_df]
            )
        latest_df = last_per_key(
            updates_df,
            ["place"],
            ["letter_id"],
            first_letter_id=F.min("first_letter_id"),
            writes=F.sum("writes"),
        )
        indexed_df = latest_df.withColumn("index_key", index_key()).orderBy(
            *ROUTE_COLUMNS, "first_letter_id"
        )
        return self.table.replace(
            indexed_df, ["place"], batch, {"key_id": self._key_id()}
        )

    def page(
        self,
        *,
        job_name: str | None = None,
        stage: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Return a page of matching dead letters, in the order their keys were first written."""
        order_by = ["first_letter_id"]
        return self.reveal(
            select_page(
                self.table.read(), order_by, job_name=job_name, stage=stage, limit=limit
            )
        )


def index_key() -> Column:
    """Build an unambiguous composite key from the percent-encoded job name and stage."""
    return concat_ws(":", *map(percent_encode, ROUTE_COLUMNS))
