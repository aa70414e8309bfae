"""Poison-message policies for log messages and stream entries that a consumer cannot decode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_add, when

from sluiceway.deadletters.records import build_message_dead_letters
from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.errors import ConfigurationError, RecordFailure, require_one_of
from sluiceway.operators.mapping import apply_error_policy
from sluiceway.operators.offsets import deduplicate_messages
from sluiceway.schemas import LOG_PARTITION
from sluiceway.sinks.table import Batch

POISON_POLICIES = (
    "fail_closed",
    "log_and_continue",
    "dlq_and_continue",
    "dlq_and_fail_closed",
)


@dataclass(frozen=True)
class PoisonPolicy:
    """Controls whether a poison message stops its partition's consumer, and whether it is written to the DLQ."""

    name: str = "fail_closed"
    inbox: DeadLetterInbox | None = None
    consumer_group: str = "default"
    max_attempts: int | None = None

    def __post_init__(self) -> None:
        require_one_of("poison policy", self.name, POISON_POLICIES)
        if self.keeps_letters and self.inbox is None:
            raise ConfigurationError(
                f"poison policy {self.name} needs a dead-letter store"
            )

    @property
    def keeps_letters(self) -> bool:
        return self.name.startswith("dlq_")

    @property
    def stops(self) -> bool:
        return self.name.endswith("fail_closed")

    def outcomes(self, decoded_df: DataFrame) -> DataFrame:
        """Return the decoded messages consumed under this policy, with an `outcome` column."""
        return apply_error_policy(
            decoded_df,
            "fail_closed" if self.stops else "log_and_continue",
            ["log_offset"],
            LOG_PARTITION,
        )

    def has_stored(self, batch: Batch | None) -> bool:
        """Return True if the batch is already written to the DLQ, or this policy does not use one."""
        return not self.keeps_letters or self.inbox.table.written(batch) is not None

    def dead_letter(
        self,
        messages_df: DataFrame,
        batch: Batch | None = None,
        stage: str = "kafka_deserialize",
    ) -> None:
        """Write messages with an `error` to the DLQ, if this policy uses one."""
        if not self.has_stored(batch):
            failed_df = deduplicate_messages(
                messages_df.where(col("error").isNotNull())
            )
            job_name = f"kafka:{self.consumer_group}"
            dlq_df = build_message_dead_letters(
                failed_df,
                job_name=job_name,
                stage=stage,
                policy=self.name,
                max_attempts=self.max_attempts,
            )
            self.inbox.put(dlq_df, batch)

    def summary(self, outcomes_df: DataFrame) -> DataFrame:
        """Return each partition's counts, stop offset and reason, and commit offset. Expects deduplicated messages."""
        outcome = col("outcome")
        offset = col("log_offset")
        is_stopped = outcome == "stopped"
        return outcomes_df.groupBy(*LOG_PARTITION).agg(
            lit(self.name).alias("policy"),
            count_if(outcome == "emitted").alias("delivered"),
            count_if(outcome == "dropped").alias("dropped"),
            count_if(col("error").isNotNull() & self.keeps_letters).alias(
                "dead_lettered"
            ),
            F.min(when(is_stopped, offset)).alias("stopped_at"),
            F.min(when(is_stopped, col("error.error_message"))).alias("stop_reason"),
            try_add(F.max(when(~is_stopped, offset)), lit(1)).alias("commit_offset"),
        )

    def failure(self, summary_df: DataFrame) -> RecordFailure | None:
        """Return the error to raise if a consumer stopped, with the failed message and its partition's commit offset."""
        stopped_row = (
            summary_df.where(col("stopped_at").isNotNull())
            .orderBy(*LOG_PARTITION)
            .first()
        )
        if stopped_row is None:
            return None
        partition = {"topic": stopped_row.topic, "partition": stopped_row.partition_no}
        return RecordFailure(
            {
                **partition,
                "offset": stopped_row.stopped_at,
                "error": stopped_row.stop_reason,
            },
            {**partition, "commit_offset": stopped_row.commit_offset},
        )


# Count and skip messages that cannot be decoded.
SKIP_POLICY = PoisonPolicy("log_and_continue")
