"""Checkpoints for batch reads, tied to their source by a fingerprint."""

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from sluiceway.errors import CheckpointError, require_one_of
from sluiceway.execution import evaluate_constants
from sluiceway.files import Journal
from sluiceway.operators.identity import MISMATCH_POLICIES, fingerprint
from sluiceway.sinks.table import Batch


@dataclass(frozen=True)
class SourceIdentity:
    """The source attributes that must stay the same for a saved position to remain valid."""

    kind: str
    url: str
    options: dict = field(default_factory=dict)


class Checkpoint:
    """Tracks one reader's position in one source.

    A position with a mismatched or missing source fingerprint is an error under `fail_closed`. It
    is ignored under `reset` and used anyway under `allow`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: SourceIdentity,
        on_mismatch: str = "fail_closed",
    ):
        require_one_of("mismatch policy", on_mismatch, MISMATCH_POLICIES)
        self.on_mismatch = on_mismatch
        self._journal = Journal(spark, location)
        identity_columns = [
            lit(text)
            for text in (
                source.kind,
                source.url,
                json.dumps(source.options, default=str),
            )
        ]
        self.fingerprint = evaluate_constants(
            spark, {"source": fingerprint(*identity_columns)}
        )["source"]

    def decision(self) -> str:
        """Return `fresh` if no position is saved, `resume` if the source matches, else `reset`, `allow` or `error`."""
        _, saved = self._journal.latest()
        if saved is None:
            return "fresh"
        if saved.get("source") == self.fingerprint:
            return "resume"
        return "error" if self.on_mismatch == "fail_closed" else self.on_mismatch

    def load(self) -> dict | None:
        """Return the position to resume from, or None to start from the beginning."""
        decision = self.decision()
        if decision == "error":
            raise CheckpointError(
                f"the checkpoint at {self._journal.folder} was saved for another source"
            )
        return (
            self._journal.latest()[1]["position"]
            if decision in ("resume", "allow")
            else None
        )

    def save(self, position: dict) -> None:
        """Save a position. Call only after all data up to it has been written."""
        self._journal.append({"source": self.fingerprint, "position": position})

    def next_batch(self) -> Batch:
        """Return the batch ID of the write that follows the saved position. It changes with every `save`."""
        return Batch(
            f"{self._journal.folder}#{self.fingerprint}", self._journal.latest()[0] + 1
        )
