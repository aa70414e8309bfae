"""Source fingerprints, which keep a job from resuming at a position saved for another source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import ColumnOrName, column, first_match, record
from sluiceway.functions.text import mask_password
from sluiceway.operators.ordering import with_preceding_aggregates

MISMATCH_POLICIES = ("fail_closed", "reset", "allow")


def fingerprint(kind: ColumnOrName, url: ColumnOrName, config: ColumnOrName) -> Column:
    """Return a source's SHA-256 hash, ignoring the URL password and JSON key order; null if `url` is null."""
    identity = js.to_json_object(
        kind=kind, url=mask_password(url), config=js.canonicalize(config)
    )
    return when(column(url).isNotNull(), sha2(identity, 256))


def get_resume_decisions(reports: DataFrame) -> DataFrame:
    """Determine whether each run can resume from the checkpoint saved by the job's previous run.

    `decision` is `fresh` if there is no such checkpoint and `resume` if the source fingerprints match.
    Otherwise it is the run's mismatch policy if that is `reset` or `allow`, and `error` if not.
    """
    runs = reports.select(
        "job_name",
        "run_no",
        "mismatch_policy",
        mask_password("source_url").alias("masked_url"),
        fingerprint("source_kind", "source_url", "config").alias("fingerprint"),
        col("saved_checkpoint").isNotNull().alias("_saved"),
    )
    checkpoint_state = record(
        run_no="run_no", fingerprint="fingerprint", saved="_saved"
    )
    decision = first_match(
        [
            (~col("_previous.saved").eqNullSafe(True), "fresh"),
            (col("_previous.fingerprint") == col("fingerprint"), "resume"),
            (col("mismatch_policy").isin("reset", "allow"), col("mismatch_policy")),
        ],
        otherwise="error",
    )
    runs_with_previous = with_preceding_aggregates(
        runs, ["job_name"], ["run_no"], _previous=(F.max, checkpoint_state)
    )
    return runs_with_previous.select(
        "run_no", "masked_url", decision.alias("decision"), "fingerprint"
    )
