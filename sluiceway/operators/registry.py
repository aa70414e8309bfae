"""Lookups against a schema registry provided as a DataFrame."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, desc, lit, regexp_replace, when

from sluiceway.execution import collect_bounded
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import first_match, with_computed
from sluiceway.operators.keyed import last_per_key
from sluiceway.schemas import LOG_POSITION

# Maximum number of schemas that decoders send to executors for one batch of messages.
MAX_SCHEMAS_IN_USE = 100_000


def get_latest_version(registry_df: DataFrame, subject: str) -> Row | None:
    """Return the subject's latest version, or None if it is not registered."""
    return (
        registry_df.where(col("subject") == subject).orderBy(desc("version_no")).first()
    )


def get_subject_versions(
    registry_df: DataFrame, subject: str, schema_type: str
) -> dict[int, str]:
    """Return a mapping of version number to schema text for the given subject and schema type."""
    versions_df = registry_df.where(
        (col("subject") == subject) & (col("schema_type") == schema_type)
    )
    return dict(
        collect_bounded(
            versions_df.select("version_no", "schema_text"),
            MAX_SCHEMAS_IN_USE,
            f"versions of {subject}",
        )
    )


def get_latest_version_per_subject(registry_df: DataFrame) -> DataFrame:
    """Return the latest version of each subject."""
    return last_per_key(registry_df, ["subject"], ["version_no"])


def _normalize_whitespace(text_col: str) -> Column:
    return regexp_replace(
        regexp_replace(text_col, r"\A\s+|\s+\z", ""), r"\s*\n\s*", "\n"
    )


def resolve_schemas(
    requests_df: DataFrame, registry_df: DataFrame, keep: list[str]
) -> DataFrame:
    """Resolve each request (`subject`, `schema_type`, `schema_text`, `register_mode`) against the registry.

    `decision` is `match` (with `schema_id` and `version_no`) if the subject's latest version is the
    same schema, ignoring formatting. It is `register` if the mode allows registration, and otherwise
    `missing`, `mismatch` or `invalid`.
    """
    canonical_json = when(js.is_valid("schema_text"), js.canonicalize("schema_text"))
    latest_df = get_latest_version_per_subject(registry_df).select(
        "subject",
        "schema_id",
        "version_no",
        _normalize_whitespace("schema_text").alias("_latest_lines"),
        canonical_json.alias("_latest_json"),
    )
    is_protobuf = col("schema_type").eqNullSafe("PROTOBUF")
    normalized_df = with_computed(
        requests_df,
        _own=when(is_protobuf, _normalize_whitespace("schema_text")).otherwise(
            canonical_json
        ),
    )

    mode = coalesce("register_mode", lit("missing_subject"))
    is_unregistered = col("schema_id").isNull()
    decision = first_match(
        [
            (col("subject").isNull() | col("_own").isNull(), "invalid"),
            (
                (mode == "always") | ((mode == "missing_subject") & is_unregistered),
                "register",
            ),
            (is_unregistered, "missing"),
            (
                col("_own")
                == when(is_protobuf, col("_latest_lines")).otherwise(
                    col("_latest_json")
                ),
                "match",
            ),
        ],
        otherwise="mismatch",
    )
    resolved_df = normalized_df.join(latest_df, "subject", "left").withColumn(
        "decision", decision
    )
    match_cols = [
        when(col("decision") == "match", col(name)).alias(name)
        for name in ("schema_id", "version_no")
    ]
    return resolved_df.select(*keep, "decision", *match_cols)
