"""Ordered rules for classifying failures and choosing how to handle them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower

from sluiceway.functions.columns import ColumnOrName, column, first_match, record
from sluiceway.functions.text import contains_any

# Maps the SQLSTATE code of a rejected write to (failure class, reason).
WRITE_ERRORS = {
    "42P01": ("schema_drift", "undefined_table"),
    "42703": ("schema_drift", "undefined_column"),
    "23502": ("constraint_violation", "not_null_violation"),
    "23505": ("constraint_violation", "unique_violation"),
    "23503": ("constraint_violation", "foreign_key_violation"),
    "23514": ("constraint_violation", "check_violation"),
    "22P02": ("type_mismatch", "invalid_text_representation"),
    "42804": ("type_mismatch", "datatype_mismatch"),
}

# Retryable SQLSTATE codes: shutdowns, serialization failures and deadlocks.
TRANSIENT_SQLSTATES = ["57P01", "57P02", "57P03", "40001", "40P01"]

# Error keywords that identify each failure class, by backend. The first matching class takes precedence.
BROKER_ERROR_KEYWORDS = {
    "kafka": {
        "authorization": ["authorization", "authentication", "sasl", "security"],
        "timeout": ["timeout"],
        "connectivity": [
            "broker",
            "connection",
            "network",
            "leadernotavailable",
            "leader not available",
            "notleader",
            "not leader",
            "requesttimedout",
            "request timed out",
        ],
        "serialization": ["serializ"],
    },
    "redis": {
        "authorization": ["authentication", "authorization", "noperm", "acl"],
        "timeout": ["timeout"],
        "connectivity": ["connection", "readonly", "loading", "tryagain"],
    },
}

# Keywords in a decoder's error type or message, used to classify poison messages.
SCHEMA_EVOLUTION_KEYWORDS = ["mismatch", "reader", "writer", "union"]
VALIDATION_ERROR_TYPES = ["validationerror", "jsonschema"]
VALIDATION_KEYWORDS = [
    "is not of type",
    "is a required property",
    "failed validating",
    "oneof",
    "anyof",
    "allof",
]
DESERIALIZATION_KEYWORDS = [
    "payload",
    "deserialize",
    "magic byte",
    "varint",
    "utf-8",
    "bad batch",
]

# Maps each failure class to (retryable, eligible for the dead-letter queue, alert severity).
FAILURE_RESPONSES = {
    "authorization": (False, False, "critical"),
    "timeout": (True, False, "warning"),
    "connectivity": (True, False, "warning"),
    "serialization": (False, True, "error"),
    "constraint_violation": (False, True, "error"),
    "type_mismatch": (False, True, "error"),
}


def poison_class(error_type: ColumnOrName, error_message: ColumnOrName) -> Column:
    """Classify a poison message from the decoder's error type and message."""
    type_name = lower(error_type)
    message = lower(error_message)
    is_binding_mismatch = message.contains("binding mismatch") & message.contains(
        "protobuf"
    )
    is_schema_evolution = type_name.contains("schemaresolutionerror") | (
        message.contains("schema") & contains_any(message, SCHEMA_EVOLUTION_KEYWORDS)
    )
    rules = [
        (is_binding_mismatch, "schema_registry_binding_mismatch"),
        (is_schema_evolution, "schema_evolution"),
        (
            contains_any(type_name, VALIDATION_ERROR_TYPES)
            | contains_any(message, VALIDATION_KEYWORDS),
            "schema_validation",
        ),
        (contains_any(message, DESERIALIZATION_KEYWORDS), "deserialization"),
    ]
    return first_match(rules, otherwise="unknown")


def write_error_class(sqlstate: ColumnOrName) -> Column:
    """Return the failure class for a SQLSTATE code, or `unknown` if the code is not recognized."""
    code = column(sqlstate)
    return first_match(
        [(code == state, category) for state, (category, _) in WRITE_ERRORS.items()],
        otherwise="unknown",
    )


def write_error_reason(sqlstate: ColumnOrName) -> Column:
    """Return the condition name for a SQLSTATE code, or null if the code is not recognized."""
    code = column(sqlstate)
    return first_match(
        [(code == state, reason) for state, (_, reason) in WRITE_ERRORS.items()]
    )


def _error_text(error_type: ColumnOrName, error_message: ColumnOrName) -> Column:
    return lower(concat_ws(" ", error_type, error_message))


def broker_failure_class(
    backend: ColumnOrName, error_type: ColumnOrName, error_message: ColumnOrName
) -> Column:
    """Classify a failure from a message broker or key-value store."""
    text = _error_text(error_type, error_message)
    rules = [
        (contains_any(text, keywords) & (column(backend) == backend_name), category)
        for backend_name, keywords_by_category in BROKER_ERROR_KEYWORDS.items()
        for category, keywords in keywords_by_category.items()
    ]
    return first_match(rules, otherwise="unknown")


def database_failure_class(
    sqlstate: ColumnOrName, error_type: ColumnOrName, error_message: ColumnOrName
) -> Column:
    """Classify a database failure by SQLSTATE, falling back to the error type and message."""
    code = column(sqlstate)
    text = _error_text(error_type, error_message)
    rules = [
        (code.startswith("28"), "authorization"),
        (code.startswith("23"), "constraint_violation"),
        (code.startswith("22"), "type_mismatch"),
        ((code == "57014") | (column(error_type) == "TimeoutError"), "timeout"),
        (code.startswith("08") | code.isin(TRANSIENT_SQLSTATES), "connectivity"),
        (
            contains_any(text, ["connect", "operational", "admin shutdown"]),
            "connectivity",
        ),
        (text.contains("timeout"), "timeout"),
    ]
    return first_match(rules, otherwise="unknown")


def failure_response(classification: ColumnOrName) -> Column:
    """Return a struct of `retryable`, `dlq_eligible` and `severity`, or null for an unknown failure class."""
    return first_match(
        (
            column(classification) == category,
            record(
                retryable=lit(retryable),
                dlq_eligible=lit(dlq_eligible),
                severity=lit(severity),
            ),
        )
        for category, (retryable, dlq_eligible, severity) in FAILURE_RESPONSES.items()
    )
