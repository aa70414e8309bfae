"""Table-specific constants and helpers shared by the built-in jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql.functions import upper

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.messages import header_text
from sluiceway.operators.mapping import Mapper, json_mapper
from sluiceway.plans.run import Run
from sluiceway.sinks.table import KeyedTable
from sluiceway.sources.log import Subscription

PROFILES_SUBSCRIPTION = Subscription(["profiles"])
# Name of both the profile loader job and its consumer group.
LOADER_JOB_NAME = "profiles-loader"

ACCOUNT_DEFAULTS = {"plan_name": "free"}
ACCOUNT_REQUIRED_COLUMNS = ["account_id", "tenant", "display_name"]

# Default reference timestamp for expiry and idle-time checks.
AS_OF = datetime(2025, 4, 7, tzinfo=UTC)


def profile_decoder() -> Mapper:
    """Return a mapper for JSON objects with an integer `id` and string `name`; anything else is a poison message."""
    return json_mapper(
        "msg_value", {"id": "bigint", "name": "string"}, required=["id", "name"]
    )


def profile_event_columns() -> dict[str, ColumnOrName]:
    """Return the table column mapping for a decoded profile message."""
    return {
        "account_id": "payload.id",
        "display_name": upper("payload.name"),
        "tenant": header_text("tenant"),
        "event_type": header_text("event_type"),
    }


def get_or_create_accounts_table(
    run: Run, key: Sequence[str] = ("account_id",)
) -> KeyedTable:
    """Return the run's writable accounts table, seeding it on first use. A resumed run reuses the existing table."""
    accounts_df = run.read("accounts")
    for name, default in ACCOUNT_DEFAULTS.items():
        accounts_df = accounts_df.withMetadata(name, {"default": default})
    table = run.keyed_table("accounts", key)
    if not table.exists():
        table.overwrite(accounts_df)
    return table
