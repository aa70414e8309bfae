"""Jobs that load the stream of account writes into copies of the accounts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import LongType, StructField

from sluiceway.operators.alignment import TargetSchema, align_to_target, plan_statements
from sluiceway.operators.constraints import RowConstraints
from sluiceway.operators.keyed import check_key_uniqueness, union_by_name
from sluiceway.plans.domain import (
    ACCOUNT_DEFAULTS,
    ACCOUNT_REQUIRED_COLUMNS,
    get_or_create_accounts_table,
)
from sluiceway.plans.run import Run
from sluiceway.sinks.evolution import DeclaredColumn, apply_schema
from sluiceway.sinks.loads import TableLoad
from sluiceway.sinks.table import KeyedTable
from sluiceway.streaming.table_delivery import staged_merge

WRITABLE_COLUMNS = [*ACCOUNT_REQUIRED_COLUMNS, "email", "plan_name", "seats"]
ACCOUNTS_TARGET = TargetSchema(
    WRITABLE_COLUMNS,
    key=["account_id"],
    required=["tenant", "display_name"],
    defaults=ACCOUNT_DEFAULTS,
)

NOT_NULL_CONSTRAINTS = RowConstraints(not_null=ACCOUNT_REQUIRED_COLUMNS)
NOT_NULL_AND_SEATS_CONSTRAINTS = RowConstraints(
    not_null=ACCOUNT_REQUIRED_COLUMNS, checks=["seats > 0"]
)

INITIAL_SCHEMA = [
    DeclaredColumn("account_id", "integer", required=True),
    DeclaredColumn("display_name", "string", required=True),
    DeclaredColumn("tenant", "string", required=True),
]
EVOLVED_SCHEMA = [
    *INITIAL_SCHEMA,
    DeclaredColumn("sales_area", "string", required=True),
    DeclaredColumn("score", "float"),
]

CANDIDATE_KEYS = (
    ["account_id"],
    ["email"],
    ["tenant", "email"],
    ["tenant", "account_id"],
)


def _build_table_load(
    run: Run,
    target: KeyedTable,
    mode: str,
    columns: Sequence[str],
    constraints: RowConstraints = NOT_NULL_CONSTRAINTS,
) -> TableLoad:
    return TableLoad(
        target, mode, columns, "seq", constraints, run.inbox(), run.job_name
    )


def table_upsert_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid write for each account. Balances are never updated."""
    run = Run(spark, data_dir, "table_upsert_last_wins")
    accounts_table = get_or_create_accounts_table(run)
    accounts_table.add_columns([StructField("last_seq", LongType())])
    writes_df = run.read("account_writes").withColumn("last_seq", col("seq"))
    run.report(
        "load",
        _build_table_load(
            run, accounts_table, "upsert", [*WRITABLE_COLUMNS, "last_seq"]
        ).write(writes_df),
    )
    return accounts_table.read().select(*WRITABLE_COLUMNS, "balance", "last_seq")


def table_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid write for each new account id, leaving existing accounts unchanged."""
    run = Run(spark, data_dir, "table_insert_if_absent")
    accounts_table = get_or_create_accounts_table(run)
    accounts_table.add_columns([StructField("inserted_seq", LongType())])
    columns = [*ACCOUNT_REQUIRED_COLUMNS, "email", "seats", "inserted_seq"]
    writes_df = run.read("account_writes").withColumn("inserted_seq", col("seq"))
    run.report(
        "load",
        _build_table_load(run, accounts_table, "insert_absent", columns).write(
            writes_df
        ),
    )
    return accounts_table.read().select(*columns)


def table_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every write to a copy of the accounts table that has no key or constraints."""
    run = Run(spark, data_dir, "table_bulk_append")
    columns = ["seq", *ACCOUNT_REQUIRED_COLUMNS, "seats"]
    target = run.table("account_rows")
    target.overwrite(
        run.read("accounts")
        .withColumn("seq", lit(None).cast("bigint"))
        .select(*columns)
    )
    run.report(
        "load",
        TableLoad(target, "bulk_append", columns, "seq").write(
            run.read("account_writes")
        ),
    )
    return target.read()


def table_staged_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the writes through a staging table and merge them into the accounts on tenant and account id."""
    run = Run(spark, data_dir, "table_staged_merge", state_dir)
    accounts_table = get_or_create_accounts_table(run, key=["tenant", "account_id"])
    accounts_table.add_columns([StructField("last_seq", LongType())])
    columns = ["tenant", "account_id", "display_name", "email", "seats", "last_seq"]
    writes_df = run.stream("account_writes").withColumn("last_seq", col("seq"))
    load = _build_table_load(run, accounts_table, "upsert", columns)
    staged_merge(
        writes_df, load, staging=run.table("staging"), checkpoint=run.path("offsets")
    ).drain_with_restart()
    return accounts_table.read().select(*columns)


def table_aligned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial writes into the accounts. Columns omitted from a write keep their existing values."""
    run = Run(spark, data_dir, "table_aligned_upsert")
    accounts_table = get_or_create_accounts_table(run)
    drift_df = _build_table_load(
        run, accounts_table, "upsert", WRITABLE_COLUMNS
    ).upsert_aligned(run.read("account_writes"), ACCOUNTS_TARGET, "sent_columns")
    run.table("drift").append(drift_df)
    return accounts_table.read().select(
        *WRITABLE_COLUMNS, zeroifnull("writes_applied").alias("writes_applied")
    )


def table_flush_failure_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the writes by flush and report whether each write's flush was written or dead-lettered."""
    run = Run(spark, data_dir, "table_flush_failure_routing")
    load = _build_table_load(
        run,
        get_or_create_accounts_table(run),
        "upsert",
        WRITABLE_COLUMNS,
        NOT_NULL_AND_SEATS_CONSTRAINTS,
    )
    results_df = load.write_flushes(run.read("account_writes"), "flush_id")
    outcome = (
        when(col("sqlstate").isNull(), "written")
        .otherwise("dead_letter")
        .alias("outcome")
    )
    return results_df.select(
        "seq", "flush_id", outcome, "sqlstate", "reason", "offending_seq"
    )


def table_constraint_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the writes with a unique constraint on email and a foreign key on tenant, returning each outcome."""
    run = Run(spark, data_dir, "table_constraint_routing")
    load = _build_table_load(
        run,
        get_or_create_accounts_table(run),
        "insert_absent",
        WRITABLE_COLUMNS,
        NOT_NULL_AND_SEATS_CONSTRAINTS,
    )
    results_df = load.insert_checked(
        run.read("account_writes"),
        unique="email",
        parents=run.read("accounts").select("tenant"),
    )
    return results_df.select("seq", "outcome", "sqlstate")


def table_schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts into a new table, add two columns to its schema, then upsert the writes."""
    run = Run(spark, data_dir, "table_schema_evolution_load")
    table = run.keyed_table("accounts", ["account_id"])
    apply_schema(table, INITIAL_SCHEMA)
    table.append(run.read("accounts").select(*table.schema().names))
    run.report("schema", apply_schema(table, EVOLVED_SCHEMA))
    run.report(
        "load",
        _build_table_load(run, table, "upsert", table.schema().names).write(
            run.read("account_writes")
        ),
    )
    return table.read()


def upsert_key_preflight(
    spark: SparkSession,
    data_dir: str,
    candidate_keys: Sequence[Sequence[str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Check whether the accounts are unique on each candidate conflict key and count any duplicates."""
    accounts_df = Run(spark, data_dir, "upsert_key_preflight").read("accounts")
    return union_by_name(
        check_key_uniqueness(accounts_df, key) for key in candidate_keys
    )


def row_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each write to the accounts schema and report its kept and dropped columns and any rejection reason."""
    aligned_df = align_to_target(
        Run(spark, data_dir, "row_alignment_report").read("account_writes"),
        ACCOUNTS_TARGET,
        "sent_columns",
    )
    return aligned_df.select(
        "seq", "kept_columns", "dropped_columns", "reason", "missing_columns"
    )


def flush_column_groups(
    spark: SparkSession, data_dir: str, max_rows: int = 50
) -> DataFrame:
    """Plan the multi-row statements for each flush. All rows in a statement must share the same column set."""
    writes_df = Run(spark, data_dir, "flush_column_groups").read("account_writes")
    return plan_statements(
        writes_df,
        ACCOUNTS_TARGET,
        "sent_columns",
        flush="flush_id",
        order="seq",
        max_rows=max_rows,
    ).select(
        "flush_id",
        "group_no",
        "statement_no",
        "column_set",
        "row_count",
        "first_seq",
        "last_seq",
        "strict_ok",
    )
