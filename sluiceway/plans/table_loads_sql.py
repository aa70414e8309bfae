"""DuckDB reference queries for the table load jobs."""

_EXISTING_AND_INCOMING_ROWS = """(
    FROM (FROM accounts UNION ALL BY NAME FROM account_writes)
    WHERE account_id IS NOT NULL AND tenant IS NOT NULL AND display_name IS NOT NULL)"""
_WRITABLE_COLUMNS = (
    "['account_id', 'tenant', 'display_name', 'email', 'plan_name', 'seats']"
)
_KEPT_COLUMNS = (
    f"[name FOR name IN {_WRITABLE_COLUMNS} IF list_contains(sent_columns, name)]"
)


def _last_sent_value_sql(column: str) -> str:
    return f"""last({{'value': {column}}} ORDER BY seq NULLS FIRST) FILTER (seq IS NULL OR '{column}' IN sent_columns)"""


def _key_uniqueness_sql(*key: str) -> str:
    return f"""
    SELECT '{",".join(key)}' AS candidate, coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_rows,
        count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
        coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows, repeated_keys = 0 AS usable
    FROM (SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key)} AS whole, count(*) AS n
        FROM accounts GROUP BY {", ".join(key)})"""


UPSERTED_ACCOUNTS = f"""
SELECT account_id, tenant, display_name, email, plan_name, seats,
    max(balance) OVER (PARTITION BY account_id) AS balance, seq AS last_seq
FROM {_EXISTING_AND_INCOMING_ROWS} QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC NULLS LAST) = 1"""

ACCOUNTS_WITH_FIRST_INSERTS = f"""
SELECT account_id, tenant, display_name, email, seats, seq AS inserted_seq
FROM {_EXISTING_AND_INCOMING_ROWS} QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq NULLS FIRST) = 1"""

ACCOUNTS_AND_WRITES = """
SELECT seq, account_id, tenant, display_name, seats FROM (FROM accounts UNION ALL BY NAME FROM account_writes)"""

ACCOUNTS_MERGED_PER_TENANT = f"""
SELECT tenant, account_id, display_name, email, seats, seq AS last_seq FROM {_EXISTING_AND_INCOMING_ROWS}
QUALIFY row_number() OVER (PARTITION BY tenant, account_id ORDER BY seq DESC NULLS LAST) = 1"""

PARTIALLY_WRITTEN_ACCOUNTS = f"""
SELECT account_id, ({_last_sent_value_sql("tenant")}).value AS tenant, ({_last_sent_value_sql("display_name")}).value AS display_name,
    ({_last_sent_value_sql("email")}).value AS email,
    (coalesce({_last_sent_value_sql("plan_name")}, {{'value': 'free'}})).value AS plan_name,
    ({_last_sent_value_sql("seats")}).value AS seats, count(seq) AS writes_applied
FROM {_EXISTING_AND_INCOMING_ROWS}
WHERE seq IS NULL OR list_has_all(sent_columns, ['account_id', 'tenant', 'display_name']) GROUP BY account_id"""

FLUSH_VALIDATION_RESULTS = """
WITH checked AS (
    SELECT *, CASE WHEN account_id IS NULL OR tenant IS NULL OR display_name IS NULL THEN '23502'
        WHEN seats <= 0 THEN '23514' END AS code
    FROM account_writes),
failed AS (SELECT flush_id, arg_min(code, seq) AS sqlstate, min(seq) AS offending_seq
    FROM checked WHERE code IS NOT NULL GROUP BY flush_id)
SELECT seq, flush_id, if(sqlstate IS NULL, 'written', 'dead_letter') AS outcome, sqlstate,
    CASE sqlstate WHEN '23502' THEN 'not_null_violation' WHEN '23514' THEN 'check_violation' END AS reason,
    offending_seq
FROM checked LEFT JOIN failed USING (flush_id)"""

ACCOUNTS_WITH_EVOLVED_SCHEMA = f"""
SELECT account_id, display_name, tenant, sales_area, score
FROM {_EXISTING_AND_INCOMING_ROWS} QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC NULLS LAST) = 1"""

CANDIDATE_KEY_COUNTS = " UNION ALL ".join(
    _key_uniqueness_sql(*key)
    for key in (
        ["account_id"],
        ["email"],
        ["tenant", "email"],
        ["tenant", "account_id"],
    )
)

ALIGNED_WRITES = f"""
SELECT seq, {_KEPT_COLUMNS} AS kept_columns,
    list_sort([name FOR name IN list_distinct(sent_columns) IF NOT list_contains({_WRITABLE_COLUMNS}, name)])
        AS dropped_columns,
    CASE WHEN NOT list_contains(kept_columns, 'account_id') THEN 'missing_conflict_keys'
        WHEN NOT list_has_all(kept_columns, ['tenant', 'display_name']) THEN 'missing_required_columns' END AS reason,
    if(list_contains(sent_columns, 'account_id'),
        [name FOR name IN ['tenant', 'display_name'] IF NOT list_contains(sent_columns, name)],
        ['account_id']) AS missing_columns
FROM account_writes"""

FLUSH_STATEMENTS = f"""
WITH shaped AS (
    SELECT flush_id, seq, coalesce(array_to_string({_KEPT_COLUMNS}, ','), '') AS column_set,
        list_sort(list_distinct(sent_columns)) AS sent
    FROM account_writes),
placed AS (
    SELECT *, min(seq) OVER same AS group_start, count(DISTINCT sent) OVER (PARTITION BY flush_id) = 1 AS strict_ok,
        (row_number() OVER (same ORDER BY seq) - 1) // if(column_set = '', 1, 50) AS statement_no
    FROM shaped WINDOW same AS (PARTITION BY flush_id, column_set))
SELECT flush_id, (dense_rank() OVER (PARTITION BY flush_id ORDER BY group_start) - 1)::INT AS group_no, statement_no,
    column_set, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq, strict_ok
FROM placed GROUP BY flush_id, group_start, statement_no, column_set, strict_ok"""
