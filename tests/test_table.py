"""Tests for table commits, upserts and loads."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, get_json_object, lit, raise_error, when

from sluiceway.deadletters.stores import DeadLetterInbox
from sluiceway.errors import ConfigurationError, WriteRefused
from sluiceway.files import Journal
from sluiceway.operators.alignment import TargetSchema, plan_statements
from sluiceway.operators.constraints import RowConstraints
from sluiceway.sinks import table as tables
from sluiceway.sinks.evolution import DeclaredColumn, apply_schema
from sluiceway.sinks.loads import TableLoad
from sluiceway.sinks.table import Batch, KeyedTable, Table
from tests.support import make_df, collect_tuples

PAGES_SCHEMA = "slug string, title string, revision int"


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, str(tmp_path / "pages"))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "pages"), ["slug"])


@pytest.fixture
def inbox(spark, tmp_path):
    return DeadLetterInbox(spark, str(tmp_path / "letters"))


def test_staged_and_failed_writes_are_not_visible(spark, plain):
    plain.append(make_df(spark, PAGES_SCHEMA, [("a", "one", 1)]))
    plain.stage(make_df(spark, PAGES_SCHEMA, [("b", "two", 1)]))
    failing_df = spark.range(8, numPartitions=8).select(
        when(col("id") == 7, raise_error("lost")).alias("slug")
    )
    with pytest.raises(Exception, match="lost"):
        plain.overwrite(failing_df)
    assert collect_tuples(plain.read()) == [("a", "one", 1)]


def test_append_is_idempotent_per_writer_and_batch(spark, plain):
    df = make_df(spark, PAGES_SCHEMA, [("a", "one", 1)])
    metrics = [
        plain.append(df, batch)
        for batch in (Batch("w", 0), Batch("w", 0), Batch("other", 0))
    ]
    assert metrics == [{"rows": 1}] * 3
    assert plain.read().count() == 2


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"by": "first"})
    with pytest.raises(WriteRefused):
        journal.write(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "first"})


def test_upsert_keeps_latest_row_regardless_of_batch_order(spark, keyed, plain):
    keyed.upsert(
        make_df(spark, PAGES_SCHEMA, [("a", "v1", 1), ("a", None, 3), ("b", "v1", 1)]),
        ["revision"],
    )
    metrics = keyed.upsert(
        make_df(spark, PAGES_SCHEMA, [("a", "v2", 2), ("b", "v2", 2), ("b", "v2", 2)]),
        ["revision"],
    )
    assert metrics == {"accepted": 3, "rows": 2}
    assert collect_tuples(plain.read()) == [("a", None, 3), ("b", "v2", 2)]


def test_partial_upsert_uses_existing_or_default_values_for_omitted_columns(
    spark, keyed
):
    keyed.overwrite(
        make_df(spark, PAGES_SCHEMA, [("a", None, 0), ("b", "kept", 0)]).withMetadata(
            "title", {"default": "untitled"}
        )
    )
    keyed.upsert(
        make_df(spark, "slug string, revision int", [("a", 1), ("b", 1), ("c", 1)]),
        ["revision"],
    )
    assert collect_tuples(keyed.read()) == [
        ("a", None, 1),
        ("b", "kept", 1),
        ("c", "untitled", 1),
    ]
    keyed.upsert(
        make_df(spark, "slug string, title string", [("c", "named")]), ["title"]
    )
    assert collect_tuples(keyed.read()) == [
        ("a", None, 1),
        ("b", "kept", 1),
        ("c", "named", 1),
    ]


def test_compaction_limits_directory_count_and_preserves_rows(
    spark, keyed, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    keyed.overwrite(
        spark.range(50).selectExpr(
            "string(id) AS slug", "'old' AS title", "0L AS hits", "'base' AS origin"
        )
    )
    base_files = set(keyed.read().inputFiles())
    for version in (3, 1, 5, 2, 4):
        keyed.upsert(
            make_df(
                spark, "slug string, title string, hits long", [("7", f"v{version}", 1)]
            ),
            ["title"],
            counters=["hits"],
        )
    assert len({path.rpartition("/")[0] for path in keyed.read().inputFiles()}) <= 3
    assert base_files <= set(keyed.read().inputFiles())
    assert collect_tuples(keyed.read().where("hits > 0")) == [("7", "v5", 5, "base")]
    assert keyed.read().count() == 50


def test_keyed_table_rejects_incompatible_writes(spark, keyed):
    df = make_df(spark, PAGES_SCHEMA, [("a", "one", 1), ("a", "two", 2)])
    keyed.overwrite(df)
    with pytest.raises(WriteRefused, match="not a unique key"):
        keyed.upsert(df, ["revision"])
    with pytest.raises(WriteRefused, match="no columns"):
        keyed.append(df.withColumn("extra", lit(1)))
    keyed.overwrite(df.limit(1))
    with pytest.raises(WriteRefused, match="lack the key"):
        keyed.upsert(df.drop("slug"), ["revision"])
    keyed.upsert(df, ["revision"])
    with pytest.raises(WriteRefused, match="no plain appends"):
        keyed.append(df)


def test_table_load_rejects_invalid_configuration(keyed, plain):
    for target, mode in ((keyed, "bulk_append"), (plain, "upsert"), (keyed, "replace")):
        with pytest.raises(ConfigurationError):
            TableLoad(target, mode, ["slug"], "revision")
    with pytest.raises(ConfigurationError, match="dead-letter store"):
        TableLoad(
            keyed, "upsert", ["slug"], "revision", RowConstraints(not_null=["slug"])
        )


@pytest.mark.parametrize(
    ("mode", "title"), [("upsert", "last"), ("insert_absent", "first")]
)
def test_table_load_is_idempotent_for_rows_and_dead_letters(
    spark, keyed, inbox, mode, title
):
    df = make_df(
        spark,
        PAGES_SCHEMA,
        [("a", "first", 1), ("a", "last", 2), ("a", None, 3), (None, "x", 4)],
    )
    results = []
    for _ in range(2):
        TableLoad(
            keyed,
            mode,
            ["slug", "title"],
            "revision",
            RowConstraints(["slug", "title"]),
            inbox,
        ).write(df)
        results.append((collect_tuples(keyed.read()), collect_tuples(inbox.read())))
    assert results[0] == results[1]
    assert results[0][0] == [("a", title)]
    assert collect_tuples(inbox.read(), "record")[0] == (
        '{"slug":"a","title":null,"revision":3}',
    )


def test_failed_flush_routes_all_its_rows_to_dlq(spark, keyed, inbox):
    rows = [("a", "ok", 1, 1), ("b", "", 2, 1), (None, "ok", 3, 1), ("c", None, 4, 2)]
    load = TableLoad(
        keyed,
        "upsert",
        ["slug"],
        "revision",
        RowConstraints(["slug"], ["title <> ''"]),
        inbox,
    )
    load.write_flushes(make_df(spark, f"{PAGES_SCHEMA}, flush int", rows), "flush")
    assert collect_tuples(keyed.read()) == [("c",)]
    details = '{"sqlstate":"23514","classification":"constraint_violation","reason":"check_violation"}'
    assert (
        collect_tuples(inbox.read(), "stage", "details")
        == [("postgres_sink_flush", details)] * 3
    )


def test_aligned_upsert_distinguishes_omitted_columns_from_explicit_nulls(
    spark, keyed, inbox
):
    keyed.overwrite(
        make_df(spark, "slug string, title string", [("a", "stored"), ("b", "stored")])
    )
    rows = [
        ("a", "unsent", 1, ["slug", "legacy", "legacy", None]),
        ("b", None, 2, ["title", "slug"]),
        ("c", "unsent", 3, ["slug", "Title", "legacy"]),
        ("d", "x", 4, ["title"]),
        (None, "x", 5, ["slug"]),
    ]
    target_schema = TargetSchema(
        ["slug", "title"], key=["slug"], defaults={"title": "untitled"}
    )
    load = TableLoad(keyed, "upsert", target_schema.writable, "revision", inbox=inbox)
    for _ in range(2):
        drift_df = load.upsert_aligned(
            make_df(spark, f"{PAGES_SCHEMA}, sent array<string>", rows),
            target_schema,
            "sent",
        )
        assert collect_tuples(keyed.read()) == [
            ("a", "stored", 1),
            ("b", None, 1),
            ("c", "untitled", 1),
        ]
    assert collect_tuples(drift_df) == [(None, 2), ("Title", 1), ("legacy", 2)]
    reasons_df = inbox.read().select(get_json_object("details", "$.reason"))
    assert collect_tuples(reasons_df) == [
        ("missing_conflict_keys",),
        ("not_null_violation",),
    ]


def test_plan_statements_respects_parameter_limit(spark):
    df = spark.range(7).select(
        "id", lit(1).alias("flush"), lit(["b", "a"]).alias("sent")
    )
    statements_df = plan_statements(
        df,
        TargetSchema(["a", "b"], key=["a"]),
        "sent",
        flush="flush",
        order="id",
        max_rows=50,
        max_parameters=7,
    )
    assert collect_tuples(statements_df, "statement_no", "column_set", "row_count") == [
        (0, "a,b", 3),
        (1, "a,b", 3),
        (2, "a,b", 1),
    ]


def test_schema_evolution_only_adds_columns(spark, keyed):
    initial_columns = [
        DeclaredColumn("slug", "string", required=True),
        DeclaredColumn("hits", "integer", required=True),
    ]
    with pytest.raises(ConfigurationError, match="lacks the key"):
        apply_schema(keyed, initial_columns[1:])
    assert apply_schema(keyed, initial_columns) == {
        "added": ["hits", "slug"],
        "added_as_nullable": [],
    }
    with pytest.raises(PySparkException, match="hits is required"):
        keyed.append(make_df(spark, "slug string", [("a",)]))
    keyed.append(make_df(spark, "slug string, hits int", [("a", 1)]))

    updated_columns = [
        DeclaredColumn("slug", "integer"),
        DeclaredColumn("area", "polygon", required=True),
    ]
    assert apply_schema(keyed, updated_columns) == {
        "added": ["area"],
        "added_as_nullable": ["area"],
    }
    assert apply_schema(keyed, updated_columns) == {
        "added": [],
        "added_as_nullable": [],
    }
    assert (
        keyed.schema().simpleString() == "struct<hits:bigint,slug:string,area:string>"
    )
    assert collect_tuples(keyed.read()) == [(1, "a", None)]


def test_upsert_ignores_stale_rows_after_adding_columns_or_widening_order_type(
    spark, keyed
):
    for revision in (9, 10):
        keyed.upsert(
            make_df(spark, PAGES_SCHEMA, [("a", f"v{revision}", revision)]),
            ["revision"],
        )
    evolved_schema = "slug string, title string, revision long, tag string"
    evolved_df = make_df(
        spark, evolved_schema, [("a", "v1", 1, "t"), ("b", "", 1, "t")]
    )
    keyed.add_columns([evolved_df.schema["tag"]])
    keyed.upsert(evolved_df, ["revision"])
    assert collect_tuples(keyed.read()) == [("a", "v10", 10, None), ("b", "", 1, "t")]
    keyed.replace(keyed.read().withColumn("tag", lit("edited")), ["slug"])
    keyed.upsert(evolved_df.where("slug = 'a'"), ["revision"])
    assert collect_tuples(keyed.read(), "title", "tag") == [
        ("", "edited"),
        ("v10", "edited"),
    ]


def test_loads_sharing_dlq_do_not_overwrite_each_others_dead_letters(
    spark, tmp_path, inbox
):
    for table_name, title in (("one", "x"), ("two", "x"), ("two", "y"), ("two", "y")):
        target = KeyedTable(spark, str(tmp_path / table_name), ["slug"])
        constraints = RowConstraints(["slug"])
        TableLoad(target, "upsert", ["slug"], "revision", constraints, inbox).write(
            make_df(spark, PAGES_SCHEMA, [(None, title, 1)])
        )
    assert inbox.read().count() == 3


def test_replace_and_delete_write_only_affected_keys_and_survive_compaction(
    spark, plain, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    expected = dict.fromkeys(range(1_000), -1)
    plain.append(make_df(spark, "id long, step int", expected.items()))
    for step, key in enumerate([1, 2, 1, 3, 2, 2, 5_000, 1, 4, 5_000]):
        if step % 3 == 1:
            plain.delete(make_df(spark, "id int", [(key,)]))
            expected.pop(key, None)
        else:
            plain.replace(make_df(spark, "id long, step int", [(key, step)]), ["id"])
            expected[key] = step
        assert collect_tuples(plain.read()) == sorted(expected.items())
    assert len({path.rpartition("/")[0] for path in plain.read().inputFiles()}) <= 4
    assert spark.read.parquet(str(tmp_path / "pages/data/*")).count() < 1_050


def test_journal_returns_latest_entry_after_each_append(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for version in range(1, 20):
        writer.append({"n": version})
        assert Journal(spark, str(tmp_path)).latest() == (version, {"n": version})
