"""Tests for filtering by document keys when the key count exceeds the broadcast threshold."""

import pytest
from pyspark.sql.functions import explode, lit, split

import corpus_pipeline
from sluiceway.llm import frames, jobs, marks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_tuples


def patch_small_limits(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(jobs, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(marks, "STRETCH_BITS", 4)
    monkeypatch.setattr(marks, "MARKS_PER_BUCKET", 10)


@pytest.fixture(scope="module")
def corpus(spark):
    df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, generate_text(doc_id, 5)) for doc_id in range(100, 300)),
        ],
    )
    conflicting_columns = dict.fromkeys(
        ["_metadata", "key", "mark", "stretch"], lit("theirs")
    )
    return frames.stored(df.withColumns(conflicting_columns).repartition(3), "corpus")


def sample_names(df):
    keys_df = df.select(*frames.identity()).where(
        "text_hash % 3 = 0 OR doc_id = 8 OR doc_id IS NULL"
    )
    return keys_df.union(keys_df)


@pytest.mark.parametrize("how", ["left_anti", "left_semi", "inner"])
def test_mark_based_join_matches_broadcast_join(corpus, monkeypatch, how):
    def run_join():
        return frames.join_on_identity(corpus, sample_names(corpus), how).select(
            *map(corpus.__getitem__, corpus.columns)
        )

    expected = collect_tuples(run_join())
    patch_small_limits(monkeypatch)
    marked_df = run_join()
    assert expected and collect_tuples(marked_df) == expected
    assert "is_marked" in get_executed_plan(marked_df) and (
        how == "inner" or "Exchange" not in get_executed_plan(marked_df)
    )


def test_distinguishes_rows_exploded_from_same_source_row(corpus, monkeypatch):
    exploded_df = corpus.where("doc_id BETWEEN 100 AND 300").withColumn(
        "text", explode(split("text", " "))
    )
    patch_small_limits(monkeypatch)
    filtered_df = frames.exclude_documents(exploded_df, sample_names(exploded_df))
    assert collect_tuples(filtered_df) == collect_tuples(
        exploded_df.where("xxhash64(text) % 3 != 0")
    )


def test_handles_empty_keys_empty_corpus_and_missing_row_positions(
    spark, corpus, monkeypatch
):
    patch_small_limits(monkeypatch)
    assert collect_tuples(
        frames.exclude_documents(corpus, sample_names(corpus).limit(0))
    ) == collect_tuples(corpus)
    assert (
        frames.exclude_documents(
            frames.stored(documents(spark, []), "corpus"), sample_names(corpus)
        ).count()
        == 0
    )
    no_positions_df = documents(spark, EDGE_CASE_ROWS)
    assert not marks.has_row_positions(no_positions_df)
    assert (
        frames.exclude_documents(
            no_positions_df, no_positions_df.select(*frames.identity())
        ).count()
        == 0
    )


def test_pipeline_output_is_unchanged_with_broadcast_disabled(
    spark, sample_dir, monkeypatch
):
    expected = collect_tuples(corpus_pipeline.run(spark, sample_dir))
    patch_small_limits(monkeypatch)
    assert collect_tuples(corpus_pipeline.run(spark, sample_dir)) == expected
