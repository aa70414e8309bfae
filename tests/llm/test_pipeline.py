import pytest

import corpus_pipeline
from sluiceway.llm import jobs
from sluiceway.llm.frames import stored
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import read_rows, collect_tuples

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_filter_stage_drops_its_injected_bad_row(spark, larger_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(larger_dir, "labels") if row["quality"]
    }
    is_clean = dict(
        collect_tuples(
            jobs.benchmark_contamination(spark, larger_dir).selectExpr(
                "doc_id", "NOT contaminated"
            )
        )
    )
    rows = read_rows(larger_dir, "documents")
    texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids
        and is_clean[row["doc_id"]]
        and row["n_chars"] > 1500
    ]
    # Synthetic test data: deliberately corrupted or duplicated texts.
    bad_row_by_stage = {
        "quality": (10, texts[3].replace(" ", "### ")),
        "language": (
            11,
            " ".join(f"слово{'абвгдежзик'[i % 10]}" for i in range(50)) + ".",
        ),
        "near_dedup": (12, texts[0] + " the end."),
        "decontamination": (
            13,
            f"{texts[4]} {read_rows(larger_dir, 'benchmark')[0]['text']}",
        ),
    }
    docs_df = documents(spark, [*enumerate(texts[:3]), *bad_row_by_stage.values()])
    for name, stage in FILTERS.items():
        filtered_df = stored(stage(spark, docs_df, larger_dir), name)
        docs_df = docs_df.where(docs_df["doc_id"] != bad_row_by_stage[name][0])
        # The foreign text is entirely out of vocabulary, so both the quality and language filters must drop it.
        assert collect_tuples(filtered_df) == collect_tuples(
            docs_df.where(docs_df["doc_id"] != bad_row_by_stage["language"][0])
        )
        docs_df = stored(docs_df, name)
    assert set(
        collect_tuples(corpus_pipeline.pack(spark, docs_df, larger_dir), "doc_id")
    ) == {(0,), (1,), (2,)}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    edge_case_df = stored(documents(spark, EDGE_CASE_ROWS), "odd")
    result_df = stage(spark, edge_case_df, sample_dir)
    assert result_df.count() > 0
    assert name not in FILTERS or result_df.exceptAll(edge_case_df).isEmpty()
    assert stage(spark, stored(documents(spark, []), "empty"), sample_dir).count() == 0


def test_pipeline_packs_most_documents_without_duplicates(spark, sample_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert (
        0.6 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
        < 0.9 * len(texts)
    )
