import re

import pytest

from sluiceway.llm import jobs
from sluiceway.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_rows, collect_tuples


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id BIGINT, text STRING", rows))


def brute_force_contamination(rows, items):
    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    return sorted(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, text in items
        if (item_shingles := shingles(text))
        for doc_id, doc_shingles in shingle_sets
        if 2 * len(item_shingles & doc_shingles) >= len(item_shingles)
    )


@pytest.mark.parametrize("index_bytes", [2**24, 2**14])
def test_finds_full_truncated_and_scattered_leaks_across_item_lengths(
    spark, index_bytes
):
    items = [
        (length, generate_text(length, length))
        for length in (4, 5, 6, 8, 12, 13, 20, 35, 36, 68, 150, 600, 3000)
    ]
    rows = []
    for item_id, text in items:
        words, filler = text.split(), generate_text(-item_id, 3000)
        min_words = -(-(len(words) - 4) // 2) + 4
        scattered = f" {generate_text(0, 60)} ".join(
            " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
        )
        leaks = [
            ", ".join(words).upper(),
            " ".join(words[:min_words]),
            " ".join(words[: min_words - 1]),
            scattered,
        ]
        rows += [
            (10 * item_id + variant, f"{filler} zzz «{leak}» zzz {filler}")
            for variant, leak in enumerate(leaks)
        ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, items), index_bytes=index_bytes
    )
    expected = brute_force_contamination(rows, items)
    assert collect_tuples(leaks_df, "doc_id", "item_id", "containment") == expected
    assert {doc_id % 10 for doc_id, _, _ in expected} == {0, 1, 3}


def test_handles_edge_case_rows_and_benchmark_items(spark):
    document_suffix = " ".join(generate_text(13, 60_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (5, generate_text(8, 20)),
        (5, generate_text(8, 20)),
        (4, generate_text(8, 30)),
    ]
    items = benchmark(
        spark,
        [
            *items,
            (None, generate_text(10, 20)),
            (6, generate_text(11, 20)),
            (7, document_suffix),
        ],
    )
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    report_df = contamination_report(edge_case_df, items)
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert collect_tuples(
        report_df.where("contaminated"), "doc_id", "n_items", "item_id"
    ) == [
        (None, 1, 6),
        (8, 2, 4),
        (8, 2, 4),
        (9, 1, None),
        (2**63 - 1, 1, 7),
    ]
    contaminated_texts = {
        generate_text(8, 60),
        generate_text(10, 40),
        generate_text(11, 40),
        generate_text(13, 60_000),
    }
    clean_df = documents(
        spark, [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts]
    )
    assert collect_tuples(drop_contaminated(edge_case_df, items)) == collect_tuples(
        clean_df
    )


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
        ).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_job_matches_brute_force(spark, larger_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(larger_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(larger_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, _, _ in brute_force_contamination(rows, items)
    }
    actual = collect_tuples(
        jobs.benchmark_contamination(spark, larger_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and actual == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
