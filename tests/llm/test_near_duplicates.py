import itertools
import random
import struct

import numpy as np
import pytest

from sluiceway.llm import arrays, frames, jobs, linking
from sluiceway.llm.linking import spanning_links
from sluiceway.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    least_reachable,
    generate_text,
    shingles,
)
from tests.support import make_df, read_rows, collect_tuples

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_duplicates(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (
            right_id,
            right_shingles,
        ) in itertools.combinations(shingle_sets.items(), 2)
        if (overlap := len(left_shingles & right_shingles))
        and 100 * overlap >= 75 * (len(left_shingles) + len(right_shingles) - overlap)
    ]
    component_ids = least_reachable(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    # A Jaccard similarity of 75/100 meets the threshold; 149/199 falls just below it.
    rows = [(1, " ".join(words[:79])), (2, " ".join(words[:104]).upper())]
    rows += [(3, " ".join(words[150:303])), (4, " ".join(words[150:353]))]
    rows += [
        (100 - step, " ".join(generate_text(1, 400).split()[10 * step :][:100]))
        for step in range(30)
    ]
    actual = collect_tuples(near_duplicate_groups(documents(spark, rows)), *COLUMNS)
    assert actual == brute_force_near_duplicates(rows)
    assert [component for _, _, component, _ in actual] == [1, 1, 3, 4, *[71] * 30]


@pytest.mark.parametrize("tile_bytes", [2**21, 2**15])
def test_distinguishes_clusters_outliers_and_shared_passages_across_tile_sizes(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [base_text] * 40 + [
        edited(base_text, seed, 1 + seed % 6) for seed in range(120)
    ]
    texts += [
        f"{passage} {generate_text(100 + seed // 2, 25)} {seed}" for seed in range(60)
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    assert collect_tuples(
        near_duplicate_groups(documents(spark, rows), tile_bytes=tile_bytes), *COLUMNS
    ) == brute_force_near_duplicates(rows)


def test_finds_duplicates_among_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch
):
    template = generate_text(1, 90)
    rows = [
        (i, f"{template} {generate_text(100 + i, 20 + i % 2 * 20)}") for i in range(200)
    ]
    rows += [(500 + i, rows[i][1] + " more") for i in range(4)]
    compared_nodes = set()
    original_compare = linking._strays_against_all

    def record_compared_nodes(members_df):
        compared_nodes.update(collect_tuples(members_df, "node"))
        return original_compare(members_df)

    monkeypatch.setattr(linking, "_strays_against_all", record_compared_nodes)
    assert collect_tuples(
        near_duplicate_groups(documents(spark, rows), tile_bytes=2**14), *COLUMNS
    ) == brute_force_near_duplicates(rows)
    assert len(compared_nodes) <= 8


def within_one(payloads, _tiles):
    values = arrays.from_binary(payloads, np.int64)[0]
    return lambda left, right: abs(values[left] - values[right]) <= 1


def members(spark, values):
    rows = [(0, node, struct.pack("<q", value)) for node, value in enumerate(values)]
    return make_df(spark, "group BIGINT, node BIGINT, payload BINARY", rows)


def test_group_spanning_many_tiles_preserves_connectivity(spark):
    values = [0] * 100 + random.Random(1).sample(range(400), 200)
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(300), 2)
        if abs(values[a] - values[b]) <= 1
    ]
    edges = collect_tuples(
        spanning_links(members(spark, values), within_one, tile_bytes=2**15)
    )
    assert least_reachable(range(300), edges) == least_reachable(
        range(300), similar_pairs
    )


def test_edge_count_is_linear_in_cluster_size(spark):
    edges = collect_tuples(
        spanning_links(members(spark, [0] * 5000), within_one, tile_bytes=2**17)
    )
    assert len(edges) < 2 * 5000
    assert set(least_reachable(range(5000), edges).values()) == {0}


def test_false_negative_rate_is_low_at_threshold(spark):
    assert TensoredMinHash().miss_probability(0.75) < 1.1e-4
    rows = []
    for pair_id in range(1500):
        words = [f"{pair_id}-{index}" for index in range(4 * (1 + pair_id % 100) + 4)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[1 + pair_id % 100 :])),
        ]
    assert near_duplicate_groups(documents(spark, rows)).where("kept").count() <= 1501


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, "two words"),
        (22, "one one"),
        (None, generate_text(8, 60)),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert collect_tuples(groups_df, "n_shingles") == sorted(
        (len(shingles(text)),) for _, text in rows
    )
    assert collect_tuples(groups_df.where("NOT kept"), "doc_id", "component_id") == [
        (None, 8),
        (20, 4),
        (21, 5),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_tuples(deduplicated_df) == collect_tuples(
        documents(spark, [*set(EDGE_CASE_ROWS), (22, "one one")])
    )


def test_handles_empty_table_and_null_texts(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    groups_df = near_duplicate_groups(documents(spark, [(1, None), (2, None)]))
    assert collect_tuples(groups_df, *COLUMNS) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_job_matches_brute_force(spark, larger_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(larger_dir, "documents")]
    assert collect_tuples(
        jobs.near_duplicate_components(spark, larger_dir)
    ) == brute_force_near_duplicates(rows)
