import statistics

import pytest
from pyspark.sql.functions import concat, lit, xxhash64

from sluiceway.llm import jobs
from sluiceway.llm.fingerprints import OnePermutationMinHash, as_hex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    get_executed_plan,
    generate_text,
    shingles,
)
from tests.support import make_df, collect_tuples


def estimate_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    pairs_df = make_df(
        spark,
        "pair INT, one STRING, other STRING",
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
    )
    similarity = minhash.similarity(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return [
        estimate for _, estimate in collect_tuples(pairs_df.select("pair", similarity))
    ]


@pytest.mark.parametrize(
    ("bits", "length"), [(4, 8), (4, 40), (4, 1000), (1, 200), (8, 200)]
)
def test_estimates_are_unbiased_regardless_of_bin_occupancy(spark, bits, length):
    prefixes = [generate_text(seed, length * 3 // 4) for seed in range(150)]
    pairs = [
        [f"{prefix} {generate_text(1000 * side + i, length // 4)}" for side in (1, 2)]
        for i, prefix in enumerate(prefixes)
    ]
    estimates = estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits))
    errors = [
        estimate - jaccard(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(statistics.mean(errors)) < 0.015
    assert statistics.stdev(errors) < (0.065 if bits == 1 else 0.045)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark, [(f"word{i}", f"other{i}") for i in range(100)]
    )
    assert 0 == min(estimates) <= max(estimates) < 0.1


def test_fingerprint_without_empty_bins_stores_low_bits_of_min_hashes(spark):
    text_df = make_df(spark, "text STRING", [(" ".join(f"w{i}" for i in range(2000)),)])
    hashes = collect_tuples(
        spark.range(2000).select(xxhash64(xxhash64(concat(lit("w"), "id"))))
    )
    min_hashes = [
        min(value for (value,) in hashes if value >> 58 == bin_id)
        for bin_id in range(-32, 32)
    ]
    fingerprint = OnePermutationMinHash(bins=64, bits=8, shingle_words=1).fingerprint(
        "text"
    )
    assert collect_tuples(text_df.select(as_hex(fingerprint))) == [
        (bytes(value % 256 for value in min_hashes).hex(),)
    ]


def test_edge_case_fingerprints_depend_only_on_normalized_words(spark):
    minhash = OnePermutationMinHash()
    actual = collect_tuples(
        documents(spark, EDGE_CASE_ROWS).select(
            "text", as_hex(minhash.fingerprint("text"))
        )
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {(text or "").strip() for _, text in EDGE_CASE_ROWS}
    )
    assert estimate_similarities(
        spark, [(None, " "), ("Some  TEXT", "some\ntext")]
    ) == [1, 1]
    null_similarity = minhash.similarity(
        lit(None).cast("array<bigint>"), minhash.fingerprint("text")
    )
    assert collect_tuples(documents(spark, [(1, "a")]).select(null_similarity)) == [
        (None,)
    ]
    assert (
        collect_tuples(documents(spark, []).select(minhash.fingerprint("text"))) == []
    )


def test_job_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs.document_fingerprints(spark, sample_dir))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
