import math
import os
import random
import re
import string
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import arrays, frames, jobs, kneser_ney, words
from sluiceway.llm.kneser_ney import KneserNeyModel
from sluiceway.llm.quality import drop_low_quality, evaluate_quality
from sluiceway.llm.vocabulary import END, START, UNKNOWN, Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows_of, read_rows, collect_tuples


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences: list[list[int]], order: int, symbols: int):
        self.order, self.symbols = order, symbols
        counts = {
            order: Counter(
                ngram
                for tokens in sequences
                for ngram in self.ngrams(tokens)
                if ngram[-1] != UNKNOWN
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.following = defaultdict(dict)
        self.discounts = {}
        for length, ngram_counts in counts.items():
            count_of_counts = Counter(ngram_counts.values())
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discounts[length] = [
                0,
                *(
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ),
            ]
            if min(self.discounts[length][1:]) <= 0:
                self.discounts[length] = kneser_ney.FALLBACK_DISCOUNTS
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count

    def ngrams(self, tokens: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens + [END]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.symbols
        successors = self.following[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not successors:
            return self.probability(ngram[1:])
        count, backoff_mass = successors.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in successors.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(successors.values())

    def perplexity(self, tokens: list[int]) -> float:
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.ngrams(tokens))
            / (len(tokens) + 1)
        )


def estimate_vocab_size_by_shape(texts: list[str]) -> dict[str, float]:
    """Return the number of observed rare words plus the estimated number of unseen words for each word shape."""
    count_of_counts = defaultdict(Counter)
    for word, count in Counter(" ".join(texts).split()).items():
        count_of_counts[word_shape(word)][count] += 1
    return {
        shape: n[1] + n[2] + n[1] * (n[1] - 1) / (2 * n[2] + 2) + 1
        for shape, n in count_of_counts.items()
    }


def word_shape(word: str) -> str:
    return re.sub("[A-Z]+", "X", re.sub("[a-z]+", "x", word))


def random_words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words as synthetic test data."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


@pytest.fixture(scope="module")
def trusted(spark):
    return documents(
        spark,
        [
            (seed, generate_text(seed, 150, lang), lang)
            for seed in range(100, 400)
            for lang in ("en", "de")
        ],
    )


@pytest.mark.parametrize(
    ("order", "broadcast_rows"),
    [(3, frames.BROADCAST_ROWS), (4, frames.BROADCAST_ROWS), (3, 0)],
)
def test_sharded_perplexities_match_reference_model(
    spark, monkeypatch, order, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(kneser_ney, "WORDS_PER_SHARD", 500)
    monkeypatch.setattr(frames, "TEXT_BYTES_PER_TASK", 100)
    # Every other word in the last training texts is "of", so its contexts span several shards.
    train_texts = [generate_text(seed % 40, 30 + seed) for seed in range(100)]
    train_texts += [
        generate_text(seed, 100).replace(" ", " of ") for seed in range(100, 120)
    ]
    eval_texts = [
        train_texts[0],
        train_texts[-1],
        generate_text(500, 80),
        generate_text(501, 40).replace(" ", " of "),
        "§§ ¶¶ of",
        "of",
    ]
    model = KneserNeyModel.train(documents(spark, list(enumerate(train_texts))), order)
    word_counts = Counter(" ".join(train_texts).split())
    vocab_size_by_shape = estimate_vocab_size_by_shape(train_texts)

    def expected_perplexity(text):
        rare_shapes = [
            word_shape(word) for word in text.split() if word_counts[word] < 3
        ]
        rare_word_penalty = sum(
            math.log(
                vocab_size_by_shape.get(
                    shape, sum(map(math.ceil, vocab_size_by_shape.values()))
                )
            )
            for shape in rare_shapes
        )
        return reference.perplexity(encode(text)) * math.exp(
            rare_word_penalty / (len(text.split()) + 1)
        )

    def encode(text):
        return model.vocabulary.lexicon.encode(pa.array([text]))[0].tolist()

    reference = ReferenceKneserNey(
        list(map(encode, train_texts)), order, len(model.vocabulary)
    )
    context = tuple(encode(train_texts[0])[: order - 1])
    assert sum(
        reference.probability((*context, token)) for token in range(reference.symbols)
    ) == pytest.approx(1)
    assert model.layout.shards > 20
    assert model.discounts[2] != kneser_ney.FALLBACK_DISCOUNTS
    actual = collect_tuples(
        model.score(documents(spark, list(enumerate(eval_texts)))),
        "doc_id",
        "n_words",
        "perplexity",
    )
    assert actual == [
        (doc_id, len(text.split()), pytest.approx(expected_perplexity(text), rel=2e-4))
        for doc_id, text in enumerate(eval_texts)
    ]


def test_training_and_scoring_leave_no_shuffle_files(spark, trusted, monkeypatch):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
            if name.startswith("shuffle")
        }

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    corpus_df = frames.stored(trusted, "corpus")
    initial_files = list_shuffle_files()
    scores_df = frames.stored(
        KneserNeyModel.train(corpus_df).score(corpus_df), "scores"
    )
    deadline = time.monotonic() + 3
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert scores_df.count() == corpus_df.count()


def test_scoring_in_waves_without_broadcast_matches_single_pass(
    spark, trusted, monkeypatch
):
    model = KneserNeyModel.train(trusted)
    corpus_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *[(seed, generate_text(seed, 60)) for seed in range(20, 40)]],
    )
    single_pass_scores = Counter(
        model.score(corpus_df.select("doc_id", "text")).collect()
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(kneser_ney, "WAVE_BYTES", 100)
    wave_scores_df = model.score(corpus_df.select("doc_id", "text"))
    assert (
        len(set(map(os.path.dirname, wave_scores_df.inputFiles())))
        == kneser_ney.MAX_WAVES
    )
    assert Counter(wave_scores_df.collect()) == single_pass_scores


def test_batches_lookups_for_small_requests_without_changing_responses(
    trusted, monkeypatch
):
    model = KneserNeyModel.train(trusted)
    task_offsets = np.arange(model.layout.shards + 1)
    shard = kneser_ney._load_shard(
        model.ngrams, model.pairs, model.layout, model.unigrams, model.discounts, 0
    )

    def build_request(block_id):
        encoded = model.vocabulary.lexicon.encode(
            pa.array([generate_text(block_id, 100)])
        )
        batch = pa.record_batch({"id": [block_id]})
        return kneser_ney._build_score_requests(
            model.layout, task_offsets, model.end_surprise, block_id, batch, encoded
        )[0][:1]

    def serve_requests(requests):
        return pa.Table.from_batches(
            kneser_ney._serve_score_requests(requests, task_offsets, lambda _: shard)
        ).to_pylist()

    def record_lookup(*args):
        lookup_sizes.append(len(result := original_lookup(*args)))
        return result

    requests = list(map(build_request, range(80, 120)))
    lookup_sizes = []
    original_lookup = arrays.lookup
    unbatched_responses = [
        response for request in requests for response in serve_requests([request])
    ]
    monkeypatch.setattr(arrays, "lookup", record_lookup)
    assert serve_requests(requests) == unbatched_responses
    assert len({response["packed"] for response in unbatched_responses}) == len(
        requests
    )
    assert len(lookup_sizes) == 4
    assert 0 < lookup_sizes[-1] < lookup_sizes[0]

    lookup_sizes.clear()
    monkeypatch.setattr(kneser_ney, "NGRAMS_AT_ONCE", 250)
    assert serve_requests(requests) == unbatched_responses
    assert max(lookup_sizes) <= 250 + 100


@pytest.mark.parametrize("size", [0, 1, 2, 3, 64, 1_001])
def test_lookup_returns_key_index_or_minus_one_if_missing(size):
    keys = np.unique(
        [2**63 - 1, 0, *np.random.default_rng(size).integers(1, 2**62, size)][:size]
    ).astype(np.int64)
    query_keys = np.concatenate([keys[::-1], keys - 1, [-(2**40), 0, 1, 2**63 - 1]])
    index_by_key = {key: index for index, key in enumerate(keys.tolist())}
    assert arrays.lookup(keys, query_keys).tolist() == [
        index_by_key.get(key, -1) for key in query_keys.tolist()
    ]


def test_lookup_averages_under_two_probes_per_key_on_large_array():
    class ProbeCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            probe_counts.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    keys = np.unique(np.random.default_rng(0).integers(0, 2**40, 200_000)) * 2
    probe_counts = []
    query_keys = np.concatenate([keys, keys + 1])
    assert arrays.lookup(keys.view(ProbeCountingArray), query_keys).tolist() == [
        *range(len(keys)),
        *[-1] * len(keys),
    ]
    assert len(query_keys) <= sum(probe_counts) < 2 * len(query_keys)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text("ab\0é \t\n\v\f\r\x08\x0e\x1c\xa0"), max_size=8
    )
)
def test_hashing_tokenizer_matches_whitespace_tokenizer(texts):
    texts = pa.array(["left out", *texts], pa.string())[1:]
    (actual, hashes), expected = words.tokenize_and_hash(
        texts
    ), words.tokenize_on_whitespace(texts)
    assert actual.distinct.take(actual.codes) == expected.distinct.take(expected.codes)
    assert actual.offsets.tolist() == expected.offsets.tolist()
    assert hashes.tolist() == [
        words.tokenize_and_hash(pa.array([word]))[1][0]
        for word in actual.distinct.to_pylist()
    ]


def test_word_hash_depends_on_every_byte_and_its_position():
    pad_lengths = [(left, right) for left in range(26) for right in range(26)]
    variants = {
        pad * left + char + pad * right
        for pad in "a\0"
        for char in "ab\0"
        for left, right in pad_lengths
    }
    assert len(words.tokenize_and_hash(pa.array(sorted(variants)))[1]) == len(variants)


@pytest.mark.parametrize("largest", [0, 5, 2**20, 2**40, 2**63 - 1])
def test_tuple_sort_is_stable_for_any_bit_width(largest):
    columns = np.random.default_rng(0).choice([0, largest // 2, largest], (4, 500))
    assert arrays.stable_order(*columns).tolist() == np.lexsort(columns[::-1]).tolist()
    assert arrays.stable_order(*columns[:, :0]).tolist() == []
    assert (
        arrays.unpack_unsorted(arrays.pack_unsorted(*columns)).tolist()
        == columns.tolist()
    )


def test_hot_context_shard_gets_more_replicas(spark, trusted, monkeypatch):
    monkeypatch.setattr(kneser_ney, "WORDS_PER_SHARD", 10_000)
    monkeypatch.setattr(frames, "TEXT_BYTES_PER_TASK", 1_000)
    corpus_df = documents(
        spark, [(1, generate_text(1, 2_000)), (2, "§ " * 2_000)]
    ).select("text")
    *other_replicas, hot_shard_replicas = sorted(
        KneserNeyModel.train(trusted).replicas(corpus_df)
    )
    assert hot_shard_replicas > 3 * max(other_replicas)


def test_encodes_rare_words_by_shape_and_long_repeats_as_unknown(spark):
    vocabulary = Vocabulary.of(
        documents(spark, [(1, "to to to Abc, Défg, Hi, 1 22 333")]).select("text")
    )
    tokens = vocabulary.lexicon.encode(
        pa.array(["Zebra, Ox, 2024 zebra### to to to to to"])
    )[0].tolist()
    assert tokens[0] == tokens[1] != tokens[2]
    assert [token == UNKNOWN for token in tokens] == [
        False,
        False,
        False,
        True,
        False,
        False,
        False,
        True,
        True,
    ]


def test_ngrams_do_not_collide_in_large_vocabulary(spark):
    vocab_words = random_words(0, 40_000)
    phrases = [
        vocab_words[start : start + 4] for start in range(0, len(vocab_words), 4)
    ]
    model = KneserNeyModel.train(
        documents(spark, [(doc_id, " ".join(vocab_words)) for doc_id in range(3)])
    )
    rows = [
        (step, " ".join(phrase[::step])) for phrase in phrases[1:-1] for step in (1, -1)
    ]
    scores = collect_tuples(
        model.score(documents(spark, rows).select("doc_id", "text")),
        "doc_id",
        "perplexity",
    )
    forward_scores, reversed_scores = (
        [score for step, score in scores if step == direction] for direction in (1, -1)
    )
    assert 10 * max(forward_scores) < min(reversed_scores)


def test_rejects_out_of_vocabulary_words_with_common_shape(spark, trusted):
    rows = [(1, generate_text(1, 120), "en"), (2, " ".join(random_words(1, 120)), "en")]
    assert collect_tuples(
        evaluate_quality(documents(spark, rows), trusted), "doc_id", "keep"
    ) == [(1, True), (2, False)]


def test_ngrams_wider_than_64_bits_are_counted_and_packed_exactly():
    ngrams = np.random.default_rng(0).choice(
        [0, 1, 2**21, 2**32, 2**40 + 1], (4, 2_000)
    )
    distinct, counts = arrays.sum_counts_by_tuple(ngrams, np.ones(2_000, np.int64))
    unpacked = arrays.unpack_tuples(arrays.pack_tuples(*distinct, counts)).T.tolist()
    assert unpacked == sorted(
        [*ngram, count]
        for ngram, count in Counter(map(tuple, ngrams.T.tolist())).items()
    )


def test_per_language_thresholds_reject_junk_and_keep_prose(spark, trusted):
    clean_rows = [
        (seed, generate_text(seed, 120, lang), lang)
        for seed in range(40)
        for lang in ("en", "de")
    ]
    # Synthetic test data: deliberately corrupted texts.
    junk_rows = [
        (100, generate_text(50, 120).replace(" ", " | "), "en"),
        (101, generate_text(51, 120, "de").replace(" ", "### "), "de"),
        (102, "th " * 120, "en"),
        (103, generate_text(52, 120).upper().replace(" ", "!! "), None),
    ]
    results = rows_of(
        evaluate_quality(documents(spark, clean_rows + junk_rows), trusted)
    )
    assert sorted(row["doc_id"] for row in results if not row["keep"]) == [
        100,
        101,
        102,
        103,
    ]
    assert len({row["threshold"] for row in results if row["doc_id"] == 0}) == 2
    bucket_counts = Counter(row["bucket"] for row in results if row["lang"] == "en")
    assert all(12 <= bucket_counts[name] <= 16 for name in ("head", "middle", "tail"))


def test_drops_at_most_tail_bucket_for_language_without_trusted_text(spark, trusted):
    russian_rows = [
        (seed, generate_text(seed, 100, "ru").replace(" ", "। "), "ru")
        for seed in range(60)
    ]
    assert (
        evaluate_quality(documents(spark, russian_rows), trusted).where("keep").count()
        >= 40
    )


def test_evaluates_every_edge_case_row_and_filters_on_keep_flag(spark, trusted):
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    results = rows_of(evaluate_quality(edge_case_df, trusted))
    assert Counter(row["doc_id"] for row in results) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [
        (row["perplexity"], row["keep"]) for row in results if not row["n_words"]
    ] == [(None, False)] * 4
    filtered_df = drop_low_quality(edge_case_df, trusted)
    assert filtered_df.columns == edge_case_df.columns
    retained_ids = Counter(
        doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")
    )
    assert retained_ids == Counter(row["doc_id"] for row in results if row["keep"])
    assert retained_ids >= Counter([8, 8, 9, 9, None, 2**63 - 1])


def test_handles_empty_tables(spark, trusted):
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df, empty_df).count() == 0
    untrained_result_df = evaluate_quality(
        documents(spark, [(1, "any words"), (2, None)]), empty_df
    )
    assert collect_tuples(untrained_result_df, "doc_id", "threshold", "keep") == [
        (1, None, True),
        (2, None, False),
    ]


def test_job_agrees_with_held_out_labels(spark, larger_dir):
    corpus_df = jobs.table(spark, larger_dir, "documents")
    labels_df = jobs.table(spark, larger_dir, "labels")
    result_df = evaluate_quality(
        corpus_df,
        jobs.select_trusted_texts(corpus_df, labels_df.where("doc_id % 2 = 0")),
    )
    keep_by_id = dict(collect_tuples(result_df, "doc_id", "keep"))
    held_out_labels = [
        row for row in read_rows(larger_dir, "labels") if row["doc_id"] % 2
    ]
    confusion_matrix = Counter(
        (row["quality"], keep_by_id[row["doc_id"]]) for row in held_out_labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
