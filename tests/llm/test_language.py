import itertools
import zlib

import numpy as np
import pytest

from sluiceway.llm import arrays, jobs
from sluiceway.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    viterbi,
)
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import rows_of, read_rows, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(100, 130)
        for lang in SYLLABLES
    ]
    return LanguageModel.train(
        documents(
            spark, [*rows, (1, None, "en"), (2, "unlabelled", None), (3, "42", "xx")]
        )
    )


@pytest.mark.parametrize("penalty", [0, 0.7, 3])
def test_viterbi_finds_highest_scoring_path(penalty):
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = rng.normal(size=(3, 20)).astype(np.float32)
    codes = rng.integers(20, size=offsets[-1])

    def score_path(states, word_codes):
        return scores[list(states), word_codes].sum() - penalty * np.count_nonzero(
            np.diff(states)
        )

    path = viterbi(scores, codes, offsets, penalty)
    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(states, codes[start:end])
            for states in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], codes[start:end]) == pytest.approx(
            best_score, abs=1e-4
        )


def test_spans_split_on_language_changes_and_ignore_single_foreign_word(spark, model):
    parts = [
        f"{generate_text(1, 40)} schungkeit {generate_text(2, 40)} the",
        "😀 schein " + generate_text(3, 30, "de"),
        generate_text(4, 10, "ru"),
    ]
    text = " ".join(parts)
    (prediction,) = rows_of(identify_languages(documents(spark, [(1, text)]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == [
        (lang, part.strip("😀 ."))
        for lang, part in zip(("en", "de", "ru"), parts, strict=True)
    ]
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "en",
        pytest.approx(letter_counts[0] / sum(letter_counts), abs=0.01),
    )
    (low_penalty_prediction,) = rows_of(
        identify_languages(documents(spark, [(1, text)]), model, switch_penalty=0.5)
    )
    assert len(low_penalty_prediction["spans"]) > 3


def test_script_alone_can_identify_language_and_unknown_script_scores_zero(
    spark, model
):
    predictions = rows_of(
        identify_languages(
            documents(spark, [(1, "щъэ"), (2, "हिन्दी")]), model
        ).orderBy("doc_id")
    )
    assert [(row["lang_pred"], row["score"], row["spans"]) for row in predictions] == [
        ("ru", 1, [{"start": 0, "end": 3, "lang": "ru"}]),
        ("de", 0, [{"start": 0, "end": 6, "lang": "und"}]),
    ]


def test_handles_edge_case_rows(spark, model):
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    predictions_df = identify_languages(edge_case_df, model)
    assert model.languages == ["de", "en", "ru"]
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert collect_tuples(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    ) == [(None, 0), (1, 0), (2, 0), (3, 0), (6, 0)]
    filtered_df = filter_by_language(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(
        predictions_df.where("score >= 0.4"), "doc_id"
    )
    assert filter_by_language(edge_case_df, model, wanted=["ru"]).count() == 0


def test_handles_empty_tables(spark, model):
    untrained_model = LanguageModel.train(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "words")]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, larger_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(larger_dir, "documents")}
    predictions = rows_of(jobs.language_predictions(spark, larger_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_training_excludes_held_out_labels(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20),
            "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en",
        )
        for doc_id in range(40)
    ]
    assert jobs.train_language_model(documents(spark, rows)).languages == ["en"]
