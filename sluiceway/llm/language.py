"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in one script. Its candidate languages are those seen in that script during
training, and a naive Bayes model of character n-grams scores them. The Viterbi algorithm then finds
the best language for every word of a text, applying a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluiceway.execution import collect_bounded, repartition_if_small
from sluiceway.llm import arrays, frames, words

UNDETERMINED = "und"

# Inclusive Unicode code point ranges of the major scripts. All other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
NUM_CHAR_CLASSES = 3 + len(SCRIPT_RANGES)

# The model is a table of hashed n-grams by language: at most 64 MB, regardless of training set size.
FEATURES = 2**16
MAX_LANGUAGES = 256
LONGEST_NGRAM = 4
# A language is a candidate for the scripts that make up at least this fraction of its words.
MIN_SCRIPT_SHARE = 0.01
# The weight of the uniform distribution in each language's n-gram frequencies.
SMOOTHING = 0.05
# Caps each word's log odds against a candidate, so a single name or loanword does not start a new span.
MAX_EVIDENCE = 6.0
IMPOSSIBLE_SCORE = -1e4
# Limit on text bytes times languages per batch, which bounds the size of the Viterbi table.
BATCH_CELLS = 32 * 2**20

SPAN_TYPE = "struct<start: bigint, end: bigint, lang: string>"


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables from code point to character class (script, mark or non-letter) and lowercase form."""

    classes: np.ndarray
    lower: np.ndarray

    @classmethod
    def build(cls) -> "_Alphabet":
        categories = words.UnicodeCategories()
        is_letter = categories.among("L")
        scripts = np.full(len(is_letter), OTHER_SCRIPT)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
            for first, last in ranges:
                scripts[first : last + 1] = script
        classes = np.select(
            [is_letter, categories.among("M")], [scripts, MARK], NO_LETTER
        )
        return cls(classes.astype(np.uint8), categories.lower_case_table())

    def split(self, texts: pa.Array) -> "_Tokens":
        code_points, offsets = words.to_code_points(texts)
        classes = self.classes[code_points]
        # Combining marks (accents, vowel signs) inherit the class of the preceding character in the same text.
        mark_idx = np.flatnonzero(classes == MARK)
        classes[mark_idx[np.isin(mark_idx, offsets)]] = NO_LETTER
        mark_idx = mark_idx[classes[mark_idx] == MARK]
        run_offsets = arrays.run_offsets(mark_idx - np.arange(len(mark_idx)))
        classes[mark_idx] = np.repeat(
            classes[mark_idx[run_offsets[:-1]] - 1], np.diff(run_offsets)
        )

        tokenized, starts = words.tokenize_by_char_class(code_points, offsets, classes)
        scripts = np.empty(len(tokenized.distinct), np.uint8)
        scripts[tokenized.codes] = classes[starts]
        letters, letter_offsets = arrays.from_binary(tokenized.distinct, np.uint32)
        starts -= np.repeat(offsets[:-1], np.diff(tokenized.offsets))
        return _Tokens(
            tokenized,
            starts,
            scripts,
            words.lowercase_code_points(letters, self.lower),
            letter_offsets,
        )


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch, with each word's offset in its text and the script and letters of each distinct word."""

    found: words.TokenizedTexts
    starts: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hashed feature at every position of the distinct words, and word offsets.

        Words are padded at both ends. An n-gram that extends past the padding maps to feature 0, which has no weight.
        """
        offsets = self.letter_offsets + np.arange(len(self.letter_offsets))
        padded = np.pad(
            np.insert(self.letters, self.letter_offsets[:-1], 0), (0, LONGEST_NGRAM)
        )
        hashes = np.ones(offsets[-1], np.uint32)
        within_word = np.ones(offsets[-1], bool)
        for pos in range(LONGEST_NGRAM):
            next_chars = padded[pos : pos + len(hashes)]
            hashes = (hashes + next_chars) * np.uint32(
                arrays.HASH_MULTIPLIER >> np.uint64(32)
            )
            yield hashes // np.uint32(2**32 // FEATURES) * within_word, offsets
            within_word &= (next_chars != 0) | (pos == 0)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log frequencies, and a mask of the candidate languages for each script."""

    languages: list[str]
    weights: np.ndarray
    is_candidate: np.ndarray
    alphabet: _Alphabet

    @classmethod
    def train(cls, training_df: DataFrame) -> "LanguageModel":
        """Train on the full `text` of every row with a `lang`. Only aggregated counts are collected to the driver."""
        training_df = (
            repartition_if_small(training_df)
            .where("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", frames.valid_text())
        )
        alphabet = _Alphabet.build()
        partial_counts_df = training_df.mapInArrow(
            lambda batches: _counts(batches, alphabet),
            "lang string, cell bigint, n double",
        )
        totals_df = frames.stored(
            partial_counts_df.groupBy("lang", "cell").agg(F.sum("n").alias("n")),
            "language-counts",
        )
        language_rows = collect_bounded(
            totals_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in language_rows)

        totals_table = totals_df.toArrow()
        counts = np.zeros((FEATURES + NUM_CHAR_CLASSES, len(languages)))
        language_idx = pc.index_in(
            totals_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[totals_table["cell"].to_numpy(), language_idx] = totals_table[
            "n"
        ].to_numpy()
        counts[0] = 0
        ngram_counts = counts[:FEATURES]
        script_counts = counts[FEATURES:]
        weights = (
            np.log(
                (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
                + SMOOTHING / FEATURES
            )
            / LONGEST_NGRAM
        )
        return cls(
            languages,
            weights.astype(np.float32),
            script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
            alphabet,
        )

    def word_scores(self, tokens: _Tokens) -> np.ndarray:
        """Return log odds by language and distinct word, relative to the word's best candidate.

        An extra last row represents "undetermined", the only candidate for a script that no language uses.
        """
        scores = sum(
            np.add.reduceat(self.weights.take(ngrams, axis=0), offsets[:-1])
            for ngrams, offsets in tokens.ngrams()
        )
        is_candidate = np.ascontiguousarray(self.is_candidate[tokens.scripts].T)
        scores = np.ascontiguousarray(scores.T)
        scores = np.maximum(
            scores - scores.max(axis=0, where=is_candidate, initial=-np.inf),
            -MAX_EVIDENCE,
        )
        undetermined_scores = np.where(is_candidate.any(axis=0), IMPOSSIBLE_SCORE, 0)
        return np.vstack(
            [np.where(is_candidate, scores, IMPOSSIBLE_SCORE), undetermined_scores],
            dtype=np.float32,
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> dict[str, pa.Array]:
        """Predict `lang_pred`, `score` and `spans` for each text."""
        tokens = self.alphabet.split(texts)
        codes = tokens.found.codes
        offsets = tokens.found.offsets
        scores = self.word_scores(tokens)
        lengths = np.diff(tokens.letter_offsets)[codes]
        path = viterbi(scores, codes, offsets, switch_penalty)

        boundaries = np.union1d(arrays.run_offsets(path), offsets)
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        span_scores = np.array(
            [np.add.reduceat(row[codes], first_idx, dtype=np.float64) for row in scores]
        )
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        span_offsets = np.searchsorted(boundaries, offsets)
        letter_counts = np.zeros((len(scores), len(texts)))
        np.add.at(
            letter_counts,
            (path[first_idx], arrays.segment_ids(span_offsets)),
            confidence * arrays.segment_sums(lengths, boundaries),
        )

        # Predict "undetermined" only if the text has no words or the model has no languages.
        letter_counts[-1] = np.where(np.diff(offsets), -1, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        fields = [
            tokens.starts[first_idx],
            tokens.starts[last_idx] + lengths[last_idx],
            labels.take(path[first_idx]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return {
            "lang_pred": labels.take(letter_counts.argmax(axis=0)),
            "score": letter_counts[:-1].max(axis=0, initial=0)
            / np.maximum(1, arrays.segment_sums(lengths, offsets)),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
        }


def _counts(
    batches: Iterator[pa.RecordBatch], alphabet: _Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by language: n-gram features in the first cells, then words per script."""
    totals = defaultdict(lambda: np.zeros(FEATURES + NUM_CHAR_CLASSES))
    for batch in words.split_batches_by_bytes(batches):
        for lang in batch["lang"].unique():
            tokens = alphabet.split(batch["text"].filter(pc.equal(batch["lang"], lang)))
            word_counts = np.bincount(tokens.found.codes)
            counts = totals[lang.as_py()]
            counts[FEATURES:] += np.bincount(
                tokens.scripts, word_counts, NUM_CHAR_CLASSES
            )
            for ngrams, offsets in tokens.ngrams():
                counts[:FEATURES] += np.bincount(
                    ngrams, np.repeat(word_counts, np.diff(offsets)), FEATURES
                )
    for lang, counts in totals.items():
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(cells)), "cell": cells, "n": counts[cells]}
        )


def viterbi(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best state per word, where word `i` scores `scores[state, codes[i]]` and a switch costs `penalty`.

    Decoding is vectorized across texts. Words are laid out in time-major order, longest text first, so the
    texts active at each step are always a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(num_active)
    text_starts = offsets[np.argsort(-lengths)]
    word_idx = text_starts[
        arrays.concat_ranges(np.zeros_like(num_active), num_active)
    ] + arrays.segment_ids(step_offsets)

    # After the forward pass, `trellis` holds each state's best path score relative to the overall best.
    trellis = scores.take(codes[word_idx], axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    states = trellis.argmax(axis=0)
    column_idx = np.arange(len(codes))
    for (start, next_start), count in zip(
        reversed(list(pairwise(step_offsets[:-1].tolist()))),
        num_active[:0:-1],
        strict=True,
    ):
        next_states = states[next_start : next_start + count]
        step_slice = slice(start, start + count)
        np.copyto(
            states[step_slice],
            next_states,
            where=trellis[next_states, column_idx[step_slice]] >= -penalty,
        )
    path = np.empty_like(states)
    path[word_idx] = states
    return path


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang_pred`, `score` and `spans` per document. Labelling needs no shuffle.

    `spans` gives the `start` and `end`, in code points, and `lang` of each single-language span. `lang_pred` is
    the language with the most letters, each span weighted by its confidence, and `score` is its fraction of
    all letters. Ties are broken alphabetically. Letters in a script that the model has not seen form `und`
    spans and count toward no language.

    A null text, or one without letters, is `und` with score 0, as is every text if the model has no languages.
    Texts are never truncated. Predictions depend only on the text, so IDs may be null or duplicated.
    """
    max_batch_bytes = min(words.BATCH_BYTES, BATCH_CELLS // (len(model.languages) + 1))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_bytes(batches, max_batch_bytes):
            labels = model.label(batch["text"], switch_penalty)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **labels}
            )

    texts_df = repartition_if_small(documents).select(
        *frames.identity(), frames.valid_text()
    )
    return texts_df.mapInArrow(
        label_partition,
        f"{frames.IDENTITY_SCHEMA}, lang_pred string, score double, spans array<{SPAN_TYPE}>",
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep full rows scoring at least `min_score` in a `wanted` language (by default, any trained language)."""
    is_wanted = col("lang_pred").isin(model.languages if wanted is None else wanted)
    predictions_df = identify_languages(documents, model)
    return frames.exclude_documents(
        documents, predictions_df.where(~is_wanted | (col("score") < min_score))
    )
