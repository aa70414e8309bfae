"""Tokenize texts into token ids using a `tokenizers` vocabulary file.

In DataFrames, ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import compute as pc

from sluiceway.llm import arrays, words

ID_TYPE = np.dtype("<u4")
# Larger than other text batches because each batch is matched against the entire word cache.
BATCH_BYTES = 4 * 2**20
# A task clears its word cache once it exceeds this many words or this many token ids in total.
REMEMBERED_WORDS = 2_000_000
REMEMBERED_IDS = 10_000_000
TEXTS_PER_CALL = 256
# Latin, Greek and Cyrillic. Normalization never combines or reorders two letters from these scripts.
ALPHABET_CODE_POINTS = range(0x530)
# If the tokenizer already splits before these characters, "end", "end." and "end," share one cache entry.
CLOSING_PUNCTUATION = ".,:;!?"

# A split pattern under which no token contains or depends on whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result for a word in isolation as in context.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORDWISE_SPLITS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition, stored as JSON so it is serialized with the job, and its end-of-document token id."""

    definition: str
    end_id: int
    is_wordwise: bool = False

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Tokenizer":
        """Load the file `name` from a local folder, which defaults to the TOKENIZER_DIR environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        return cls(definition, end_id, _is_wordwise(definition))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with the flattened token ids of its untruncated texts and their offsets.

        The only special token added is `end_id`. A null or empty text encodes to just that token.
        """
        encoder = (_WordwiseEncoder if self.is_wordwise else _Encoder)(self.definition)
        for batch in words.split_batches_by_bytes(batches, BATCH_BYTES):
            ids, offsets = encoder(batch["text"].fill_null(""))
            ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch, ids, offsets + np.arange(len(offsets))


def _is_wordwise(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the full text."""
    config = json.loads(definition)

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in WORDWISE_SPLITS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _plain_letters(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map the code point of each plain letter (never split by a wordwise tokenizer) to its pre-tokenized form."""

    def normalize(text: str) -> str:
        return (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        content.isalpha() or normalize(content).isalpha() for content in added_tokens
    ):
        return {}
    letters = [
        letter
        for letter in map(chr, ALPHABET_CODE_POINTS)
        if letter.isalpha() and normalize(letter).isalpha()
    ]
    pieces = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    return {
        ord(letter): piece
        for letter, piece in pieces.items()
        if pre_tokenize(2 * letter) == [2 * piece]
    }


def _splits_before_punctuation(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether a wordwise tokenizer always splits between a plain letter and any `CLOSING_PUNCTUATION`."""
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return added_chars.isascii() and all(
        char not in added_chars
        and len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{char}")) == 2
        for char in CLOSING_PUNCTUATION
    )


def _separate_punctuation(texts: pa.Array, letters: Iterable[int]) -> pa.Array:
    """Insert a space before closing punctuation that follows one of `letters` (one- or two-byte UTF-8 only)."""
    data, offsets = arrays.from_binary(texts, np.uint8)
    positions = (
        np.flatnonzero(
            reduce(
                np.logical_or, (data[2:] == ord(char) for char in CLOSING_PUNCTUATION)
            )
        )
        + 2
    )
    lead = data[positions - 2].astype(np.int64)
    last = data[positions - 1]
    prev_code_points = np.select(
        [last < 0x80, lead >= 0xC0], [last, (lead & 0x1F) << 6 | last & 0x3F]
    )
    positions = positions[np.isin(prev_code_points, list(letters))]
    spaced = arrays.to_binary(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.view(pa.string())


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            text_chunk = (
                texts.slice(start, TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    text_chunk, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths.extend(map(len, ids))
        return np.concatenate(id_chunks), arrays.lengths_to_offsets(lengths)


class _WordwiseEncoder:
    """Encoder that caches the token ids of each distinct word, which is several times faster on natural text."""

    def __init__(self, definition: str):
        self.encode = _Encoder(definition)
        self.letters = _plain_letters(self.encode.tokenizer)
        self.splits_before_marks = _splits_before_punctuation(self.encode.tokenizer)
        self._forget()

    def _forget(self) -> None:
        """Reset the cache. To avoid copies, words are stored in chunks and ids in buffers that grow in place."""
        self.known, self.ids, self.offsets = (
            pa.chunked_array([], pa.string()),
            array("I"),
            array("q", [0]),
        )
        self.hashes = array("Q")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        tokenized = words.tokenize_on_whitespace(
            _separate_punctuation(texts, self.letters)
            if self.splits_before_marks
            else texts
        )
        ids_by_word = self._ids_of(
            self._slots(tokenized.distinct.cast(pa.string()))
        ).take(tokenized.codes)
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            tokenized.offsets
        ].astype(np.int64)

    def _slots(self, distinct: pa.Array) -> np.ndarray:
        """Return each word's cache slot, encoding cache misses. The hash table is built on the batch's words only."""
        data, offsets = arrays.from_binary(distinct, np.uint8)
        hashes = arrays.hashed(data, offsets[:-1], np.diff(offsets))
        slots = np.full(len(distinct), -1)
        batch_idx = arrays.lookup(hashes, np.frombuffer(self.hashes, np.uint64))
        candidates = np.flatnonzero(batch_idx >= 0)
        # Compare the strings to rule out hash collisions.
        hits = candidates[
            np.flatnonzero(
                pc.equal(
                    self.known.filter(batch_idx >= 0),
                    distinct.take(batch_idx[candidates]),
                )
            )
        ]
        slots[batch_idx[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        remaining_bytes = pc.binary_length(
            pc.utf8_ltrim(distinct.take(misses), "".join(map(chr, self.letters)))
        ).to_numpy()
        is_plain = (remaining_bytes == 0) & (offsets[misses] < offsets[misses + 1])
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self.encode),
        ):
            slots[indices] = len(self.known) + np.arange(len(indices))
            new_words = distinct.take(indices)
            self._remember(new_words, hashes[indices], *encode(new_words))
        return slots

    def _encode_plain(self, plain_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of plain letters directly with the tokenizer's model, since each is a single pre-token."""
        tokenize = self.encode.tokenizer.model.tokenize
        ids = array("I")
        offsets = [0]
        for word in plain_words.to_numpy(zero_copy_only=False):
            ids.fromlist([token.id for token in tokenize(word.translate(self.letters))])
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets, np.int64)

    def _remember(
        self,
        new_words: pa.Array,
        hashes: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self.known = pa.chunked_array([*self.known.chunks, new_words])
        self.hashes.frombytes(hashes.tobytes())
        self.offsets.frombytes((len(self.ids) + offsets[1:]).tobytes())
        self.ids.frombytes(ids.tobytes())

    def _ids_of(self, slots: np.ndarray) -> pa.ListArray:
        offsets = np.frombuffer(self.offsets, np.int64)
        lengths = offsets[slots + 1] - offsets[slots]
        ids = np.frombuffer(self.ids, ID_TYPE)[
            arrays.concat_ranges(offsets[slots], lengths)
        ]
        return pa.ListArray.from_arrays(arrays.lengths_to_offsets(lengths), ids)
