"""Tokenize batches of texts into words and word shingles within a task.

Each batch is dictionary-encoded as its distinct words plus one code per occurrence, so expensive per-word
operations run once per batch. Null texts are treated as empty.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import compute as pc

from sluiceway.llm import arrays

# Processing a batch uses roughly 30 times its size in memory.
BATCH_BYTES = 2 * 2**20
# All other code points are unassigned or for private use.
ASSIGNED_PLANES = (range(0x40000), range(0xE0000, 0xE1000))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        byte_offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(arrays.run_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)
    # The worker process is reused, and the Arrow and NumPy allocators cannot use each other's retained memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` consists of the words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each `size`-word shingle in text order, and the per-text offsets.

        A text with fewer than `size` words yields one shingle of all its words. A text with no words yields none.
        """
        lengths = np.diff(self.offsets)
        padded = np.insert(
            self.hashes()[self.codes], np.repeat(self.offsets[1:], size - 1), 0
        )
        rolling_hashes = padded[: len(padded) - size + 1].copy()
        for shift in range(1, size):
            rolling_hashes *= arrays.HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(lengths - size + 1, lengths > 0)
        starts = self.offsets[:-1] + (size - 1) * np.arange(len(lengths))
        return arrays.mix64(
            rolling_hashes[arrays.concat_ranges(starts, counts)]
        ), arrays.lengths_to_offsets(counts)

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingles`, but sort and deduplicate the hashes within each text."""
        hashes, offsets = self.shingles(size)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = arrays.is_run_start(hashes)
        is_first[offsets[offsets < len(hashes)]] = True
        return hashes[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Like `tokenize_on_whitespace`, but also return a 64-bit hash of each distinct word.

    This is faster because it compares only the hashes.
    """
    data, offsets = arrays.from_binary(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " "), np.uint8
    )
    # Every text now starts with a space, so runs alternate between whitespace and words.
    runs = arrays.run_offsets(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    starts = runs[1:-1:2].copy()
    codes, hashes = pd.factorize(
        arrays.hashed(data, starts, runs[2::2] - starts).view(np.int64)
    )
    first_occurrences = np.flatnonzero(
        arrays.is_run_start(np.maximum.accumulate(codes))
    )
    distinct = (
        arrays.to_binary(data, runs).take(2 * first_occurrences + 1).view(pa.string())
    )
    return TokenizedTexts(distinct, codes, np.searchsorted(starts, offsets)), hashes


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, and the per-text offsets."""
    texts = texts.fill_null("")
    decoded = str(arrays.from_binary(texts, np.uint8)[0], "utf-8")
    return np.frombuffer(
        decoded.encode("utf-32-le"), np.uint32
    ), arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def tokenize_by_char_class(
    code_points: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return runs of the same non-zero character class as UTF-32 tokens, and their start indices in `code_points`."""
    is_start = arrays.is_run_start(classes)
    is_start[offsets[offsets < len(code_points)]] = True
    starts = np.flatnonzero(is_start)
    is_word = classes[starts] != 0
    encoded = (
        arrays.to_binary(code_points, np.append(starts, len(code_points)))
        .filter(is_word)
        .dictionary_encode()
    )
    starts = starts[is_word]
    return (
        TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        ),
        starts,
    )


class UnicodeCategories:
    """The Unicode general category (such as `Lu`) of every code point, used to build lookup tables."""

    def __init__(self):
        self._names = np.full(sys.maxunicode + 1, "Cn")
        for code_points in ASSIGNED_PLANES:
            self._names[code_points.start : code_points.stop] = list(
                map(unicodedata.category, map(chr, code_points))
            )

    def among(self, *prefixes: str) -> np.ndarray:
        """Return a boolean mask of the code points whose category starts with any of the prefixes."""
        return np.any(
            [np.strings.startswith(self._names, prefix) for prefix in prefixes], axis=0
        )

    def lower_case_table(self) -> np.ndarray:
        """Build the lookup table for `lowercase_code_points`, covering code points up to the last capital letter."""
        capitals = np.flatnonzero(self.among("Lu", "Lt"))
        table = np.arange(capitals[-1] + 1, dtype=np.uint32)
        table[capitals] = [ord(chr(code_point).lower()[0]) for code_point in capitals]
        return table


def lowercase_code_points(code_points: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.where(
        code_points < len(table), table.take(code_points, mode="clip"), code_points
    )
