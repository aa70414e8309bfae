"""One-permutation MinHash document fingerprints, as column expressions that need no shuffle or Python UDF.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own probe sequence
(optimal densification; Shrivastava, 2017). Only a few low bits of each bin are stored, and the similarity
estimate corrects for the resulting random collisions (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sluiceway.errors import ConfigurationError
from sluiceway.functions.columns import ColumnOrName, column, given

# Number of sequential probes for an empty bin before falling back to ranking the non-empty bins by hash.
DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Compute fingerprints of `bins * bits` bits from lowercased shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ConfigurationError(
                "bins must be a power of two from 64 on, and bits one of 1, 2, 4, 8 and 16"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text, regardless of length, as a non-null array of 64-bit integers.

        A text with fewer words than a shingle is treated as a single shingle. Null, empty and blank texts share
        one fingerprint. The result depends only on the text, so identical texts have identical fingerprints.
        """
        minima = self._bin_minima(self._shingle_hashes(column(text)))
        return given(given(minima, self._densified), self._packed)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatched_bins(xor_word: Column) -> Column:
            mismatch_bits = reduce(
                Column.bitwiseOR,
                [shiftrightunsigned(xor_word, bit) for bit in range(self.bits)],
            )
            return bit_count(mismatch_bits.bitwiseAND(_signed_literal(low_bit_mask)))

        xor_words = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatched_bins(word)
        )
        expected_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        return given(
            1 - mismatches / expected_if_disjoint,
            lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
        )

    @property
    def _bits_within_bin(self) -> int:
        return 65 - self.bins.bit_length()

    def _is_filled(self, min_hash: Column) -> Column:
        empty_sentinel = 2**self._bits_within_bin - 1
        return min_hash.bitwiseAND(empty_sentinel) != empty_sentinel

    def _bin(self, value: Column) -> Column:
        return shiftright(value, self._bits_within_bin)

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: xxhash64(*[get(word_hashes, start + i) for i in offsets]),
            )

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        return given(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin. Each bin's maximum value is added as a sentinel meaning "empty"."""
        sentinels = [
            ((bin_id + 1) << self._bits_within_bin) - 1
            for bin_id in range(-self.bins // 2, self.bins // 2)
        ]
        with_sentinels = concat(
            hashes,
            expr(f"array({', '.join(f'{sentinel}L' for sentinel in sentinels)})"),
        )

        def take_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda value, i: ~self._bin(value).eqNullSafe(
                    self._bin(get(ordered, i - 1))
                ),
            )

        return given(sort_array(with_sentinels), take_first_per_bin)

    def _densified(self, minima: Column) -> Column:
        def densify_bin(bin_idx: Column, filled_bins: Column) -> Column:
            def probe(attempt: int) -> Column:
                candidate = minima[pmod(F.hash(bin_idx, lit(attempt)), lit(self.bins))]
                return when(self._is_filled(candidate), candidate)

            ranked = transform(
                filled_bins,
                lambda value: array(xxhash64(bin_idx, self._bin(value)), value),
            )
            source_hash = coalesce(
                *map(probe, range(DIRECT_PROBES)), array_min(ranked)[1]
            )
            # Rehash with the bin index to avoid correlated collisions among bins filled from the same source.
            return xxhash64(source_hash, bin_idx)

        def fill_empty_bins(filled_bins: Column) -> Column:
            return transform(
                minima,
                lambda value, i: when(self._is_filled(value), value).otherwise(
                    densify_bin(i, filled_bins)
                ),
            )

        return given(
            F.filter(minima, lambda value: self._is_filled(value)), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(start: Column) -> Column:
            return aggregate(
                sequence(start, start + (bins_per_word - 1)),
                lit(0).cast("bigint"),
                lambda acc, i: shiftleft(acc, self.bits).bitwiseOR(
                    values[i].bitwiseAND(2**self.bits - 1)
                ),
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
        )


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _signed_literal(bits: int) -> Column:
    return lit(bits - 2**64 if bits >= 2**63 else bits).cast("bigint")
