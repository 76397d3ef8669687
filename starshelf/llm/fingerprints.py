"""Compact text fingerprints for estimating pairwise Jaccard similarity.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the high
bits of the hash select a bin, and each bin keeps its minimum hash. An empty bin is filled from the
first non-empty bin in its own probe sequence (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017). Only the lowest bits of each bin are stored.

Fingerprinting uses only column expressions, so it requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.expressions import WORD_PATTERN, bind, text_or_empty

# Number of random probes per empty bin before falling back to ranking all non-empty bins.
RANDOM_PROBES = 12

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of `bins * bits` bits, comparable only if their settings match."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"bins must be a power of two from {_WORD_BITS} on, not {self.bins}"
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and shingle_words at least 1"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the text's fingerprint as a hex string, ignoring case and spacing.

        Text shorter than one shingle, including null or empty text, counts as a single shingle.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        steps = (self._sorted_hashes, self._minima, self._densified, self._packed)
        return reduce(bind, steps, words)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate is corrected for collisions: bins with different minima have the same stored
        bits with probability `2 ** -bits`. Returns null if either fingerprint is null.
        """
        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(_WORD_DIGITS)
        )

        def xor(pair: Column) -> Column:
            return F.transform(
                starts,
                lambda pos: _extract_word(pair[0], pos).bitwiseXOR(
                    _extract_word(pair[1], pos)
                ),
            )

        xor_words = bind(F.array(left, right), xor)
        mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, word: acc + self._nonzero(word)
        )
        collision_prob = 2.0**-self.bits
        corrected = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        return bind(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    @property
    def _value_bits(self) -> int:
        """Number of hash bits remaining after the high bits that select the bin."""
        return 65 - self.bins.bit_length()

    def _sorted_hashes(self, words: Column) -> Column:
        """Return sorted shingle hashes plus a max-value sentinel per bin, so empty bins appear."""
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        offsets = range(self.shingle_words)
        hashes = F.transform(
            starts, lambda pos: F.xxhash64(*(F.get(words, pos + i) for i in offsets))
        )
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1)
        )
        bin_width = 1 << self._value_bits
        sentinels = F.transform(
            bin_ids, lambda bin_id: bin_id * bin_width + (bin_width - 1)
        )
        return F.sort_array(F.concat(hashes, sentinels))

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin in order, with null for empty bins."""

        def is_first_in_bin(value: Column, pos: Column) -> Column:
            prev_bin = F.shiftright(F.get(hashes, pos - 1), self._value_bits)
            return ~F.shiftright(value, self._value_bits).eqNullSafe(prev_bin)

        sentinel = (1 << self._value_bits) - 1
        minima = F.filter(hashes, is_first_in_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(sentinel) != sentinel, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in a probe order shared by all texts."""

        def rank(bin_id: Column, source_hash: Column) -> Column:
            return F.xxhash64(bin_id, F.shiftright(source_hash, self._value_bits))

        def fill_bin(bin_id: Column, non_empty: Column) -> Column:
            probes = [
                minima[F.hash(bin_id, F.lit(attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(RANDOM_PROBES)
            ]
            ranks = F.transform(
                non_empty, lambda source_hash: rank(bin_id, source_hash)
            )
            min_pos = bind(
                ranks, lambda bound: F.array_position(bound, F.array_min(bound))
            )
            # Rehash so that bins filled from the same value do not have correlated collisions.
            return F.xxhash64(
                F.coalesce(*probes, non_empty[min_pos.cast("int") - 1]), bin_id
            )

        return bind(
            F.array_compact(minima),
            lambda non_empty: F.transform(
                minima, lambda x, i: F.coalesce(x, fill_bin(i, non_empty))
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def pack_word(start: Column) -> Column:
            fields = (
                F.shiftleft(values[start + offset].bitwiseAND(mask), offset * self.bits)
                for offset in range(bins_per_word)
            )
            return F.lpad(F.hex(sum(fields)), _WORD_DIGITS, "0")

        starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word))
        return F.lower(F.array_join(F.transform(starts, pack_word), ""))

    def _nonzero(self, word: Column) -> Column:
        """Count the nonzero bins in a packed word."""
        folded = word
        for shift in range(1, self.bits):
            folded = folded.bitwiseOR(F.shiftright(word, shift))
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))
        return F.bit_count(folded.bitwiseAND(low_bit_mask))


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column computed from the full, untruncated `text`.

    Null, empty and blank texts get the same fingerprint. Rows are processed independently, so
    duplicates are preserved, nulls in other columns have no effect and empty input returns no rows.
    An existing `fingerprint` column is overwritten; other columns pass through.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(text_or_empty()))


def _extract_word(fingerprint: Column, start: Column) -> Column:
    return F.conv(F.substring(fingerprint, start, _WORD_DIGITS), 16, 10).cast("long")
