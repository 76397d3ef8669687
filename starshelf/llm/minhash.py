"""Compute shingle sets and b-bit MinHash signatures (Li and König, 2010) for batches of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Keep the lowest 8 bits of each min-hash. Eight of them pack into a 64-bit word, or one LSH band.
BITS_PER_HASH = 8
HASHES_PER_BAND = 64 // BITS_PER_HASH
# Prune pairs whose estimated similarity is this many standard deviations below the threshold.
NUM_STDDEVS = 5

_LOW_BITS_MASK = np.uint64(sum(1 << offset for offset in range(0, 64, BITS_PER_HASH)))
# 2 ** 64 divided by the golden ratio, an odd number whose multiples are well distributed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature operations for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. The number of bands is chosen so that a pair at the
    threshold shares no band with probability `miss_rate`; this falls steeply as similarity rises.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "need a threshold from 0.5 to 1, a miss rate and at least one word"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands (64-bit words) in a signature."""
        band_miss_prob = max(1 - self.threshold**HASHES_PER_BAND, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_prob))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

        Words are split on ASCII whitespace. A text with fewer than `shingle_words` words yields a
        single shingle, and a text with no words yields none.
        """
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = tokenized.flatten().cast(pa.large_binary())
        text_indices = tokenized.value_parent_indices()
        is_word = pc.greater(pc.binary_length(words), 0)
        words = words.filter(is_word).dictionary_encode()
        text_indices = text_indices.filter(is_word).to_numpy()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that shingles do not cross text boundaries.
        padding = self.shingle_words - 1
        padded = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words)) + padding * text_indices] = word_hashes[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = _mix_bits(shingles + padded[offset : offset + len(shingles)])

        lengths = np.bincount(text_indices, minlength=len(texts))
        starts = np.cumsum(lengths + padding) - (lengths + padding)
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low bits of each permutation's min-hash, packed into one word per band."""
        min_hashes = np.full(
            len(self._permutations), np.iinfo(np.uint32).max, np.uint32
        )
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._permutations
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Mix before truncating, since a product's low bits depend on only a few shingle bits.
        return _mix_bits(min_hashes.astype(np.uint64)).astype(np.uint8).view(np.int64)

    def estimate(self, signature_xor: np.ndarray) -> np.ndarray:
        """Estimate each pair's similarity from its signature XOR, correcting for collisions."""
        folded = signature_xor.view(np.uint64)
        shift = BITS_PER_HASH
        while shift := shift // 2:
            folded = folded | (folded >> np.uint64(shift))
        mismatches = np.bitwise_count(folded & _LOW_BITS_MASK).sum(axis=-1)
        collision_prob = 2.0**-BITS_PER_HASH
        return (1 - mismatches / (HASHES_PER_BAND * self.bands) - collision_prob) / (
            1 - collision_prob
        )

    def is_plausible(self, signature_xor: np.ndarray) -> np.ndarray:
        """Return whether each pair could meet the threshold, allowing for estimation error."""
        stddev = math.sqrt(
            self.threshold * (1 - self.threshold) / (HASHES_PER_BAND * self.bands)
        )
        return self.estimate(signature_xor) >= self.threshold - NUM_STDDEVS * stddev

    def is_link(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity meets the threshold, using integer math."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator * intersection_sizes >= ratio.numerator * union_sizes

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = np.arange(1, HASHES_PER_BAND * self.bands + 1, dtype=np.uint64)
        return _mix_bits(_mix_bits(seeds)).astype(np.uint32) | np.uint32(1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
