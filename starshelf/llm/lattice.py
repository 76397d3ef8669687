"""Vectorised forward-backward algorithm over all segmentations of words into vocabulary pieces."""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from starshelf.llm.batches import flatten_bytes

# Approximate maximum number of cells per lattice, with one cell per byte and language.
LATTICE_CELLS = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte strings, where `arcs[i]` is `256 * parent + byte` and leads to node `i + 1`.

    `pieces[i]` is the id of the piece ending at that node, or -1 if there is none.
    """

    size: int
    arcs: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary, appending any missing single bytes so every word can be segmented."""
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        nodes, arcs = {b"": 0}, []
        for piece in pieces:
            for end, byte in enumerate(piece):
                if piece[: end + 1] not in nodes:
                    arcs.append(256 * nodes[piece[:end]] + byte)
                    nodes[piece[: end + 1]] = len(arcs)
        piece_ids = np.full(len(arcs), -1, np.int32)
        piece_ids[[nodes[piece] - 1 for piece in pieces]] = range(len(pieces))
        return cls(len(pieces), np.array(arcs), piece_ids)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken rank file, which has one Base64-encoded piece and its rank per line."""
        lines = Path(path).read_bytes().splitlines()
        pieces = (base64.b64decode(line.partition(b" ")[0]) for line in lines)
        return cls.of([piece for piece in pieces if piece])


class Lattice:
    """Segmentation lattice of all piece matches in a batch of words, each prefixed with a space.

    A node is a byte boundary in a word. A step groups the matches with the same length and the
    same start offset within their words, so it touches each node at most once.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ids = np.arange(len(words))
        lengths = np.diff(offsets)
        byte_to_word = np.repeat(word_ids, lengths)
        self._first = offsets[:-1] + word_ids
        self._last = offsets[1:] + word_ids
        self._word_of_node = np.repeat(word_ids, lengths + 1)

        arcs, steps = pd.Index(vocabulary.arcs), {}
        start = np.arange(len(data))
        end = offsets[1:][byte_to_word]
        node = np.zeros(len(data), np.int64)
        length = 0
        while len(start):
            arc = arcs.get_indexer(256 * node + data[start + length])
            length += 1
            piece = np.where(arc >= 0, vocabulary.pieces[arc], -1)
            match_starts = start[piece >= 0]
            piece = piece[piece >= 0]
            word = byte_to_word[match_starts]
            for offset, rows in _positions_by_value(match_starts - offsets[word]):
                steps[offset, length] = (
                    match_starts[rows] + word[rows],
                    length,
                    piece[rows],
                )
            can_extend = (arc >= 0) & (start + length < end)
            start = start[can_extend]
            end = end[can_extend]
            node = arc[can_extend] + 1
        self._steps = [steps[key] for key in sorted(steps)]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods per word and `log_probs` column, marginalising segmentations."""
        return self._forward(log_probs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by their probability."""
        forward = self._forward(log_probs)
        forward += (np.log(word_counts) - forward[self._last])[self._word_of_node]
        backward = np.full_like(forward, -np.inf)
        backward[self._last] = 0
        counts = np.zeros(len(log_probs))
        for nodes, length, pieces in reversed(self._steps):
            suffix_scores = log_probs[pieces] + backward[nodes + length]
            backward[nodes] = _log_add(backward[nodes], suffix_scores)
            np.add.at(counts, pieces, np.exp(forward[nodes] + suffix_scores))
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((len(self._word_of_node), *log_probs.shape[1:]), -np.inf)
        forward[self._first] = 0
        for nodes, length, pieces in self._steps:
            prefix_scores = forward.take(nodes, axis=0) + log_probs.take(pieces, axis=0)
            forward[nodes + length] = _log_add(
                forward.take(nodes + length, axis=0), prefix_scores
            )
        return forward


def build_lattices(
    words: pa.Array, vocabulary: Vocabulary, num_languages: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    """Yield consecutive slices of `words`, each with a lattice of bounded size."""
    ends = flatten_bytes(words)[1][1:]
    bounds = np.flatnonzero(
        np.diff(ends * num_languages // LATTICE_CELLS, prepend=-1, append=-1)
    )
    for rows in map(slice, bounds[:-1], bounds[1:]):
        yield rows, Lattice(words[rows], vocabulary)


def _log_add(x: np.ndarray, finite_y: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` several times faster using functions that NumPy vectorises."""
    larger = np.maximum(x, finite_y)
    return larger + np.log(
        1 + np.exp(np.maximum(np.minimum(x, finite_y) - larger, -50))
    )


def _positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    groups = np.split(order, np.cumsum(np.bincount(values)))
    return ((value, rows) for value, rows in enumerate(groups) if len(rows))
