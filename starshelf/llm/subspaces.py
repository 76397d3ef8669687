"""Geometry helpers for the subspace join: vector rotation, subspace blocks and per-block grids."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Added to distance budgets so rounding errors can cause false positives but never false negatives.
_ROUNDING_TOLERANCE = 1e-9


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in float64, rescaling first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed orthogonal transform that spreads energy evenly across dimensions.

    Alternates random sign flips with the Hartley transform, so no rotation matrix is needed.
    """
    for signs in np.random.RandomState(0).choice([-1.0, 1.0], (2, vectors.shape[1])):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


@dataclass(frozen=True)
class Block:
    """A slice of the rotated dimensions and its share of the squared-distance budget."""

    columns: slice
    budget: float

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a Boolean matrix marking the left/right pairs within this block's budget."""
        left = left[:, self.columns]
        right = right[:, self.columns]
        # Append two columns so a single matrix product also accounts for both squared norms.
        left = np.column_stack(
            [left, self.budget - (left**2).sum(axis=1), np.ones(len(left))]
        )
        right = np.column_stack(
            [2 * right, np.ones(len(right)), -(right**2).sum(axis=1)]
        )
        return left @ right.T >= 0


def build_blocks(dimension: int, block_size: int, threshold: float) -> list[Block]:
    """Split dimensions into blocks, allocating the cosine threshold's squared distance by size."""
    budget_per_dim = (2 - 2 * threshold + _ROUNDING_TOLERANCE) / dimension
    starts = range(0, dimension, block_size)
    ends = [*starts[1:], dimension]
    return [
        Block(slice(a, b), (b - a) * budget_per_dim)
        for a, b in zip(starts, ends, strict=True)
    ]


@dataclass(frozen=True)
class Grid:
    """A grid of about `cells` balanced cells per block, from per-dimension mean and stddev."""

    cells: int
    means: np.ndarray
    deviations: np.ndarray

    def place(
        self, rotated: np.ndarray, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign vectors to cells, returning row indices, cell IDs and home-cell flags.

        Each vector is assigned to its home cell and replicated to every higher-numbered cell within
        the block's budget. For any close pair, one vector thus appears in the other's home cell.
        """
        rows = np.arange(len(rotated))
        home_cells = np.zeros(len(rotated), np.int64)
        cells = home_cells.copy()
        sq_dist = np.zeros(len(rotated))
        for column, bin_edges in self._cuts(block):
            values = rotated[:, [column]]
            lows = np.append(-np.inf, bin_edges)
            highs = np.append(bin_edges, np.inf)
            axis_sq_dist = np.maximum(np.maximum(lows - values, values - highs), 0) ** 2
            cum_sq_dist = sq_dist[:, None] + axis_sq_dist[rows]
            idx, bins = np.nonzero(cum_sq_dist <= block.budget + _ROUNDING_TOLERANCE)
            rows = rows[idx]
            cells = cells[idx] * len(lows) + bins
            sq_dist = cum_sq_dist[idx, bins]
            home_cells = home_cells * len(lows) + np.searchsorted(
                bin_edges, values[:, 0]
            )
        rows, cells = rows[cells >= home_cells[rows]], cells[cells >= home_cells[rows]]
        return rows, cells, cells == home_cells[rows]

    def _cuts(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        columns = range(block.columns.start, block.columns.stop)
        bins_per_dim = [1] * len(columns)
        while math.prod(bins_per_dim) < self.cells:
            bins_per_dim[bins_per_dim.index(min(bins_per_dim))] += 1
        for column, n_bins in zip(columns, bins_per_dim, strict=True):
            if n_bins > 1:
                quantiles = np.array(
                    [NormalDist().inv_cdf(i / n_bins) for i in range(1, n_bins)]
                )
                yield column, self.means[column] + self.deviations[column] * quantiles
