"""Run pairwise comparisons per bucket inside tasks, without materializing the pairs.

Only pairs with at least one `active` row are compared. Large buckets are split into tiles, each
with a bounded subset of the active rows on the left and a bounded subset of all rows on the right.
Each eligible pair is compared in exactly one tile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.operators.joins import lookup_join


def assign_tiles(
    rows: DataFrame,
    bucket_cols: Sequence[str],
    node: str,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Replicate each row to its tiles within the bucket, adding `tile`, `on_left` and `on_right`.

    `node` is the ID column. The total weight per tile side is capped at roughly `capacity`; a
    bucket within that limit is one tile. `rows` is evaluated twice, so keep it cheap to compute.
    """
    is_active = F.col("active")
    split_counts = rows.groupBy(*bucket_cols).agg(
        F.ceil(F.sum(F.when(is_active, weight)) / capacity).alias("lefts"),
        F.ceil(F.sum(weight) / capacity).alias("rights"),
    )
    with_splits = lookup_join(
        rows, split_counts.filter(F.col("rights") > 1), bucket_cols, "left"
    )
    with_splits = with_splits.fillna({"lefts": 1, "rights": 1})

    n_left = F.col("lefts")
    n_right = F.col("rights")
    tile = F.col("tile")
    left_split = F.pmod(F.xxhash64(node), n_left)
    right_split = F.pmod(F.xxhash64(node), n_right)
    right_tiles = F.sequence(right_split, n_left * n_right - 1, n_right)
    left_tiles = F.sequence(left_split * n_right, (left_split + 1) * n_right - 1)
    tiles = F.when(is_active, F.array_union(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    return with_splits.withColumn("tile", F.explode(tiles)).select(
        *rows.columns,
        "tile",
        (is_active & (F.floor(tile / n_right) == left_split)).alias("on_left"),
        (tile % n_right == right_split).alias("on_right"),
    )


class Tile:
    """The row indices of one tile and the connected components found so far."""

    def __init__(self, rows: pa.Table, node: str, group: str) -> None:
        self.left = np.flatnonzero(rows["on_left"].to_numpy())
        self.right = np.flatnonzero(rows["on_right"].to_numpy())
        self.groups = rows[group].to_numpy().copy()
        self._nodes = rows[node].to_numpy()
        self._active = rows["active"].to_numpy()

    def owns(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs in canonical order, as two active rows appear in both orders."""
        return ~self._active[right] | (self._nodes[left] < self._nodes[right])

    def connect(self, row: int, neighbours: np.ndarray) -> None:
        """Merge the components of `neighbours` into the component of `row`."""
        other_groups = self.groups[neighbours]
        other_groups = other_groups[other_groups != self.groups[row]]
        if len(other_groups):
            self.groups[np.isin(self.groups, other_groups)] = self.groups[row]
