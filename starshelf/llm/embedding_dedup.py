"""Find near-duplicate embeddings, such as those of paraphrases, by cosine similarity.

Unit vectors with cosine similarity of at least `t` have a squared distance of at most `2 - 2t`.
If that distance budget is split across coordinate blocks in proportion to their sizes, the
pigeonhole principle puts every such pair within budget in at least one block. A range join in each
low-dimensional block therefore finds every match, and an exact cosine check removes the false
positives. Vectors are rotated first to balance the blocks.

Identical vectors are deduplicated up front. Pairs are only materialized inside tasks, which emit a
link count and one connecting edge per vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import as_matrix, use_small_batches
from starshelf.llm.subspaces import Block, Grid, build_blocks, rotate, unit_vectors
from starshelf.llm.tiles import Tile, assign_tiles
from starshelf.operators.components import smallest_reachable
from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize

# Target number of vectors per grid cell. Each side of a tile holds several times this many.
VECTORS_PER_CELL = 4_096

_CELLS_PER_TILE = 8
_SWEEP_BATCH_SIZE = 128
_ROTATION_BATCH_SIZE = 1_024
_CELL_COLUMNS = ["dimension", "block", "cell"]
_HASH_COLUMNS = ["hash_high", "hash_low"]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_size: int = 8,
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two vectors are linked if the cosine similarity of their `embedding` is at least `threshold`;
    there are no false negatives. Each connected component uses its smallest id as `component_id`,
    and that vector is marked as `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. A row with a null `vec_id` has no links,
    is kept and has a null `component_id`. Duplicate rows count as one vector and all get the same
    result. Empty input returns no rows, and other columns are ignored.
    """
    if not -1 < threshold < 1 or block_size < 1:
        raise ValueError(
            "the threshold must lie between -1 and 1, and blocks cannot be empty"
        )
    use_small_batches(vectors.sparkSession)
    vec_id = F.col("vec_id")
    embedding = F.col("embedding")
    hash_cols = [
        F.xxhash64(F.lit(name), embedding).alias(name) for name in _HASH_COLUMNS
    ]
    is_usable = (vec_id.isNotNull() & _is_finite_nonzero(embedding)).alias("usable")
    hashed = vectors.select(vec_id.cast("long"), "embedding", is_usable, *hash_cols)
    deduped = hashed.where("usable").groupBy("embedding", *_HASH_COLUMNS)
    deduped = materialize(
        deduped.agg(
            F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")
        )
    )

    cells = _assign_to_cells(
        deduped, _fit_grids(deduped, cell_vectors), block_size, threshold
    )
    tiles = assign_tiles(
        cells, _CELL_COLUMNS, "node", F.lit(1), _CELLS_PER_TILE * cell_vectors
    )
    matches = tiles.groupBy(*_CELL_COLUMNS, "tile").applyInArrow(
        lambda tile: _join_tile(tile, block_size, threshold),
        "node long, root long, links long",
    )
    matches = materialize(matches)

    edges = (
        matches.where(F.col("node") != F.col("root")).select("node", "root").distinct()
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    stats = deduped.join(link_counts, "node", "left").join(
        smallest_reachable(edges), "node", "left"
    )
    stats = stats.select(
        F.lit(True).alias("usable"),
        *_HASH_COLUMNS,
        (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        F.coalesce("smallest", "node").alias("smallest"),
    ).where(F.col("links") > 0)

    component_id = F.coalesce("smallest", "vec_id")
    return lookup_join(
        hashed.drop("embedding"), stats, ["usable", *_HASH_COLUMNS], "left"
    ).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vector.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)


def _rotated_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their rotated unit vectors in small batches grouped by dimension."""
    lengths = vectors.value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        indices = np.flatnonzero(lengths == dimension)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / _ROTATION_BATCH_SIZE)
        ):
            yield rows, rotate(unit_vectors(as_matrix(vectors.take(rows))))


def _fit_grids(deduped: DataFrame, cell_vectors: int) -> dict[int, Grid]:
    """Fit one grid per vector dimension from the moments of the rotated coordinates."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rotated in _rotated_by_dimension(batch["embedding"]):
                count, dimension = rotated.shape
                yield pa.record_batch(
                    {
                        "dimension": np.full(dimension, dimension),
                        "column": np.arange(dimension),
                        "n": np.full(dimension, count),
                        "sum": rotated.sum(axis=0),
                        "squares": (rotated**2).sum(axis=0),
                    }
                )

    schema = "dimension long, column long, n long, sum double, squares double"
    sums = (
        deduped.select("embedding")
        .mapInArrow(compute_moments, schema)
        .groupBy("dimension", "column")
    )
    sums = sums.agg(
        *(F.sum(name).alias(name) for name in ("n", "sum", "squares"))
    ).toArrow()
    grids = {}
    for dimension, group in sums.sort_by("column").to_pandas().groupby("dimension"):
        count = group["n"].iloc[0]
        means = group["sum"].to_numpy() / count
        stddevs = np.sqrt(np.maximum(group["squares"].to_numpy() / count - means**2, 0))
        grids[dimension] = Grid(math.ceil(count / cell_vectors), means, stddevs)
    return grids


def _assign_to_cells(
    deduped: DataFrame, grids: dict[int, Grid], block_size: int, threshold: float
) -> DataFrame:
    """Replicate each vector to its candidate cells in every block; `active` marks its home cell."""

    @F.arrow_udf("array<struct<block: int, cell: long, active: boolean>>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        parts = []
        for indices, rotated in _rotated_by_dimension(vectors):
            dimension = rotated.shape[1]
            for block_id, block in enumerate(
                build_blocks(dimension, block_size, threshold)
            ):
                rows, cells, is_home_cell = grids[dimension].place(rotated, block)
                block_ids = np.full(len(rows), block_id, np.int32)
                parts.append((indices[rows], block_ids, cells, is_home_cell))
        vector_indices, *columns = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(vector_indices, kind="stable")
        entries = pa.StructArray.from_arrays(columns, ["block", "cell", "active"]).take(
            order
        )
        offsets = np.searchsorted(vector_indices[order], np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(offsets, entries)

    assigned = materialize(
        deduped.drop(*_HASH_COLUMNS).withColumn("places", find_cells("embedding"))
    )
    dimension = F.size("embedding").alias("dimension")
    return assigned.select("node", "copies", "embedding", dimension, F.inline("places"))


def _join_tile(rows: pa.Table, block_size: int, threshold: float) -> pa.Table:
    """Return each linked `node` in a tile with its local `links` count and component `root`."""
    tile = Tile(rows, "node", "node")
    normalized = unit_vectors(as_matrix(rows["embedding"]))
    rotated = rotate(normalized)
    copies = rows["copies"].to_numpy()
    *prev_blocks, block = build_blocks(normalized.shape[1], block_size, threshold)[
        : rows["block"][0].as_py() + 1
    ]

    link_counts = np.zeros(len(normalized), np.int64)
    for left, right in _iter_sweep_batches(tile, rotated, block):
        left, right, pairs = _trim_pair_matrix(
            left, right, block.are_close(rotated[left], rotated[right])
        )
        pairs &= tile.owns(left[:, None], right) & (
            normalized[left] @ normalized[right].T >= threshold
        )
        # To avoid double counting, count each link only in the first block that finds it.
        for prev_block in prev_blocks:
            left, right, pairs = _trim_pair_matrix(left, right, pairs)
            pairs &= ~prev_block.are_close(rotated[left], rotated[right])
        left, right, pairs = _trim_pair_matrix(left, right, pairs)
        link_counts[left] += pairs @ copies[right]
        link_counts[right] += copies[left] @ pairs
        for row, match_mask in zip(left, pairs, strict=True):
            tile.connect(row, right[match_mask])
    return pa.table(
        {"node": rows["node"], "root": tile.groups, "links": link_counts}
    ).filter(link_counts > 0)


def _iter_sweep_batches(
    tile: Tile, rotated: np.ndarray, block: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left rows with the right rows in range on the block's last coordinate."""
    values = rotated[:, block.columns.stop - 1]
    radius = math.sqrt(block.budget)
    left, right = (side[np.argsort(values[side])] for side in (tile.left, tile.right))
    sorted_values = values[right]
    for start in range(0, len(left), _SWEEP_BATCH_SIZE):
        left_batch = left[start : start + _SWEEP_BATCH_SIZE]
        low = np.searchsorted(sorted_values, values[left_batch[0]] - radius, "left")
        high = np.searchsorted(sorted_values, values[left_batch[-1]] + radius, "right")
        yield left_batch, right[low:high]


def _trim_pair_matrix(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop rows and columns with no matches from a pair matrix and its index arrays."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return left[row_mask], right[column_mask], pairs[np.ix_(row_mask, column_mask)]
