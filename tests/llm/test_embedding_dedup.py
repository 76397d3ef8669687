import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starshelf.llm import queries
from starshelf.llm.embedding_dedup import near_duplicate_vectors
from starshelf.llm.subspaces import Grid, build_blocks, rotate, unit_vectors
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_rows, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors, threshold=0.95):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    components = find_connected_components(
        tuple(ids[row].tolist()) for row in adjacency
    )
    component_ids = {
        vec_id: min(component) for component in components for vec_id in component
    }
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), strict=True)
    return [
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in degrees
    ]


@pytest.mark.usefixtures("salted")
@pytest.mark.parametrize(("dimension", "threshold"), [(64, 0.95), (11, 0.9)])
def test_matches_brute_force(spark, dimension, threshold):
    rng = np.random.default_rng(dimension)
    base_vectors = rng.normal(size=(200, dimension))
    noise = rng.normal(size=(700, dimension)) * math.tan(math.acos(threshold))
    # Cover pairs on both sides of the threshold, a dense multi-tile cluster, and exact duplicates.
    borderline = np.tile(base_vectors, (2, 1)) + noise[:400]
    dense_cluster = base_vectors[0] + noise[400:] / 30
    vectors = np.vstack(
        [
            base_vectors,
            borderline,
            dense_cluster,
            base_vectors[:5].repeat(8, axis=0),
            base_vectors[5:9] * 3,
        ]
    )
    ids = rng.permutation(len(vectors)) - 100
    vectors_df = table(spark, zip(ids.tolist(), vectors.tolist(), strict=True), SCHEMA)
    result_df = near_duplicate_vectors(vectors_df, threshold, cell_vectors=30)
    assert_rows(result_df, brute_force(ids, vectors, threshold))


def test_grid_prunes_most_candidate_pairs():
    normalized = unit_vectors(np.random.default_rng(0).normal(size=(20_000, 64)))
    rotated = rotate(normalized)
    assert np.allclose(
        rotated[:50] @ rotated[:50].T, normalized[:50] @ normalized[:50].T
    )
    grid = Grid(256, rotated.mean(axis=0), rotated.std(axis=0))
    _, cells, is_home_cell = grid.place(rotated, build_blocks(64, 8, 0.95)[0])
    assert is_home_cell.sum() == len(normalized)
    assert (
        np.bincount(cells, is_home_cell) @ np.bincount(cells)
        < 0.15 * len(normalized) ** 2 / 2
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    duplicates = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    singletons = [
        *enumerate(invalid_vectors),
        (23, [-1.0, -1.0]),
        (24, [1.0, 1.0, 0.0]),
        (25, [1.0]),
    ]
    singletons += [(26, [1.0] * 2_000), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        table(spark, duplicates + singletons, SCHEMA),
        "n_links",
        "node",
        "usable",
        "kept",
    )
    expected = [(vec_id, 2, 20, vec_id == 20) for vec_id, _ in duplicates] + [
        (vec_id, 0, vec_id, True) for vec_id, _ in singletons
    ]
    assert_rows(near_duplicate_vectors(vectors_df), expected)
    assert_rows(near_duplicate_vectors(table(spark, [], SCHEMA)), [])


def test_query_matches_brute_force_on_sample_vectors(spark, large_data_dir):
    embeddings = pq.read_table(f"{large_data_dir}/embeddings.parquet")
    expected = brute_force(
        embeddings["vec_id"].to_numpy(), np.array(embeddings["embedding"].to_pylist())
    )
    assert_rows(queries.similar_vector_groups(spark, large_data_dir), expected)
