import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starshelf.llm import queries
from starshelf.llm.minhash import MinHash
from starshelf.llm.near_dedup import drop_near_duplicates, near_duplicates
from starshelf.llm.tiles import assign_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    query_documents,
    jaccard,
    random_words,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, find_connected_components


def brute_force(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {n: n for n in shingle_sets} | {
        n: min(component)
        for component in find_connected_components(edges)
        for n in component
    }
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n, _ in rows
    ]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.random()}"
    return edited


@pytest.mark.usefixtures("salted")
def test_transitive_clusters_match_brute_force(spark):
    rng, texts = random.Random(6), []
    # Each text is an edit of an earlier one, so many edges bypass the cluster's center.
    for seed, size in enumerate([150, 40, 10, 3, 2]):
        cluster = [random_words(seed, 160)]
        while len(cluster) < size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 4))
            )
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS * 2, "TWO\twords ", "émile émile émile"], start=-9
        )
    )
    result_df = near_duplicates(
        make_corpus_df(spark, rows), MinHash(0.85), tile_shingles=15_000
    )
    assert_rows(result_df, brute_force(rows, 85))


def test_applies_exact_threshold_to_full_texts(spark):
    at_threshold = random_words(1, 104)
    below_threshold = random_words(2, 105)
    long_doc = random_words(3, 100_000)
    texts = [
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:89],
        long_doc,
        long_doc[9:],
        long_doc + random_words(4, 30_000),
    ]
    result_df = near_duplicates(
        make_corpus_df(spark, enumerate(map(" ".join, texts))), MinHash(0.85)
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_deduplication_preserves_columns_and_edge_case_rows(spark):
    retained_rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*retained_rows, (2, "SAME"), (2, "SAME")]),
        "kept",
        "signature",
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, "mine", "mine", "mine") for row in retained_rows],
    )


def test_empty_corpus(spark):
    assert_rows(near_duplicates(make_corpus_df(spark, [])), [])


def test_minhash_similarity_estimate_is_unbiased():
    minhash, errors = MinHash(), []
    for seed in range(200):
        words = random_words(seed, 100)
        texts = [
            " ".join(words),
            " ".join(apply_random_edits(random.Random(seed), words, seed // 2)),
        ]
        signature_a, signature_b = map(
            minhash.signature, minhash.shingle_sets(pa.array(texts))
        )
        errors.append(
            minhash.estimate(signature_a ^ signature_b) - jaccard(*map(shingles, texts))
        )
    assert abs(mean(errors)) < 0.002 and max(map(abs, errors)) < 0.08


def test_each_pair_with_active_row_is_in_exactly_one_bounded_tile(spark):
    rows = [(n % 40 == 0, n, n % 3 == 0) for n in range(200)]
    nodes_df = table(spark, rows, "bucket boolean, node long, active boolean")
    tiles = defaultdict(lambda: ([], []))
    for row in assign_tiles(nodes_df, ["bucket"], "node", F.lit(1), 20).collect():
        for side, is_on_side in zip(
            tiles[row["bucket"], row["tile"]], row[-2:], strict=True
        ):
            side += [row["node"]] * is_on_side
    pair_counts = Counter(
        (a, b) for left, right in tiles.values() for a in left for b in right
    )
    assert pair_counts == {
        (a[1], b[1]): 1 for a in rows for b in rows if a[2] and a[0] == b[0]
    }
    assert max(len(side) for tile in tiles.values() for side in tile) <= 40


def test_query_matches_sql_on_sample_documents(spark, data_dir):
    expected = query_documents(data_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_rows(queries.near_duplicate_groups(spark, data_dir), expected)
