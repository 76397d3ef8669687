"""Compare the graph algorithms with brute-force results on graphs that exercise special cases."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from starshelf.graph.also_reviewed import also_reviewed_products
from starshelf.graph.editions import edition_groups
from tests.support import assert_rows, make_df, find_connected_components


def random_pairs(seed, num_reviewers, num_products, max_degree):
    rng = random.Random(seed)
    return [
        (f"r{reviewer}", f"p{product}")
        for reviewer in range(num_reviewers)
        for product in rng.sample(
            range(num_products), rng.choice([1, 2, 3, rng.randint(1, max_degree)])
        )
    ]


def random_dense_pairs(num_reviewers, num_products, fraction):
    """Pair each reviewer with an independently sampled fraction of the products."""
    rng = random.Random(7)
    sample_size = round(fraction * num_products)
    samples = (
        rng.sample(range(num_products), sample_size) for _ in range(num_reviewers)
    )
    return [
        (f"r{reviewer}", f"p{product}")
        for reviewer, sample in enumerate(samples)
        for product in sample
    ]


def make_reviews_df(spark, pairs):
    defaults = {"unix_review_time": 1, "review_text": "Fine."}
    return make_df(
        spark,
        [
            {"reviewer_id": reviewer, "asin": asin, **defaults}
            for reviewer, asin in pairs
        ],
    )


def group_reviewers_by_product(pairs):
    reviewers_by_product = defaultdict(set)
    for reviewer, product in pairs:
        reviewers_by_product[product].add(reviewer)
    return reviewers_by_product


def top_co_reviewed_products(pairs, k):
    reviewers_by_product = group_reviewers_by_product(pairs)
    for product, reviewers in reviewers_by_product.items():
        candidates = reviewers_by_product.keys() - {product}
        sort_keys = [
            (-len(reviewers & reviewers_by_product[other]), other)
            for other in candidates
        ]
        top_k = [
            (other, -neg_count)
            for neg_count, other in sorted(sort_keys)
            if neg_count <= -2
        ][:k]
        yield from (
            (product, rank, *neighbor) for rank, neighbor in enumerate(top_k, 1)
        )


def test_also_reviewed_avoids_pair_explosion_for_high_degree_reviewers(spark):
    products = spark.range(100_000).select(F.format_string("p%06d", "id").alias("asin"))
    edges = products.select(
        F.explode(F.lit(["ann", "bo", "cy"])).alias("reviewer_id"), "asin"
    )
    result = (
        also_reviewed_products(edges, k=1)
        .groupBy("other_asin", "shared_reviewers")
        .count()
    )
    assert_rows(result, [("p000000", 3, 99_999), ("p000001", 3, 1)])


@pytest.mark.parametrize(("seed", "wide_products"), [(1, 2), (2, 4), (3, 8), (4, 99)])
def test_edition_groups_are_exact_with_high_degree_postings(spark, seed, wide_products):
    rng = random.Random(seed)
    postings = defaultdict(set)
    for i in range(45):
        for product in rng.sample(range(50), rng.choice([1, 2, 3, 6, 10])):
            postings[f"p{product}"].add((f"r{i % 30}", i))
    postings |= {
        f"{product}-twin": postings[product]
        for product in rng.sample(sorted(postings), 10)
    }
    edges = [
        (a, b)
        for a, b in combinations(postings, 2)
        if len({reviewer for reviewer, _ in postings[a] & postings[b]}) >= 3
    ]
    expected = [
        (
            product,
            min(group),
            len(group),
            len(set().union(*(postings[member] for member in group))),
        )
        for group in find_connected_components(edges)
        for product in group
    ]
    reviews = [
        {
            "asin": product,
            "reviewer_id": reviewer,
            "unix_review_time": time,
            "review_text": "Fine.",
        }
        for product in postings
        for reviewer, time in postings[product]
    ]
    assert expected
    assert_rows(
        edition_groups(make_df(spark, reviews), wide_products=wide_products), expected
    )


def test_edition_groups_are_exact_with_only_high_degree_postings(spark):
    pairs = random_dense_pairs(40, 600, 0.06)
    reviewers_by_product = group_reviewers_by_product(pairs)
    edges = [
        (a, b)
        for a, b in combinations(reviewers_by_product, 2)
        if len(reviewers_by_product[a] & reviewers_by_product[b]) >= 3
    ]
    expected = [
        (product, min(group))
        for group in find_connected_components(edges)
        for product in group
    ]
    result = edition_groups(make_reviews_df(spark, pairs), wide_products=8)
    assert_rows(result.select("asin", "group_asin"), expected)


def test_edition_groups_avoid_pair_explosion_for_postings_on_every_product(spark):
    reviews = spark.range(50_000).select(
        F.format_string("p%06d", "id").alias("asin"),
        F.explode(F.lit(["ann", "bo", "cy"])).alias("reviewer_id"),
        F.lit(1).alias("unix_review_time"),
        F.lit("Fine.").alias("review_text"),
    )
    assert_rows(
        edition_groups(reviews).drop("asin").distinct(), [("p000000", 50_000, 3)]
    )
