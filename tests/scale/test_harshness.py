import random

import pytest

from starshelf.analyses.reviewers import reviewer_harshness
from starshelf.queries.reviewers import REVIEWER_HARSHNESS_SQL
from starshelf.sources.tables import read_reviews
from tests.scale.metrics import collect_operator_metrics
from tests.support import assert_matches_sql, assert_rows, make_df, write_data_dir


def make_review(reviewer, product, stars):
    return {"reviewer_id": reviewer, "asin": product, "overall": stars}


def measure_shuffle_records(reviews_df):
    return collect_operator_metrics(
        lambda: reviewer_harshness(reviews_df), "Exchange", "shuffleRecordsWritten"
    )


@pytest.mark.usefixtures("salted")
def test_reviews_of_non_skewed_products_are_shuffled_once(spark):
    reviews = [
        make_review(f"r{reviewer}", f"p{product}", 3.0)
        for product in range(200)
        for reviewer in range(8)
    ]
    assert measure_shuffle_records(make_df(spark, reviews)).count(len(reviews)) == 1


def test_duplicate_reviews_are_aggregated_before_shuffle(spark):
    reviews_df = make_df(
        spark, [make_review("u", "a", 1.0)] * 10_000 + [make_review("v", "a", 5.0)]
    )
    assert max(measure_shuffle_records(reviews_df)) < 1_000
    expected = [("u", 10_000, 1.0, 5.0, 4.0), ("v", 1, 5.0, 1.0, -4.0)]
    assert_rows(reviewer_harshness(reviews_df), expected)


@pytest.mark.usefixtures("salted")
def test_matches_sql_on_skewed_data_with_nulls_and_duplicates(spark, tmp_path):
    rng = random.Random(4)
    # Synthetic edge-case IDs and ratings.
    reviewers = [None, "", "u", "U", "u ", "v", "w"]
    products = [None, "", "bestseller"] * 10 + [f"p{n}" for n in range(100)]
    stars = [None, float("nan"), 0.0, 10.0, 1.0, 2.5, 3.3, 4.0, 5.0]
    reviews = [
        make_review(*map(rng.choice, (reviewers, products, stars))) for _ in range(600)
    ]
    sole_reviewer_rows = [make_review("x", "small", 2.0)] * 2 + [
        make_review("x", "crowded", 2.0)
    ] * 50
    data_dir = write_data_dir(
        tmp_path, reviews=reviews + reviews[:100] + sole_reviewer_rows
    )
    result_df = reviewer_harshness(read_reviews(spark, data_dir))
    assert_matches_sql(result_df, data_dir, REVIEWER_HARSHNESS_SQL)
