import random

import pytest

from starshelf.models.recommendations import recommend_products
from starshelf.operators.joins import HOT_KEY_SETTING
from starshelf.session import default_settings
from tests.support import assert_rows

SMALL_TASK_SETTINGS = {"spark.starshelf.taskBytes": "50000"}


@pytest.fixture(scope="module")
def edges(spark):
    rng = random.Random(1)
    products_by_reviewer = {f"r{i}": [0, rng.randrange(1, 40)] for i in range(600)}
    pairs = [
        (reviewer, f"p{product}")
        for reviewer, products in products_by_reviewer.items()
        for product in products
    ]
    return spark.createDataFrame(pairs, "reviewer_id string, asin string")


@pytest.fixture(scope="module")
def expected(edges):
    return recommend_products(edges).collect()


def test_votes_are_aggregated_in_bounded_partitions(spark, edges, expected):
    with default_settings(spark, SMALL_TASK_SETTINGS):
        result_df = recommend_products(edges)
        assert max(result_df.rdd.glom().map(len).collect()) < len(expected) / 16
        assert_rows(result_df, expected)


def test_hot_key_handling_does_not_change_results(spark, edges, expected):
    skew_settings = {HOT_KEY_SETTING: "9", **SMALL_TASK_SETTINGS}
    with pytest.MonkeyPatch.context() as patch, default_settings(spark, skew_settings):
        patch.setattr("starshelf.operators.joins.PIECES_PER_TASK", 10_000)
        assert_rows(recommend_products(edges), expected)
