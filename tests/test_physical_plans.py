"""Physical plan tests for the leaderboards: column pruning, predicate pushdown and minimal shuffling."""

import re

import pytest

from starshelf.plans import validation
from starshelf.queries import basics, boards, products
from starshelf.sources.tables import read_lines
from tests.support import get_physical_plan

COLUMNS_READ = {
    boards.total_review_count: set(),
    boards.top_reviewers: {"reviewer_id"},
    boards.most_reviewed_products: {"asin"},
    boards.most_one_star_products: {"asin", "overall"},
    boards.top_rated_products: {"asin", "overall"},
    boards.controversial_products: {"asin", "overall"},
    boards.yearly_top_reviewers: {"reviewer_id", "review_time"},
    boards.yearly_most_reviewed_products: {"asin", "review_time"},
    boards.yearly_top_rated_products: {"asin", "overall", "review_time"},
    boards.yearly_controversial_products: {"asin", "overall", "review_time"},
    products.format_top_products: {"asin", "style"},
}


@pytest.mark.parametrize("query", COLUMNS_READ)
def test_leaderboard_uses_single_pruned_scan_without_joins_or_python_udfs(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == COLUMNS_READ[query]
    assert not re.search("Join|Cartesian|Python|rangepartitioning", plan)


def test_rating_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(boards.yearly_most_one_star_products(spark, data_dir))
    assert "EqualTo(overall,1.0)" in plan


@pytest.mark.parametrize(
    "query", [basics.filter_by_reviewer, basics.named_reviewer_reviews]
)
def test_reviewer_id_filter_is_pushed_down(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir, "someone"))
    assert "EqualTo(reviewer_id,someone)" in plan and "Exchange" not in plan


def test_yearly_candidate_pools_are_limited_before_shuffle(spark, data_dir):
    plan = get_physical_plan(boards.yearly_top_rated_products(spark, data_dir))
    assert len(re.findall(r"WindowGroupLimit .*, 100, Partial", plan)) == 2


def test_status_filter_does_not_reparse_json(spark, data_dir):
    accepted_df = validation.validate_lines(read_lines(spark, data_dir)).filter(
        "status = 'accepted'"
    )
    assert get_physical_plan(accepted_df).count("from_json") == 1
