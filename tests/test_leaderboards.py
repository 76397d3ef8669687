import pytest

from starshelf.analyses import leaderboards
from starshelf.analyses.totals import (
    product_stats,
    product_totals,
    reviewer_totals,
    yearly_review_counts,
)
from starshelf.functions.dates import YearRange
from starshelf.operators.periods import with_year
from starshelf.sources.tables import read_reviews
from tests.support import assert_rows, make_df

RATINGS_BY_PRODUCT = {
    "A": [5, 5, 5, 1, 1, 3],
    "B": [5, 5, 1, 1],
    "C": [5, 5, 1, 3],
    "D": [5, 5, 1, 1, None],
    "E": [5, 5, 1, 1, 4.5],
    "F": [5, 5, 1, 1, 2],
    "G": [None, None],
    "H": [5, 5, 5],
    None: [5, 5, 5, 1, 1, 1, 3],
}


@pytest.fixture(scope="module")
def mixes(spark):
    rows = [
        {"asin": asin, "overall": stars}
        for asin, ratings in RATINGS_BY_PRODUCT.items()
        for stars in ratings
    ]
    return make_df(spark, rows)


def get_ranked_asins(leaderboard):
    return [row.asin for row in leaderboard.orderBy("rank").collect()]


def test_null_asins_rank_as_one_group(mixes):
    leaderboard = leaderboards.most_reviewed_products(product_totals(mixes), k=3)
    assert get_ranked_asins(leaderboard) == [None, "A", "D"]


def test_star_leaderboards_exclude_zero_counts_and_break_ties_by_id(mixes):
    leaderboard = leaderboards.most_one_star_products(product_totals(mixes))
    assert get_ranked_asins(leaderboard) == [None, "A", "B", "D", "E", "F", "C"]


def test_top_rated_products_must_be_in_both_candidate_pools(mixes):
    totals = product_totals(mixes)
    candidates = leaderboards.candidate_pools(totals, pool=4)
    assert_rows(candidates, [("A", 20.0, 6, 2, 2), ("E", 16.5, 5, 3, 4)])
    assert get_ranked_asins(leaderboards.top_rated_products(totals, pool=4)) == [
        "A",
        "E",
    ]


def test_controversy_requires_non_extreme_ratings_and_strictly_more_of_each_extreme(
    mixes,
):
    leaderboard = leaderboards.controversial_products(product_totals(mixes))
    expected = [(1, "A", 5.0), (2, "E", 4.0), (3, "F", 4.0)]
    assert_rows(leaderboard.select("rank", "asin", "ratio"), expected)


def test_unrated_reviews_lower_average_rating(mixes):
    ratings = {row.asin: row.ratings for row in product_stats(mixes).collect()}
    assert (ratings["D"], ratings["G"]) == (2.4, None)


@pytest.mark.parametrize(
    ("reviewer", "expected"), [("u1", [("u1", "Alex")]), (None, [])]
)
def test_top_reviewer_name(spark, reviewer, expected):
    top_reviewer_rows = [
        {"reviewer_id": reviewer, "reviewer_name": name}
        for name in ("Sam", "Alex", None)
    ]
    reviews = make_df(
        spark, [*top_reviewer_rows, {"reviewer_id": "u2", "reviewer_name": "Abe"}]
    )
    assert_rows(
        leaderboards.top_reviewer_name(reviews, reviewer_totals(reviews)), expected
    )


def test_yearly_counts_include_every_extracted_year_and_zero_fill_gaps(spark):
    texts = ("1999, edited 2001", "2001", "2002")
    reviews = make_df(spark, [{"review_time": text} for text in texts])
    counts = yearly_review_counts(reviews, YearRange(1999, 2001))
    assert_rows(counts, [(1999, 1), (2000, 0), (2001, 2)])


@pytest.mark.parametrize(
    "board",
    [
        leaderboards.most_five_star_products,
        leaderboards.top_rated_products,
        leaderboards.controversial_products,
    ],
)
def test_yearly_leaderboard_matches_single_year_result(spark, data_dir, board):
    reviews = read_reviews(spark, data_dir)
    yearly = board(
        product_totals(with_year(reviews.repartition(7)), ["year"]), 5, ["year"]
    )
    expected = board(
        product_totals(reviews.filter(reviews.review_time.contains("2015"))), 5
    ).collect()
    assert len(expected) == 5
    assert_rows(yearly.filter("year = 2015").drop("year"), expected)
