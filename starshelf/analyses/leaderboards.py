"""Reviewer and product leaderboards.

These rank the output of `starshelf.analyses.totals`, so leaderboards can reuse one aggregation.
Pass the same `by` used for the totals to get one leaderboard per year, format or other group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.ratings import (
    STAR_COUNT_COLUMNS,
    controversy_ratio,
    is_controversial,
    mean_rating,
)
from starshelf.operators.ranking import leaderboard_order, top_k

# Sizes of the all-time leaderboards, yearly leaderboards and top-rated candidate pools.
ALL_TIME_TOP_K = 10
YEARLY_TOP_K = 5
CANDIDATE_POOL_SIZE = 100


def top_reviewers(
    totals: DataFrame, k: int = ALL_TIME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` reviewers by review count."""
    return top_k(totals, k, leaderboard_order("users_review_number", "reviewer_id"), by)


def top_reviewers_reviews(
    reviews: DataFrame, totals: DataFrame, k: int = ALL_TIME_TOP_K
) -> DataFrame:
    """Return all reviews by the top `k` reviewers, with each reviewer's `rank`.

    The null `reviewer_id` group can occupy a rank, but the join drops its reviews.
    """
    ranks = top_reviewers(totals, k).select("rank", "reviewer_id")
    return reviews.join(F.broadcast(ranks), "reviewer_id").select(
        "rank", *reviews.columns
    )


def top_reviewer_name(reviews: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the top reviewer's ID and their lexicographically smallest `reviewer_name`."""
    user_reviews = top_reviewers_reviews(reviews, totals, k=1)
    return user_reviews.groupBy("reviewer_id").agg(
        F.min("reviewer_name").alias("reviewer_name")
    )


def most_reviewed_products(
    totals: DataFrame, k: int = ALL_TIME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` products by review count."""
    return _top_products_by_count(
        totals, "review_numbers", "products_review_count", k, by
    )


def most_five_star_products(
    totals: DataFrame, k: int = ALL_TIME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` products by five-star review count, excluding those with none."""
    return _top_products_by_count(totals, "five_stars", "number_of_five_stars", k, by)


def most_one_star_products(
    totals: DataFrame, k: int = ALL_TIME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` products by one-star review count, excluding those with none."""
    return _top_products_by_count(totals, "one_stars", "number_of_one_stars", k, by)


def _top_products_by_count(
    totals: DataFrame, count_col: str, metric: str, k: int, by: Sequence[str]
) -> DataFrame:
    counts = totals.filter(F.col(count_col) > 0).select(
        *by, "asin", F.col(count_col).alias(metric)
    )
    return top_k(counts, k, leaderboard_order(metric, "asin"), by)


def pool_members(
    totals: DataFrame, pool: int = CANDIDATE_POOL_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `pool` products by total stars and by review count, with their ranks."""
    columns = [*by, "asin", "total_points", "review_numbers"]

    def rank_by(metric: str, rank_col: str) -> DataFrame:
        ranked = top_k(
            totals.select(*columns), pool, leaderboard_order(metric, "asin"), by
        )
        return ranked.withColumnRenamed("rank", rank_col)

    # Union instead of join, so both pools read the same columns and reuse one scan and shuffle.
    pools = rank_by("total_points", "points_rank").unionByName(
        rank_by("review_numbers", "count_rank"), allowMissingColumns=True
    )
    return pools.groupBy(*columns).agg(
        F.max("points_rank").alias("points_rank"),
        F.max("count_rank").alias("count_rank"),
    )


def candidate_pools(
    totals: DataFrame, pool: int = CANDIDATE_POOL_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return products in both pools. A null `asin` is dropped but can occupy a rank in either."""
    return pool_members(totals, pool, by).dropna(
        subset=["asin", "points_rank", "count_rank"]
    )


def top_rated_products(
    totals: DataFrame,
    k: int = ALL_TIME_TOP_K,
    by: Sequence[str] = (),
    pool: int = CANDIDATE_POOL_SIZE,
) -> DataFrame:
    """Return the top `k` candidates by mean rating; the pools exclude products with few reviews."""
    candidates = candidate_pools(totals, pool, by).select(
        *by, "asin", "total_points", "review_numbers", mean_rating().alias("ratings")
    )
    return top_k(candidates, k, leaderboard_order("ratings", "asin"), by)


def polarized_products(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all controversial products with their rating bucket counts and controversy `ratio`."""
    polarized = totals.filter(F.col("asin").isNotNull() & is_controversial())
    return polarized.select(
        *by, "asin", *STAR_COUNT_COLUMNS, controversy_ratio().alias("ratio")
    )


def controversial_products(
    totals: DataFrame, k: int = ALL_TIME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` products most polarized between five-star and one-star ratings."""
    return top_k(
        polarized_products(totals, by), k, leaderboard_order("ratio", "asin"), by
    )
