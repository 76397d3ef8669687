"""Standalone queries for the review report's fifteen analyses and their intermediate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses import leaderboards, totals
from starshelf.analyses.leaderboards import YEARLY_TOP_K
from starshelf.analyses.totals import product_totals, reviewer_totals, with_product_url
from starshelf.functions.ratings import has_stars
from starshelf.operators.periods import with_year
from starshelf.operators.ranking import leaderboard_order, with_global_rank
from starshelf.plans.report import REPORT_COLUMNS
from starshelf.queries.common_sql import (
    IS_CONTROVERSIAL,
    PRODUCT_URL,
    STAR_COUNTS,
    yearly_cte,
)
from starshelf.sources.tables import read_reviews


def _build_all_time_leaderboard(
    rank_fn: Callable[..., DataFrame], reviews: DataFrame
) -> DataFrame:
    return with_product_url(rank_fn(product_totals(reviews)))


def _build_yearly_leaderboard(
    rank_fn: Callable[..., DataFrame], reviews: DataFrame
) -> DataFrame:
    return with_product_url(
        rank_fn(product_totals(with_year(reviews), ["year"]), YEARLY_TOP_K, ["year"])
    )


# Each leaderboard's SQL is defined once, over a `scope` table with a `year` column.
# The all-time variant uses a constant year so that all rows are ranked together.
def _all_time_sql(leaderboard_sql: str) -> str:
    return f"""
    WITH scope AS (SELECT 0 AS year, * FROM reviews)
    SELECT * EXCLUDE (year) FROM ({leaderboard_sql}) WHERE rank <= 10"""


def _yearly_sql(leaderboard_sql: str) -> str:
    return f"WITH {yearly_cte()}, scope AS (FROM yearly) SELECT * FROM ({leaderboard_sql}) WHERE rank <= 5"


def _rank_sql(metric: str, key: str = "asin") -> str:
    sort_order = f"{metric} DESC NULLS LAST, {key} NULLS LAST"
    return f"(row_number() OVER (PARTITION BY year ORDER BY {sort_order}))::INT"


def _product_count_leaderboard_sql(count_alias: str, condition: str) -> str:
    return f"""
    SELECT year, {_rank_sql("count(*)")} AS rank, asin, count(*) AS {count_alias}, {PRODUCT_URL}
    FROM scope WHERE {condition} GROUP BY year, asin"""


_REVIEWER_BOARD = f"""
    SELECT year, {_rank_sql("count(*)", "reviewer_id")} AS rank, reviewer_id,
        count(*) AS users_review_number
    FROM scope GROUP BY year, reviewer_id"""
_MOST_REVIEWED_BOARD = _product_count_leaderboard_sql("products_review_count", "true")
_FIVE_STAR_BOARD = _product_count_leaderboard_sql("number_of_five_stars", "overall = 5")
_ONE_STAR_BOARD = _product_count_leaderboard_sql("number_of_one_stars", "overall = 1")
_POOLS = f"""
    SELECT year, asin, total_points, review_numbers, points_rank, count_rank
    FROM (SELECT year, asin, sum(overall) AS total_points, {_rank_sql("sum(overall)")} AS points_rank
          FROM scope GROUP BY year, asin)
    JOIN (SELECT year, asin, count(*) AS review_numbers, {_rank_sql("count(*)")} AS count_rank
          FROM scope GROUP BY year, asin) USING (year, asin)
    WHERE points_rank <= 100 AND count_rank <= 100"""
_TOP_RATED_BOARD = f"""
    SELECT year, {_rank_sql("total_points / review_numbers")} AS rank, asin, total_points,
        review_numbers, total_points / review_numbers AS ratings, {PRODUCT_URL}
    FROM ({_POOLS})"""
_CONTROVERSY_BOARD = f"""
    SELECT year, {_rank_sql("(five_stars + one_stars) / other_points")} AS rank, asin, five_stars,
        one_stars, other_points, (five_stars + one_stars) / other_points AS ratio, {PRODUCT_URL}
    FROM (SELECT year, asin, {STAR_COUNTS} FROM scope GROUP BY year, asin)
    WHERE asin IS NOT NULL AND {IS_CONTROVERSIAL}"""


def total_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reviews."""
    return totals.total_review_count(read_reviews(spark, data_dir))


TOTAL_REVIEW_COUNT_SQL = "SELECT count(*) AS total_reviews FROM reviews"


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers by review count."""
    return leaderboards.top_reviewers(reviewer_totals(read_reviews(spark, data_dir)))


TOP_REVIEWERS_SQL = _all_time_sql(_REVIEWER_BOARD)


def top_reviewer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display name for the most active reviewer."""
    reviews = read_reviews(spark, data_dir)
    return leaderboards.top_reviewer_name(reviews, reviewer_totals(reviews))


TOP_REVIEWER_NAME_SQL = f"""
    SELECT reviewer_id, min(reviewer_name) AS reviewer_name
    FROM reviews JOIN ({TOP_REVIEWERS_SQL}) USING (reviewer_id) WHERE rank = 1 GROUP BY ALL"""


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by review count."""
    return _build_all_time_leaderboard(
        leaderboards.most_reviewed_products, read_reviews(spark, data_dir)
    )


MOST_REVIEWED_PRODUCTS_SQL = _all_time_sql(_MOST_REVIEWED_BOARD)


def most_five_star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by five-star review count."""
    five_star_reviews = read_reviews(spark, data_dir).filter(has_stars(5))
    return _build_all_time_leaderboard(
        leaderboards.most_five_star_products, five_star_reviews
    )


MOST_FIVE_STAR_PRODUCTS_SQL = _all_time_sql(_FIVE_STAR_BOARD)


def most_one_star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by one-star review count."""
    one_star_reviews = read_reviews(spark, data_dir).filter(has_stars(1))
    return _build_all_time_leaderboard(
        leaderboards.most_one_star_products, one_star_reviews
    )


MOST_ONE_STAR_PRODUCTS_SQL = _all_time_sql(_ONE_STAR_BOARD)


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products in the top 100 by both total stars and review count."""
    return _build_all_time_leaderboard(
        leaderboards.top_rated_products, read_reviews(spark, data_dir)
    )


TOP_RATED_PRODUCTS_SQL = _all_time_sql(_TOP_RATED_BOARD)


def controversial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most polarized between five-star and one-star ratings."""
    return _build_all_time_leaderboard(
        leaderboards.controversial_products, read_reviews(spark, data_dir)
    )


CONTROVERSIAL_PRODUCTS_SQL = _all_time_sql(_CONTROVERSY_BOARD)


def yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per year, including years with no reviews."""
    return totals.yearly_review_counts(read_reviews(spark, data_dir))


YEARLY_REVIEW_COUNTS_SQL = f"""
    WITH {yearly_cte()}
    SELECT year, count(review_time) AS review_count
    FROM years LEFT JOIN yearly USING (year) GROUP BY year"""


def yearly_top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five reviewers by review count."""
    yearly_totals = reviewer_totals(with_year(read_reviews(spark, data_dir)), ["year"])
    return leaderboards.top_reviewers(yearly_totals, YEARLY_TOP_K, ["year"])


YEARLY_TOP_REVIEWERS_SQL = _yearly_sql(_REVIEWER_BOARD)


def yearly_most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five products by review count."""
    return _build_yearly_leaderboard(
        leaderboards.most_reviewed_products, read_reviews(spark, data_dir)
    )


YEARLY_MOST_REVIEWED_PRODUCTS_SQL = _yearly_sql(_MOST_REVIEWED_BOARD)


def yearly_most_five_star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five products by five-star review count."""
    five_star_reviews = read_reviews(spark, data_dir).filter(has_stars(5))
    return _build_yearly_leaderboard(
        leaderboards.most_five_star_products, five_star_reviews
    )


YEARLY_MOST_FIVE_STAR_PRODUCTS_SQL = _yearly_sql(_FIVE_STAR_BOARD)


def yearly_most_one_star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five products by one-star review count."""
    one_star_reviews = read_reviews(spark, data_dir).filter(has_stars(1))
    return _build_yearly_leaderboard(
        leaderboards.most_one_star_products, one_star_reviews
    )


YEARLY_MOST_ONE_STAR_PRODUCTS_SQL = _yearly_sql(_ONE_STAR_BOARD)


def yearly_top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's five highest-rated products among those in both of its candidate pools."""
    return _build_yearly_leaderboard(
        leaderboards.top_rated_products, read_reviews(spark, data_dir)
    )


YEARLY_TOP_RATED_PRODUCTS_SQL = _yearly_sql(_TOP_RATED_BOARD)


def yearly_controversial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's five most controversial products."""
    return _build_yearly_leaderboard(
        leaderboards.controversial_products, read_reviews(spark, data_dir)
    )


YEARLY_CONTROVERSIAL_PRODUCTS_SQL = _yearly_sql(_CONTROVERSY_BOARD)


def rank_all_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's review count and global rank."""
    counts = reviewer_totals(read_reviews(spark, data_dir))
    return with_global_rank(
        counts, leaderboard_order("users_review_number", "reviewer_id")
    )


RANK_ALL_REVIEWERS_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, reviewer_id NULLS LAST) AS rank,
        reviewer_id, count(*) AS users_review_number
    FROM reviews GROUP BY reviewer_id"""


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count, total stars, mean rating, star bucket counts and URL."""
    return with_product_url(totals.product_stats(read_reviews(spark, data_dir)))


PRODUCT_STATS_SQL = f"""
    SELECT asin, count(*) AS review_numbers, sum(overall) AS total_points,
        sum(overall) / count(*) AS ratings, {STAR_COUNTS}, {PRODUCT_URL}
    FROM reviews GROUP BY asin"""


def join_candidate_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidates for the top-rated leaderboard with their rank in each pool."""
    return leaderboards.candidate_pools(product_totals(read_reviews(spark, data_dir)))


JOIN_CANDIDATE_POOLS_SQL = f"""
    WITH scope AS (SELECT 0 AS year, * FROM reviews) SELECT * EXCLUDE (year) FROM ({_POOLS})"""


def polarized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products that meet the controversy criteria."""
    return leaderboards.polarized_products(
        product_totals(read_reviews(spark, data_dir))
    )


POLARIZED_PRODUCTS_SQL = f"""
    SELECT *, (five_stars + one_stars) / other_points AS ratio
    FROM (SELECT asin, {STAR_COUNTS} FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
    WHERE {IS_CONTROVERSIAL}"""


def top_reviewers_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews by the ten most active reviewers."""
    reviews = read_reviews(spark, data_dir).select(*REPORT_COLUMNS)
    return leaderboards.top_reviewers_reviews(reviews, reviewer_totals(reviews))


TOP_REVIEWERS_REVIEWS_SQL = f"""
    SELECT rank, reviewer_id, reviewer_name, asin, overall, review_time
    FROM reviews JOIN ({TOP_REVIEWERS_SQL}) USING (reviewer_id)"""
