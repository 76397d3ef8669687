"""Individual leaderboard transformations, exposed as queries for inspection in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.analyses import leaderboards
from starshelf.analyses.reviewers import reviews_by
from starshelf.analyses.totals import (
    product_stats,
    product_totals,
    reviewer_totals,
    with_product_url,
)
from starshelf.functions import ratings
from starshelf.operators import ranking
from starshelf.operators.periods import with_year
from starshelf.plans.layouts import cache_slim_reviews
from starshelf.plans.report import REPORT_COLUMNS
from starshelf.queries.common_sql import PRODUCT_URL, STAR_COUNTS, yearly_cte
from starshelf.sources.tables import read_reviews, drop_bulky_columns

# Default reviewer ID for the single-reviewer queries.
EXAMPLE_REVIEWER = "R1BE6K8IJ6DZAD"

_REVIEWS = "SELECT reviewer_id, reviewer_name, asin, overall, review_time FROM reviews"


def cache_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews without their large columns, cached until `unpersist` is called."""
    return cache_slim_reviews(read_reviews(spark, data_dir))


CACHED_REVIEWS_SQL = (
    "SELECT * EXCLUDE (style, review_text, summary, verified) FROM reviews"
)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews in total and per star bucket."""
    return read_reviews(spark, data_dir).agg(
        F.count("*").alias("reviews"), *ratings.star_counts()
    )


COUNT_ROWS_SQL = f"SELECT count(*) AS reviews, {STAR_COUNTS} FROM reviews"


def select_reviewer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reviewer name from each review."""
    return read_reviews(spark, data_dir).select("reviewer_name")


SELECT_REVIEWER_NAME_SQL = "SELECT reviewer_name FROM reviews"


def filter_by_rating(spark: SparkSession, data_dir: str, stars: float = 5) -> DataFrame:
    """Return reviews with the given rating (five stars by default)."""
    return (
        read_reviews(spark, data_dir)
        .filter(ratings.has_stars(stars))
        .select(*REPORT_COLUMNS)
    )


FILTER_BY_RATING_SQL = f"{_REVIEWS} WHERE overall = 5"


def filter_other_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a rating other than one or five stars."""
    return (
        read_reviews(spark, data_dir)
        .filter(ratings.is_other_rating())
        .select(*REPORT_COLUMNS)
    )


FILTER_OTHER_RATINGS_SQL = f"{_REVIEWS} WHERE overall <> 5 AND overall <> 1"


def named_reviewer_reviews(
    spark: SparkSession, data_dir: str, reviewer_id: str = EXAMPLE_REVIEWER
) -> DataFrame:
    """Return one reviewer's reviews without the large columns, using predicate pushdown."""
    return drop_bulky_columns(reviews_by(read_reviews(spark, data_dir), reviewer_id))


NAMED_REVIEWER_REVIEWS_SQL = (
    f"{CACHED_REVIEWS_SQL} WHERE reviewer_id = '{EXAMPLE_REVIEWER}'"
)


def filter_by_reviewer(
    spark: SparkSession, data_dir: str, reviewer_id: str = EXAMPLE_REVIEWER
) -> DataFrame:
    """Return one reviewer's reviews with only the report columns."""
    return named_reviewer_reviews(spark, data_dir, reviewer_id).select(*REPORT_COLUMNS)


FILTER_BY_REVIEWER_SQL = f"{_REVIEWS} WHERE reviewer_id = '{EXAMPLE_REVIEWER}'"


def count_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per reviewer."""
    return reviewer_totals(read_reviews(spark, data_dir))


COUNT_BY_REVIEWER_SQL = """
    SELECT reviewer_id, count(*) AS users_review_number FROM reviews GROUP BY ALL"""


def count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product."""
    return product_totals(read_reviews(spark, data_dir)).select(
        "asin", "review_numbers"
    )


COUNT_BY_PRODUCT_SQL = (
    "SELECT asin, count(*) AS review_numbers FROM reviews GROUP BY ALL"
)


def count_by_product_and_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count five-star, one-star and other ratings per product."""
    return product_totals(read_reviews(spark, data_dir)).select(
        "asin", *ratings.STAR_COUNT_COLUMNS
    )


COUNT_BY_PRODUCT_AND_STARS_SQL = f"SELECT asin, {STAR_COUNTS} FROM reviews GROUP BY ALL"


def sum_points_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum star ratings per product."""
    return product_totals(read_reviews(spark, data_dir)).select("asin", "total_points")


SUM_POINTS_BY_PRODUCT_SQL = (
    "SELECT asin, sum(overall) AS total_points FROM reviews GROUP BY ALL"
)


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean rating as total stars divided by review count."""
    return product_stats(read_reviews(spark, data_dir)).select("asin", "ratings")


MEAN_RATING_SQL = (
    "SELECT asin, sum(overall) / count(*) AS ratings FROM reviews GROUP BY ALL"
)


def product_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URL for each distinct product."""
    return with_product_url(read_reviews(spark, data_dir).select("asin").distinct())


PRODUCT_URL_SQL = f"SELECT DISTINCT asin, {PRODUCT_URL} FROM reviews"


def join_star_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star bucket counts for products with ratings in all three buckets."""
    star_counts = count_by_product_and_stars(spark, data_dir)
    return star_counts.filter(
        F.col("asin").isNotNull() & (F.least(*ratings.STAR_COUNT_COLUMNS) > 0)
    )


JOIN_STAR_BUCKETS_SQL = """
    FROM (SELECT asin, count(*) AS five_stars FROM reviews WHERE overall = 5 GROUP BY ALL)
    JOIN (SELECT asin, count(*) AS one_stars FROM reviews WHERE overall = 1 GROUP BY ALL)
        USING (asin)
    JOIN (SELECT asin, count(*) AS other_points FROM reviews WHERE overall NOT IN (1, 5)
        GROUP BY ALL) USING (asin)"""


def controversy_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute (five-star + one-star) / other counts for products rated in all three buckets."""
    ratio = ratings.controversy_ratio().alias("ratio")
    return join_star_buckets(spark, data_dir).select("asin", ratio)


CONTROVERSY_RATIO_SQL = f"""
    SELECT asin, (five_stars + one_stars) / other_points AS ratio FROM ({JOIN_STAR_BUCKETS_SQL})"""


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all products by total stars in descending order."""
    sort_order = ranking.leaderboard_order("total_points", "asin")
    return sum_points_by_product(spark, data_dir).orderBy(*sort_order)


SORT_BY_METRIC_SQL = f"""
    {SUM_POINTS_BY_PRODUCT_SQL} ORDER BY total_points DESC NULLS LAST, asin NULLS LAST"""


def top_k(
    spark: SparkSession, data_dir: str, k: int = leaderboards.CANDIDATE_POOL_SIZE
) -> DataFrame:
    """Return the top `k` products (100 by default) by total stars."""
    sort_order = ranking.leaderboard_order("total_points", "asin")
    return ranking.top_k(sum_points_by_product(spark, data_dir), k, sort_order)


TOP_K_SQL = f"""
    SELECT (row_number() OVER (ORDER BY total_points DESC NULLS LAST, asin NULLS LAST))::INT
        AS rank, *
    FROM ({SUM_POINTS_BY_PRODUCT_SQL}) QUALIFY rank <= 100"""


def top_k_per_year(
    spark: SparkSession, data_dir: str, k: int = leaderboards.CANDIDATE_POOL_SIZE
) -> DataFrame:
    """Return each year's top `k` products (100 by default) by total stars."""
    totals = product_totals(with_year(read_reviews(spark, data_dir)), ["year"])
    points = totals.select("year", "asin", "total_points")
    return ranking.top_k(
        points, k, ranking.leaderboard_order("total_points", "asin"), ["year"]
    )


TOP_K_PER_YEAR_SQL = f"""
    WITH {yearly_cte()}
    SELECT year,
        (row_number() OVER (
            PARTITION BY year ORDER BY sum(overall) DESC NULLS LAST, asin NULLS LAST))::INT AS rank,
        asin, sum(overall) AS total_points
    FROM yearly GROUP BY year, asin QUALIFY rank <= 100"""
