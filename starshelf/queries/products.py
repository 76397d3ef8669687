"""Queries for product ratings and controversial products."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses import controversy, products
from starshelf.queries.boards import POLARIZED_PRODUCTS_SQL
from starshelf.queries.common_sql import DATED_CTE, IS_CONTROVERSIAL, STAR_COUNTS
from starshelf.sources.tables import read_reviews

_IS_RATED = "asin IS NOT NULL AND overall BETWEEN 1 AND 5"


def weighted_top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by Bayesian average rating, with the global mean as the prior."""
    return products.weighted_top_rated_products(read_reviews(spark, data_dir))


WEIGHTED_TOP_RATED_PRODUCTS_SQL = f"""
    WITH rated AS (FROM reviews WHERE {_IS_RATED}),
    scored AS (
        SELECT asin, count(*) AS rated_reviews, sum(overall) AS total_points,
            (sum(overall) + 25 * (SELECT avg(overall) FROM rated)) / (count(*) + 25) AS score
        FROM rated GROUP BY asin)
    SELECT (row_number() OVER (ORDER BY score DESC, asin))::INT AS rank, *
    FROM scored QUALIFY rank <= 100"""


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and trailing 365-day average ratings per product and review date."""
    return products.product_rating_history(read_reviews(spark, data_dir))


PRODUCT_RATING_HISTORY_SQL = f"""
    WITH {DATED_CTE}
    SELECT DISTINCT ON (asin, review_day) asin, review_day,
        count(*) OVER (PARTITION BY asin, review_day) AS day_reviews,
        count(*) OVER history AS total_reviews,
        avg(overall) OVER history AS running_rating,
        avg(overall) OVER (history RANGE INTERVAL 364 DAYS PRECEDING) AS recent_rating
    FROM dated WHERE {_IS_RATED}
    WINDOW history AS (PARTITION BY asin ORDER BY review_day)"""


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear regression slope of each product's ratings, in stars per year."""
    return products.product_rating_trend(read_reviews(spark, data_dir))


PRODUCT_RATING_TREND_SQL = f"""
    WITH {DATED_CTE}
    SELECT asin, count(*) AS rated_reviews, avg(overall) AS mean_rating,
        min(review_day) AS first_day, max(review_day) AS last_day,
        regr_slope(overall, (review_day - DATE '1996-01-01') / 365.25) AS stars_per_year
    FROM dated WHERE {_IS_RATED} GROUP BY asin HAVING count(DISTINCT review_day) >= 2"""


def repeat_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's review count and rating before and after deduplicating by reviewer."""
    return products.repeat_review_impact(read_reviews(spark, data_dir))


REPEAT_REVIEW_IMPACT_SQL = """
    WITH marked AS (
        SELECT asin, overall,
            reviewer_id IS NULL OR row_number() OVER (
                PARTITION BY asin, reviewer_id
                ORDER BY unix_review_time DESC NULLS LAST, overall DESC NULLS LAST) = 1 AS kept
        FROM reviews WHERE asin IS NOT NULL)
    SELECT asin, count(*) AS all_reviews, count(*) FILTER (kept) AS kept_reviews,
        sum(overall) / all_reviews AS all_ratings,
        sum(overall) FILTER (kept) / kept_reviews AS kept_ratings
    FROM marked GROUP BY asin HAVING kept_reviews < all_reviews"""


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare verified and unverified ratings for each product."""
    return products.verified_rating_gap(read_reviews(spark, data_dir))


VERIFIED_RATING_GAP_SQL = f"""
    WITH sides AS (
        SELECT asin, verified, count(*) AS n, avg(overall) AS rating,
            count(*) FILTER (overall IN (1, 5)) / count(*) AS extreme_share
        FROM reviews WHERE {_IS_RATED} GROUP BY asin, verified)
    SELECT asin, buyers.n AS verified_reviews, rest.n AS unverified_reviews,
        buyers.rating AS verified_rating, rest.rating AS unverified_rating,
        buyers.extreme_share AS verified_extreme_share,
        rest.extreme_share AS unverified_extreme_share
    FROM sides AS buyers JOIN sides AS rest USING (asin)
    WHERE buyers.verified AND NOT rest.verified"""


def format_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed products in each book format."""
    return products.format_top_products(read_reviews(spark, data_dir))


FORMAT_TOP_PRODUCTS_SQL = """
    WITH counts AS (
        SELECT coalesce(nullif(lower(trim(style.format, ' ')), ''), 'unknown') AS format, asin,
            count(*) AS n
        FROM reviews WHERE asin IS NOT NULL GROUP BY ALL)
    SELECT format, (row_number() OVER (PARTITION BY format ORDER BY n DESC, asin))::INT AS rank,
        asin, n AS products_review_count
    FROM counts QUALIFY rank <= 5"""


def controversy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each period in which a product was controversial."""
    return controversy.controversy_periods(read_reviews(spark, data_dir))


CONTROVERSY_PERIODS_SQL = f"""
    WITH {DATED_CTE},
    days AS (
        SELECT asin, review_day, {STAR_COUNTS}
        FROM dated WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY ALL),
    so_far AS (
        SELECT asin, review_day, sum(five_stars) OVER history AS five_stars,
            sum(one_stars) OVER history AS one_stars, sum(other_points) OVER history AS other_points
        FROM days WINDOW history AS (PARTITION BY asin ORDER BY review_day)),
    heated AS (
        SELECT *, min(review_day) FILTER (NOT ({IS_CONTROVERSIAL}))
            OVER (PARTITION BY asin ORDER BY review_day DESC) AS end_day
        FROM so_far QUALIFY {IS_CONTROVERSIAL})
    SELECT asin, min(review_day) AS start_day, end_day,
        max((five_stars + one_stars) / other_points) AS peak_ratio
    FROM heated GROUP BY asin, end_day"""


def _bursts_sql(stars: int, name: str) -> str:
    return f"""
    WITH {DATED_CTE},
    matching AS (FROM dated WHERE asin IS NOT NULL AND overall = {stars}),
    days AS (
        SELECT asin, review_day, count(*) AS {name}, count(DISTINCT reviewer_id) AS reviewers,
            count(*) FILTER (NOT verified) AS unverified
        FROM matching GROUP BY ALL HAVING count(*) >= 5)
    SELECT days.asin, days.review_day, {name}, count(earlier.asin) AS prior_{name}, reviewers,
        unverified
    FROM days LEFT JOIN matching AS earlier
        ON earlier.asin = days.asin AND days.review_day - earlier.review_day BETWEEN 1 AND 30
    GROUP BY ALL HAVING {name} > count(earlier.asin)"""


def one_star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in one-star reviews for each product."""
    return controversy.one_star_bursts(read_reviews(spark, data_dir))


ONE_STAR_BURSTS_SQL = _bursts_sql(1, "one_stars")


def five_star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in five-star reviews for each product."""
    return controversy.five_star_bursts(read_reviews(spark, data_dir))


FIVE_STAR_BURSTS_SQL = _bursts_sql(5, "five_stars")

_OPPOSING = f"""
    opposing AS (
        FROM reviews SEMI JOIN ({POLARIZED_PRODUCTS_SQL}) USING (asin) WHERE overall IN (1, 5))"""


def controversy_best_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most helpful five-star and one-star review of each controversial product."""
    return controversy.controversy_best_reviews(read_reviews(spark, data_dir))


CONTROVERSY_BEST_REVIEWS_SQL = f"""
    WITH {_OPPOSING}
    SELECT asin, overall::INT AS stars,
        CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]{{1,18}}')
            THEN replace(vote, ',', '')::BIGINT ELSE 0 END AS votes,
        reviewer_id, review_text
    FROM opposing
    QUALIFY row_number() OVER (
        PARTITION BY asin, stars
        ORDER BY votes DESC, reviewer_id NULLS LAST, review_text NULLS LAST) = 1"""


def controversy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's lift in one-star versus five-star reviews of controversial products."""
    return controversy.controversy_words(read_reviews(spark, data_dir))


CONTROVERSY_WORDS_SQL = rf"""
    WITH {_OPPOSING},
    texts AS (FROM opposing WHERE review_text IS NOT NULL),
    uses AS (
        SELECT overall,
            unnest(list_distinct([lower(w) FOR w IN regexp_extract_all(review_text, '\pL+')]))
                AS word
        FROM texts),
    counts AS (
        SELECT word, count(*) FILTER (overall = 1) AS one_star_reviews,
            count(*) FILTER (overall = 5) AS five_star_reviews
        FROM uses GROUP BY word HAVING count(*) >= 10)
    SELECT *,
        ((one_star_reviews + 1) / (SELECT count(*) + 2 FROM texts WHERE overall = 1))
        / ((five_star_reviews + 1) / (SELECT count(*) + 2 FROM texts WHERE overall = 5)) AS lift
    FROM counts"""
