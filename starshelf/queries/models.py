"""Queries that train a model on the reviews and apply it."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses.leaderboards import top_rated_products
from starshelf.analyses.totals import product_totals, with_product_url
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.graph.edges import review_edges
from starshelf.models import (
    helpfulness,
    products,
    ratings,
    recommendations,
    suspicion,
    text_stars,
    topics,
)
from starshelf.operators.periods import with_day
from starshelf.sources.tables import read_reviews


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias."""
    return ratings.bias_adjusted_ratings(read_reviews(spark, data_dir))


def _bias_iteration_sql(number: int) -> str:
    return f"""
    effects_{number} AS MATERIALIZED (
        SELECT asin, sum(overall - m - bias) / (count(*) + 5) AS effect
        FROM rated JOIN biases_{number - 1} USING (reviewer_id) GROUP BY asin),
    biases_{number} AS MATERIALIZED (
        SELECT reviewer_id, sum(overall - m - effect) / (count(*) + 5) AS bias
        FROM rated JOIN effects_{number} USING (asin) GROUP BY reviewer_id)"""


BIAS_ADJUSTED_RATINGS_SQL = f"""
    WITH rated AS MATERIALIZED (
        SELECT reviewer_id, asin, overall, avg(overall) OVER () AS m FROM reviews
        WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5),
    biases_0 AS (SELECT DISTINCT reviewer_id, 0 AS bias FROM rated),
    {",".join(map(_bias_iteration_sql, range(1, 11)))}
    SELECT asin, count(*) AS rated_reviews, avg(overall) AS mean_rating,
        any_value(m + effect) AS adjusted_rating
    FROM rated JOIN effects_10 USING (asin) GROUP BY asin"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for the final year, training on earlier years."""
    return ratings.predict_ratings(read_reviews(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per reviewer, training on all but the final year."""
    training_years = YearRange(REPORT_YEARS.first, REPORT_YEARS.last - 1)
    interactions = review_edges(with_day(read_reviews(spark, data_dir), training_years))
    return recommendations.recommend_products(interactions)


def predict_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from text for the final year's reviews and all unrated reviews."""
    return text_stars.predict_stars_from_text(read_reviews(spark, data_dir))


def predict_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final-year review's probability of being voted helpful and its actual label."""
    return helpfulness.predict_helpful_reviews(read_reviews(spark, data_dir))


def predict_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each newer product's probability of controversy from its first five reviews."""
    return products.predict_controversy(read_reviews(spark, data_dir))


def forecast_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's actual 2017 review count and the forecast from earlier years."""
    return products.forecast_product_reviews(read_reviews(spark, data_dir))


def cluster_star_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into five clusters by rating distribution."""
    return products.cluster_star_profiles(read_reviews(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the review text and return each topic's weight and rating per year."""
    reviews = read_reviews(spark, data_dir)
    return topics.yearly_topics(reviews, topics.learn_topics(reviews))


def flag_suspicious_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's signals of paid or coordinated reviewing, with a score and a flag."""
    return suspicion.suspicious_reviewers(read_reviews(spark, data_dir))


def trusted_top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated products after excluding reviewers flagged as suspicious."""
    reviews = read_reviews(spark, data_dir)
    trusted_reviews = suspicion.without_suspicious(
        reviews.select("reviewer_id", "asin", "overall"),
        suspicion.suspicious_reviewers(reviews),
    )
    return with_product_url(top_rated_products(product_totals(trusted_reviews)))
