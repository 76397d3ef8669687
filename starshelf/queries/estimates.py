"""Approximate queries that accept a small, bounded error to run in one pass with little shuffle."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses import estimates, stability
from starshelf.sources.scratch import materialize_as_parquet
from starshelf.sources.tables import read_reviews


def approx_yearly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers and products per year."""
    return estimates.yearly_distinct_counts(read_reviews(spark, data_dir))


def approx_rolling_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active reviewer counts over rolling windows from persisted monthly sketches."""
    sketches = estimates.monthly_reviewer_sketches(read_reviews(spark, data_dir))
    return estimates.rolling_reviewers(
        materialize_as_parquet(sketches, "monthly-reviewers")
    )


def approx_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of years."""
    return estimates.year_overlap(read_reviews(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter products by share of all reviews, with estimated counts."""
    return estimates.heavy_hitter_products(read_reviews(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of review counts per reviewer and per product."""
    return estimates.activity_quantiles(read_reviews(spark, data_dir))


def leaderboard_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's top-ten probability on each leaderboard by resampling reviews."""
    return stability.leaderboard_stability(read_reviews(spark, data_dir))
