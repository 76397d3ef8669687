"""Queries for reviewer behavior."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses import reviewers
from starshelf.queries.common_sql import DATED_CTE, yearly_cte
from starshelf.sources.tables import read_reviews


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's most frequent name, activity counts, date range and mean rating."""
    return reviewers.reviewer_profiles(read_reviews(spark, data_dir))


REVIEWER_PROFILES_SQL = f"""
    WITH {DATED_CTE},
    usual AS (
        SELECT reviewer_id, reviewer_name AS usual_name
        FROM reviews WHERE reviewer_name IS NOT NULL GROUP BY reviewer_id, reviewer_name
        QUALIFY row_number() OVER (
            PARTITION BY reviewer_id ORDER BY count(*) DESC, reviewer_name) = 1),
    spans AS (
        SELECT reviewer_id, min(review_day) AS first_day, max(review_day) AS last_day
        FROM dated GROUP BY ALL)
    SELECT reviewer_id, usual_name, count(DISTINCT reviewer_name) AS name_count,
        count(*) AS review_count, count(DISTINCT asin) AS products,
        avg(overall) FILTER (overall BETWEEN 1 AND 5) AS mean_rating, first_day, last_day
    FROM reviews LEFT JOIN usual USING (reviewer_id) LEFT JOIN spans USING (reviewer_id)
    WHERE reviewer_id IS NOT NULL GROUP BY ALL"""


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for reviewer cohorts, defined by year of first review."""
    return reviewers.reviewer_cohort_retention(read_reviews(spark, data_dir))


REVIEWER_COHORT_RETENTION_SQL = f"""
    WITH {yearly_cte()},
    cohorts AS (
        SELECT reviewer_id, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS size
        FROM yearly WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
    SELECT cohort_year, year, count(DISTINCT reviewer_id) AS reviewers,
        count(DISTINCT reviewer_id) / size AS retention
    FROM yearly JOIN cohorts USING (reviewer_id) GROUP BY cohort_year, year, size"""


def reviewer_harshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reviewer's ratings with other reviewers' ratings of the same products."""
    return reviewers.reviewer_harshness(read_reviews(spark, data_dir))


REVIEWER_HARSHNESS_SQL = """
    WITH compared AS (
        SELECT reviewer_id, overall,
            avg(overall) OVER (
                PARTITION BY asin ORDER BY reviewer_id
                RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS peers
        FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5)
    SELECT reviewer_id, count(*) AS compared_reviews, avg(overall) AS own_rating,
        avg(peers) AS peer_rating, avg(peers) - avg(overall) AS harshness
    FROM compared WHERE peers IS NOT NULL GROUP BY reviewer_id"""


def reviewer_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days in which a reviewer reviewed at least five products."""
    return reviewers.reviewer_sprees(read_reviews(spark, data_dir))


REVIEWER_SPREES_SQL = f"""
    WITH {DATED_CTE},
    runs AS (
        SELECT *, review_day
            - (dense_rank() OVER (PARTITION BY reviewer_id ORDER BY review_day))::INT AS run
        FROM dated WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL)
    SELECT reviewer_id, min(review_day) AS first_day, max(review_day) AS last_day,
        count(DISTINCT asin) AS products, count(*) AS review_count,
        count(*) FILTER (overall = 5) AS five_stars
    FROM runs GROUP BY reviewer_id, run HAVING products >= 5"""
