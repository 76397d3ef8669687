"""Queries that replay recorded input through streaming jobs, with a restart between micro-batches.

Final results are independent of batch boundaries, so they match batch SQL over the full input.
"""

from pyspark.sql import DataFrame, SparkSession

from starshelf.queries import boards
from starshelf.queries.common_sql import PARSED_LINES_CTE, yearly_cte
from starshelf.sources.scratch import scratch_path
from starshelf.sources.tables import read_feed, read_lines, read_reviews
from starshelf.streaming.base import StreamJob
from starshelf.streaming.boards import (
    ControversialProducts,
    TopRatedProducts,
    TrendingProducts,
    YearlyLeaderboards,
    YearlyReviewCounts,
)
from starshelf.streaming.ingest import DropRedeliveries, JsonIngest
from starshelf.streaming.monitors import LateReviews, OutlierRatings
from starshelf.streaming.replay import replay_dump, replay_feed
from starshelf.streaming.sessions import ReviewerSessions


def _run_streaming_job(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay_feed(
        job_type(spark, scratch_path(spark, "stream")), read_feed(spark, data_dir)
    )


def _feed_sql(query: str) -> str:
    return f"WITH reviews AS (FROM review_feed) FROM ({query})"


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw dump as a file stream and return the core review columns."""
    job = JsonIngest(spark, scratch_path(spark, "stream"))
    return replay_dump(job, read_lines(spark, data_dir))


STREAM_INGEST_JSON_SQL = f"""
    WITH {PARSED_LINES_CTE} SELECT reviewer_id, reviewer_name, asin, overall, review_time FROM dump"""


def stream_yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by review year, including late arrivals."""
    return _run_streaming_job(YearlyReviewCounts, spark, data_dir)


STREAM_YEARLY_REVIEW_COUNTS_SQL = _feed_sql(boards.YEARLY_REVIEW_COUNTS_SQL)


def stream_yearly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's four review count leaderboards for each year."""
    return _run_streaming_job(YearlyLeaderboards, spark, data_dir)


STREAM_YEARLY_LEADERBOARDS_SQL = f"""
    WITH {yearly_cte("review_feed")},
    entries AS (
        SELECT 'reviewers' AS board, year, reviewer_id AS item_id FROM yearly
        UNION ALL SELECT 'products', year, asin FROM yearly
        UNION ALL SELECT 'five_star', year, asin FROM yearly WHERE overall = 5
        UNION ALL SELECT 'one_star', year, asin FROM yearly WHERE overall = 1)
    SELECT board, year,
        (row_number() OVER (
            PARTITION BY board, year ORDER BY count(*) DESC, item_id NULLS LAST))::INT AS rank,
        item_id, count(*) AS review_count
    FROM entries GROUP BY board, year, item_id QUALIFY rank <= 5"""


def stream_top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated products in the feed."""
    return _run_streaming_job(TopRatedProducts, spark, data_dir)


STREAM_TOP_RATED_PRODUCTS_SQL = f"""
    SELECT * EXCLUDE (product_url) FROM ({_feed_sql(boards.TOP_RATED_PRODUCTS_SQL)})"""


def stream_controversial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are controversial at the end of the feed."""
    return _run_streaming_job(ControversialProducts, spark, data_dir)


STREAM_CONTROVERSIAL_PRODUCTS_SQL = _feed_sql(boards.POLARIZED_PRODUCTS_SQL)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each review."""
    return _run_streaming_job(DropRedeliveries, spark, data_dir)


STREAM_DROP_REDELIVERIES_SQL = """
    SELECT delivery_id, reviewer_id, asin, unix_review_time, overall FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id, asin, unix_review_time, overall
        ORDER BY received_at, delivery_id) = 1"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by event count in each seven-day sliding window."""
    return _run_streaming_job(TrendingProducts, spark, data_dir)


STREAM_TRENDING_PRODUCTS_SQL = """
    WITH windows AS (
        SELECT received_at::DATE - unnest(range(7))::INT AS window_start, asin
        FROM review_feed WHERE asin IS NOT NULL)
    SELECT window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, asin))::INT AS rank,
        asin, count(*) AS review_count
    FROM windows GROUP BY window_start, asin QUALIFY rank <= 5"""


def stream_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events and those more than seven days late, per review date."""
    return _run_streaming_job(LateReviews, spark, data_dir)


STREAM_LATE_REVIEWS_SQL = """
    WITH dated AS (
        SELECT DATE '1970-01-01' + (unix_review_time // 86400)::INT AS review_day,
            received_at::DATE - review_day AS delay
        FROM review_feed
        WHERE unix_review_time >= epoch(DATE '1996-01-01')
          AND unix_review_time < epoch(received_at::DATE + 1))
    SELECT review_day, count(*) FILTER (delay <= 7) AS on_time_reviews,
        count(*) FILTER (delay > 7) AS late_reviews, max(delay)::INT AS max_delay_days
    FROM dated GROUP BY review_day"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reviewer's events, starting a new session after a gap of over 30 minutes."""
    return _run_streaming_job(ReviewerSessions, spark, data_dir)


STREAM_REVIEWER_SESSIONS_SQL = """
    WITH pauses AS (
        SELECT *,
            received_at - lag(received_at) OVER (PARTITION BY reviewer_id ORDER BY received_at)
                > INTERVAL 30 MINUTES AS after_pause
        FROM review_feed WHERE reviewer_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause)
            OVER (PARTITION BY reviewer_id ORDER BY received_at) AS sitting
        FROM pauses)
    SELECT reviewer_id, min(received_at) AS started_at, max(received_at) AS ended_at,
        count(*) AS review_count, count(*) FILTER (overall = 5) AS five_stars,
        count(DISTINCT asin) AS products
    FROM numbered GROUP BY reviewer_id, sitting"""


def stream_outlier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events whose rating is an outlier relative to the product's historical mean."""
    job = OutlierRatings(
        spark, scratch_path(spark, "stream"), read_reviews(spark, data_dir)
    )
    return replay_feed(job, read_feed(spark, data_dir))


STREAM_OUTLIER_RATINGS_SQL = """
    WITH archive AS (
        SELECT asin, count(*) AS archive_reviews, avg(overall) AS archive_rating
        FROM reviews WHERE overall BETWEEN 1 AND 5 GROUP BY asin HAVING count(*) >= 10)
    SELECT delivery_id, reviewer_id, asin, overall, archive_reviews, archive_rating
    FROM review_feed JOIN archive USING (asin)
    WHERE overall BETWEEN 1 AND 5 AND abs(overall - archive_rating) >= 2"""
