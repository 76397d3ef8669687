"""Queries for yearly and monthly review trends."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analyses import cube, trends
from starshelf.queries.common_sql import DATED_CTE, yearly_cte
from starshelf.sources.tables import read_reviews

_YEARLY_COUNTS = f"""{yearly_cte()},
    counts AS (
        SELECT year, asin, count(*) AS review_count
        FROM yearly WHERE asin IS NOT NULL GROUP BY ALL)"""


def review_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by whether the years in `review_time` and `unix_review_time` match."""
    return trends.review_date_audit(read_reviews(spark, data_dir))


REVIEW_DATE_AUDIT_SQL = """
    WITH both_years AS (
        SELECT [y FOR y IN range(1996, 2019) IF contains(review_time, y::VARCHAR)] AS named,
            [y FOR y IN range(1996, 2019)
                IF unix_review_time >= epoch(make_date(y, 1, 1))
                AND unix_review_time < epoch(make_date(y + 1, 1, 1))][1]::INT AS unix_year
        FROM reviews)
    SELECT unix_year,
        CASE WHEN len(named) = 0 THEN 'no_year'
            WHEN len(named) > 1 THEN 'several_years'
            WHEN named[1] = unix_year THEN 'agrees'
            WHEN unix_year IS NULL THEN 'text_only'
            ELSE 'differs' END AS verdict,
        count(*) AS review_count
    FROM both_years GROUP BY ALL"""


def yearly_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating distribution and mean rating for each year."""
    return trends.yearly_star_distribution(read_reviews(spark, data_dir))


YEARLY_STAR_DISTRIBUTION_SQL = f"""
    WITH {yearly_cte()}
    SELECT year, count(review_time) AS review_count,
        count(*) FILTER (overall = 1) AS stars_1,
        count(*) FILTER (overall = 2) AS stars_2,
        count(*) FILTER (overall = 3) AS stars_3,
        count(*) FILTER (overall = 4) AS stars_4,
        count(*) FILTER (overall = 5) AS stars_5,
        count(*) FILTER (overall NOT IN (1, 2, 3, 4, 5)) AS odd_ratings,
        count(review_time) - count(overall) AS unrated,
        sum(overall) / count(review_time) AS ratings
    FROM years LEFT JOIN yearly USING (year) GROUP BY year"""


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and active reviewers per month, with running totals and YoY growth."""
    return trends.monthly_review_trend(read_reviews(spark, data_dir))


MONTHLY_REVIEW_TREND_SQL = f"""
    WITH {DATED_CTE},
    months AS (
        SELECT range::DATE AS month_start
        FROM range(DATE '1996-01-01', DATE '2019-01-01', INTERVAL 1 MONTH)),
    counts AS (
        SELECT month_start, count(review_day) AS review_count,
            count(DISTINCT reviewer_id) AS reviewers
        FROM months LEFT JOIN dated ON date_trunc('month', review_day) = month_start GROUP BY ALL)
    SELECT *,
        (sum(review_count) OVER (ORDER BY month_start))::BIGINT AS running_count,
        (sum(review_count) OVER (ORDER BY month_start ROWS 11 PRECEDING))::BIGINT AS trailing_count,
        review_count / nullif(lag(review_count, 12) OVER (ORDER BY month_start), 0) AS growth
    FROM counts"""


def review_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and ratings by year, format and verified status, with all subtotals."""
    return cube.review_summary_cube(read_reviews(spark, data_dir))


REVIEW_SUMMARY_CUBE_SQL = f"""
    WITH {DATED_CTE},
    cells AS (
        SELECT *, year(review_day)::INT AS year,
            nullif(lower(trim(style.format, ' ')), '') AS format
        FROM dated)
    SELECT grouping(year, format, verified)::INT AS subtotal, year, format, verified,
        count(*) AS review_count, count(DISTINCT reviewer_id) AS reviewers,
        count(DISTINCT asin) AS products, sum(overall) / count(*) AS ratings
    FROM cells GROUP BY CUBE (year, format, verified) HAVING count(*) > 0"""


def rating_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in mean rating into rate, mix and product entry/exit effects."""
    return trends.rating_change_breakdown(read_reviews(spark, data_dir))


RATING_CHANGE_BREAKDOWN_SQL = f"""
    WITH {yearly_cte()},
    rated AS (FROM yearly WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5),
    means AS (SELECT year, avg(overall) AS mean FROM rated GROUP BY ALL),
    products AS (SELECT year, asin, count(*) AS n, avg(overall) AS mean FROM rated GROUP BY ALL),
    continuing AS (
        SELECT later.year, count(*) AS n, weighted_avg(earlier.mean, earlier.n) AS stayed,
            weighted_avg(later.mean, earlier.n) AS rerated,
            weighted_avg(later.mean, later.n) AS shifted
        FROM products AS later
        JOIN products AS earlier ON earlier.asin = later.asin AND earlier.year = later.year - 1
        GROUP BY ALL)
    SELECT later.year, later.mean AS mean_rating, earlier.mean AS previous_rating,
        coalesce(n, 0) AS continuing_products, stayed - earlier.mean AS leaving_effect,
        rerated - stayed AS opinion_effect, shifted - rerated AS attention_effect,
        later.mean - shifted AS arriving_effect
    FROM means AS later JOIN means AS earlier ON earlier.year = later.year - 1
    LEFT JOIN continuing ON continuing.year = later.year"""


def yearly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly rank by review count and its change from the previous year."""
    return trends.yearly_rank_changes(read_reviews(spark, data_dir))


YEARLY_RANK_CHANGES_SQL = f"""
    WITH {_YEARLY_COUNTS},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY year ORDER BY review_count DESC) AS rank FROM counts)
    SELECT ranked.*, previous.rank AS previous_rank, previous.rank - ranked.rank AS places_gained
    FROM ranked
    LEFT JOIN ranked AS previous
        ON previous.asin = ranked.asin AND previous.year = ranked.year - 1"""


def top_pool_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's appearances and longest streak in the yearly 100 most reviewed."""
    return trends.top_pool_streaks(read_reviews(spark, data_dir))


TOP_POOL_STREAKS_SQL = f"""
    WITH {yearly_cte()},
    pools AS (
        SELECT year, asin,
            row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, asin NULLS LAST) AS rank
        FROM yearly GROUP BY year, asin QUALIFY rank <= 100),
    members AS (
        SELECT asin, list(year) AS pool_list, min(rank) AS best_rank
        FROM pools WHERE asin IS NOT NULL GROUP BY asin)
    SELECT asin, len(pool_list)::INT AS pool_years, best_rank::INT AS best_rank,
        [n FOR n IN range(1, 25) IF NOT list_contains(pool_list, year + n)][1]::INT
            AS longest_streak,
        year AS streak_start
    FROM members JOIN pools USING (asin)
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY longest_streak DESC, year) = 1"""


def yearly_review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly review concentration across products: top 1% share and Gini coefficient."""
    return trends.yearly_review_concentration(read_reviews(spark, data_dir))


YEARLY_REVIEW_CONCENTRATION_SQL = f"""
    WITH {_YEARLY_COUNTS},
    places AS (
        SELECT year, review_count AS n, count(*) OVER (PARTITION BY year) AS products,
            row_number() OVER (PARTITION BY year ORDER BY review_count DESC) AS place
        FROM counts)
    SELECT year, products, sum(n)::BIGINT AS review_count,
        sum(n) FILTER (place <= (products + 99) // 100) / sum(n) AS top_percent_share,
        sum(n * (products + 1 - 2 * place)) / (products * sum(n)) AS gini
    FROM places GROUP BY year, products"""
