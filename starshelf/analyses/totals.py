"""Base aggregates for the leaderboards.

`by` lists extra grouping columns: empty for all-time totals, or `["year"]` after `with_year` for
yearly totals. Null IDs form their own group, and rows are not deduplicated. All totals are
additive, so map-side partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import STAR_COUNT_COLUMNS, mean_rating, star_counts
from starshelf.functions.text import PRODUCT_URL_PREFIX, product_url
from starshelf.operators.periods import fill_missing_years, with_year

PRODUCT_TOTAL_COLUMNS = ("review_numbers", "total_points", *STAR_COUNT_COLUMNS)


def total_review_count(reviews: DataFrame) -> DataFrame:
    """Return a single row with the total review count, regardless of date or rating."""
    return reviews.agg(F.count("*").alias("total_reviews"))


def yearly_review_counts(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Count reviews per year, including years with no reviews."""
    counts = (
        with_year(reviews, years)
        .groupBy("year")
        .agg(F.count("*").alias("review_count"))
    )
    return fill_missing_years(counts, ["review_count"], years)


def reviewer_totals(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reviews per reviewer."""
    return reviews.groupBy(*by, "reviewer_id").agg(
        F.count("*").alias("users_review_number")
    )


def product_totals(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each product's review count, rating sum and three rating bucket counts."""
    return reviews.groupBy(*by, "asin").agg(
        F.count("*").alias("review_numbers"),
        F.sum("overall").alias("total_points"),
        *star_counts(),
    )


def merge_product_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial product totals computed from separate sets of reviews."""
    sums = [F.sum(name).alias(name) for name in PRODUCT_TOTAL_COLUMNS]
    return totals.groupBy(*by, "asin").agg(*sums)


def with_product_url(
    products: DataFrame, url_prefix: str = PRODUCT_URL_PREFIX
) -> DataFrame:
    """Add a `product_url` column to a DataFrame of products."""
    return products.withColumn("product_url", product_url(url_prefix))


def product_stats(reviews: DataFrame) -> DataFrame:
    """Return each product's totals and mean rating."""
    return product_totals(reviews).select(
        "asin",
        "review_numbers",
        "total_points",
        mean_rating().alias("ratings"),
        *STAR_COUNT_COLUMNS,
    )
