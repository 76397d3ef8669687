"""Operators that add year, month and day columns to reviews and fill in missing periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import (
    REPORT_YEARS,
    YearRange,
    four_digit_numbers,
    utc_day,
)


def with_year(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Explode each review into zero or more rows, one per in-range `year` in its date string."""
    candidates = reviews.withColumn(
        "year", F.explode(four_digit_numbers(F.col("review_time")))
    )
    return candidates.filter(F.col("year").between(years.first, years.last))


def with_day(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Filter reviews to `years` by Unix timestamp and add the UTC date as `review_day`."""
    epoch_seconds = F.col("unix_review_time")
    return reviews.filter(years.covers(epoch_seconds)).withColumn(
        "review_day", utc_day(epoch_seconds, years)
    )


def with_month(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Apply `with_day` and add the first day of the month as `month_start`."""
    return with_day(reviews, years).withColumn(
        "month_start", F.trunc("review_day", "month")
    )


def fill_missing_years(
    per_year: DataFrame, fill_columns: Sequence[str], years: YearRange
) -> DataFrame:
    """Add a row for each missing `year`, with `fill_columns` set to 0."""
    calendar = per_year.sparkSession.range(years.first, years.last + 1, numPartitions=1)
    return _fill_missing_periods(
        calendar.select(F.col("id").cast("int").alias("year")), per_year, fill_columns
    )


def fill_missing_months(
    per_month: DataFrame, fill_columns: Sequence[str], years: YearRange
) -> DataFrame:
    """Add a row for each missing `month_start`, with `fill_columns` set to 0."""
    months = per_month.sparkSession.range(
        12 * years.first, 12 * (years.last + 1), numPartitions=1
    )
    month_start = F.make_date(F.floor(F.col("id") / 12), F.col("id") % 12 + 1, F.lit(1))
    return _fill_missing_periods(
        months.select(month_start.alias("month_start")), per_month, fill_columns
    )


def _fill_missing_periods(
    calendar: DataFrame, per_period: DataFrame, fill_columns: Sequence[str]
) -> DataFrame:
    # The broadcast side has at most one row per calendar period.
    return calendar.join(F.broadcast(per_period), calendar.columns, "left").fillna(
        0, list(fill_columns)
    )
