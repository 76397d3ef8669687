"""Resumable backfill of the yearly report, partitioned by year.

A year is finished only once its partition contains a marker file, which is written after the data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.operators.periods import with_year
from starshelf.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    union_sections,
    build_yearly_sections,
)
from starshelf.sources import files
from starshelf.sources.partitioned import partition_path, overwrite_partitions

FINISHED_MARKER = "_FINISHED"
REPORT_SCHEMA = (
    "section string, year int, rank int, item_id string, label string, metric double"
)


def _marker_path(report_dir: str, year: int) -> str:
    return f"{partition_path(report_dir, 'year', year)}/{FINISHED_MARKER}"


def get_finished_years(
    spark: SparkSession, report_dir: str, years: YearRange
) -> list[int]:
    """Return the years in the range whose partitions have a completion marker."""
    return [
        year for year in years if files.exists(spark, _marker_path(report_dir, year))
    ]


def backfill_yearly_report(
    reviews: DataFrame,
    report_dir: str,
    first_year: int,
    last_year: int,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> list[int]:
    """Backfill all unfinished years from a single scan and return the years written."""
    spark = reviews.sparkSession
    years = YearRange(first_year, last_year)
    missing_years = sorted(
        set(years) - set(get_finished_years(spark, report_dir, years))
    )
    if missing_years:
        dated_reviews = with_year(reviews, years).filter(
            F.col("year").isin(missing_years)
        )
        report = union_sections(
            build_yearly_sections(dated_reviews, replace(settings, years=years))
        )
        overwrite_partitions(
            report.repartition(len(missing_years), "year"),
            report_dir,
            "year",
            missing_years,
        )
    for year in missing_years:
        files.create_text(spark, _marker_path(report_dir, year), "")
    return missing_years


def read_yearly_report(
    spark: SparkSession, report_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Read the stored report, excluding partially written years."""
    stored = spark.read.schema(REPORT_SCHEMA).parquet(report_dir)
    finished = stored.filter(
        F.col("year").isin(get_finished_years(spark, report_dir, years))
    )
    return finished.select("section", "year", "rank", "item_id", "label", "metric")
