"""Validate a raw dump, loading valid reviews into a clean table and quarantining invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange, extract_years
from starshelf.functions.ratings import is_on_scale
from starshelf.sources.json_lines import REVIEW_COLUMNS, is_blank_line, parse_lines
from starshelf.sources.scratch import materialize

ACCEPTED = "accepted"
BLANK = "blank"


def _is_missing(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""


def validate_lines(lines: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Parse each line and add a `status` column with its first failed check, or 'accepted'."""
    status = (
        F.when(is_blank_line(), BLANK)
        .when(~F.col("is_object"), "malformed")
        .when(_is_missing("reviewer_id"), "no_reviewer")
        .when(_is_missing("asin"), "no_product")
        .when(~is_on_scale().eqNullSafe(True), "bad_rating")
        .when(F.size(extract_years(F.col("review_time"), years)) == 0, "no_year")
        .otherwise(ACCEPTED)
    )
    return parse_lines(lines).withColumn("status", status).drop("is_object")


def load_validated(
    lines: DataFrame, output_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Overwrite the accepted and quarantine tables and return each line's validation status.

    Lines are parsed once for both outputs. Blank lines are excluded from both.
    """
    is_accepted = F.col("status") == ACCEPTED
    # Keep raw text only for rejected lines; keeping all of it would double the checkpoint size.
    validated = materialize(
        validate_lines(lines, years).withColumn(
            "raw_line", F.when(~is_accepted, F.col("raw_line"))
        )
    )
    accepted = validated.filter(is_accepted).select(
        "line_id", "file_name", *REVIEW_COLUMNS
    )
    accepted.write.mode("overwrite").parquet(f"{output_dir}/accepted")

    rejected = validated.filter(~F.col("status").isin(ACCEPTED, BLANK))
    quarantine = rejected.select("line_id", "file_name", "raw_line", "status").hint(
        "rebalance"
    )
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return validated.select("line_id", "file_name", "status")


def read_accepted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted reviews with their source line ID and file name."""
    return spark.read.parquet(f"{output_dir}/accepted")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined lines with their raw text and rejection reason."""
    return spark.read.parquet(f"{output_dir}/quarantine")
