"""JSON Lines export of the most active reviewers, for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.analyses.leaderboards import ALL_TIME_TOP_K, top_reviewers
from starshelf.analyses.totals import reviewer_totals


def export_path(output_dir: str) -> str:
    """Return a dedicated export subdirectory, so reruns overwrite nothing else in `output_dir`."""
    return f"{output_dir}/top_reviewers"


def export_top_reviewers(
    reviews: DataFrame, output_dir: str, k: int = ALL_TIME_TOP_K
) -> None:
    """Write the top `k` reviewers to one file in rank order, overwriting any previous export."""
    leaderboard = (
        top_reviewers(reviewer_totals(reviews), k)
        .coalesce(1)
        .sortWithinPartitions("rank")
    )
    records = leaderboard.select(
        F.col("reviewer_id").alias("reviewerId"), "users_review_number"
    )
    records.write.mode("overwrite").json(
        export_path(output_dir), ignoreNullFields=False
    )


def read_top_reviewers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported reviewers and their review counts."""
    reader = spark.read.schema("reviewerId string, users_review_number bigint")
    return reader.json(export_path(output_dir)).withColumnRenamed(
        "reviewerId", "reviewer_id"
    )
