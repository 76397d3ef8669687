"""Schemas and readers for the Parquet source tables: review archive, raw dump and recorded feed.

Explicit schemas avoid scanning files for schema inference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starshelf.session import estimate_partition_count, estimate_task_count

_STYLE = StructType().add("format", StringType()).add("edition", StringType())

REVIEW_SCHEMA = StructType(
    [
        StructField("reviewer_id", StringType()),
        StructField("reviewer_name", StringType()),
        StructField("asin", StringType()),
        StructField("overall", DoubleType()),
        StructField("review_time", StringType()),
        StructField("unix_review_time", LongType()),
        StructField("vote", StringType()),
        StructField("image", ArrayType(StringType())),
        StructField("style", _STYLE),
        StructField("review_text", StringType()),
        StructField("summary", StringType()),
        StructField("verified", BooleanType()),
    ]
)
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *REVIEW_SCHEMA,
    ]
)
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("raw_line", StringType()),
    ]
)

# Columns unused by the leaderboards. The text columns account for most of a review's size.
BULKY_COLUMNS = ("style", "review_text", "summary", "verified")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, one row per review. It has no primary key and all columns are nullable."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/reviews.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed, one row per review delivery event."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/review_feed.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw dump, one row per line of its JSON Lines files."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/review_lines.parquet")


def drop_bulky_columns(reviews: DataFrame) -> DataFrame:
    """Drop the columns listed in `BULKY_COLUMNS`."""
    return reviews.drop(*BULKY_COLUMNS)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def repartition_by_size(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Repartition if any partition would exceed the task size, else apply `ensure_min_parallelism`.

    `row_bytes` estimates each row's size after expansion. Computing the sizes costs an extra scan.
    """
    spark = df.sparkSession
    row_sizes = df.select(F.spark_partition_id().alias("task"), row_bytes.alias("size"))
    partition_sizes = row_sizes.groupBy("task").agg(F.sum("size").alias("size"))
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    if estimate_task_count(spark, max_partition_bytes or 0) == 1:
        return ensure_min_parallelism(df)
    return df.repartition(estimate_partition_count(spark, total_bytes))
