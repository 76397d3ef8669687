"""Storage layouts that optimize copies of the reviews for specific read patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import STAR_BUCKETS, star_bucket
from starshelf.operators.periods import with_year
from starshelf.plans.report import REPORT_COLUMNS
from starshelf.sources.partitioned import overwrite_partitions
from starshelf.sources.scratch import materialize_as_parquet
from starshelf.sources.tables import REVIEW_SCHEMA, drop_bulky_columns

STAR_SET_COLUMNS = ("reviewer_id", "asin", "overall", "review_time")


def materialize_slim_reviews(reviews: DataFrame) -> DataFrame:
    """Materialize column-pruned reviews in shared storage to avoid rereading the source."""
    return materialize_as_parquet(drop_bulky_columns(reviews), "slim-reviews")


def cache_slim_reviews(reviews: DataFrame) -> DataFrame:
    """Cache column-pruned reviews for interactive use. Call `unpersist` to release them."""
    return drop_bulky_columns(reviews).persist()


def write_by_year(
    reviews: DataFrame, table_dir: str, years: YearRange = REPORT_YEARS
) -> None:
    """Overwrite the partitions for the given years, leaving other partitions unchanged."""
    dated_reviews = with_year(reviews.select(*REPORT_COLUMNS), years)
    # Rebalance gives few, evenly sized files and, unlike repartition, splits skewed years.
    overwrite_partitions(
        dated_reviews.hint("rebalance", "year"), table_dir, "year", years
    )


def read_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read reviews partitioned by `year`; filters on that column prune partitions."""
    return _read_partitioned(spark, table_dir, "year", IntegerType(), REPORT_COLUMNS)


def write_by_stars(reviews: DataFrame, table_dir: str) -> None:
    """Write five-star, one-star and other reviews to separate partitions in a single pass."""
    bucketed = reviews.select(star_bucket().alias("star_bucket"), *STAR_SET_COLUMNS)
    overwrite_partitions(bucketed, table_dir, "star_bucket", STAR_BUCKETS)


def read_by_stars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read rated reviews partitioned by `star_bucket`; filters on that column prune partitions."""
    return _read_partitioned(
        spark, table_dir, "star_bucket", StringType(), STAR_SET_COLUMNS
    )


def _read_partitioned(
    spark: SparkSession,
    table_dir: str,
    partition_key: str,
    key_type: DataType,
    columns: tuple[str, ...],
) -> DataFrame:
    schema = StructType([REVIEW_SCHEMA[name] for name in columns]).add(
        partition_key, key_type
    )
    return spark.read.schema(schema).parquet(table_dir).select(partition_key, *columns)
