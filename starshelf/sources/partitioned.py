"""Partition-level overwrites for Parquet tables partitioned by a single column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.sources import files


def partition_path(path: str, partition_col: str, value: int | str) -> str:
    """Return the Hive-style directory path for a partition value."""
    return f"{path}/{partition_col}={value}"


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable[int | str]
) -> None:
    """Overwrite the partitions in `values` with matching rows of `df`, leaving others unchanged."""
    spark = df.sparkSession
    values = list(values)
    df = df.filter(F.col(partition_col).isin(values))
    existing = {
        value
        for value in values
        if files.exists(spark, partition_path(path, partition_col, value))
    }
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)

    # Dynamic overwrite skips partitions with no incoming rows, so clear their stale data here.
    if existing:
        for value in existing - {
            row[0] for row in df.select(partition_col).distinct().collect()
        }:
            empty_writer = df.drop(partition_col).limit(0).write.mode("overwrite")
            empty_writer.parquet(partition_path(path, partition_col, value))
