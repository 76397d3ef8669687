"""Ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize


def leaderboard_order(metric: str, key: str) -> list[Column]:
    """Return the leaderboard sort order: `metric` descending, then `key` ascending, nulls last."""
    return [F.desc_nulls_last(metric), F.asc_nulls_last(key)]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per `by` group, or overall, with a 1-based `rank`.

    Each task keeps only its top `k` rows per group before the shuffle. Spark applies this group
    limit only up to `spark.sql.optimizer.windowGroupLimitThreshold`; for a larger `k`, each group
    is sorted across tasks instead.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    other_columns = [name for name in df.columns if name not in by]
    if by and k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_running_total(df, "rank", F.lit(1), order_by, by).filter(
            F.col("rank") <= k
        )
        return ranked.select(*by, F.col("rank").cast("int"), *other_columns)
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.select(*by, rank.alias("rank"), *other_columns).filter(
        F.col("rank") <= k
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[Column],
    by: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` within each `by` group as `output_column`.

    Rows are evenly range-partitioned, so a large group spans many tasks. Each partition computes
    a local running total and adds the group's total from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*by))
    partial_sums = partitioned.groupBy("_range", "_group").agg(
        F.sum(value).alias("sum")
    )
    # Only a partition's last group can continue into the next, so keep one row per partition.
    last_group_sums = partial_sums.groupBy("_range").agg(
        F.max(F.struct("_group", "sum")).alias("tail")
    )
    offsets = last_group_sums.select("_range", "tail.*").select(
        F.lead("_range").over(Window.orderBy("_range")).alias("next"),
        "_group",
        F.sum("sum")
        .over(Window.partitionBy("_group").orderBy("_range"))
        .alias("_carried"),
    )
    offsets = F.broadcast(offsets.withColumnRenamed("next", "_range"))
    local_window = Window.partitionBy("_range", *by).orderBy(*order_by)
    local_total = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = partitioned.join(offsets, ["_range", "_group"], "left")
    return joined.select(
        *df.columns, (local_total + F.zeroifnull("_carried")).alias(output_column)
    )


def with_global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global `rank`. The `order_by` columns must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition. A row's rank is its
    local row number plus the row counts of all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    # One row per partition, so both the window and the broadcast are small.
    last_rank = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_rank - F.col("last")).alias("_shift")
    )
    rank = F.col("_serial") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        rank.alias("rank"), *df.columns
    )


def build_count_histogram(
    df: DataFrame, count_column: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows equal to (`tied`) and greater than (`above`) each count value, per group.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so the histogram stays small
    even for very large groups.
    """
    histogram = df.groupBy(*by, count_column).agg(F.count("*").alias("tied"))
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(*by).orderBy(F.desc(count_column))
    )
    return histogram.withColumn("above", cumulative_count - F.col("tied"))


def rank_with_ties(df: DataFrame, count_column: str, by: Sequence[str]) -> DataFrame:
    """Add each row's `rank` within its group: 1 plus the number of rows with a higher count."""
    df = materialize(df)
    ranks = build_count_histogram(df, count_column, by).select(
        *by, count_column, (F.col("above") + 1).alias("rank")
    )
    return lookup_join(df, ranks, [*by, count_column])
