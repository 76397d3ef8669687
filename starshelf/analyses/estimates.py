"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling IDs."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.operators.periods import fill_missing_months, with_month, with_year

# k = 2^14 gives both HLL and Theta sketches a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Partial sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _hash_id(id_column: str) -> Column:
    """Hash an ID column, since sketches ignore empty strings. Nulls are preserved."""
    return F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column))


def _distinct_sketch(id_column: str) -> Column:
    return F.hll_sketch_agg(_hash_id(id_column), HLL_LG_CONFIG_K).alias(id_column)


def _group_by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "group"
    )


def yearly_distinct_counts(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return exact review counts and approximate distinct reviewer and product counts per year."""
    partials = _group_by_merge_group(with_year(reviews, years), "year").agg(
        F.count("*").alias("reviews"),
        _distinct_sketch("reviewer_id"),
        _distinct_sketch("asin"),
    )
    return partials.groupBy("year").agg(
        F.sum("reviews").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewer_id")).alias("reviewers"),
        F.hll_sketch_estimate(F.hll_union_agg("asin")).alias("products"),
    )


def monthly_reviewer_sketches(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Build one HLL `sketch` of reviewer IDs per month, each at most about 16 kB."""
    per_group = _group_by_merge_group(with_month(reviews, years), "month_start")
    partials = per_group.agg(_distinct_sketch("reviewer_id"))
    return partials.groupBy("month_start").agg(
        F.hll_union_agg("reviewer_id").alias("sketch")
    )


def rolling_reviewers(
    sketches: DataFrame, trailing_months: int = 12, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Estimate monthly, trailing and cumulative distinct reviewers from monthly sketches."""
    # An unpartitioned window is safe here: there is only one row per month.
    window = Window.orderBy("month_start")

    def estimate_reviewers(frame_start: int) -> Column:
        merged = F.hll_union_agg("sketch", True).over(
            window.rowsBetween(frame_start, 0)
        )
        return F.hll_sketch_estimate(merged)

    return fill_missing_months(sketches, [], years).select(
        "month_start",
        estimate_reviewers(0).alias("month_reviewers"),
        estimate_reviewers(1 - trailing_months).alias("trailing_reviewers"),
        estimate_reviewers(Window.unboundedPreceding).alias("total_reviewers"),
    )


def year_overlap(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Estimate the size of the reviewer union and intersection for each pair of years."""
    with_reviewer = with_year(reviews.filter(F.col("reviewer_id").isNotNull()), years)
    partials = _group_by_merge_group(with_reviewer, "year").agg(
        F.theta_sketch_agg(_hash_id("reviewer_id"), HLL_LG_CONFIG_K).alias("sketch")
    )
    sketches = partials.groupBy("year").agg(
        F.theta_union_agg("sketch", HLL_LG_CONFIG_K).alias("sketch")
    )
    # An unpartitioned window is safe here: there is only one row per year.
    window = Window.orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    later_sketches = F.collect_list(F.struct("year", "sketch")).over(window)
    pairs = sketches.withColumn("later", later_sketches).withColumn(
        "later", F.explode("later")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "later.sketch", HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later.sketch")
    )
    return pairs.select(
        F.col("year").alias("year_a"),
        F.col("later.year").alias("year_b"),
        union_size.alias("either_reviewers"),
        F.least(intersection_size, union_size).alias("shared_reviewers"),
    )


def heavy_hitter_products(reviews: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all products with over `share` of reviews, and none with under `share / 2`.

    The frequent-items sketch is sized to keep the error below `share / 4`, so a threshold of
    `0.75 * share` guarantees both bounds.
    """
    capacity = round(16 / share)
    sketches = _group_by_merge_group(reviews.filter(F.col("asin").isNotNull())).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("asin"), F.lit(capacity)
        ).alias("sketch"),
        F.count("*").alias("reviews"),
    )
    # Group by a constant: without a grouping key, Spark fails when merging an empty partition.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(capacity)).alias(
            "sketch"
        ),
        F.sum("reviews").alias("total_reviews"),
    )
    items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(capacity))
    estimates = merged.select(
        F.inline(items).alias("asin", "estimated_reviews"), "total_reviews"
    )
    return estimates.filter(
        F.col("estimated_reviews") >= 0.75 * share * F.col("total_reviews")
    )


def activity_quantiles(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Estimate the yearly median and upper quantiles of reviews per reviewer and per product."""
    subjects = F.stack(
        F.lit(2), F.lit("reviewer"), "reviewer_id", F.lit("product"), "asin"
    )
    counts = (
        with_year(reviews, years)
        .select("year", subjects.alias("subject", "id"))
        .filter(F.col("id").isNotNull())
        .groupBy("year", "subject", "id")
        .agg(F.count("*").alias("reviews"))
    )
    quantiles = F.percentile_approx("reviews", list(QUANTILES.values()))
    return counts.groupBy("year", "subject").agg(
        F.count("*").alias("subjects"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
