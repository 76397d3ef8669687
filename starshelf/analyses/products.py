"""Product rating analyses: trends, deduplication impact, verification status and format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.analyses.leaderboards import most_reviewed_products
from starshelf.analyses.totals import product_totals
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import is_extreme, is_on_scale
from starshelf.functions.text import book_format
from starshelf.operators.periods import with_day
from starshelf.operators.ranking import leaderboard_order, top_k

DAYS_PER_YEAR = 365.25


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a non-null `asin` and a rating from one to five stars."""
    return reviews.filter(F.col("asin").isNotNull() & is_on_scale())


def weighted_top_rated_products(
    reviews: DataFrame, k: int = 100, prior_weight: int = 25
) -> DataFrame:
    """Rank products by Bayesian average, weighting the global mean as `prior_weight` reviews."""
    per_product = rated_reviews(reviews).groupBy("asin")
    totals = per_product.agg(
        F.count("*").alias("rated_reviews"), F.sum("overall").alias("total_points")
    )
    global_mean = totals.agg(F.sum("total_points") / F.sum("rated_reviews")).scalar()
    smoothed_points = F.col("total_points") + prior_weight * global_mean
    scored = totals.withColumn(
        "score", smoothed_points / (F.col("rated_reviews") + prior_weight)
    )
    return top_k(scored, k, leaderboard_order("score", "asin"))


def product_rating_history(
    reviews: DataFrame, lookback_days: int = 365, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Compute each product's cumulative and rolling mean rating for every day it was reviewed.

    Windows run over daily aggregates, so the date range bounds partition size even for hot keys.
    """
    per_day = with_day(rated_reviews(reviews), years).groupBy("asin", "review_day")
    daily_totals = per_day.agg(
        F.count("*").alias("day_reviews"), F.sum("overall").alias("points")
    )
    window = Window.partitionBy("asin").orderBy("day_number")

    def running_sum(column: str, lag_days: int = 0) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    # Subtract running sums: Spark updates them incrementally but recomputes sliding frames per row.
    def rolling_sum(column: str) -> Column:
        return running_sum(column) - running_sum(column, lookback_days)

    return daily_totals.withColumn("day_number", F.unix_date("review_day")).select(
        "asin",
        "review_day",
        "day_reviews",
        running_sum("day_reviews").alias("total_reviews"),
        (running_sum("points") / running_sum("day_reviews")).alias("running_rating"),
        (rolling_sum("points") / rolling_sum("day_reviews")).alias("recent_rating"),
    )


def product_rating_trend(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Compute the least-squares slope of each product's ratings over time, in stars per year."""
    slope = F.regr_slope("overall", F.unix_date("review_day")) * DAYS_PER_YEAR
    per_product = with_day(rated_reviews(reviews), years).groupBy("asin")
    trends = per_product.agg(
        F.count("*").alias("rated_reviews"),
        F.avg("overall").alias("mean_rating"),
        F.min("review_day").alias("first_day"),
        F.max("review_day").alias("last_day"),
        slope.alias("stars_per_year"),
    )
    return trends.filter(F.col("first_day") < F.col("last_day"))


def repeat_review_impact(reviews: DataFrame) -> DataFrame:
    """Compare review count and mean rating before and after deduplication for affected products.

    Deduplication keeps the latest review per reviewer and product. Reviews with a null
    `reviewer_id` cannot be identified as duplicates, so they are all kept.
    """
    per_pair = reviews.filter(F.col("asin").isNotNull()).groupBy("asin", "reviewer_id")
    pair_totals = per_pair.agg(
        F.count("*").alias("reviews"),
        F.sum("overall").alias("points"),
        F.max(F.struct("unix_review_time", "overall")).alias("latest"),
    )
    is_anonymous = F.col("reviewer_id").isNull()
    deduped_count = F.sum(F.when(is_anonymous, F.col("reviews")).otherwise(1))
    deduped_points = F.sum(
        F.when(is_anonymous, F.col("points")).otherwise(F.col("latest.overall"))
    )
    impact = pair_totals.groupBy("asin").agg(
        F.sum("reviews").alias("all_reviews"),
        deduped_count.alias("kept_reviews"),
        (F.sum("points") / F.sum("reviews")).alias("all_ratings"),
        (deduped_points / deduped_count).alias("kept_ratings"),
    )
    return impact.filter(F.col("kept_reviews") < F.col("all_reviews"))


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compare verified and unverified ratings for products that have both."""
    segments = {"verified": F.col("verified"), "unverified": ~F.col("verified")}
    metrics = {
        "reviews": F.count_if,
        "rating": lambda condition: F.avg(F.when(condition, F.col("overall"))),
        "extreme_share": lambda condition: F.avg(
            F.when(condition, is_extreme().cast("double"))
        ),
    }
    agg_exprs = [
        agg_fn(condition).alias(f"{segment_name}_{metric_name}")
        for metric_name, agg_fn in metrics.items()
        for segment_name, condition in segments.items()
    ]
    segment_stats = rated_reviews(reviews).groupBy("asin").agg(*agg_exprs)
    return segment_stats.filter(F.least("verified_reviews", "unverified_reviews") > 0)


def format_top_products(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by review count for each book format."""
    with_format = reviews.filter(F.col("asin").isNotNull()).withColumn(
        "format", F.coalesce(book_format(), F.lit("unknown"))
    )
    return most_reviewed_products(
        product_totals(with_format, ["format"]), k, ["format"]
    )
