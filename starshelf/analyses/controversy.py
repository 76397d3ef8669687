"""Analyses of when and why product ratings are polarized.

Windows run over daily aggregates per product, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.analyses.leaderboards import polarized_products
from starshelf.analyses.totals import product_totals
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import (
    STAR_COUNT_COLUMNS,
    controversy_ratio,
    has_stars,
    is_controversial,
    is_extreme,
    star_counts,
)
from starshelf.functions.text import helpful_votes, words
from starshelf.operators.joins import lookup_join
from starshelf.operators.periods import with_day
from starshelf.operators.ranking import top_k
from starshelf.sources.scratch import materialize_with_metrics


def controversy_periods(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the periods in which each product was controversial, based on cumulative ratings.

    `end_day` is exclusive, and null for ongoing periods.
    """
    rated = reviews.filter(F.col("asin").isNotNull() & F.col("overall").isNotNull())
    daily_counts = (
        with_day(rated, years).groupBy("asin", "review_day").agg(*star_counts())
    )
    window = Window.partitionBy("asin").orderBy("review_day")
    running_counts = daily_counts.select(
        "asin",
        "review_day",
        F.lead("review_day").over(window).alias("next_day"),
        *(F.sum(name).over(window).alias(name) for name in STAR_COUNT_COLUMNS),
    )
    # Gaps and islands: the running count of non-controversial days is constant within a period.
    with_period = running_counts.withColumn(
        "period", F.count_if(~is_controversial()).over(window)
    )
    per_period = with_period.filter(is_controversial()).groupBy("asin", "period")
    return per_period.agg(
        F.min("review_day").alias("start_day"),
        F.max_by("next_day", "review_day").alias("end_day"),
        F.max(controversy_ratio()).alias("peak_ratio"),
    ).drop("period")


def rating_bursts(
    reviews: DataFrame, min_reviews: int = 5, lookback_days: int = 30
) -> DataFrame:
    """Find days when a product's review count for a rating exceeds its lookback window total.

    `reviews` must already have a `review_day` column.
    """
    per_day = reviews.filter(F.col("asin").isNotNull()).groupBy(
        "asin", "overall", "review_day"
    )
    window = Window.partitionBy("asin", "overall").orderBy(F.unix_date("review_day"))
    prior_count = F.sum(F.count("*")).over(window.rangeBetween(-lookback_days, -1))
    daily_counts = per_day.agg(
        F.count("*").alias("day_reviews"),
        F.coalesce(prior_count, F.lit(0)).alias("prior_reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_if(~F.col("verified")).alias("unverified"),
    )
    day_reviews = F.col("day_reviews")
    return daily_counts.filter(
        (day_reviews >= min_reviews) & (day_reviews > F.col("prior_reviews"))
    )


def one_star_bursts(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Find days when a product had a spike in one-star reviews."""
    bursts = rating_bursts(with_day(reviews.filter(has_stars(1)), years)).drop(
        "overall"
    )
    return bursts.withColumnsRenamed(
        {"day_reviews": "one_stars", "prior_reviews": "prior_one_stars"}
    )


def five_star_bursts(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Find days when a product had a spike in five-star reviews."""
    bursts = rating_bursts(with_day(reviews.filter(has_stars(5)), years)).drop(
        "overall"
    )
    return bursts.withColumnsRenamed(
        {"day_reviews": "five_stars", "prior_reviews": "prior_five_stars"}
    )


def _opposing_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the one-star and five-star reviews of controversial products."""
    controversial_asins = polarized_products(product_totals(reviews)).select("asin")
    extreme_reviews = reviews.filter(is_extreme()).select("asin", "overall", *columns)
    return lookup_join(extreme_reviews, controversial_asins, ["asin"], "semi")


def controversy_best_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most helpful five-star and one-star review for each controversial product."""
    extreme_reviews = _opposing_reviews(
        reviews, "vote", "reviewer_id", "review_text"
    ).select(
        "asin",
        F.col("overall").cast("int").alias("stars"),
        helpful_votes().alias("votes"),
        "reviewer_id",
        "review_text",
    )
    order_by = [
        F.desc("votes"),
        F.asc_nulls_last("reviewer_id"),
        F.asc_nulls_last("review_text"),
    ]
    return top_k(extreme_reviews, 1, order_by, ["asin", "stars"]).drop("rank")


def controversy_words(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Compute word `lift` for controversial products; above 1 indicates a one-star association."""
    texts = _opposing_reviews(reviews, "review_text").filter(
        F.col("review_text").isNotNull()
    )
    # Add an empty-string sentinel to every review; its counts give the total reviews per rating.
    tokens = F.array_union(words(F.col("review_text")), F.array(F.lit("")))
    per_word = texts.select("overall", F.explode(tokens).alias("word")).groupBy("word")
    word_counts, totals = materialize_with_metrics(
        per_word.agg(
            F.count_if(has_stars(1)).alias("one_star_reviews"),
            F.count_if(has_stars(5)).alias("five_star_reviews"),
        ),
        ones=F.coalesce(F.max("one_star_reviews"), F.lit(0)),
        fives=F.coalesce(F.max("five_star_reviews"), F.lit(0)),
    )
    one_stars = F.col("one_star_reviews")
    five_stars = F.col("five_star_reviews")
    lift = ((one_stars + 1) / (totals["ones"] + 2)) / (
        (five_stars + 1) / (totals["fives"] + 2)
    )
    frequent = word_counts.filter(
        (F.col("word") != "") & (one_stars + five_stars >= min_reviews)
    )
    return frequent.withColumn("lift", lift)
