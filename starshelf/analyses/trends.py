"""Yearly and monthly trends in review volume and ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.analyses.leaderboards import CANDIDATE_POOL_SIZE, most_reviewed_products
from starshelf.analyses.totals import product_totals
from starshelf.functions.dates import REPORT_YEARS, YearRange, extract_years, utc_day
from starshelf.functions.ratings import WHOLE_STARS, has_stars, is_on_scale
from starshelf.operators.periods import (
    fill_missing_months,
    fill_missing_years,
    with_month,
    with_year,
)
from starshelf.operators.ranking import build_count_histogram, rank_with_ties


def review_date_audit(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Count reviews by whether the year in the date string matches the Unix timestamp's year."""
    unix_year = F.year(utc_day(F.col("unix_review_time"), years)).alias("unix_year")
    dates = reviews.groupBy("review_time", unix_year).agg(F.count("*").alias("reviews"))
    dates = dates.withColumn("named", extract_years(F.col("review_time"), years))
    match_status = (
        F.when(F.size("named") == 0, "no_year")
        .when(F.size("named") > 1, "several_years")
        .when(F.col("unix_year").isNull(), "text_only")
        .when(F.array_contains("named", F.col("unix_year")), "agrees")
        .otherwise("differs")
    )
    return dates.groupBy("unix_year", match_status.alias("verdict")).agg(
        F.sum("reviews").alias("review_count")
    )


def yearly_star_distribution(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return review counts by star rating and the mean rating for each year."""
    counts = {
        "review_count": F.count("*"),
        **{f"stars_{stars}": F.count_if(has_stars(stars)) for stars in WHOLE_STARS},
        "odd_ratings": F.count_if(~F.col("overall").isin(*WHOLE_STARS)),
        "unrated": F.count_if(F.col("overall").isNull()),
    }
    per_year = with_year(reviews, years).groupBy("year")
    distribution = per_year.agg(
        *(count.alias(name) for name, count in counts.items()),
        (F.sum("overall") / F.count("*")).alias("ratings"),
    )
    return fill_missing_years(distribution, list(counts), years)


def monthly_review_trend(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return monthly review and reviewer counts, with running totals and year-over-year growth."""
    per_month = with_month(reviews, years).groupBy("month_start")
    counts = per_month.agg(
        F.count("*").alias("review_count"),
        F.count_distinct("reviewer_id").alias("reviewers"),
    )
    # There is only one row per month, so an unpartitioned window is safe.
    month_window = Window.orderBy("month_start")
    return fill_missing_months(
        counts, ["review_count", "reviewers"], years
    ).withColumns(
        {
            "running_count": F.sum("review_count").over(month_window),
            "trailing_count": F.sum("review_count").over(
                month_window.rowsBetween(-11, 0)
            ),
            "growth": F.try_divide(
                "review_count", F.lag("review_count", 12).over(month_window)
            ),
        }
    )


def rating_change_breakdown(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Decompose the year-over-year change in mean rating into four additive effects.

    The effects come from products dropping out, rating changes among continuing products, shifts
    in review share among them, and new products. They are null if no product was reviewed in both
    years.
    """
    rated = with_year(reviews.filter(F.col("asin").isNotNull() & is_on_scale()), years)
    per_product = rated.groupBy("year", "asin")
    totals = per_product.agg(F.count("*").alias("n"), F.avg("overall").alias("mean"))
    # Duplicate each product-year row so it also serves as the next year's baseline.
    exploded = totals.withColumn("earlier", F.explode(F.lit([False, True])))
    stats = F.struct("n", "mean")
    is_prior = F.col("earlier")
    pairs = exploded.groupBy(
        (F.col("year") + is_prior.cast("int")).alias("year"), "asin"
    ).agg(
        *(
            F.max(F.when(in_period, stats[name])).alias(f"{name}_{suffix}")
            for in_period, suffix in ((is_prior, "before"), (~is_prior, "now"))
            for name in ("n", "mean")
        )
    )

    in_both_years = F.col("n_before").isNotNull() & F.col("n_now").isNotNull()

    def weighted_mean(
        rating_period: str, weight_period: str, condition: Column
    ) -> Column:
        weight = F.when(condition, F.col(f"n_{weight_period}"))
        return F.sum(weight * F.col(f"mean_{rating_period}")) / F.sum(weight)

    previous = weighted_mean("before", "before", F.lit(True))
    current = weighted_mean("now", "now", F.lit(True))
    continuing_previous = weighted_mean("before", "before", in_both_years)
    continuing_current = weighted_mean("now", "now", in_both_years)
    fixed_weight_mean = weighted_mean("now", "before", in_both_years)
    breakdown = pairs.groupBy("year").agg(
        current.alias("mean_rating"),
        previous.alias("previous_rating"),
        F.count_if(in_both_years).alias("continuing_products"),
        (continuing_previous - previous).alias("leaving_effect"),
        (fixed_weight_mean - continuing_previous).alias("opinion_effect"),
        (continuing_current - fixed_weight_mean).alias("attention_effect"),
        (current - continuing_current).alias("arriving_effect"),
    )
    return breakdown.dropna(subset=["mean_rating", "previous_rating"])


def _yearly_product_counts(reviews: DataFrame, years: YearRange) -> DataFrame:
    dated_reviews = with_year(reviews.filter(F.col("asin").isNotNull()), years)
    return dated_reviews.groupBy("year", "asin").agg(F.count("*").alias("review_count"))


def yearly_rank_changes(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Rank products by review count per year and compute the year-over-year rank change."""
    ranked = rank_with_ties(
        _yearly_product_counts(reviews, years), "review_count", ["year"]
    )
    product_window = Window.partitionBy("asin").orderBy("year")
    is_consecutive = F.lag("year").over(product_window) == F.col("year") - 1
    previous_rank = F.when(is_consecutive, F.lag("rank").over(product_window))
    return ranked.select(
        "year", "asin", "review_count", "rank", previous_rank.alias("previous_rank")
    ).withColumn("places_gained", F.col("previous_rank") - F.col("rank"))


def top_pool_streaks(
    reviews: DataFrame,
    pool_size: int = CANDIDATE_POOL_SIZE,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Return each product's total years and longest streak among the most reviewed products."""
    totals = product_totals(with_year(reviews, years), ["year"])
    top_products = most_reviewed_products(totals, pool_size, ["year"]).filter(
        F.col("asin").isNotNull()
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy("asin").orderBy("year")
    )
    streaks = (
        top_products.withColumn("streak", streak_id)
        .groupBy("asin", "streak")
        .agg(
            F.count("*").cast("int").alias("length"),
            F.min("year").alias("start"),
            F.min("rank").alias("rank"),
        )
    )
    return streaks.groupBy("asin").agg(
        F.sum("length").cast("int").alias("pool_years"),
        F.min("rank").alias("best_rank"),
        F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct("length", -F.col("start"))).alias("streak_start"),
    )


def yearly_review_concentration(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the review share of the top 1% of products and the Gini coefficient for each year.

    Both are computed from a histogram of review counts. In the sum of pairwise differences, each
    count is added once per product with fewer reviews and subtracted once per product with more.
    """
    histogram = build_count_histogram(
        _yearly_product_counts(reviews, years), "review_count", ["year"]
    )
    histogram = histogram.withColumn(
        "field", F.sum("tied").over(Window.partitionBy("year"))
    )
    count, n_tied, n_above, n_products = map(
        F.col, ("review_count", "tied", "above", "field")
    )
    n_below = n_products - n_above - n_tied
    n_top_percent = F.least(
        n_tied, F.greatest(F.ceil(n_products / 100) - n_above, F.lit(0))
    )
    total_reviews = F.sum(count * n_tied)
    return histogram.groupBy("year").agg(
        F.sum(n_tied).alias("products"),
        total_reviews.alias("review_count"),
        (F.sum(count * n_top_percent) / total_reviews).alias("top_percent_share"),
        (
            F.sum(count * n_tied * ((n_below - n_above) / n_products)) / total_reviews
        ).alias("gini"),
    )
