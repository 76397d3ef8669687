"""Reviewer behavior analyses: profiles, cohort retention, rating bias and activity streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange, utc_day
from starshelf.functions.ratings import has_stars, is_on_scale
from starshelf.operators.joins import HOT_KEY_SETTING, Salting, lookup_join
from starshelf.operators.periods import with_day, with_year
from starshelf.session import default_settings
from starshelf.sources.scratch import materialize


def reviews_by(reviews: DataFrame, reviewer_id: str) -> DataFrame:
    """Return reviews that exactly match `reviewer_id`, including duplicates."""
    return reviews.filter(F.col("reviewer_id") == reviewer_id)


def attributed_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a non-null `reviewer_id` and `asin`."""
    return reviews.filter(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull())


def reviewer_product_ratings(reviews: DataFrame) -> DataFrame:
    """Return the count (`reviews`) and sum (`points`) of 1-5 ratings per reviewer and product."""
    per_pair = (
        attributed_reviews(reviews).filter(is_on_scale()).groupBy("reviewer_id", "asin")
    )
    return per_pair.agg(F.count("*").alias("reviews"), F.sum("overall").alias("points"))


def reviewer_profiles(reviews: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Return each reviewer's most frequent name, activity counts, mean rating and date range."""
    with_reviewer = reviews.filter(F.col("reviewer_id").isNotNull())
    day = utc_day(F.col("unix_review_time"), years)
    activity = with_reviewer.groupBy("reviewer_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("asin").alias("products"),
        F.avg(F.when(is_on_scale(), F.col("overall"))).alias("mean_rating"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    with_name = with_reviewer.filter(F.col("reviewer_name").isNotNull())
    name_counts = with_name.groupBy("reviewer_id", "reviewer_name").agg(
        F.count("*").alias("uses")
    )
    names = name_counts.groupBy("reviewer_id").agg(
        F.min_by("reviewer_name", F.struct(-F.col("uses"), "reviewer_name")).alias(
            "usual_name"
        ),
        F.count("*").alias("name_count"),
    )
    profiles = names.join(activity, "reviewer_id", "right")
    return profiles.fillna(0, ["name_count"])


def reviewer_cohort_retention(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Compute yearly retention for reviewer cohorts, defined by year of first review."""
    dated_reviews = with_year(reviews.filter(F.col("reviewer_id").isNotNull()), years)
    mask = years.union(years.as_mask(F.col("year"))).alias("mask")
    reviewer_masks = dated_reviews.groupBy("reviewer_id").agg(mask)
    active_years = years.in_mask(F.col("mask"))
    cohorts = (
        reviewer_masks.groupBy("mask")
        .agg(F.count("*").alias("alike"))
        .withColumns(
            {"cohort_year": F.array_min(active_years), "year": F.explode(active_years)}
        )
        .groupBy("cohort_year", "year")
        .agg(F.sum("alike").alias("reviewers"))
    )
    cohort_size = F.max("reviewers").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("retention", F.col("reviewers") / cohort_size)


def reviewer_harshness(reviews: DataFrame) -> DataFrame:
    """Compute the mean number of stars each reviewer rates below peers on the same products."""
    rated = attributed_reviews(reviews).filter(is_on_scale())
    rated = materialize(rated.select("reviewer_id", "asin", "overall"))
    # A window buffers all of a product's rows, so it needs a lower hot-key threshold than a join.
    spark = reviews.sparkSession
    buffer_threshold = spark.conf.get("spark.sql.windowExec.buffer.in.memory.threshold")
    with default_settings(spark, {HOT_KEY_SETTING: buffer_threshold}):
        unskewed, skewed = Salting.measure(rated, ["asin"]).split(rated)
    peer_totals = _peer_totals_unskewed(unskewed).unionByName(
        _peer_totals_skewed(skewed)
    )
    with_peers = peer_totals.filter(F.col("peer_reviews") > 0)
    peer_rating = F.col("peer_points") / F.col("peer_reviews")
    reviewer_stats = with_peers.groupBy("reviewer_id").agg(
        F.sum("reviews").alias("compared_reviews"),
        (F.sum("points") / F.sum("reviews")).alias("own_rating"),
        (F.sum(F.col("reviews") * peer_rating) / F.sum("reviews")).alias("peer_rating"),
    )
    return reviewer_stats.withColumn(
        "harshness", F.col("peer_rating") - F.col("own_rating")
    )


def _peer_totals_unskewed(reviews: DataFrame) -> DataFrame:
    """Compute peer totals per review in a single shuffle. Requires input without hot keys."""
    window = Window.partitionBy("asin").orderBy("reviewer_id")
    asin_frame = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    user_frame = window.rangeBetween(Window.currentRow, Window.currentRow)
    return reviews.select(
        "reviewer_id",
        F.lit(1).alias("reviews"),
        F.col("overall").alias("points"),
        (F.count("*").over(asin_frame) - F.count("*").over(user_frame)).alias(
            "peer_reviews"
        ),
        (F.sum("overall").over(asin_frame) - F.sum("overall").over(user_frame)).alias(
            "peer_points"
        ),
    )


def _peer_totals_skewed(reviews: DataFrame) -> DataFrame:
    """Compute peer totals per reviewer and product, using a join that tolerates hot keys."""
    pair_totals = materialize(reviewer_product_ratings(reviews))
    product_totals = pair_totals.groupBy("asin").agg(
        F.sum("reviews").alias("all_reviews"), F.sum("points").alias("all_points")
    )
    return lookup_join(pair_totals, product_totals, ["asin"]).select(
        "reviewer_id",
        "reviews",
        "points",
        (F.col("all_reviews") - F.col("reviews")).alias("peer_reviews"),
        (F.col("all_points") - F.col("points")).alias("peer_points"),
    )


def reviewer_sprees(
    reviews: DataFrame, min_products: int = 5, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Find each reviewer's consecutive-day streaks covering at least `min_products` products.

    Streaks are detected on daily aggregates per reviewer. Only those with enough reviews are
    joined back to count distinct products.
    """
    dated_reviews = with_day(attributed_reviews(reviews), years).select(
        "reviewer_id", "review_day", "asin", "overall"
    )
    daily = dated_reviews.groupBy("reviewer_id", "review_day").agg(
        F.count("*").alias("reviews")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("reviewer_id").orderBy("review_day")
    )
    candidate_days = (
        daily.withColumn("run", F.unix_date("review_day") - row_number)
        .withColumn(
            "reviews", F.sum("reviews").over(Window.partitionBy("reviewer_id", "run"))
        )
        .filter(F.col("reviews") >= min_products)
        .drop("reviews")
    )
    per_streak = lookup_join(
        dated_reviews, candidate_days, ["reviewer_id", "review_day"]
    ).groupBy("reviewer_id", "run")
    streaks = per_streak.agg(
        F.min("review_day").alias("first_day"),
        F.max("review_day").alias("last_day"),
        F.count_distinct("asin").alias("products"),
        F.count("*").alias("review_count"),
        F.count_if(has_stars(5)).alias("five_stars"),
    )
    return streaks.filter(F.col("products") >= min_products).drop("run")
