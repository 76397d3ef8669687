"""Product models: controversy prediction, review volume forecasting and rating clustering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import (
    WHOLE_STARS,
    has_stars,
    is_controversial,
    star_counts,
)
from starshelf.models.fitting import cluster, feature_vector, fit_and_predict
from starshelf.operators.periods import with_day
from starshelf.operators.ranking import top_k
from starshelf.sources.scratch import materialize


def predict_controversy(
    reviews: DataFrame,
    first_test_year: int = 2014,
    early_reviews: int = 5,
    min_reviews: int = 10,
) -> DataFrame:
    """Predict the probability that a product becomes controversial from its earliest reviews.

    Trains on products first reviewed before `first_test_year` and scores the rest.
    """
    rated = with_day(
        reviews.filter(F.col("asin").isNotNull() & F.col("overall").isNotNull())
    )
    totals = rated.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.year(F.min("review_day")).alias("debut"),
        *star_counts(),
    )
    labels = totals.filter(F.col("reviews") >= min_reviews).select(
        "asin", "debut", is_controversial().alias("controversial")
    )
    order = [
        F.asc("unix_review_time"),
        F.asc_nulls_last("reviewer_id"),
        F.asc("overall"),
    ]
    early_counts = (
        top_k(rated, early_reviews, order, ["asin"]).groupBy("asin").agg(*star_counts())
    )
    fives = F.col("five_stars")
    ones = F.col("one_stars")
    others = F.col("other_points")
    features = feature_vector(
        ones, others, F.least(fives, ones), F.sign(ones), F.sign(others)
    )
    products = materialize(labels.join(early_counts.select("asin", features), "asin"))

    is_train = F.col("debut") < first_test_year
    label = F.col("controversial").cast("double")
    scored = fit_and_predict(
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
        examples=products.filter(is_train).withColumn("label", label),
        cases=products.filter(~is_train),
        output=vector_to_array(F.col("probability"))[1],
        fallback=F.lit(0.5),
    )
    return scored.select("asin", "controversial", F.col("prediction").alias("score"))


def forecast_product_reviews(
    reviews: DataFrame, forecast_year: int = 2017, training_years: int = 3
) -> DataFrame:
    """Forecast the review count in `forecast_year` for each product reviewed the previous year.

    Regresses log counts on volume, momentum and age, using the most recent pairs of consecutive
    years before the forecast year. Actual counts are included for comparison.
    """
    yearly = materialize(
        _product_years(reviews, YearRange(REPORT_YEARS.first, forecast_year))
    )
    is_new = (F.col("age_days") <= 366).cast("double")
    metrics = (
        "reviews",
        "active_days",
        "second_half",
        "last_quarter",
        "year_before",
        "age_days",
    )
    features = feature_vector(
        *map(F.log1p, metrics), is_new, is_new * F.log1p("active_days")
    )
    yearly = yearly.select("*", features, F.log1p("year_after").alias("label"))

    lag_years = forecast_year - 1 - F.col("year")
    train = yearly.filter(lag_years.between(1, training_years))
    forecasts = fit_and_predict(
        LinearRegression(regParam=0.01, weightCol="recency", solver="normal"),
        examples=train.withColumn("recency", F.pow(0.5, lag_years)),
        cases=yearly.filter(lag_years == 0),
        output=F.greatest(F.expm1("prediction"), F.lit(0.0)),
        fallback=F.col("reviews").cast("double"),
    )
    return forecasts.select(
        "asin",
        F.col("reviews").alias("previous_reviews"),
        F.col("year_after").alias("actual_reviews"),
        F.col("prediction").alias("forecast_reviews"),
    )


def _product_years(reviews: DataFrame, years: YearRange) -> DataFrame:
    """Compute year-end features and next year's review count (`year_after`) per product-year."""
    dated = with_day(reviews.filter(F.col("asin").isNotNull()), years)
    month = F.month("review_day")
    yearly = dated.groupBy("asin", F.year("review_day").alias("year")).agg(
        F.count("*").alias("reviews"),
        F.count_distinct("review_day").alias("active_days"),
        F.count_if(month > 6).alias("second_half"),
        F.count_if(month > 9).alias("last_quarter"),
        F.min("review_day").alias("first_day"),
    )
    product_window = Window.partitionBy("asin").orderBy("year")

    def review_count_at(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("reviews").over(product_window.rangeBetween(offset, offset))
        )

    year_end = F.make_date("year", F.lit(12), F.lit(31))
    return yearly.withColumns(
        {
            "year_before": review_count_at(-1),
            "year_after": review_count_at(1),
            "age_days": F.datediff(year_end, F.min("first_day").over(product_window)),
        }
    )


def cluster_star_profiles(
    reviews: DataFrame, k: int = 5, min_reviews: int = 10
) -> DataFrame:
    """Cluster products by their 1-5 star rating distribution, e.g. positive, mixed or polarised."""
    valid = reviews.filter(
        F.col("asin").isNotNull() & F.col("overall").isin(*WHOLE_STARS)
    )
    shares = {
        f"share_{stars}": F.avg(has_stars(stars).cast("double"))
        for stars in WHOLE_STARS
    }
    profiles = valid.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        *(share.alias(name) for name, share in shares.items()),
    )
    eligible = profiles.filter(F.col("reviews") >= min_reviews)
    return cluster(
        eligible.select("asin", *shares, feature_vector(*map(F.col, shares))), k
    )
