"""Predict review helpfulness so new reviews can be ranked before they receive any votes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import WHOLE_STARS, has_stars
from starshelf.functions.text import helpful_votes
from starshelf.models.fitting import feature_vector, fit_and_predict
from starshelf.operators.periods import with_day
from starshelf.sources.scratch import materialize


def predict_helpful_reviews(
    reviews: DataFrame, test_year: int = REPORT_YEARS.last, min_votes: int = 2
) -> DataFrame:
    """Return whether each test-year review reached `min_votes`, and the probability as `score`.

    Trains a logistic regression on earlier years, using only features available at posting time.
    Review age is included as a control, so the extra time older reviews had to accumulate votes
    is not attributed to their other features.
    """
    helpful = (helpful_votes() >= min_votes).alias("helpful")
    features = _build_features(test_year)
    train = with_day(reviews, YearRange(REPORT_YEARS.first, test_year - 1))
    keys = ["reviewer_id", "asin", "unix_review_time"]
    scored = fit_and_predict(
        LogisticRegression(family="binomial", regParam=0.001, maxIter=25, tol=1e-4),
        examples=materialize(
            train.select(helpful.cast("double").alias("label"), features)
        ),
        cases=with_day(reviews, YearRange(test_year, test_year)).select(
            *keys, helpful, features
        ),
        output=vector_to_array(F.col("probability"))[1],
        fallback=F.lit(0.5),
    )
    return scored.select(*keys, "helpful", F.col("prediction").alias("score"))


def _build_features(test_year: int) -> Column:
    lengths = [
        F.log1p(F.zeroifnull(F.length(column))) for column in ("review_text", "summary")
    ]
    conditions = [
        *map(has_stars, WHOLE_STARS),
        F.col("verified"),
        F.array_size("image") > 0,
        F.col("review_text").isNull(),
    ]
    indicators = [F.when(condition, 1).otherwise(0) for condition in conditions]
    return feature_vector(
        *lengths, lengths[0] ** 2, test_year - F.year("review_day"), *indicators
    )
