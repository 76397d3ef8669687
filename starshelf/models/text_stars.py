"""Predict star ratings from review text to impute missing ratings and detect mismatched ones."""

from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import MIDDLE_STARS, clip_to_scale, is_on_scale
from starshelf.functions.text import WORD_EXPANSION_FACTOR, words
from starshelf.models.fitting import fit_and_predict
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import repartition_by_size

# Number of feature hashing buckets, which keeps model size independent of vocabulary size.
TERM_SLOTS = 2**18


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add a binary `features` vector of hashed unigrams and bigrams, such as 'not good'."""
    tokenized = reviews.withColumn("words", words(F.col("review_text")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_SLOTS, binary=True
    )
    return hasher.transform(terms).drop("words", "pairs", "terms")


def predict_stars_from_text(
    reviews: DataFrame, test_year: int = REPORT_YEARS.last
) -> DataFrame:
    """Train on earlier years and predict ratings for test-year reviews and all unrated reviews.

    Reviews with null text or without a timestamp in `REPORT_YEARS` are excluded.
    """
    review_time = F.col("unix_review_time")
    is_train = YearRange(REPORT_YEARS.first, test_year - 1).covers(review_time)
    should_score = (
        YearRange(test_year, test_year).covers(review_time) | F.col("overall").isNull()
    )
    texts = reviews.filter(
        F.col("review_text").isNotNull() & REPORT_YEARS.covers(review_time)
    )
    rated = texts.filter(is_train & is_on_scale()).select("overall", "review_text")
    size = F.octet_length("review_text").cast("long") * WORD_EXPANSION_FACTOR
    # Materialize because training makes several passes and feature extraction dominates the cost.
    train = materialize(
        with_text_features(repartition_by_size(rated, size)).drop("review_text")
    )
    scored = fit_and_predict(
        LinearRegression(
            labelCol="overall", regParam=0.001, standardization=False, maxIter=15
        ),
        train,
        cases=with_text_features(texts.filter(should_score)),
        output=clip_to_scale(F.col("prediction")),
        fallback=F.lit(MIDDLE_STARS),
    )
    predicted_stars = F.col("prediction").alias("predicted_stars")
    return scored.select(
        "reviewer_id", "asin", "unix_review_time", "overall", predicted_stars
    )
