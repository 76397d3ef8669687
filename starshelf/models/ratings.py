"""Model ratings as the global mean plus a product effect and a reviewer bias.

These are the baseline predictors of Koren (2008), fitted by alternating least squares.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.analyses.reviewers import reviewer_product_ratings
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import MIDDLE_STARS, clip_to_scale
from starshelf.graph.edges import messaging
from starshelf.operators.joins import enrich
from starshelf.operators.periods import with_day
from starshelf.sources.scratch import materialize, materialize_with_metrics

ITERATIONS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class BiasModel:
    """A fitted global `mean`, per-product `effect` and per-reviewer `bias`."""

    mean: float
    products: DataFrame
    reviewers: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` to each pair; unseen reviewers and products get a zero offset."""
        effects = self.products.select("asin", "effect")
        enriched = enrich(pairs, (effects, ["asin"]), (self.reviewers, ["reviewer_id"]))
        prediction = self.mean + F.zeroifnull("effect") + F.zeroifnull("bias")
        return enriched.select(
            *pairs.columns, clip_to_scale(prediction).alias("predicted_rating")
        )


def fit_bias_model(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> BiasModel:
    """Alternately fit effects and biases, regularised towards 0 with a `shrinkage` pseudo-count."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    mean_rating = F.sum("points") / F.sum("reviews")
    pairs, metrics = materialize_with_metrics(
        reviewer_product_ratings(reviews),
        mean=F.coalesce(mean_rating, F.lit(MIDDLE_STARS)),
    )

    def offset(fixed_offset: Column) -> Column:
        residual = F.col("points") - F.col("reviews") * (metrics["mean"] + fixed_offset)
        return F.sum(residual) / (F.sum("reviews") + shrinkage)

    base_aggs = [
        F.sum("reviews").alias("rated_reviews"),
        mean_rating.alias("mean_rating"),
    ]
    effect = offset(F.col("bias")).alias("effect")
    bias = offset(F.col("effect")).alias("bias")
    products = pairs.groupBy("asin").agg(*base_aggs, offset(F.lit(0.0)).alias("effect"))
    with messaging(pairs) as messages:
        for iteration in range(2, iterations + 1):
            reviewers = messages.to_reviewers(products).agg(bias)
            products = messages.to_products(reviewers).agg(*base_aggs, effect)
            if (iterations - iteration) % ITERATIONS_PER_CHECKPOINT == 0:
                products = materialize(products)
        reviewers = materialize(messages.to_reviewers(products).agg(bias))
    return BiasModel(metrics["mean"], products, reviewers)


def bias_adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Return each product's rating adjusted for reviewer bias."""
    model = fit_bias_model(reviews)
    return model.products.withColumn(
        "adjusted_rating", model.mean + F.col("effect")
    ).drop("effect")


def predict_ratings(
    reviews: DataFrame, test_year: int = REPORT_YEARS.last
) -> DataFrame:
    """Train on earlier years and return actual and predicted ratings for each test-year pair."""
    train = with_day(reviews, YearRange(REPORT_YEARS.first, test_year - 1))
    test = reviewer_product_ratings(
        with_day(reviews, YearRange(test_year, test_year))
    ).select(
        "reviewer_id",
        "asin",
        (F.col("points") / F.col("reviews")).alias("actual_rating"),
    )
    # Predictions converge much faster than the individual effects and biases.
    return fit_bias_model(train, iterations=3).predict(materialize(test))
