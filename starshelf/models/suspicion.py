"""Detect signals of paid or coordinated reviewing.

The signals are behavioural features from the opinion spam literature (Mukherjee et al., 2013).
No labels are available for training, so scores are heuristics for further review, not proof.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.analyses.controversy import rating_bursts
from starshelf.functions.dates import REPORT_YEARS, YearRange, utc_day
from starshelf.functions.ratings import is_extreme, is_on_scale
from starshelf.operators.joins import enrich, lookup_join
from starshelf.sources.scratch import materialize, materialize_with_metrics

# Noisy-OR weights: the strength of each signal alone when all of a reviewer's reviews trigger it.
SIGNAL_WEIGHTS = {
    "burst": 0.8,
    "copied": 0.8,
    "bulk": 0.6,
    "unverified_extreme": 0.3,
    "contrary": 0.2,
}
FLAG_THRESHOLD = 0.5

BULK_REVIEWS_PER_DAY = 5
CONTRARY_STARS = 2


def suspicious_reviewers(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return each reviewer's share of reviews per signal, a 0-1 `score` and a `suspicious` flag.

    - burst: the review is part of a spike of one- or five-star ratings on a product.
    - copied: the same text was posted by another reviewer or at another time, weighted by how
      unlikely the duplicate is to occur by chance.
    - bulk: the reviewer posted many reviews on the same day.
    - unverified_extreme: a one- or five-star rating without a verified purchase.
    - contrary: the rating deviates strongly from the product's mean.

    Reviews are deduplicated across rows and editions. Given equal shares, reviewers with fewer
    reviews score lower.
    """
    signals = _compute_posting_signals(reviews, years).filter(
        F.col("reviewer_id").isNotNull()
    )
    sums = [F.sum(name).alias(name) for name in SIGNAL_WEIGHTS if name != "bulk"]
    daily = signals.groupBy("reviewer_id", "review_day").agg(
        F.count("*").alias("reviews"), *sums
    )
    is_bulk = F.col("review_day").isNotNull() & (
        F.col("reviews") >= BULK_REVIEWS_PER_DAY
    )
    reviewers = (
        daily.withColumn("bulk", F.when(is_bulk, F.col("reviews")).otherwise(0))
        .groupBy("reviewer_id")
        .agg(
            F.sum("reviews").alias("review_count"),
            *(
                (F.sum(name) / F.sum("reviews")).alias(f"{name}_share")
                for name in SIGNAL_WEIGHTS
            ),
        )
    )
    confidence = F.col("review_count") / (F.col("review_count") + 1)
    non_spam_probs = (
        1 - weight * confidence * F.col(f"{name}_share")
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    scored = reviewers.withColumn("score", 1 - reduce(mul, non_spam_probs))
    return scored.withColumn("suspicious", F.col("score") >= FLAG_THRESHOLD)


def without_suspicious(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out reviews by flagged reviewers, for use as input to any leaderboard."""
    flagged = scores.filter("suspicious").select("reviewer_id")
    return lookup_join(reviews, flagged, ["reviewer_id"], "anti")


def _compute_posting_signals(reviews: DataFrame, years: YearRange) -> DataFrame:
    """Return one row per reviewer, timestamp and text, with signal values from 0 to 1."""
    digest = F.when(
        F.trim("review_text") != "", F.xxhash64(F.lower("review_text"))
    ).alias("text")
    length_bucket = F.floor(2 * F.log2(F.length(F.lower("review_text")))).alias(
        "length_class"
    )
    keys = ["reviewer_id", "unix_review_time"]
    facts = reviews.select(
        *keys, "asin", "overall", "verified", digest, length_bucket
    ).distinct()
    facts = materialize(facts).withColumn(
        "review_day", utc_day(F.col("unix_review_time"), years)
    )

    burst_key = ["asin", "overall", "review_day"]
    bursts = rating_bursts(facts.filter(is_extreme() & F.col("review_day").isNotNull()))
    bursts = bursts.select(*burst_key, F.lit(True).alias("burst"))
    product_means = (
        facts.filter(is_on_scale()).groupBy("asin").agg(F.avg("overall").alias("mean"))
    )
    signals = {
        "burst": F.col("burst"),
        "unverified_extreme": is_extreme() & ~F.col("verified"),
        "contrary": is_on_scale()
        & (F.abs(F.col("overall") - F.col("mean")) >= CONTRARY_STARS),
    }
    # Reviews without text cannot be deduplicated across products, so group them by product too.
    fallback_key = F.when(F.col("text").isNull(), F.col("asin")).alias("product")
    postings = materialize(
        enrich(facts, (bursts, burst_key), (product_means, ["asin"]))
        .groupBy(*keys, "review_day", "text", "length_class", fallback_key)
        .agg(
            *(
                F.max(F.when(cond, 1.0).otherwise(0)).alias(name)
                for name, cond in signals.items()
            )
        )
    )
    return _with_copied_signal(postings)


def _with_copied_signal(postings: DataFrame) -> DataFrame:
    """Add a `copied` score for how unlikely each duplicate text is to occur by chance.

    A duplicate scores high if texts of similar length rarely repeat, or if its count on one day far
    exceeds its rate on all other days. The latter also catches campaigns using a common short text.
    """
    texts = postings.dropna(subset="text")
    count = F.count("*")
    per_text, metrics = materialize_with_metrics(
        texts.groupBy("text", "length_class").agg(count.alias("uses")),
        postings=F.sum("uses"),
    )
    text_count = F.col("uses")
    daily_count = F.col("today")
    total_count = F.lit(metrics["postings"])
    # Small enough to broadcast: a few dozen length buckets, and one row per calendar day.
    per_length = per_text.groupBy("length_class").agg(
        F.count_if(text_count == 1).alias("unique"), F.sum(text_count).alias("alike")
    )
    per_day = texts.groupBy("review_day").agg(count.alias("day_postings"))
    duplicates = per_text.filter(text_count > 1).join(
        F.broadcast(per_length), "length_class"
    )
    length_score = (F.col("unique") / (F.col("alike") - text_count + 1)) ** 4
    duplicates = materialize(
        duplicates.select("text", "uses", length_score.alias("by_length"))
    )

    spikes = (
        texts.groupBy("text", "review_day")
        .agg(count.alias("today"))
        .filter(daily_count > 1)
    )
    spikes = spikes.join(F.broadcast(per_day), "review_day").join(duplicates, "text")
    expected = F.col("day_postings") * (text_count - daily_count + 1) / total_count
    spike_score = 1 - total_count * _poisson_tail(daily_count - 1, expected)
    spikes = spikes.select("text", "review_day", spike_score.alias("by_day")).filter(
        "by_day > 0"
    )
    scored = enrich(postings, (duplicates, ["text"]), (spikes, ["text", "review_day"]))
    return scored.withColumn("copied", F.greatest("by_length", "by_day", F.lit(0.0)))


def _poisson_tail(count: Column, mean: Column) -> Column:
    """Return the Chernoff bound on P(X >= count) for X ~ Poisson(mean)."""
    return F.when(
        count > mean, F.exp(count - mean - count * F.log(count / mean))
    ).otherwise(1.0)
