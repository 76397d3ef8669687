"""Model tests covering holdout accuracy, data leakage, and sparse or unusual input."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from starshelf.models import helpfulness, products, ratings, suspicion, text_stars
from starshelf.queries import boards, get_query_catalog, get_reference_sql
from starshelf.queries import models as queries
from starshelf.queries.common_sql import DATED_CTE, IS_CONTROVERSIAL, STAR_COUNTS
from starshelf.sources.tables import read_reviews
from tests.support import assert_rows, make_df, sql_rows, unix_time, write_data_dir

MODEL_QUERIES = {
    name: query
    for name, query in get_query_catalog().items()
    if not get_reference_sql(query) and not name.startswith("approx_")
}


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def roc_auc(scores, is_positive):
    """Return the probability that a positive outscores a negative, counting ties as half."""
    class_scores = [scores[mask].to_numpy() for mask in (is_positive, ~is_positive)]
    return np.mean(np.sign(np.subtract.outer(*class_scores)) + 1) / 2


def is_on_or_after(iso_date):
    return F.col("unix_review_time") >= unix_time(iso_date)


def query_dated_reviews(data_dir, sql):
    return sql_rows(data_dir, f"WITH {DATED_CTE} {sql}")


def test_predicted_ratings_beat_mean_baseline(spark, data_dir):
    valid_filter = (
        "reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5"
    )
    result = queries.predict_ratings(spark, data_dir)
    expected_sql = f"""SELECT reviewer_id, asin, avg(overall) FROM dated
        WHERE {valid_filter} AND year(review_day) = 2018 GROUP BY ALL"""
    assert_rows(
        result.drop("predicted_rating"), query_dated_reviews(data_dir, expected_sql)
    )

    [(mean,)] = query_dated_reviews(
        data_dir,
        f"SELECT avg(overall) FROM dated WHERE {valid_filter} AND year(review_day) < 2018",
    )
    pdf = result.toPandas()
    assert pdf.predicted_rating.between(1, 5).all()
    assert rmse(pdf.actual_rating, pdf.predicted_rating) < 0.96 * rmse(
        pdf.actual_rating, mean
    )


def test_stars_from_text_beat_mean_baseline(spark, data_dir):
    result = queries.predict_stars_from_text(spark, data_dir)
    expected_sql = """SELECT reviewer_id, asin, unix_review_time, overall FROM dated
        WHERE review_text IS NOT NULL AND (overall IS NULL OR year(review_day) = 2018)"""
    assert_rows(
        result.drop("predicted_stars"), query_dated_reviews(data_dir, expected_sql)
    )

    pdf = result.toPandas()
    rated_pdf = pdf[pdf.overall.between(1, 5)]
    assert pdf.predicted_stars.between(1, 5).all()
    baseline_rmse = rmse(rated_pdf.overall, rated_pdf.overall.mean())
    assert rmse(rated_pdf.overall, rated_pdf.predicted_stars) < 0.8 * baseline_rmse


def test_stars_from_text_handle_negation_at_end_of_long_text(spark):
    stars_by_text = {"good": 5, "not bad": 5, "bad": 1, "not good": 1}
    train_reviews = [
        {
            "review_text": text,
            "overall": stars,
            "unix_review_time": unix_time("2010-01-01"),
        }
        for text, stars in stars_by_text.items()
    ]
    unrated = [
        {
            "asin": text,
            "review_text": "well " * 10_000 + text,
            "unix_review_time": 10**9,
        }
        for text in stars_by_text
    ]
    result = text_stars.predict_stars_from_text(
        make_df(spark, train_reviews * 5 + unrated)
    )
    assert {
        row.asin: round(row.predicted_stars) for row in result.collect()
    } == stars_by_text


def test_stars_from_text_exclude_unrated_reviews_without_valid_date(spark):
    start = unix_time("1996-01-01")
    end = unix_time("2019-01-01")
    times = [start, end - 1, None, 0, start - 1, end, 1000 * unix_time("2018-05-05")]
    reviews = make_df(
        spark, [{"review_text": "good", "unix_review_time": time} for time in times]
    )
    result = text_stars.predict_stars_from_text(reviews)
    assert_rows(result.select("unix_review_time"), [(start,), (end - 1,)])


def test_helpful_reviews_score_higher_without_label_leakage(spark, large_data_dir):
    result = queries.predict_helpful_reviews(spark, large_data_dir)
    expected_sql = """SELECT reviewer_id, asin, unix_review_time,
            coalesce(try_cast(replace(vote, ',', '') AS BIGINT) >= 2, false)
        FROM dated WHERE year(review_day) = 2018"""
    assert_rows(result.drop("score"), query_dated_reviews(large_data_dir, expected_sql))
    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    assert roc_auc(pdf.score, pdf.helpful) > 0.62

    masked_vote = F.when(~is_on_or_after("2018-01-01"), F.col("vote"))
    masked_reviews = read_reviews(spark, large_data_dir).withColumn("vote", masked_vote)
    masked_pdf = helpfulness.predict_helpful_reviews(masked_reviews).toPandas()
    assert np.allclose(np.sort(masked_pdf.score), np.sort(pdf.score))


def test_recommendations_beat_popularity_baseline(spark, large_data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    reviewer_counts = defaultdict(int)
    pairs_sql = """SELECT DISTINCT reviewer_id, asin, year(review_day) = 2018 FROM dated
        WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL"""
    for reviewer, product, is_holdout in query_dated_reviews(large_data_dir, pairs_sql):
        (holdout if is_holdout else history)[reviewer].add(product)
        reviewer_counts[product] += not is_holdout
    ranked_products = sorted(
        reviewer_counts, key=lambda product: (-reviewer_counts[product], product)
    )

    recommended = defaultdict(set)
    for row in queries.recommend_products(spark, large_data_dir).collect():
        recommended[row.reviewer_id].add(row.asin)
    assert recommended.keys() == history.keys()
    assert all(
        len(recommended[reviewer] - seen) == 10 for reviewer, seen in history.items()
    )
    assert len(set().union(*recommended.values())) >= 50

    def recommend_popular(seen):
        return [
            product
            for product in ranked_products[: len(seen) + 10]
            if product not in seen
        ][:10]

    hits = sum(
        not holdout[reviewer].isdisjoint(recommended[reviewer]) for reviewer in history
    )
    assert hits > sum(
        not holdout[reviewer].isdisjoint(recommend_popular(history[reviewer]))
        for reviewer in history
    )


def test_recommendations_ignore_holdout_year(spark, tmp_path):
    holdout_start = unix_time("2018-01-01")
    interactions = [
        ("u", "a", -1),
        ("v", "b", -1),
        ("u", "b", 0),
        ("u", "new", 0),
        ("newcomer", "a", 0),
    ]
    reviews = [
        {
            "reviewer_id": reviewer,
            "asin": asin,
            "unix_review_time": holdout_start + offset_seconds,
        }
        for reviewer, asin, offset_seconds in interactions
    ]
    result = queries.recommend_products(
        spark, write_data_dir(tmp_path, reviews=reviews)
    )
    assert_rows(result, [("u", 1, "b"), ("v", 1, "a")])


def test_early_reviews_predict_controversy(spark, large_data_dir):
    result = queries.predict_controversy(spark, large_data_dir)
    expected_sql = f"""SELECT asin, {IS_CONTROVERSIAL} FROM (
        SELECT asin, {STAR_COUNTS} FROM dated WHERE asin IS NOT NULL AND overall IS NOT NULL
        GROUP BY asin HAVING count(*) >= 10 AND year(min(review_day)) >= 2014)"""
    assert_rows(result.drop("score"), query_dated_reviews(large_data_dir, expected_sql))

    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    assert roc_auc(pdf.score, pdf.controversial) > 0.88


def test_controversy_score_uses_only_first_five_reviews(spark):
    histories = {
        ("divisive", 2010): "5151351515",
        ("loved", 2010): "5555555554",
        ("calm", 2015): "5555554444",
        ("other sixth", 2015): "5555511113",
        ("other fifth", 2015): "5555154444",
    }
    reviews = [
        {
            "asin": asin,
            "overall": int(stars),
            "unix_review_time": unix_time(f"{year}-01-01") + i,
        }
        for (asin, year), history in histories.items()
        for i, stars in enumerate(history)
    ]
    result = products.predict_controversy(make_df(spark, reviews))
    scores = dict(result.select("asin", "score").collect())
    assert scores["calm"] == scores["other sixth"] < scores["other fifth"]


def test_forecast_beats_previous_year_baseline_without_leakage(spark, data_dir):
    result = queries.forecast_product_reviews(spark, data_dir)
    expected_sql = """SELECT asin, count(*) FILTER (year(review_day) = 2016) AS previous,
            count(*) FILTER (year(review_day) = 2017)
        FROM dated WHERE asin IS NOT NULL GROUP BY asin HAVING previous > 0"""
    assert_rows(
        result.drop("forecast_reviews"), query_dated_reviews(data_dir, expected_sql)
    )
    previous, actual, forecast = np.log1p(result.drop("asin").toPandas().to_numpy()).T
    assert rmse(actual, forecast) < 0.8 * rmse(actual, previous)

    train_only_result = products.forecast_product_reviews(
        read_reviews(spark, data_dir).where(~is_on_or_after("2017-01-01"))
    )
    assert_rows(
        train_only_result.drop("actual_reviews"),
        result.drop("actual_reviews").collect(),
    )


def test_star_profiles_have_low_within_cluster_variance(spark, data_dir):
    result = queries.cluster_star_profiles(spark, data_dir)
    shares = ", ".join(f"avg((overall = {stars})::INT)" for stars in range(1, 6))
    expected_sql = f"""SELECT asin, {shares} FROM reviews
        WHERE asin IS NOT NULL AND overall IN (1, 2, 3, 4, 5) GROUP BY asin HAVING count(*) >= 10"""
    assert_rows(result.drop("cluster_id"), sql_rows(data_dir, expected_sql))

    pdf = result.drop("asin").toPandas()
    points = pdf.drop(columns="cluster_id").to_numpy()
    centroids = pdf.groupby("cluster_id").mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == pdf.cluster_id) >= 0.99
    assert (
        distances.min(axis=1).sum() < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_flags_injected_spam_campaign_with_few_false_positives(spark, data_dir):
    # Synthetic campaign: eight accounts post identical five-star reviews of six books on one day.
    campaign = [
        {
            "reviewer_id": f"hired-{account}",
            "asin": f"pushed-{book}",
            "overall": 5,
            "verified": False,
            "unix_review_time": unix_time("2015-06-01"),
            "review_text": "The finest book I have ever read, and I will buy it again. "
            * 2,
        }
        for account in range(8)
        for book in range(6)
    ]
    reviews = read_reviews(spark, data_dir).union(make_df(spark, campaign))
    scores = suspicion.suspicious_reviewers(reviews)

    pdf = scores.toPandas().sort_values("score", ascending=False)
    assert pdf.reviewer_id.is_unique
    assert pdf.score.between(0, 1).all()
    assert pdf.reviewer_id[:8].str.startswith("hired-").all()
    assert 8 <= pdf.suspicious.sum() < 0.01 * len(pdf)
    assert (
        suspicion.without_suspicious(reviews, scores)
        .where("asin LIKE 'pushed-%'")
        .isEmpty()
    )


def test_review_duplicated_across_editions_is_not_bulk_posting(spark):
    review = {
        "reviewer_id": "u",
        "overall": 4,
        "verified": True,
        "unix_review_time": 10**9,
    }
    editions = [
        {**review, "asin": asin, "review_text": "A fine read."} for asin in "abcdef"
    ]
    scores = suspicion.suspicious_reviewers(make_df(spark, editions))
    assert_rows(scores.select("review_count", "score", "suspicious"), [(1, 0.0, False)])


def test_trusted_leaderboard_excludes_spam_campaign_with_common_short_text(
    spark, tmp_path
):
    def make_review(reviewer, asin, stars, day, verified):
        record = {
            "reviewer_id": reviewer,
            "asin": asin,
            "overall": stars,
            "verified": verified,
        }
        text = ("Great book", "Nice", "Good read", "Okay")[day % 4]
        return {**record, "unix_review_time": 10**9 + 86_400 * day, "review_text": text}

    # Synthetic campaign: on one day, twenty accounts post text also common in organic reviews.
    organic = [
        make_review(f"reader-{i}", f"book-{i % 2}", 3 + i % 2, i, True)
        for i in range(400)
    ]
    campaign = [make_review(f"hired-{i}", "pushed", 5, 0, False) for i in range(20)]
    data_dir = write_data_dir(tmp_path, reviews=organic[1:] + campaign)

    pdf = suspicion.suspicious_reviewers(read_reviews(spark, data_dir)).toPandas()
    is_campaign = pdf.reviewer_id.str.startswith("hired-")
    assert (
        pdf.copied_share[is_campaign].min() > 0.9
        and pdf.copied_share[~is_campaign].max() < 0.1
    )
    assert (
        boards.top_rated_products(spark, data_dir).where("rank = 1").first().asin
        == "pushed"
    )
    trusted = queries.trusted_top_rated_products(spark, data_dir).drop("product_url")
    assert_rows(
        trusted, [(1, "book-1", 800.0, 200, 4.0), (2, "book-0", 597.0, 199, 3.0)]
    )
