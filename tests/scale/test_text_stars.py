from unittest import mock

from pyspark.sql import functions as F

from starshelf.models import text_stars
from starshelf.session import default_settings
from tests.support import make_df


def test_training_partition_size_is_bounded(spark):
    # Synthetic texts, skewed so that only two of the many partitions contain rows.
    ratings_by_text = {"good " * 20: 5, "poor " * 20: 1}
    unrated_rows = [
        {"review_text": text, "unix_review_time": 10**9} for text in ratings_by_text
    ]
    rated_rows = [
        {**row, "overall": ratings_by_text[row["review_text"]]} for row in unrated_rows
    ] * 500
    reviews_df = make_df(spark, rated_rows + unrated_rows).repartition(
        64, "review_text"
    )
    with (
        default_settings(spark, {"spark.starshelf.taskBytes": "40000"}),
        mock.patch.object(
            text_stars, "fit_and_predict", wraps=text_stars.fit_and_predict
        ) as fit_spy,
    ):
        predictions = text_stars.predict_stars_from_text(reviews_df).collect()

    training_df = fit_spy.call_args.args[1]
    partition_sizes = [
        count
        for _, count in training_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(rated_rows)
        and max(partition_sizes) <= len(rated_rows) / 15
    )
    assert sorted(round(row.predicted_stars) for row in predictions) == [1, 5]
