"""Tests for the shuffle behavior of topic modeling. All words and texts are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from starshelf.models import topics
from starshelf.session import TASK_BYTES
from tests.scale.metrics import collect_operator_metrics
from tests.support import assert_rows, make_df

WORDS = [f"x{letter}" for letter in ascii_lowercase[:12]]


def test_text_is_shuffled_as_one_row_regardless_of_topic_count(spark):
    word_topics = [(word, topic, word, 0.25) for topic, word in enumerate(WORDS, 1)]
    word_topics_df = spark.createDataFrame(
        word_topics, "word string, topic int, top_words string, part double"
    )
    texts = [f"{' '.join(WORDS)} {i}" for i in range(500)]
    reviews_df = make_df(
        spark, [{"review_text": text, "review_time": "2005"} for text in texts]
    )
    result_df = topics.yearly_topics(reviews_df, word_topics_df)

    assert max(
        collect_operator_metrics(lambda: result_df, "Exchange", "shuffleRecordsWritten")
    ) <= len(texts)
    assert_rows(
        result_df,
        [
            (2005, topic, word, 500 / 12, 1 / 12, None)
            for word, topic, _, _ in word_topics
        ],
    )


@pytest.mark.usefixtures("salted")
@pytest.mark.parametrize("size", [1, 20 * TASK_BYTES], ids=["few texts", "many texts"])
def test_word_counts_are_exact_with_skewed_products(spark, size):
    rng = random.Random(2)
    tokenized_reviews = [
        (max(rng.randrange(-40, 40), 0), rng.choices(WORDS, k=4)) for _ in range(300)
    ]
    rows = [(asin, " ".join(words)) for asin, words in tokenized_reviews]
    texts_df = spark.createDataFrame(rows, "asin int, review_text string")
    review_counts_df = texts_df.groupBy("asin").count().toDF("asin", "reviews")
    word_counter = topics._ProductWordCounter(texts_df, size)

    review_counts = Counter(asin for asin, _ in tokenized_reviews)
    product_word_counts = Counter(
        (asin, word) for asin, words in tokenized_reviews for word in set(words)
    )
    expected = [
        (asin, word, count, review_counts[asin])
        for (asin, word), count in product_word_counts.items()
    ]
    assert_rows(word_counter.product_uses(review_counts_df), expected)
    topic_word_counts = Counter(
        (asin % 3, word) for asin, word in product_word_counts.elements()
    )
    result_df = word_counter.topic_uses(
        review_counts_df.selectExpr("asin", "asin % 3 AS topic")
    )
    assert_rows(result_df, [(*key, count) for key, count in topic_word_counts.items()])
