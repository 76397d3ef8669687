"""Topic modeling tests on synthetic reviews with known topics, each with a distinct year and rating."""

import random
import string

import pytest

from starshelf.models import topics
from tests.support import make_df


def make_topic_words(topic_id, num_words):
    rng = random.Random(topic_id)
    suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )
    return [f"x{string.ascii_lowercase[topic_id]}{suffix}" for suffix in suffixes]


@pytest.mark.parametrize(
    ("books", "vocabulary", "words_per_review"),
    [
        ([8] * 6, 4, 2),
        ([10] * 3, 6, 3),
        ([30, 10, 10, 10], 6, 3),
        ([40] * 5 + [12], 400, 12),
    ],
    ids=["six equal", "three equal", "one with half", "a small one among 2,400 words"],
)
def test_recovers_known_topics_with_their_years_and_ratings(
    spark, books, vocabulary, words_per_review
):
    rng = random.Random(5)
    topic_vocabs = [
        make_topic_words(topic_id, vocabulary) for topic_id in range(len(books))
    ]
    reviews = [
        {
            "asin": f"{topic_id}-{book_id}",
            "review_text": f"It was about {' and the '.join(rng.sample(topic_words, words_per_review))}.",
            "review_time": str(2000 + topic_id),
            "overall": 1 + topic_id / 2,
        }
        for topic_id, topic_words in enumerate(topic_vocabs)
        for book_id in range(books[topic_id])
        for _ in range(12)
    ]
    no_topic_reviews = [
        {"review_text": text, "review_time": "2018"}
        for text in ("", "It was", "It was")
    ]
    reviews_df = make_df(spark, [*reviews, *no_topic_reviews, {}])
    result = topics.yearly_topics(reviews_df, topics.learn_topics(reviews_df)).collect()

    *dominant_topics, no_topic_row = sorted(row for row in result if row.share > 0.99)
    assert tuple(no_topic_row) == (2018, topics.NO_TOPIC, "", 3, 1, None)
    assert len({row.topic for row in dominant_topics}) == len(topic_vocabs)
    assert all(
        set(row.top_words.split()) <= set(topic_vocabs[row.year - 2000])
        for row in dominant_topics
    )
    assert all(
        len(row.top_words.split()) == min(vocabulary, 8) for row in dominant_topics
    )
    assert [row.reviews for row in dominant_topics] == pytest.approx(
        [12 * num_books for num_books in books]
    )
    assert all(
        row.mean_rating == pytest.approx(1 + i / 2)
        for i, row in enumerate(dominant_topics)
    )
    assert sum(row.reviews for row in result) == pytest.approx(
        len(reviews) + len(no_topic_reviews)
    )
