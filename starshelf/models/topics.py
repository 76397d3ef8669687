"""Topic modeling of review texts, with topic share and rating trends by year.

A single review is too short to show word co-occurrence, so reviews are aggregated by product into
a sparse product-word matrix. Random vectors are repeatedly averaged over that matrix until
products with a similar vocabulary have similar embeddings (Lin and Cohen, "Power Iteration
Clustering", 2010). A topic is a cluster of products together with its overrepresented words.
The vocabulary is never truncated or collected to the driver, regardless of its size.
"""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import is_on_scale
from starshelf.functions.text import WORD_EXPANSION_FACTOR, words
from starshelf.models.fitting import cluster, feature_vector
from starshelf.operators.averaging import averaged_noise
from starshelf.operators.joins import Salting, lookup_join
from starshelf.operators.packing import block_count
from starshelf.operators.periods import with_year
from starshelf.operators.ranking import leaderboard_order, top_k
from starshelf.session import estimate_partition_count, estimate_task_count
from starshelf.sources.scratch import materialize, materialize_with_metrics
from starshelf.sources.tables import ensure_min_parallelism

NO_TOPIC = 0
LABEL_WORDS = 8
# Clusters whose centroids exceed this cosine similarity are merged into one topic.
TOPIC_MERGE_THRESHOLD = 0.9


def learn_topics(
    reviews: DataFrame, max_topics: int = 16, iterations: int = 4
) -> DataFrame:
    """Fit a topic model and return one row per `topic` and overrepresented `word`.

    `part` is the fraction of a review that one occurrence of the word attributes to the topic.
    Up to `max_topics` topics are numbered from 1 by weight and labelled with their `top_words`.
    Words that are equally common in all topics are omitted.
    """
    texts = reviews.select("asin", "review_text").dropna()
    estimated_bytes = F.sum(F.octet_length("review_text")) * WORD_EXPANSION_FACTOR
    review_counts, metrics = materialize_with_metrics(
        texts.groupBy("asin").agg(
            F.count("*").alias("reviews"), estimated_bytes.alias("size")
        ),
        reviews=F.sum("reviews"),
        size=F.zeroifnull(F.sum("size")),
    )
    review_counts = review_counts.drop("size")
    total_reviews = F.lit(metrics["reviews"])
    word_counter = _ProductWordCounter(texts, metrics["size"])

    word_weights = _product_word_weights(
        word_counter.product_uses(review_counts), total_reviews
    )
    embeddings = _product_embeddings(word_weights, max_topics, iterations).join(
        review_counts, "asin"
    )
    embeddings = embeddings.withColumn("direction", vector_to_array(F.col("features")))
    clusters = materialize(cluster(embeddings, max_topics, weight=F.sqrt("reviews")))
    products = clusters.select(
        "asin", "reviews", _merged_cluster_id(clusters).alias("topic")
    )
    return _label_topics(
        _overrepresented_words(
            word_counter.topic_uses(products), products, total_reviews
        ),
        max_topics,
    )


def yearly_topics(
    reviews: DataFrame, topics: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the weighted review count, share of the year and mean rating per year and topic.

    Each review with text is allocated across topics by the `part` values of its words. Any
    remainder goes to topic 0, which has no words, so every such review is fully counted.
    """
    texts = with_year(reviews.dropna(subset="review_text"), years)
    texts = ensure_min_parallelism(texts.select("year", "overall", "review_text"))
    review_keys = ["year", "overall", "text"]
    tokens = texts.withColumn("text", F.xxhash64("review_text")).select(
        *review_keys, F.posexplode_outer(_distinct_words()).alias("place", "word")
    )
    parts_by_topic = F.map_from_entries(
        F.collect_list(F.struct("topic", "part"))
    ).alias("parts")
    labels = topics.select("topic", "top_words").distinct()
    # There are few topics, so use one column per topic and shuffle each text as a single row.
    topic_columns = {
        topic_id: f"topic_{topic_id}" for topic_id, _ in sorted(labels.collect())
    }
    scored_tokens = lookup_join(
        tokens, topics.groupBy("word").agg(parts_by_topic), ["word"], "left"
    )
    scores = scored_tokens.groupBy(*review_keys).agg(
        # Count the copies of each text by counting the rows for its first word.
        F.count_if(F.zeroifnull("place") == 0).alias("repeats"),
        *(
            F.sum(F.col("parts")[topic_id]).alias(name)
            for topic_id, name in topic_columns.items()
        ),
    )
    scores = scores.withColumn(
        "themed", sum(map(F.zeroifnull, topic_columns.values()), F.lit(0.0))
    )

    part = F.col("part")
    copies = F.col("repeats")
    total_score = F.col("themed")
    weights = {
        topic_id: F.col(name) * copies / F.greatest(total_score, copies)
        for topic_id, name in topic_columns.items()
    }
    allocations = [
        F.struct(F.lit(topic_id).alias("topic"), weight.alias("part"))
        for topic_id, weight in {NO_TOPIC: copies - total_score, **weights}.items()
    ]
    allocated = scores.select(
        "year", "overall", F.inline(F.array(*allocations))
    ).filter(part > 0)
    rating_weight = F.when(is_on_scale(), part)
    totals = allocated.groupBy("year", "topic").agg(
        F.sum(part).alias("reviews"),
        (F.sum(part) / F.sum(F.sum(part)).over(Window.partitionBy("year"))).alias(
            "share"
        ),
        F.try_divide(
            F.sum(rating_weight * F.col("overall")), F.sum(rating_weight)
        ).alias("mean_rating"),
    )
    labelled = totals.join(F.broadcast(labels), "topic", "left").fillna(
        "", ["top_words"]
    )
    return labelled.select(
        "year", "topic", "top_words", "reviews", "share", "mean_rating"
    )


def _distinct_words() -> Column:
    return F.array_distinct(words(F.col("review_text")))


class _ProductWordCounter:
    """Counts words after partitioning by product, as texts are cheaper to shuffle than tokens."""

    def __init__(self, texts: DataFrame, size: int) -> None:
        spark = texts.sparkSession
        self._texts = texts
        self._is_small = estimate_task_count(spark, size) == 1
        self._salting = Salting.measure(texts, ["asin"])
        salted = self._salting.spread(texts)
        self._pooled = salted.repartition(
            estimate_partition_count(spark, size), *self._salting.columns
        )

    def product_uses(self, review_counts: DataFrame) -> DataFrame:
        """Count `uses` per product and word, and add each product's `reviews` count."""
        if self._is_small:
            word_counts = materialize(
                _count_words(ensure_min_parallelism(self._texts), "asin")
            )
            return lookup_join(word_counts, review_counts, ["asin"])
        partial_counts = self._salting.join(
            _count_words(self._pooled, *self._salting.columns), review_counts
        )
        regular_counts, hot_key_counts = self._salting.split(
            materialize(partial_counts)
        )
        merged_counts = hot_key_counts.groupBy("asin", "word", "reviews").agg(
            F.sum("uses").alias("uses")
        )
        return regular_counts.unionByName(materialize(merged_counts))

    def topic_uses(self, products: DataFrame) -> DataFrame:
        """Count `uses` per topic and word, using the `topic` assigned to each product."""
        return _count_words(
            self._salting.join(self._pooled, products.select("asin", "topic")), "topic"
        )


def _count_words(texts: DataFrame, *by: str) -> DataFrame:
    tokens = texts.select(*by, F.explode(_distinct_words()).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("uses"))


def _product_word_weights(word_counts: DataFrame, total_reviews: Column) -> DataFrame:
    """Compute the `weight` of each entry in the product-word matrix.

    Topical words recur across a product's reviews more often than expected by chance. Filler and
    generic praise barely do and get near-zero weight, so no stop word list is needed.
    """
    count = F.col("uses")
    reviews = F.col("reviews")
    rate = F.sum("uses") / total_reviews
    observed_repeats = F.sum(F.try_divide(count * (count - 1.0), reviews - 1))
    expected_repeats = rate * F.zeroifnull(F.sum(F.when(reviews > 1, count)))
    vocabulary = word_counts.groupBy("word").agg(
        F.count("*").alias("products"),
        rate.alias("rate"),
        (
            1
            - expected_repeats / (F.greatest(observed_repeats, expected_repeats) + 0.5)
        ).alias("topicality"),
    )
    entries = lookup_join(
        word_counts, vocabulary.filter(F.col("products") > 1), ["word"]
    )
    weight = (
        F.col("topicality") ** 4 * (count - reviews * F.col("rate")) / F.sqrt(reviews)
    )
    return materialize(
        entries.select("asin", "word", weight.alias("weight")).filter("weight > 0")
    )


def _product_embeddings(
    word_weights: DataFrame, dimensions: int, iterations: int
) -> DataFrame:
    """Return a mean-centred, L2-normalized embedding for each product as `features`."""
    axes = [f"axis_{i}" for i in range(dimensions)]
    total_weight = F.sum("weight")
    weighted_means = [
        (F.sum(F.col(axis) * F.col("weight")) / total_weight).alias(axis)
        for axis in axes
    ]
    word_embeddings = averaged_noise(word_weights, "word", "asin", axes, iterations)
    salting = Salting.measure(word_weights, ["word"])
    by_word = salting.spread(word_weights).repartition(
        block_count(word_weights), *salting.columns
    )
    products = materialize(
        salting.join(by_word, word_embeddings).groupBy("asin").agg(*weighted_means)
    )
    centroid = products.agg(
        *(F.zeroifnull(F.avg(axis)).alias(axis) for axis in axes)
    ).first()
    offsets = products.select(
        "asin", feature_vector(*(F.col(axis) - centroid[axis] for axis in axes))
    )
    normalizer = Normalizer(inputCol="offset", outputCol="features")
    return normalizer.transform(offsets.toDF("asin", "offset")).drop("offset")


def _overrepresented_words(
    word_counts: DataFrame, products: DataFrame, total_reviews: Column
) -> DataFrame:
    """Return the words that are significantly more frequent in each topic than in the others."""
    # One row per topic, so small enough to broadcast.
    topic_sizes = products.groupBy("topic").agg(F.sum("reviews").alias("reviews"))
    observed = F.col("uses")
    reviews = F.col("reviews")
    word_total = F.sum(observed).over(Window.partitionBy("word"))
    expected = F.try_divide(reviews, total_reviews - reviews) * (word_total - observed)
    # Subtract three standard deviations, plus one so a review is not evidence for its own topic.
    excess = observed - expected - 3 * F.sqrt(expected) - 1
    part = (excess / observed * excess / word_total).alias("part")
    scored = word_counts.join(F.broadcast(topic_sizes), "topic").select(
        "*", excess.alias("excess"), part
    )
    weight = (F.col("excess") * F.col("part")).alias("weight")
    return materialize(
        scored.filter("excess > 0").select("topic", "word", "part", weight)
    )


def _merged_cluster_id(clusters: DataFrame) -> Column:
    """Map similar clusters to their lowest `cluster_id`. Only the centroids are collected."""
    by_dimension = clusters.select("cluster_id", F.posexplode("direction")).groupBy(
        "cluster_id", "pos"
    )
    centroids = defaultdict(list)
    for cid, _, value in sorted(by_dimension.sum("col").collect()):
        centroids[cid].append(value)
    merged_ids = {cid: cid for cid in centroids}
    for (id_a, centroid_a), (id_b, centroid_b) in combinations(centroids.items(), 2):
        if np.dot(centroid_a, centroid_b) > TOPIC_MERGE_THRESHOLD * np.linalg.norm(
            centroid_a
        ) * np.linalg.norm(centroid_b):
            low_id, high_id = sorted([merged_ids[id_a], merged_ids[id_b]])
            merged_ids = {
                cid: low_id if merged_id == high_id else merged_id
                for cid, merged_id in merged_ids.items()
            }
    cluster_id = F.col("cluster_id")
    return F.coalesce(
        *(
            F.when(cluster_id == cid, merged_id)
            for cid, merged_id in merged_ids.items()
        ),
        cluster_id,
    )


def _label_topics(topic_words: DataFrame, max_topics: int) -> DataFrame:
    top_words = top_k(
        topic_words, LABEL_WORDS, leaderboard_order("weight", "word"), ["topic"]
    ).groupBy("topic")
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    labels = top_words.agg(F.array_join(ranked_words, " ").alias("top_words"))
    weights = (
        topic_words.groupBy("topic")
        .agg(F.sum("weight").alias("total"))
        .join(labels, "topic")
    )
    # A cluster whose total word weight is less than one review is not a distinct topic.
    valid_topics = weights.filter(F.col("total") >= 1)
    ranked_topics = F.broadcast(
        top_k(valid_topics, max_topics, leaderboard_order("total", "top_words"))
    )
    labelled = topic_words.join(ranked_topics, "topic").withColumn(
        "topic", F.col("rank")
    )
    return materialize(labelled.select("word", "topic", "top_words", "part"))
