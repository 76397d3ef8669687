"""Recommend unread products to each reviewer using item-based collaborative filtering."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.bits import MASK_BITS, bit_mask
from starshelf.graph.also_reviewed import also_reviewed_products
from starshelf.operators.joins import Salting, lookup_join
from starshelf.operators.ranking import leaderboard_order, with_global_rank, top_k
from starshelf.session import ROW_BYTES, estimate_partition_count
from starshelf.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count added to each product's reviewer count to down-weight products with few reviewers.
AUDIENCE_SHRINKAGE = 50


def recommend_products(
    edges: DataFrame, k: int = 10, neighbours: int = 10
) -> DataFrame:
    """Return the top `k` unread products per reviewer, or fewer if not enough are unread.

    Each reviewed product votes for its neighbours, weighted by the fraction of its reviewers they
    share. Popular products also get a small vote as a cold-start fallback for new reviewers.
    """
    counts = edges.groupBy("asin").agg(F.count("*").alias("audience"))
    popularity, metrics = materialize_with_metrics(
        with_global_rank(counts, leaderboard_order("audience", "asin")),
        edges=F.sum("audience"),
    )
    affinities = also_reviewed_products(edges, neighbours).join(
        popularity.drop("rank"), "asin"
    )
    similarity = F.col("shared_reviewers") / (F.col("audience") + AUDIENCE_SHRINKAGE)
    neighbour_votes = lookup_join(
        edges,
        affinities.select("asin", "other_asin", similarity.alias("vote")),
        ["asin"],
    ).select("reviewer_id", F.col("other_asin").alias("asin"), "vote")
    unread_ranks = _top_unread_ranks(edges, popularity, k)
    # Most reviewers share the same few candidate ranks, so the filtered lookup can be broadcast.
    popular_candidates = popularity.join(unread_ranks.select("rank").distinct(), "rank")
    popularity_votes = lookup_join(unread_ranks, popular_candidates, ["rank"]).select(
        "reviewer_id",
        "asin",
        (F.col("audience") / F.lit(metrics["edges"])).alias("vote"),
    )
    # Exclude already reviewed products with a -inf vote to avoid an anti-join.
    exclusions = edges.withColumn("vote", F.lit(float("-inf")))
    votes = neighbour_votes.unionByName(popularity_votes).unionByName(exclusions)
    votes_per_reviewer = F.count("*") * (neighbours + 1) + k
    scores = _aggregate_scores(
        votes, Salting.measure(edges, ["reviewer_id"], votes_per_reviewer)
    )
    return top_k(scores, k, leaderboard_order("score", "asin"), ["reviewer_id"]).drop(
        "score"
    )


def _aggregate_scores(votes: DataFrame, salting: Salting) -> DataFrame:
    """Sum votes and keep positive scores, partitioning by reviewer and salting skewed keys.

    Votes far outnumber edges, so they are repartitioned across enough tasks before aggregation.
    """
    num_partitions = estimate_partition_count(
        votes.sparkSession, salting.load * ROW_BYTES
    )
    salted = salting.spread(votes, by=["asin"]).repartition(
        num_partitions, *salting.columns
    )
    scores = salted.groupBy(*salting.columns, "asin").agg(F.sum("vote").alias("score"))
    return scores.filter(F.col("score") > 0).select("reviewer_id", "asin", "score")


def _top_unread_ranks(edges: DataFrame, popularity: DataFrame, k: int) -> DataFrame:
    """Return popularity `rank`s per reviewer, including at least their top `k` unread products.

    Reviewed products are encoded as one bitmask per block of ranks. The first blocks almost always
    have enough unset bits; later blocks are scanned only after one whose bits are mostly set.
    """
    n_blocks = math.ceil(2 * k / MASK_BITS)
    rank_idx = F.col("rank") - 1
    masks = (
        lookup_join(edges, popularity.select("asin", "rank"), ["asin"])
        .groupBy("reviewer_id", F.floor(rank_idx / MASK_BITS).alias("block"))
        .agg(F.bit_or(bit_mask(rank_idx % MASK_BITS)).alias("read"))
    )
    is_dense = F.bit_count("read") > MASK_BITS - math.ceil(k / n_blocks)
    start = F.when(is_dense, F.col("block") + 1).otherwise(0)
    block_ids = F.concat(
        F.lit(list(range(n_blocks))), F.sequence(start, start + n_blocks - 1)
    )
    scan_blocks = masks.select(
        "reviewer_id", F.explode(block_ids).alias("block")
    ).distinct()
    scan_blocks = scan_blocks.join(masks, ["reviewer_id", "block"], "left").fillna(
        0, ["read"]
    )
    offsets = F.sequence(F.lit(0), F.lit(MASK_BITS - 1))
    unread_offsets = F.slice(
        F.filter(offsets, lambda offset: F.getbit("read", offset) == 0), 1, k
    )
    unread = materialize(scan_blocks).withColumn("offset", F.explode(unread_offsets))
    rank = F.col("block") * MASK_BITS + F.col("offset") + 1
    return unread.select("reviewer_id", rank.alias("rank"))
