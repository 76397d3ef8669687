"""Find all product pairs with similar audiences (reviewer sets), with no false negatives.

This is a set-similarity join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Reviewers
are ordered by degree (`reach`), the number of products they reviewed. Two similar audiences must
have overlapping prefixes, so the high-degree reviewers in the suffixes never need to be paired.
Products with mostly high-degree reviewers are joined on subsets of their tails instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.graph import tails
from starshelf.operators.joins import lookup_join, many_to_many_join
from starshelf.operators.ranking import build_count_histogram
from starshelf.sources.scratch import materialize


def similar_audience_products(
    edges: DataFrame,
    min_similarity: float = 0.5,
    min_audience: int = 5,
    prolific_threshold: int = tails.PROLIFIC_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Return product pairs whose audiences have a Jaccard similarity of at least `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    degrees = edges.groupBy("reviewer_id").agg(F.count("*").alias("reach"))
    edges_with_degree = materialize(lookup_join(edges, degrees, ["reviewer_id"]))
    bounds = materialize(
        _prefix_bounds(edges_with_degree, min_similarity, min_audience)
    )
    product_tails = tails.product_tails(
        edges_with_degree, ["reviewer_id"], prolific_threshold
    )
    # A reviewer with a single product counts toward its prefix length, but cannot be shared.
    in_prefix = F.col("reach").between(2, F.col("front_reach"))
    prefixes = materialize(
        lookup_join(edges_with_degree, bounds, ["asin"]).filter(in_prefix).drop("reach")
    )
    prefixes = materialize(tails.with_tails(prefixes, product_tails, ["reviewer_id"]))

    tail_candidates = _tail_candidates(
        product_tails.join(bounds, "asin"), min_similarity, min_audience
    )
    candidates = (
        _prefix_candidates(prefixes, min_similarity)
        .unionByName(tail_candidates)
        .distinct()
    )
    edges_a = lookup_join(
        edges.withColumnRenamed("asin", "asin_a"), candidates, ["asin_a"]
    )
    shared = edges_a.join(
        edges.withColumnRenamed("asin", "asin_b"), ["asin_b", "reviewer_id"]
    )
    counts = shared.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared_reviewers")
    )
    similarity = _jaccard(
        F.col("shared_reviewers"), F.col("audience_a"), F.col("audience_b")
    )
    pairs = counts.select(
        "asin_a", "asin_b", "shared_reviewers", similarity.alias("similarity")
    )
    return pairs.filter(F.col("similarity") >= min_similarity)


def _jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return overlap / (size_a + size_b - overlap)


def _prefix_bounds(
    edges: DataFrame, min_similarity: float, min_audience: int
) -> DataFrame:
    """Return each product's audience size, maximum prefix degree and suffix size (`back`).

    A degree belongs to the prefix if the reviewers with that degree or higher could meet the
    similarity threshold on their own.
    """
    histogram = build_count_histogram(edges, "reach", ["asin"]).withColumn(
        "audience", F.sum("tied").over(Window.partitionBy("asin"))
    )
    n_remaining = F.col("tied") + F.col("above")
    max_similarity = _jaccard(
        n_remaining, F.col("audience"), F.greatest(n_remaining, F.lit(min_audience))
    )
    prefix = histogram.filter(
        (F.col("audience") >= min_audience) & (max_similarity >= min_similarity)
    )
    return prefix.groupBy("asin", "audience").agg(
        F.max("reach").alias("front_reach"), F.min("above").alias("back")
    )


def _prefix_candidates(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs whose prefixes overlap outside a tail and that could reach `min_similarity`."""

    def rename_columns(suffix: str) -> DataFrame:
        names = [
            name for name in prefixes.columns if name not in ("reviewer_id", "in_tail")
        ]
        return prefixes.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})

    sizes = F.col("audience_a"), F.col("audience_b")
    # The overlap is known up to the lower of the two prefix cutoffs, so only that product's suffix
    # can contain more shared reviewers.
    extra_overlap = F.when(
        F.col("front_reach_a") <= F.col("front_reach_b"), F.col("back_a")
    ).otherwise(F.col("back_b"))
    extra_overlap += F.zeroifnull(F.array_size(F.array_intersect("tail_a", "tail_b")))
    overlaps = (
        tails.join_outside_tails(
            rename_columns("a"), rename_columns("b"), "reviewer_id"
        )
        .filter(F.col("asin_a") < F.col("asin_b"))
        .filter(F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        .groupBy("asin_a", "asin_b", *sizes)
        .agg(F.least(F.count("*") + F.max(extra_overlap), *sizes).alias("at_most"))
    )
    return overlaps.filter(_jaccard(F.col("at_most"), *sizes) >= min_similarity).drop(
        "at_most"
    )


def _tail_candidates(
    product_tails: DataFrame, min_similarity: float, min_audience: int
) -> DataFrame:
    """Return pairs that reach `min_similarity` on tail overlap alone.

    The product with the larger audience emits a join key for each subset and each audience size
    at which that subset meets the threshold, so the join produces only qualifying pairs.
    """
    size = F.col("subset_size")
    audience = F.col("audience")
    min_other_size = F.greatest(size, F.lit(min_audience))
    subsets = tails.explode_tail_subsets(
        product_tails, _jaccard(size, audience, min_other_size) >= min_similarity
    )
    product = F.struct("asin", "audience").alias("product")
    subsets = materialize(
        subsets.select(*tails.SUBSET_HASH_COLUMNS, size, audience, product)
    )

    left = subsets.withColumn("wanted", F.explode(F.sequence(min_other_size, audience)))
    left = left.filter(_jaccard(size, audience, F.col("wanted")) >= min_similarity)
    right = subsets.withColumnsRenamed({"audience": "wanted", "product": "other"})
    pairs = many_to_many_join(
        left, right, [*tails.SUBSET_HASH_COLUMNS, "wanted"]
    ).filter("product != other")
    ordered = {"a": F.least("product", "other"), "b": F.greatest("product", "other")}
    names = ("asin", "audience")
    return pairs.select(
        *(ordered[side][n].alias(f"{n}_{side}") for side in "ab" for n in names)
    )
