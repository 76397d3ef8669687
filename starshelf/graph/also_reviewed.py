"""Top co-reviewed products for each product, with exact co-occurrence counts.

A regular reviewer adds one to the count of each pair of products they reviewed. Prolific reviewers
would generate too many pairs, so products that share only such reviewers are joined on subsets of
their tails (see `starshelf.graph.tails`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.graph import tails
from starshelf.operators.joins import Salting, lookup_join
from starshelf.operators.ranking import leaderboard_order, with_global_rank, top_k
from starshelf.session import ROW_BYTES, estimate_partition_count, shuffle_partitions
from starshelf.sources.scratch import materialize

MIN_SHARED_REVIEWERS = 2


def also_reviewed_products(
    edges: DataFrame,
    k: int = 5,
    prolific_products: int = tails.PROLIFIC_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Return each product's top `k` co-reviewed products by `shared_reviewers` (at least two)."""
    degrees = (
        edges.groupBy("reviewer_id")
        .agg(F.count("*").alias("reach"))
        .filter("reach > 1")
    )
    # Every edge carries its product's full tail, so encode reviewer IDs as integers to save space.
    reviewer_index = degrees.withColumn("number", F.monotonically_increasing_id())
    indexed_edges = lookup_join(edges, reviewer_index, ["reviewer_id"])
    indexed_edges = materialize(
        indexed_edges.select(F.col("number").alias("reviewer_id"), "asin", "reach")
    )
    product_tails = tails.product_tails(
        indexed_edges, ["reviewer_id"], prolific_products
    )
    products = _index_products(indexed_edges, product_tails)
    edges_with_tails = _encode_product_ids(
        tails.with_tails(indexed_edges, products, ["reviewer_id"])
    )
    edges_with_tails = materialize(
        edges_with_tails.withColumn("tail", F.col("tail.reviewer_id"))
    )
    order = leaderboard_order("shared_reviewers", "other_asin")
    # These counts are final, so only each product's top k need to be merged with the tail pairs.
    exact_pairs = materialize(
        top_k(
            _count_shared_reviewers(edges_with_tails, prolific_products),
            k,
            order,
            ["asin"],
        )
    )
    # Use a fixed partition count, because each tail explodes into one row per subset.
    encoded_tails = _encode_product_ids(products.dropna(subset="tail"))
    encoded_tails = encoded_tails.repartition(
        shuffle_partitions(edges.sparkSession), "asin"
    )
    # A tail pair is undercounted only if its exact count is available elsewhere, or if it would
    # fall outside the top k anyway.
    pairs = (
        exact_pairs.drop("rank")
        .union(_tail_pairs(encoded_tails, k))
        .groupBy("asin", "other_asin")
    )
    counts = pairs.agg(F.max("shared_reviewers").alias("shared_reviewers"))
    return _decode_product_ids(top_k(counts, k, order, ["asin"]), products)


def _index_products(edges: DataFrame, product_tails: DataFrame) -> DataFrame:
    """Assign an index (`number`) to each product with enough reviewers, and attach any `tail`.

    Index pairs are smaller than ID pairs. Indices preserve the ID sort order for tie-breaking.
    """
    audiences = edges.groupBy("asin").agg(F.count("*").alias("audience"))
    eligible = audiences.filter(F.col("audience") >= MIN_SHARED_REVIEWERS).select(
        "asin"
    )
    ranked = with_global_rank(
        materialize(eligible.join(product_tails, "asin", "left")), [F.asc("asin")]
    )
    return materialize(ranked.withColumnRenamed("rank", "number"))


def _encode_product_ids(df: DataFrame) -> DataFrame:
    """Replace `asin` with the product index in `number`, dropping rows without one."""
    return df.dropna(subset="number").withColumn("asin", F.col("number")).drop("number")


def _decode_product_ids(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Map both indices in each pair back to product IDs. Assumes few pairs per `asin`."""
    id_lookup = products.select("number", "asin")
    encoded = pairs.withColumnsRenamed({"asin": "number", "other_asin": "other_number"})
    left_decoded = materialize(encoded.join(id_lookup, "number").drop("number"))
    decoded = lookup_join(
        left_decoded, id_lookup.toDF("other_number", "other_asin"), ["other_number"]
    )
    return decoded.select(*pairs.columns)


def _count_shared_reviewers(
    edges_with_tails: DataFrame, prolific_products: int
) -> DataFrame:
    """Return exact counts, in both directions, for pairs that share a reviewer outside a tail."""
    salting = Salting.measure(edges_with_tails, ["asin"], _max_pair_count())
    left = salting.mark(edges_with_tails, "crowded")
    rename_map = {name: f"other_{name}" for name in ("asin", "tail", "crowded")}
    right = left.withColumnsRenamed(rename_map)
    pairs = tails.join_outside_tails(left, right, "reviewer_id", prolific_products)
    tail_overlap = F.zeroifnull(F.array_size(F.array_intersect("tail", "other_tail")))
    pairs = pairs.withColumn("inside", tail_overlap)

    def count_by_pair(df: DataFrame) -> DataFrame:
        shared_count = F.count("*") + F.max("inside")
        return df.groupBy("asin", "other_asin").agg(
            shared_count.alias("shared_reviewers")
        )

    # To avoid skew, partition each pair by a product that is not a hot key. Hot keys are few, so
    # pairs of two hot keys are partially aggregated before the shuffle.
    left_is_hot = F.col("crowded")
    right_is_hot = F.col("other_crowded")
    is_ordered = F.col("asin") < F.col("other_asin")
    num_partitions = estimate_partition_count(
        edges_with_tails.sparkSession, salting.load * ROW_BYTES
    )
    regular_pairs = pairs.filter(
        ~left_is_hot & (right_is_hot | is_ordered)
    ).repartition(num_partitions, "asin")
    counts = count_by_pair(regular_pairs).union(
        count_by_pair(pairs.filter(left_is_hot & right_is_hot & is_ordered))
    )
    both_directions = F.stack(F.lit(2), "asin", "other_asin", "other_asin", "asin")
    qualifying = counts.filter(F.col("shared_reviewers") >= MIN_SHARED_REVIEWERS)
    return qualifying.select(
        both_directions.alias("asin", "other_asin"), "shared_reviewers"
    )


def _max_pair_count() -> Column:
    """Return an aggregate upper bound on the number of pairs generated by non-tail edges."""
    return F.sum(F.when(F.col("in_tail"), 0).otherwise(F.col("reach") - 1))


def _tail_pairs(product_tails: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs that could rank in the top `k` on tail overlap alone.

    Ties go to the smaller ID, so only the lowest IDs sharing a subset can rank. Once a subset gives
    a product `k` matches, that product's smaller subsets can be pruned.
    """
    size = F.col("subset_size")
    subsets = tails.explode_tail_subsets(
        product_tails, size >= MIN_SHARED_REVIEWERS
    ).drop("subset")
    subsets = materialize(subsets)
    # Keep k + 1 products, since self-pairs are removed below.
    top_products = top_k(
        subsets, k + 1, [F.asc("asin")], tails.SUBSET_HASH_COLUMNS
    ).groupBy(*tails.SUBSET_HASH_COLUMNS)
    top_products = top_products.agg(F.collect_list("asin").alias("firsts")).filter(
        F.size("firsts") > 1
    )
    has_k_matches = F.size("firsts") > k
    size_cutoff = F.max(F.when(has_k_matches, size).otherwise(0)).over(
        Window.partitionBy("asin")
    )
    candidates = lookup_join(
        subsets, top_products, tails.SUBSET_HASH_COLUMNS
    ).withColumn("assured", size_cutoff)
    other_asin = F.explode(F.array_remove("firsts", F.col("asin")))
    return candidates.filter(size >= F.col("assured")).select(
        "asin", other_asin.alias("other_asin"), size
    )
