"""Group product ids that share the same reviews and are therefore editions of one book.

A posting is a distinct (reviewer, timestamp, text) combination. Two products are linked when enough
distinct reviewers have a posting under both. Most postings appear under a few products, which are
paired with a self-join. Spam can appear under very many; the products of such a wide posting are
compared against one leader, and products linked only by wide postings are joined on posting sets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.analyses.leaderboards import ALL_TIME_TOP_K
from starshelf.analyses.reviewers import attributed_reviews
from starshelf.graph import tails
from starshelf.operators.components import connected_components
from starshelf.operators.joins import enrich, lookup_join
from starshelf.operators.ranking import leaderboard_order, top_k
from starshelf.sources.scratch import materialize, materialize_with_metrics

WIDE_POSTING_PRODUCTS = 64

_ELEMENT_COLUMNS = ["reviewer_id", "posting"]


def edition_groups(
    reviews: DataFrame,
    min_reviewers: int = 3,
    wide_products: int = WIDE_POSTING_PRODUCTS,
) -> DataFrame:
    """Return each linked product with its group's lowest ASIN, edition count and posting count."""
    postings = materialize(_postings(reviews))
    product_counts = (
        postings.groupBy("posting")
        .agg(F.count("*").alias("spread"))
        .filter("spread > 1")
    )
    is_wide = F.col("spread") >= wide_products
    shared_postings, metrics = materialize_with_metrics(
        lookup_join(postings, product_counts, ["posting"]), wide=F.count_if(is_wide)
    )
    narrow = shared_postings.filter(~is_wide)
    pairs = narrow.join(_as_other_asin(narrow), "posting").filter(
        F.col("asin") < F.col("other_asin")
    )
    if metrics["wide"]:
        roots = _find_roots_with_wide_postings(
            shared_postings, pairs, min_reviewers, wide_products
        )
    else:
        roots = _find_component_roots(_build_links(pairs, min_reviewers))

    roots = materialize(roots)
    editions = roots.groupBy("root").agg(
        F.min("asin").alias("group_asin"), F.count("*").alias("editions")
    )
    per_group = lookup_join(
        postings.select("asin", "posting"), roots, ["asin"]
    ).groupBy("root")
    groups = editions.join(
        per_group.agg(F.count_distinct("posting").alias("postings")), "root"
    )
    return lookup_join(roots, groups, ["root"]).drop("root")


def most_reviewed_books(
    reviews: DataFrame, groups: DataFrame, k: int = ALL_TIME_TOP_K
) -> DataFrame:
    """Return the top `k` books by distinct reviewers, keyed by each book's lowest edition ASIN."""
    pairs = attributed_reviews(reviews).select("asin", "reviewer_id")
    per_book = lookup_join(pairs, groups.drop("postings"), ["asin"], "left").groupBy(
        F.coalesce("group_asin", "asin").alias("asin"),
        F.coalesce("editions", F.lit(1)).alias("editions"),
    )
    books = per_book.agg(F.count_distinct("reviewer_id").alias("reviewers"))
    return top_k(books, k, leaderboard_order("reviewers", "asin"))


def _postings(reviews: DataFrame) -> DataFrame:
    """Return each product's distinct postings, as SHA-256 hashes to avoid shuffling review text."""
    key_cols = ["reviewer_id", "unix_review_time", "review_text"]
    hash_input = F.concat_ws(":", F.octet_length("reviewer_id"), *key_cols)
    posting = F.unhex(F.sha2(hash_input, 256)).alias("posting")
    return (
        reviews.dropna(subset=["asin", *key_cols])
        .select("asin", "reviewer_id", posting)
        .distinct()
    )


def _as_other_asin(postings: DataFrame) -> DataFrame:
    return postings.select("posting", F.col("asin").alias("other_asin"))


def _build_links(pairs: DataFrame, min_reviewers: int) -> DataFrame:
    per_pair = pairs.groupBy("asin", "other_asin")
    counts = per_pair.agg(F.count_distinct("reviewer_id").alias("reviewers"))
    return counts.filter(F.col("reviewers") >= min_reviewers).drop("reviewers")


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "asin")


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, min_reviewers: int
) -> DataFrame:
    """Return the candidate pairs that reach `min_reviewers` across all their shared postings."""
    pairs = candidates.filter(F.col("asin") != F.col("other_asin")).select(
        "asin", "other_asin"
    )
    left_postings = lookup_join(postings, pairs.distinct(), ["asin"])
    common_postings = left_postings.join(
        _as_other_asin(postings), ["posting", "other_asin"]
    )
    return materialize(_build_links(common_postings, min_reviewers))


def _find_roots_with_wide_postings(
    shared_postings: DataFrame,
    narrow_pairs: DataFrame,
    min_reviewers: int,
    wide_products: int,
) -> DataFrame:
    """Find component roots when pairs may also be linked by wide postings alone.

    Products with identical sets of wide postings are represented by their lowest ASIN. The
    representative is checked against each posting's leader, the product under that posting with the
    most wide postings. It is checked against the posting's other products only if it does not end
    up in the leader's group, skipping pairs that both have the posting in their tails.
    """
    wide_postings = shared_postings.filter(F.col("spread") >= wide_products)
    set_groups = materialize(
        _group_identical_posting_sets(wide_postings, min_reviewers)
    )
    representatives = set_groups.filter(F.col("asin") == F.col("other_asin")).select(
        "asin", "weight"
    )
    deduped = materialize(lookup_join(wide_postings, representatives, ["asin"]))
    reviewer_reach = deduped.groupBy("reviewer_id").agg(F.max("spread").alias("reach"))
    deduped = materialize(lookup_join(deduped, reviewer_reach, ["reviewer_id"]))
    tails_df = tails.product_tails(deduped, _ELEMENT_COLUMNS, wide_products)
    prefixes = materialize(
        tails.with_tails(
            _select_prefix_postings(deduped, min_reviewers), tails_df, _ELEMENT_COLUMNS
        )
    )
    leaders = _as_other_asin(
        top_k(prefixes, 1, leaderboard_order("weight", "asin"), ["posting"])
    )
    leader_pairs = materialize(lookup_join(prefixes.drop("tail"), leaders, ["posting"]))
    candidate_dfs = (
        df.select("asin", "other_asin")
        for df in (narrow_pairs, set_groups, leader_pairs)
    )
    candidates = reduce(DataFrame.union, candidate_dfs)
    links = _verify_candidates(candidates, shared_postings, min_reviewers)
    links = links.union(_tail_links(tails_df, min_reviewers))

    roots = materialize(_find_component_roots(links))
    product_roots = roots.toDF("asin", "root")
    leader_roots = roots.toDF("other_asin", "leader_root")
    with_roots = enrich(
        leader_pairs, (product_roots, ["asin"]), (leader_roots, ["other_asin"])
    )
    assigned = materialize(with_roots.withColumn("group", F.coalesce("root", "asin")))
    is_unmatched = F.col("group") != F.coalesce("leader_root", "other_asin")
    unmatched = assigned.filter(is_unmatched).select(
        "posting", "in_tail", "asin", "group"
    )
    others = assigned.select(*unmatched.columns).toDF(
        "posting", "in_tail", "other_asin", "other_group"
    )
    cross_group = tails.join_outside_tails(others, unmatched, "posting").filter(
        "group != other_group"
    )
    extra_links = _verify_candidates(cross_group, shared_postings, min_reviewers)
    return (
        roots
        if extra_links.isEmpty()
        else _find_component_roots(links.union(extra_links))
    )


def _tail_links(tails_df: DataFrame, min_reviewers: int) -> DataFrame:
    """Link products whose tails share postings from enough reviewers to their lowest ASIN."""
    subsets = tails.explode_tail_subsets(
        tails_df, F.col("subset_size") == min_reviewers
    )
    subsets = subsets.filter(
        F.size(F.array_distinct("subset.reviewer_id")) == min_reviewers
    )
    subsets = materialize(subsets.select("asin", *tails.SUBSET_HASH_COLUMNS))
    min_asins = subsets.groupBy(*tails.SUBSET_HASH_COLUMNS).agg(
        F.min("asin").alias("other_asin")
    )
    links = lookup_join(subsets, min_asins, tails.SUBSET_HASH_COLUMNS).filter(
        "asin != other_asin"
    )
    return materialize(links.select("asin", "other_asin").distinct())


def _group_identical_posting_sets(
    wide_postings: DataFrame, min_postings: int
) -> DataFrame:
    """Map each product to the lowest ASIN with the same set of wide postings, as `other_asin`.

    `weight` is the size of the set. Products with fewer than `min_postings` are dropped.
    """
    fingerprint = {
        f"hash_{n}": F.bit_xor(F.xxhash64(F.lit(n), "posting")) for n in range(2)
    }
    posting_sets = wide_postings.groupBy("asin").agg(
        F.count("*").alias("weight"),
        *(expr.alias(name) for name, expr in fingerprint.items()),
    )
    posting_sets = materialize(posting_sets.filter(F.col("weight") >= min_postings))
    min_asins = posting_sets.groupBy(*fingerprint).agg(
        F.min("asin").alias("other_asin")
    )
    return lookup_join(posting_sets, min_asins, list(fingerprint)).drop(*fingerprint)


def _select_prefix_postings(wide_postings: DataFrame, min_reviewers: int) -> DataFrame:
    """Apply prefix filtering to select the wide postings each product must be compared on.

    Reviewers are ordered globally by descending `reach`. If a link requires three reviewers, the
    last of them ranks third or later in both products, so each product can skip its first two.
    """
    reviewers = wide_postings.select("asin", "reviewer_id", "reach").distinct()
    ranked = top_k(
        reviewers, min_reviewers, leaderboard_order("reach", "reviewer_id"), ["asin"]
    )
    skipped = ranked.filter(F.col("rank") < min_reviewers)
    return materialize(wide_postings.join(skipped, ["asin", "reviewer_id"], "anti"))
