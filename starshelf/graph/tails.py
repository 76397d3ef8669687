"""Match the products of prolific reviewers without a full pairwise self-join.

A self-join on reviewer produces, for each of their products, one row per other product. A product's
`tail` is its few most prolific reviewers. Two products whose shared reviewers are all in both tails
can be joined on that set instead, which costs each product only the subsets of its own tail. A
reviewer is added to a tail only while that is cheaper, and results are exact for any graph.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.bits import bit_mask
from starshelf.operators.joins import lookup_join, many_to_many_join
from starshelf.operators.ranking import top_k
from starshelf.sources.scratch import materialize

# For reviewers with fewer products, a plain self-join is cheaper than the overhead of tails.
PROLIFIC_PRODUCT_THRESHOLD = 32
# A tail's subsets are enumerated in memory. Reviewers beyond this limit use the self-join.
MAX_TAIL_LENGTH = 16

SUBSET_HASH_COLUMNS = ["subset_high", "subset_low"]


def product_tails(
    members: DataFrame,
    element_cols: Sequence[str],
    prolific_threshold: int = PROLIFIC_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Return the `tail` of each `asin` that has one, as an array of `element_cols` structs.

    `members` must include each element's product count as `reach`. Tails are sorted by descending
    reach, so a tail element is preceded by all of the product's elements with a higher reach.
    """
    prolific = members.filter(F.col("reach") >= prolific_threshold).select(
        "asin", "reach", *element_cols
    )
    ranked = top_k(
        prolific,
        MAX_TAIL_LENGTH,
        [F.desc("reach"), *map(F.asc, element_cols)],
        ["asin"],
    )
    sorted_tail = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*element_cols).alias("element")))
    )
    tail_members = ranked.filter(bit_mask(F.col("rank")) <= F.col("reach"))
    return materialize(
        tail_members.groupBy("asin").agg(sorted_tail["element"].alias("tail"))
    )


def with_tails(
    members: DataFrame, tails: DataFrame, element_cols: Sequence[str]
) -> DataFrame:
    """Add the product's `tail` and an `in_tail` flag to each member row."""
    in_tail = F.array_contains("tail", F.struct(*element_cols)).eqNullSafe(True)
    return lookup_join(members, tails, ["asin"], "left").withColumn("in_tail", in_tail)


def join_outside_tails(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    prolific_threshold: int | None = None,
) -> DataFrame:
    """Join members on `join_key`, excluding pairs in which both rows are `in_tail`.

    If both sides contain all members with their `reach`, pass the `prolific_threshold` used to
    build the tails. Then only prolific members are replicated to match tail rows, and only the left
    side is counted to estimate the join size.
    """
    in_tail = F.col("in_tail")
    reach = F.col("reach")
    left_count = F.count("*")
    skip_tail_rows, join_size = in_tail, None
    if prolific_threshold is not None:
        skip_tail_rows = in_tail | (reach < prolific_threshold)
        join_size = left_count * 1.0 * (F.max(reach) - F.count_if(in_tail))
    tail_key = F.explode(
        F.when(skip_tail_rows, F.lit([False])).otherwise(F.lit([False, True]))
    )
    return many_to_many_join(
        left, right.withColumn("in_tail", tail_key), [join_key, "in_tail"], join_size
    )


def explode_tail_subsets(tails: DataFrame, size_filter: Column) -> DataFrame:
    """Explode each tail into one row per `subset` whose `subset_size` passes `size_filter`.

    The subset's hash is stored in `SUBSET_HASH_COLUMNS`.
    """
    full_mask = bit_mask(F.size("tail")) - 1
    masks = tails.withColumn("mask", F.explode(F.sequence(F.lit(1), full_mask)))
    subset = F.filter("tail", lambda _, index: F.getbit("mask", index) == 1)
    subsets = masks.withColumn("subset_size", F.bit_count("mask")).filter(size_filter)
    subsets = subsets.withColumn("subset", subset).drop("tail", "mask")
    return subsets.withColumns(
        {name: F.xxhash64(F.lit(name), "subset") for name in SUBSET_HASH_COLUMNS}
    )
