import random

import pytest
from pyspark.sql import functions as F

from starshelf.graph.also_reviewed import also_reviewed_products
from starshelf.graph.tails import join_outside_tails
from tests.scale.metrics import measure_shuffle_bytes, collect_operator_metrics


def make_disjoint_review_groups(spark, num_groups, products_per_group, id_length=10):
    """Build review edges for disjoint product groups, each fully reviewed by its own two reviewers."""
    product_id = F.col("id") % (num_groups * products_per_group)
    return spark.range(2 * num_groups * products_per_group, numPartitions=1).select(
        F.floor(F.col("id") / products_per_group).cast("string").alias("reviewer_id"),
        F.lpad(product_id.cast("string"), id_length, "0").alias("asin"),
    )


def test_pairs_are_shuffled_only_once(spark):
    num_pairs = 100 * 99 // 2
    edges_df = make_disjoint_review_groups(spark, 1, 100)
    shuffle_records = collect_operator_metrics(
        lambda: also_reviewed_products(edges_df, k=1, prolific_products=101),
        "Exchange",
        "shuffleRecordsWritten",
    )
    assert [count for count in shuffle_records if count >= num_pairs] == [2 * num_pairs]


def test_pair_shuffle_excludes_product_ids(spark):
    num_pairs, id_length = 200 * 199 // 2, 1_000
    edges_df = make_disjoint_review_groups(spark, 1, 200, id_length)
    shuffle_bytes = measure_shuffle_bytes(
        lambda: also_reviewed_products(edges_df, prolific_products=201)
    )
    assert shuffle_bytes < num_pairs * id_length


def test_join_does_not_replicate_low_degree_reviewers(spark):
    left_df = make_disjoint_review_groups(spark, 50, 3).withColumns(
        {"reach": F.lit(3), "in_tail": F.lit(False)}
    )
    left_df = left_df.checkpoint()
    right_df = left_df.withColumnRenamed("asin", "other_asin")
    pairs_df = join_outside_tails(left_df, right_df, "reviewer_id", 4).select(
        "asin", "other_asin"
    )
    assert collect_operator_metrics(
        lambda: pairs_df, "Exchange", "shuffleRecordsWritten"
    ) == [300, 300]
    assert pairs_df.count() == 900
