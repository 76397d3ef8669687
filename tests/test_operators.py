import random
import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starshelf.operators import joins
from starshelf.operators.components import connected_components, smallest_reachable
from starshelf.operators.joins import lookup_join, many_to_many_join, repeated_join
from starshelf.operators.ranking import (
    leaderboard_order,
    with_global_rank,
    with_running_total,
    rank_with_ties,
    top_k,
)
from starshelf.session import default_settings
from tests.support import assert_rows, find_connected_components, get_physical_plan


@pytest.fixture
def crowded(spark):
    """Return 900 skewed rows: a third are duplicates of one row, and a tenth of the rest have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 70).cast("string")
    )
    value = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(900, numPartitions=12).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("4", 3), ("absent", 4), (None, 5)]
    return spark.createDataFrame(rows, "key string, extra int")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_small_lookup_uses_broadcast_join(crowded, lookup, how):
    joined_df = lookup_join(crowded, lookup, ["key"], how)
    assert_rows(joined_df, crowded.join(lookup, "key", how).collect())
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("salted")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_uses_salted_join(crowded, lookup, how):
    joined_df = lookup_join(crowded, lookup, ["key"], how)
    assert_rows(joined_df, crowded.join(lookup, "key", how).collect())
    plan = get_physical_plan(joined_df)
    assert re.search(r"SortMergeJoin \[key#\d+, _salt#", plan)
    # Only the per-key salt counts are broadcast, never the lookup table.
    assert all("_key_hash" in join for join in re.findall("Broadcast.*Join.*", plan))


@pytest.mark.usefixtures("salted")
def test_salting_distributes_duplicate_rows_across_partitions(crowded, lookup):
    joined_df = lookup_join(crowded, lookup, ["key"], "semi")
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    hot_key_counts = by_partition.agg(F.count_if(F.col("key") == "hot")).collect()
    assert max(row[1] for row in hot_key_counts) < 200


@pytest.mark.usefixtures("salted")
def test_salt_count_scales_with_row_count_for_every_skewed_key(spark):
    rows_per_key = (
        F.when(F.col("id") == 0, 900).when(F.col("id") <= 1_500, 18).otherwise(9)
    )
    df = spark.range(2_000).select("id", F.explode(F.sequence(F.lit(1), rows_per_key)))
    with mock.patch.object(joins, "shuffle_partitions", return_value=1_000):
        salting = joins.Salting.measure(df, ["id"])
    assert_rows(salting.crowded.groupBy("_salts").count(), [(100, 1), (2, 1_500)])
    assert salting.join(salting.spread(df), spark.range(2_000)).count() == df.count()


@pytest.mark.usefixtures("salted")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bitmap_filtered_join_is_exact_with_saturated_bitmap(spark, how):
    df = spark.range(-500, 500).selectExpr("1 AS row", "nullif(id, 7) AS id")
    lookup_df = spark.range(-90, 900, 9).withColumn("word", F.lit("x"))
    with default_settings(spark, {joins.SIEVE_SETTING: "3"}):
        joined_df = joins.bitmap_filtered_join(df, lookup_df, "id", how)
    assert_rows(joined_df, df.join(lookup_df, "id", how).collect())
    assert "Sort" not in get_physical_plan(joined_df)


def test_bitmap_filter_has_few_false_positives(spark):
    candidates_df, unmatched_df = joins.split_by_bitmap_filter(
        spark.range(100_000), spark.range(0, 100_000, 50), F.col("id")
    )
    assert (
        2_000 <= candidates_df.count() < 2_100
        and candidates_df.count() + unmatched_df.count() == 100_000
    )


def test_lookup_join_rejects_join_types_that_duplicate_unmatched_lookup_rows(
    crowded, lookup
):
    with pytest.raises(ValueError, match="right"):
        lookup_join(crowded, lookup, ["key"], "right")


@pytest.mark.usefixtures("salted")
def test_many_to_many_join_keeps_every_pair(crowded):
    left_df = crowded.distinct()
    right_df = crowded.withColumnRenamed("value", "other")
    assert_rows(
        many_to_many_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key").collect(),
    )


@pytest.mark.usefixtures("salted")
def test_repeated_join_shuffles_only_lookup_side(crowded, lookup):
    with repeated_join(crowded, "key") as join:
        joined_df = join(lookup)
        assert_rows(joined_df, crowded.join(lookup, "key").collect())
        plan = get_physical_plan(joined_df)
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_top_k_rejects_zero_k(crowded):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(crowded, 0, leaderboard_order("value", "key"))


@pytest.mark.usefixtures("salted")
def test_top_k_distributes_ranking_for_large_k(spark):
    df = spark.range(5_000).withColumn("side", F.when(F.col("id") < 4_990, "large"))
    ranked_df = top_k(df, 2_000, [F.asc("id")], ["side"])
    null_group_rows = [(None, i + 1, 4_990 + i) for i in range(10)]
    assert_rows(
        ranked_df, [*(("large", i + 1, i) for i in range(2_000)), *null_group_rows]
    )
    assert "hashpartitioning(side" not in get_physical_plan(ranked_df)


@pytest.mark.usefixtures("salted")
def test_running_total_accumulates_across_range_partitions(crowded):
    df = crowded.distinct().withColumn(
        "side", F.when(F.col("value") > 700, F.col("value") % 3)
    )
    order = leaderboard_order("value", "key")
    expected_df = df.select(
        "*", F.sum("value").over(Window.partitionBy("side").orderBy(*order))
    )
    assert_rows(
        with_running_total(df, "sum", F.col("value"), order, ["side"]),
        expected_df.collect(),
    )


@pytest.mark.usefixtures("salted")
def test_global_rank_is_consecutive_across_partitions(crowded):
    df = crowded.distinct()
    order = leaderboard_order("key", "value")
    expected_df = df.select(F.row_number().over(Window.orderBy(*order)), "*")
    assert_rows(with_global_rank(df, order), expected_df.collect())


@pytest.mark.usefixtures("salted")
def test_rank_with_ties_assigns_same_rank_to_equal_values(crowded):
    df = crowded.select(
        (F.col("value") % 2).alias("side"), (F.col("value") % 7).alias("n")
    )
    rank_window = Window.partitionBy("side").orderBy(F.desc("n"))
    expected_df = df.withColumn("rank", F.rank().over(rank_window))
    assert_rows(rank_with_ties(df, "n", ["side"]), expected_df.collect())


GRAPHS = {
    "chain": [(node, node + 1) for node in range(2_000)],
    "star": [(0, node) for node in range(1_000)],
    "scattered": [
        tuple(random.Random(seed).sample(range(1_500), 2)) for seed in range(800)
    ],
}


@pytest.mark.usefixtures("salted")
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_merge_across_partitions_and_chunks(spark, shape):
    edges = [(str(src), str(dst)) for src, dst in GRAPHS[shape]]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        labels_df = connected_components(spark.createDataFrame(edges), chunk_edges=100)
    components = labels_df.groupBy("root").agg(F.collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_numeric_components_are_labeled_by_min_node_id(spark):
    edges_df = spark.createDataFrame([(10, 9), (100, 10), (-1, 5)])
    assert_rows(
        smallest_reachable(edges_df), [(9, 9), (10, 9), (100, 9), (-1, -1), (5, -1)]
    )
