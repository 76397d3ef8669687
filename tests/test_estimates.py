"""Check that approximate counts match exact counts within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starshelf.analyses import estimates
from starshelf.queries import estimates as queries
from tests.support import unix_time


@pytest.fixture(params=["large_data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_monthly_sketch_stays_small_and_accurate(spark):
    reviews = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("reviewer_id"),
        F.lit(unix_time("1996-01-31")).alias("unix_review_time"),
    )
    sketches = estimates.monthly_reviewer_sketches(reviews)
    assert len(sketches.first().sketch) < 17_000
    assert is_within_tolerance(
        estimates.rolling_reviewers(sketches).first().total_reviewers, 1_000_000
    )


def check_heavy_products(heavy_hitters, counts):
    total = sum(counts.values())
    assert {row.asin for row in heavy_hitters} >= {
        asin for asin in counts if counts[asin] > 0.002 * total
    }
    for row in heavy_hitters:
        assert row.total_reviews == total
        assert counts[row.asin] >= 0.001 * total
        assert abs(row.estimated_reviews - counts[row.asin]) <= 0.001 * total


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    asin = F.when(row_id % 490 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(row_id)
    reviews = spark.range(300_000, numPartitions=5).select(
        asin.cast("string").alias("asin")
    )
    counts = dict(reviews.groupBy("asin").count().collect())
    check_heavy_products(estimates.heavy_hitter_products(reviews).collect(), counts)
