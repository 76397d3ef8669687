"""How far the all-time product leaderboards can be trusted, by a Poisson bootstrap.

In a resample every review occurs a Poisson-distributed number of times with mean 1. Such numbers
add up, so one draw per product and rating does for all its reviews. Only products that could
conceivably reach a board are drawn at all, which keeps the resamples small for any archive.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.analyses import leaderboards
from starshelf.analyses.leaderboards import ALL_TIME_TOP_K, CANDIDATE_POOL_SIZE
from starshelf.functions.ratings import (
    controversy_ratio,
    has_stars,
    is_controversial,
    is_extreme,
)
from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize

LEADERBOARDS = (
    leaderboards.most_reviewed_products,
    leaderboards.most_five_star_products,
    leaderboards.most_one_star_products,
    leaderboards.top_rated_products,
    leaderboards.controversial_products,
)
# A total is taken never to stray further than this many standard deviations.
NUM_STDDEVS = 6


def leaderboard_stability(
    reviews: DataFrame, resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Per `board` and product: its actual `rank`, if any, and its `chance` of being listed.

    A chance has a standard error of at most `0.5 / sqrt(resamples)`. Reviews without a product
    take up places as on the boards themselves, but get no row.
    """
    cells = materialize(reviews.groupBy("asin", "overall").agg(F.count("*").alias("n")))
    actual = materialize(_totals(cells))
    # In a struct, the null product joins like any other.
    product = F.struct("asin").alias("product")
    contenders = _select_candidate_products(actual).select(product)
    drawn = lookup_join(cells.select("*", product), contenders, ["product"])

    @F.arrow_udf("array<long>")
    def draw(means: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = zip(means.to_numpy(), seeds.to_numpy().astype(np.uint64), strict=True)
        counts = (
            np.random.default_rng(own).poisson(mean, resamples) for mean, own in pairs
        )
        return pa.array(counts, pa.list_(pa.int64()))

    # The reviews as they are come first, as resample 0.
    counts = F.array_prepend(
        draw("n", F.xxhash64("asin", "overall", F.lit(seed))), F.col("n")
    )
    drawn = drawn.repartition("asin").select("asin", "overall", F.posexplode(counts))
    totals = materialize(
        _totals(drawn.toDF("asin", "overall", "resample", "n"), "resample")
    )
    listings = (
        board(totals, by=["resample"]).select(
            F.lit(board.__name__), "asin", "resample", "rank"
        )
        for board in LEADERBOARDS
    )
    listed = (
        reduce(DataFrame.union, listings)
        .toDF("board", "asin", "resample", "rank")
        .dropna()
    )
    return listed.groupBy("board", "asin").agg(
        F.max(F.when(F.col("resample") == 0, F.col("rank"))).alias("rank"),
        (F.count_if(F.col("resample") > 0) / resamples).alias("chance"),
    )


def _totals(cells: DataFrame, *by: str) -> DataFrame:
    """The product totals of `n` reviews per product and rating, and the variance of the points."""
    n, stars = F.col("n"), F.col("overall")
    buckets = {
        "five_stars": has_stars(5),
        "one_stars": has_stars(1),
        "other_points": ~is_extreme(),
    }
    return (
        cells.filter(n > 0)
        .groupBy(*by, "asin")
        .agg(
            F.sum(n).alias("review_numbers"),
            F.sum(n * stars).alias("total_points"),
            F.sum(n * stars * stars).alias("points_variance"),
            *(
                F.sum(F.when(holds, n).otherwise(0)).alias(name)
                for name, holds in buckets.items()
            ),
        )
    )


def _select_candidate_products(totals: DataFrame) -> DataFrame:
    """The products that, with the greatest luck, reach a bar that every resample's board clears.

    A bar is the metric far down the actual ranking: of so many products, enough always keep it.
    """

    def bar(metric: Column, place: int) -> Column:
        leaders = (
            totals.select(metric.alias("m")).dropna().orderBy(F.desc("m")).limit(place)
        )
        return leaders.agg(
            F.when(F.count("*") == place, F.min("m")).otherwise(-np.inf)
        ).scalar()

    def luck(variance: str) -> Column:
        return NUM_STDDEVS * F.sqrt(F.zeroifnull(variance))

    def at_best(total: str) -> Column:
        return F.col(total) + luck(total)

    fives = at_best("five_stars")
    ones = at_best("one_stars")
    others = F.greatest(F.col("other_points") - luck("other_points"), F.lit(1))
    ratio_bar = (
        bar(F.when(is_controversial(), controversy_ratio()), 20 * ALL_TIME_TOP_K) / 2
    )
    points = F.zeroifnull("total_points") + luck("points_variance")
    return totals.filter(
        (
            at_best("review_numbers")
            >= bar(F.col("review_numbers"), 4 * CANDIDATE_POOL_SIZE)
        )
        | (points >= bar(F.col("total_points"), 4 * CANDIDATE_POOL_SIZE))
        | (fives >= F.greatest(bar(F.col("five_stars"), 8 * ALL_TIME_TOP_K), F.lit(1)))
        | (ones >= F.greatest(bar(F.col("one_stars"), 8 * ALL_TIME_TOP_K), F.lit(1)))
        | (
            (F.col("other_points") > 0)
            & (F.least(fives, ones) > others)
            & ((fives + ones) / others >= ratio_bar)
        )
    )
