"""Resample corpus sources to target weights using entropy balancing (Hainmueller, 2012).

The sampling rates meet each source's target word count while minimizing KL divergence from sampling
every document once. They have the form `min(max_copies, exp(tilt * size))`, with one exponential
tilt per source. The tilts minimize the convex dual, whose gradient and Hessian are sums over the
corpus, so each Newton step is one aggregation. Sources are never collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.expressions import WORD_PATTERN, text_or_empty
from starshelf.operators.joins import lookup_join, bitmap_filtered_join
from starshelf.operators.ranking import with_global_rank, with_running_total
from starshelf.sources.scratch import materialize, materialize_with_metrics

# Newton's method stops once each source's expected word count is within this relative error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 200

_ROWS_PER_TASK = 500_000
_SAMPLING_BUCKETS = 1 << 52
# exp() of this value underflows to 0 in double precision.
_ZERO_RATE_TILT = -1_000.0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` in words (0 for null text), skipping null IDs."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return materialize(
        valid_docs.select("doc_id", F.col("source").cast("string"), size)
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordered by name with nulls last."""
    ranked = with_global_rank(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(w) for w in cycle])[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 3,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target`, `rate` and integer `copies` to the output of `document_sizes`.

    A budget of `volume` times the corpus word count is split across sources by `weight`. Targets
    are capped at `max_copies` times the source size, and the excess is redistributed by weight.
    A missing, null or non-positive weight gives a target of 0. Null is treated as a regular source.

    Rates are tilted by size raised to `length_power`. A power of 1 affects the fewest documents,
    and 0 gives a uniform rate within each source. Rates are rounded up in a random order that
    favors large fractional parts, until the source is within half a document of its target. The
    random draw depends only on `doc_id` and `seed`, so runs are reproducible and identical
    documents do not tie.

    Documents with no words get no copies. Duplicate rows count separately and may get different
    numbers of copies. Empty input returns no rows, and other columns are ignored.
    """
    if max_copies < 1 or volume < 0 or not 0 <= length_power <= 1:
        raise ValueError(
            "max_copies must be from 1, volume from 0, and length_power from 0 to 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct(F.col("source").cast("string").alias("source")).alias("key")
    sizes = sizes.select("doc_id", "source", "size", join_key)
    length_factor = F.pow(F.greatest("size", F.lit(1)), length_power)
    uncapped_rate = F.exp(
        F.least(F.col("tilt") * length_factor, F.lit(math.log(max_copies) + 1))
    )
    rate = F.when(
        F.col("size") > 0, F.least(uncapped_rate, F.lit(max_copies))
    ).otherwise(0.0)

    # Documents with the same source and size share a rate, so pre-aggregate them for the solver.
    size_groups, metrics = materialize_with_metrics(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words")),
        rows=F.count("*"),
    )
    num_partitions = 1 + metrics["rows"] // _ROWS_PER_TASK
    size_groups = materialize(size_groups.coalesce(num_partitions))
    sources = size_groups.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.col("words") * length_factor).alias("leverage"),
    )
    weights = weights.groupBy(join_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "key", "left").coalesce(num_partitions)
    sources = _with_targets(sources, volume, max_copies)
    tilts = _solve_tilts(
        size_groups, sources, rate, length_factor, max_copies, num_partitions
    )

    doc_rates = lookup_join(sizes, tilts, ["key"]).withColumn("rate", rate)
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    return _with_copies(doc_rates.drop("key", "tilt"), seed).select(*columns)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to the planned `copies` for its `doc_id`.

    The plan must be built from the same documents. Documents with one copy are not shuffled.
    Duplicate rows each get the maximum `copies` for their `doc_id`. Rows with a null `doc_id` are
    dropped.
    """
    copy_counts = (
        plan.groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
        .filter("copies != 1")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).dropna(subset="doc_id")
    copies = F.array_repeat("row", F.coalesce("copies", F.lit(1)))
    return bitmap_filtered_join(rows, copy_counts, "doc_id", "left").select(
        F.inline(copies)
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling, redistributing excess to uncapped sources."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    budget = volume * (metrics["words"] or 0)
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (budget - capped_words) / uncapped_weight


def _solve_tilts(
    size_groups: DataFrame,
    sources: DataFrame,
    rate: Column,
    length_factor: Column,
    max_copies: int,
    num_partitions: int,
) -> DataFrame:
    """Solve for each source's `tilt` and its word shortfall (`owed`) after rounding rates down.

    Each document has one source, so the Hessian is diagonal. The cap makes the gradient non-smooth,
    so the solver falls back to bisection when a Newton step would leave the bracketing interval.
    """
    target, size, tilt, words = map(F.col, ("target", "source_size", "tilt", "words"))
    log_ratio = F.log(F.try_divide(target, size))
    max_tilt = math.log(max_copies) + 1
    initial_tilt = (
        F.when(target <= 0, _ZERO_RATE_TILT)
        .when(target >= size * max_copies, max_tilt)
        .otherwise(log_ratio * F.try_divide(size, F.col("leverage")))
    )
    source_columns = ["key", "source_size", "target"]
    state = sources.select(
        *source_columns,
        initial_tilt.alias("tilt"),
        (F.least(log_ratio, F.lit(0.0)) - 1).alias("low"),
        F.lit(max_tilt).alias("high"),
    )

    gradient = F.col("expected") - target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, F.col("hessian"))
    converged = F.abs(gradient) <= TOLERANCE * target
    next_tilt = F.when(converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    for _ in range(MAX_ITERATIONS):
        sums = lookup_join(size_groups, state, ["key"]).groupBy(
            *source_columns, "tilt", "low", "high"
        )
        sums = sums.agg(
            F.sum(words * rate).alias("expected"),
            F.sum(F.when(rate < max_copies, words * length_factor * rate)).alias(
                "hessian"
            ),
            F.sum(words * F.floor(rate)).alias("certain"),
        )
        next_state = sums.select(
            *source_columns,
            next_tilt.otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            converged.alias("settled"),
            (target - F.col("certain")).alias("owed"),
        )
        state, metrics = materialize_with_metrics(
            next_state.coalesce(num_partitions), unsettled=F.count_if(~F.col("settled"))
        )
        if not metrics["unsettled"]:
            return state.select(*source_columns, "tilt", "owed")
    raise ArithmeticError(f"the rates did not settle in {MAX_ITERATIONS} Newton steps")


def _with_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add `copies`, choosing which rates to round up by Pareto order sampling (Rosén, 1997)."""
    base_copies = F.floor("rate")
    fraction = F.col("rate") - base_copies
    draw = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLING_BUCKETS)) + 0.5
    ) / _SAMPLING_BUCKETS
    odds = F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    sort_keys = [F.asc_nulls_last("odds"), F.col("doc_id"), F.col("size")]
    running_totals = with_running_total(
        doc_rates.withColumn("odds", odds), "sum", F.col("size"), sort_keys, ["source"]
    )
    rounds_up = (fraction > 0) & (F.col("sum") - F.col("size") / 2 <= F.col("owed"))
    return running_totals.withColumn(
        "copies", (base_copies + rounds_up.cast("int")).cast("int")
    )
