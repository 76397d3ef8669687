"""Compare leaderboard inclusion probabilities against a naive bootstrap over all products."""

from collections import Counter

import numpy as np

from starshelf.analyses.stability import LEADERBOARDS
from starshelf.queries import boards, estimates
from tests.support import sql_rows

RESAMPLES = 1_500


def first(k, metric, eligible):
    """Return the top k eligible indices by descending metric; input order (product ID) breaks ties."""
    sorted_indices = np.argsort(-metric, kind="stable")
    return sorted_indices[eligible[sorted_indices]][:k]


def test_probabilities_match_bootstrap_and_ranks_match_leaderboards(spark, data_dir):
    histogram_sql = (
        "SELECT asin, overall, count(*) FROM reviews GROUP BY ALL ORDER BY ALL"
    )
    histogram = sql_rows(data_dir, histogram_sql)
    asin_to_index = {
        asin: i for i, asin in enumerate(dict.fromkeys(row[0] for row in histogram))
    }
    product_indices = np.array([asin_to_index[row[0]] for row in histogram])
    asins = list(asin_to_index)
    ratings, frequencies = np.array([row[1:] for row in histogram], float).T
    has_asin = np.not_equal(asins, None)
    rng = np.random.default_rng(1)
    inclusion_counts = Counter()
    for _ in range(RESAMPLES):
        resampled_counts = rng.poisson(frequencies)
        weights = (
            1,
            np.nan_to_num(ratings),
            ratings == 5,
            ratings == 1,
            ~np.isnan(ratings),
        )
        num_reviews, rating_sum, num_five_star, num_one_star, num_rated = (
            np.bincount(product_indices, resampled_counts * w) for w in weights
        )
        num_other = num_rated - num_five_star - num_one_star
        candidate_indices = np.concatenate(
            [
                first(100, rating_sum, num_rated > 0),
                first(100, num_reviews, num_reviews > 0),
            ]
        )
        in_both_pools = np.bincount(candidate_indices, minlength=len(asins)) == 2
        is_controversial = (num_other > 0) & (
            np.minimum(num_five_star, num_one_star) > num_other
        )
        rankings = [
            first(10, metric, metric > 0)
            for metric in (num_reviews, num_five_star, num_one_star)
        ]
        rankings.append(
            first(10, rating_sum / np.maximum(num_reviews, 1), in_both_pools & has_asin)
        )
        rankings.append(
            first(
                10,
                (num_five_star + num_one_star) / np.maximum(num_other, 1),
                is_controversial & has_asin,
            )
        )
        for leaderboard, top_indices in zip(LEADERBOARDS, rankings, strict=True):
            inclusion_counts.update(
                (leaderboard.__name__, asins[i]) for i in top_indices if has_asin[i]
            )

    rows = estimates.leaderboard_stability(spark, data_dir).collect()
    probabilities = {(row.board, row.asin): row.chance for row in rows}
    for key in {*probabilities, *inclusion_counts}:
        assert abs(probabilities.get(key, 0) - inclusion_counts[key] / RESAMPLES) < 0.1
    assert sum(0.2 < probability < 0.8 for probability in probabilities.values()) >= 10
    for name in (leaderboard.__name__ for leaderboard in LEADERBOARDS):
        expected_ranks = (
            getattr(boards, name)(spark, data_dir)
            .select("asin", "rank")
            .dropna()
            .collect()
        )
        ranks = {row.asin: row.rank for row in rows if row.board == name and row.rank}
        assert ranks == dict(expected_ranks)
        assert sum(row.chance for row in rows if row.board == name) <= 10 + 1e-9
