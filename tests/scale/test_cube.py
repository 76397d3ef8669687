from starshelf.analyses.cube import review_summary_cube
from tests.scale.metrics import collect_operator_metrics
from tests.support import assert_rows, make_df


def test_aggregation_does_not_replicate_ids_per_grouping_set(spark):
    common_fields = {
        "style": {"format": "Audio"},
        "verified": True,
        "unix_review_time": 10**9,
    }
    reviews = [
        {"reviewer_id": f"r{n}", "asin": f"p{n}", **common_fields} for n in range(500)
    ]
    cube_df = review_summary_cube(make_df(spark, reviews))

    assert max(
        collect_operator_metrics(lambda: cube_df, "HashAggregate", "numOutputRows")
    ) == 2 * len(reviews)
    assert_rows(
        cube_df.select("subtotal", "reviewers", "products"),
        [(n, 500, 500) for n in range(8)],
    )
