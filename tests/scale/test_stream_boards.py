from unittest import mock

from starshelf.sources.tables import FEED_SCHEMA
from starshelf.sources.versioned import VersionedTable
from starshelf.streaming.boards import YearlyLeaderboards
from tests.support import make_df


def test_leaderboards_are_ranked_in_parallel_and_written_as_one_file(spark, tmp_path):
    job = YearlyLeaderboards(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    events = [{"asin": "a", "review_time": str(year)} for year in range(2000, 2010)]
    original_replace = VersionedTable.replace
    plans = []

    def record_plan_and_replace(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace(table, df)

    with mock.patch.object(VersionedTable, "replace", record_plan_and_replace):
        for _ in range(2):
            make_df(spark, events, FEED_SCHEMA).write.mode("append").parquet(input_dir)
            job.catch_up(input_dir)

    final_stages = [plan.partition("Exchange")[0] for plan in plans]
    assert len(final_stages) == 2 and not any(
        "Window" in stage for stage in final_stages
    )
    assert len(job.result().inputFiles()) == 1
    assert [row.review_count for row in job.result().collect()] == [2] * 20
