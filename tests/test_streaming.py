"""Tests for the streaming jobs' incremental output and crash recovery."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from starshelf.queries import streams
from starshelf.sources import files
from starshelf.sources.tables import FEED_SCHEMA
from starshelf.streaming import boards, ingest, monitors, sessions
from tests.support import SimulatedCrash, assert_rows, make_df, crash_on_call, unix_time

START = datetime(2018, 10, 20)

FEED_JOBS = {
    boards.YearlyReviewCounts: streams.STREAM_YEARLY_REVIEW_COUNTS_SQL,
    boards.YearlyLeaderboards: streams.STREAM_YEARLY_LEADERBOARDS_SQL,
    boards.TopRatedProducts: streams.STREAM_TOP_RATED_PRODUCTS_SQL,
    boards.ControversialProducts: streams.STREAM_CONTROVERSIAL_PRODUCTS_SQL,
    boards.TrendingProducts: streams.STREAM_TRENDING_PRODUCTS_SQL,
    ingest.DropRedeliveries: streams.STREAM_DROP_REDELIVERIES_SQL,
    monitors.LateReviews: streams.STREAM_LATE_REVIEWS_SQL,
    monitors.OutlierRatings: streams.STREAM_OUTLIER_RATINGS_SQL,
    sessions.ReviewerSessions: streams.STREAM_REVIEWER_SESSIONS_SQL,
}


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


def deliver_batch(job, inbox, records):
    make_df(job.spark, records, FEED_SCHEMA).write.mode("append").parquet(inbox)
    job.catch_up(inbox)


def crash_before_commit():
    """Patch foreachBatch to fail after a micro-batch is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise SimulatedCrash("stopped by the test")

        return original_foreach_batch(writer, process_then_crash)

    return mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def test_ingest_loads_only_new_files(spark, tmp_path, job_dir):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    for asin in ("a", "b"):
        (dump_dir / f"{asin}.json").write_text(f'{{"asin": "{asin}"}}\n' * 2)
        ingest.JsonIngest(spark, job_dir).catch_up(str(dump_dir))
    job = ingest.JsonIngest(spark, job_dir)
    job.catch_up(str(dump_dir))
    assert_rows(job.result().select("asin"), [("a",), ("a",), ("b",), ("b",)])


def test_running_job_publishes_after_each_micro_batch(spark, inbox, job_dir):
    review_df = make_df(spark, [{"review_time": "2005"}], FEED_SCHEMA)
    review_df.write.parquet(inbox)
    job = boards.YearlyReviewCounts(spark, job_dir)
    query = job.start(job.watch(inbox))
    try:
        for expected_count in (1, 2):
            query.processAllAvailable()
            assert_rows(
                job.result().filter("review_count > 0"), [(2005, expected_count)]
            )
            review_df.write.mode("append").parquet(inbox)
    finally:
        query.stop()


def test_controversial_products_are_inserted_updated_and_deleted(spark, inbox, job_dir):
    job = boards.ControversialProducts(spark, job_dir)
    steps = [
        ([5, 5, 1, 1, 3], [("a", 2, 2, 1, 4.0)]),
        ([5], [("a", 3, 2, 1, 5.0)]),
        ([4], []),
        ([1], [("a", 3, 3, 2, 3.0)]),
    ]
    for ratings, expected in steps:
        deliver_batch(
            job, inbox, [{"asin": "a", "overall": rating} for rating in ratings]
        )
        assert_rows(job.result(), expected)


def test_unchanged_product_enters_candidate_pool_when_another_drops_out(
    spark, inbox, job_dir
):
    def make_reviews(**ratings_by_asin):
        return [
            {"asin": asin, "overall": rating}
            for asin in ratings_by_asin
            for rating in ratings_by_asin[asin]
        ]

    job = boards.TopRatedProducts(spark, job_dir, pool=1)
    deliver_batch(
        job, inbox, make_reviews(busy=[1, 1, 1, 1], leader=[5], outsider=[4.5])
    )
    # "outsider", previously in neither candidate pool, now has the highest rating sum, excluding "busy".
    deliver_batch(job, inbox, make_reviews(leader=[-2]))
    assert_rows(job.result(), [])
    deliver_batch(job, inbox, make_reviews(outsider=[-1]))
    assert_rows(job.result(), [(1, "busy", 4.0, 4, 1.0)])


def test_trending_products_include_events_twenty_days_late(spark, inbox, job_dir):
    job = boards.TrendingProducts(spark, job_dir, k=1)
    for days, asins in ((0, "aabb"), (20, "c"), (0, "b")):
        deliver_batch(
            job,
            inbox,
            [{"asin": asin, "received_at": START + timedelta(days)} for asin in asins],
        )
    assert_rows(job.result().drop("window_start"), [(1, "b", 3), (1, "c", 1)] * 7)


def test_late_and_undated_deliveries_are_quarantined_exactly_once(
    spark, inbox, job_dir
):
    review_dates = ["2018-10-13", "2018-10-12", "2018-10-21", "1995-12-31", None]
    records = [
        {
            "delivery_id": delivery_id,
            "received_at": START,
            "unix_review_time": day and unix_time(day),
        }
        for delivery_id, day in enumerate(review_dates)
    ]
    job = monitors.LateReviews(spark, job_dir)
    with crash_on_call(files, "create_text"), pytest.raises(StreamingQueryException):
        deliver_batch(job, inbox, records)
    job.catch_up(inbox)
    assert_rows(job.result().drop("review_day"), [(1, 0, 7), (0, 1, 8)])
    assert_rows(
        job.set_aside().select("delivery_id", "timeliness"),
        [(1, "late"), (2, "undated"), (3, "undated"), (4, "undated")],
    )


def test_session_survives_restart_and_closes_only_when_gap_is_exceeded(
    spark, inbox, job_dir
):
    def time_at(minutes, micros=0):
        return START + timedelta(minutes=minutes, microseconds=micros)

    def run_job(*rows):
        job = sessions.ReviewerSessions(spark, job_dir)
        columns = ("reviewer_id", "asin", "received_at")
        deliver_batch(
            job, inbox, [dict(zip(columns, row, strict=True)) for row in rows]
        )
        return job

    assert_rows(
        run_job(("u", "a", time_at(0)), ("v", None, time_at(30))).finished(), []
    )
    with crash_on_call(files, "create_text"), pytest.raises(StreamingQueryException):
        run_job(
            ("u", "a", time_at(30)),
            ("u", "b", time_at(60)),
            ("u", "c", time_at(90, micros=1)),
        )
    assert sessions.ReviewerSessions(spark, job_dir).result().count() == 2

    job = run_job()
    closed_sessions = [
        ("u", time_at(0), time_at(60), 3, 0, 2),
        ("v", time_at(30), time_at(30), 1, 0, 0),
    ]
    assert_rows(job.finished(), closed_sessions)
    assert_rows(
        job.result(), [*closed_sessions, ("u", time_at(90, 1), time_at(90, 1), 1, 0, 1)]
    )
