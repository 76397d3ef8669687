"""Tests for batch job output, reruns and crash recovery."""

import json

import pytest

from starshelf.functions.dates import YearRange
from starshelf.plans import export, layouts, report
from starshelf.plans.incremental import CurrentReviews, YearlyProductTotals
from starshelf.queries.jobs import YEARLY_REPORT_BACKFILL_SQL
from starshelf.sources import files
from starshelf.sources.tables import FEED_SCHEMA
from tests.support import SimulatedCrash, assert_rows, make_df, crash_on_call


def list_data_files(directory):
    return sorted(directory.rglob("part-*"))


def test_report_applies_settings_and_does_not_reread_dump(spark, tmp_path):
    dump_path = tmp_path / "dump.json"
    reviews = [
        ("u1", "b", "2005"),
        ("u1", "b", "2006"),
        ("u2", "a", "2006"),
        ("u1", "c", "1990"),
    ]
    columns = ("reviewerID", "asin", "reviewTime")
    dump_path.write_text(
        "\n".join(json.dumps(dict(zip(columns, row, strict=True))) for row in reviews)
    )
    settings = report.ReportSettings(YearRange(2005, 2007), 2, 1, url_prefix="shop/")
    sections = report.build_report_from_dump(spark, str(dump_path), settings)
    dump_path.write_text("")

    assert len(sections) == 15
    assert_rows(sections["total_review_count"], [(4,)])
    assert_rows(sections["top_reviewer_name"], [("u1", None)])
    assert_rows(
        sections["most_reviewed_products"],
        [(1, "b", 2, "shop/b"), (2, "a", 1, "shop/a")],
    )
    assert_rows(sections["yearly_review_counts"], [(2005, 1), (2006, 2), (2007, 0)])
    assert_rows(
        sections["yearly_top_reviewers"], [(2005, 1, "u1", 1), (2006, 1, "u1", 1)]
    )


def test_export_writes_single_sorted_file_and_overwrites_only_its_output(
    spark, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for reviewer_ids in (["old"], ["b", None, "c", "c", "a", None]):
        reviews_df = make_df(
            spark, [{"reviewer_id": reviewer_id} for reviewer_id in reviewer_ids]
        )
        export.export_top_reviewers(reviews_df.repartition(3), str(tmp_path), k=3)
    [output_file] = list_data_files(tmp_path)
    assert list(map(json.loads, output_file.read_text().splitlines())) == [
        {"reviewerId": "c", "users_review_number": 2},
        {"reviewerId": None, "users_review_number": 2},
        {"reviewerId": "a", "users_review_number": 1},
    ]
    assert unrelated_file.exists()


def test_write_by_year_overwrites_only_selected_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    def make_reviews_df(asin, *years):
        return make_df(
            spark, [{"asin": asin, "review_time": str(year)} for year in years]
        )

    layouts.write_by_year(make_reviews_df("old", 2004, 2005, 2006), str(tmp_path))
    original_files = list_data_files(tmp_path / "year=2004")
    layouts.write_by_year(
        make_reviews_df("new", 2004, 2005), str(tmp_path), YearRange(2005, 2006)
    )
    stored_df = layouts.read_by_year(spark, str(tmp_path))
    assert_rows(stored_df.select("year", "asin"), [(2004, "old"), (2005, "new")])
    assert list_data_files(tmp_path / "year=2004") == original_files


def test_write_by_stars_partitions_by_star_bucket(spark, tmp_path):
    reviews_df = make_df(spark, [{"overall": rating} for rating in (5, 1, 4.5, None)])
    layouts.write_by_stars(reviews_df, str(tmp_path))
    partition_dirs = {file.parent.name for file in list_data_files(tmp_path)}
    assert partition_dirs == {
        "star_bucket=five",
        "star_bucket=one",
        "star_bucket=other",
    }


def test_upsert_keeps_latest_review_regardless_of_batch_order(spark, tmp_path):
    def make_batch_df(*rows):
        columns = ("asin", "overall", "unix_review_time", "delivery_id")
        records = [
            {"reviewer_id": "u", **dict(zip(columns, row, strict=True))} for row in rows
        ]
        return make_df(spark, records, FEED_SCHEMA)

    job = CurrentReviews(spark, str(tmp_path))
    job.load_archive(
        make_batch_df(("a", 1, 10, None), ("b", 1, 10, None)).drop("delivery_id")
    )
    newer_df = make_batch_df(("a", 2, 20, 7), ("c", 2, None, 8))
    older_df = make_batch_df(("b", 3, 5, 9))
    for batch_df in (older_df, newer_df, older_df, newer_df):
        job.merge(batch_df)
    assert_rows(
        job.table.read().drop("reviewer_id"),
        [("a", 2.0, 20, 7), ("b", 1.0, 10, None), ("c", 2.0, None, 8)],
    )


def test_totals_apply_each_batch_exactly_once_across_reruns(spark, tmp_path):
    review_df = make_df(spark, [{"asin": "a", "overall": 5, "review_time": "2005"}])

    def run_job(num_batches):
        job = YearlyProductTotals(spark, str(tmp_path))
        job.load_archive(review_df)
        for batch_id in range(num_batches):
            job.merge(review_df, batch_id)
        return job.table.read()

    run_job(1)
    with crash_on_call(files, "create_text"), pytest.raises(SimulatedCrash):
        run_job(2)
    assert_rows(run_job(2), [(2005, "a", 3, 15.0, 3, 0, 0)])
