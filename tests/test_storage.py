from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starshelf.sources import files
from starshelf.sources.scratch import (
    materialize,
    scratch_path,
    get_shared_dir,
    short_lived_scratch,
)
from starshelf.sources.versioned import (
    AppendOnlyTable,
    MergeOnReadTable,
    VersionedTable,
)
from tests.support import SimulatedCrash, assert_rows, get_physical_plan, crash_on_call


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).withColumn("n", F.lit(1).cast("long"))


def test_scratch_context_cleans_up_only_its_own_files_on_error(spark):
    with short_lived_scratch(spark):
        outer_df = materialize(make_unit_counts_df(spark, 2))
        with pytest.raises(SimulatedCrash), short_lived_scratch(spark):
            (inner_file,) = materialize(make_unit_counts_df(spark, 3)).inputFiles()
            assert files.exists(spark, inner_file)
            raise SimulatedCrash("stopped by the test")
        assert not files.exists(spark, inner_file)
        assert_rows(outer_df, [(0, 1), (1, 1)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "trial")
    second_path = scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_marker_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_read_fails_without_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_is_idempotent_across_out_of_order_batches_and_compactions(
    spark, tmp_path
):
    for batch_id in (3, 0, 3, 1, 0, 5, 3, 2, 5):
        table = MergeOnReadTable(spark, str(tmp_path), ["id"], add_up, max_changes=2)
        table.merge(make_unit_counts_df(spark, 2), batch_id)
    table = MergeOnReadTable(spark, str(tmp_path), ["id"], add_up)
    assert_rows(table.read(), [(0, 5), (1, 5)])
    assert [table.holds(batch_id) for batch_id in range(7)] == [
        *[True] * 4,
        False,
        True,
        False,
    ]


def test_read_after_small_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def sum_and_negate(rows):
        return add_up(rows).withColumn("n", -F.col("n"))

    table = MergeOnReadTable(spark, str(tmp_path), ["id"], sum_and_negate)
    table.replace(make_unit_counts_df(spark, 10_000))
    table.merge(make_unit_counts_df(spark, 3))
    assert_rows(table.read().groupBy("n").count(), [(1, 9_997), (-2, 3)])
    plan_above_first_scan = get_physical_plan(table.read()).partition("FileScan")[0]
    assert "Exchange" not in plan_above_first_scan


def test_small_batches_are_compacted_without_rewriting_base(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["id"], add_up, max_changes=2)
    table.replace(make_unit_counts_df(spark, 100_000))
    [base_dir] = map(str, (tmp_path / "data").iterdir())
    for _ in range(3):
        table.merge(make_unit_counts_df(spark, 1))
    assert (
        len(table.superseded_folders()) == 4
        and base_dir not in table.superseded_folders()
    )
    table.merge(make_unit_counts_df(spark, 50_000))
    assert base_dir in table.superseded_folders()
    assert_rows(table.read().groupBy("n").count(), [(5, 1), (2, 49_999), (1, 50_000)])


def test_append_is_idempotent_and_compacts_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        AppendOnlyTable(spark, str(tmp_path), fan_in=2).append(
            make_unit_counts_df(spark, 1), batch_id
        )
    df = AppendOnlyTable(spark, str(tmp_path)).read()
    assert df.count() == 5
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 2


def test_crash_before_commit_preserves_previous_version(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["id"], add_up)
    table.replace(make_unit_counts_df(spark, 1))
    with crash_on_call(files, "create_text"), pytest.raises(SimulatedCrash):
        table.merge(make_unit_counts_df(spark, 2), 0)
    assert_rows(table.read(), [(0, 1)])
    table.merge(make_unit_counts_df(spark, 2), 0)
    assert_rows(table.read(), [(0, 2), (1, 1)])


def test_writer_deletes_only_its_own_expired_directories(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(make_unit_counts_df(spark, 1))
    [previous_run_dir] = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), keep_versions=2)
    for num_rows in range(2, 6):
        table.replace(make_unit_counts_df(spark, num_rows))
    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert table.read().count() == 5
