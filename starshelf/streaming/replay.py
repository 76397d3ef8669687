"""Replay recorded input through a streaming job for backfills and testing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.session import fixed_partitions
from starshelf.sources.json_lines import unpack_dump
from starshelf.sources.scratch import scratch_path
from starshelf.streaming.base import StreamJob

REPLAY_BATCHES = 3


def split_into_ordered_batches(
    df: DataFrame, column: str, max_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` on a non-null column into at most `max_batches` ordered ranges of similar size."""
    if max_batches < 2:
        return [df]
    quantiles = F.percentile_approx(
        column, [i / max_batches for i in range(1, max_batches)], 100
    )
    # Collect as strings so timestamps round-trip through Python without time zone conversion.
    quantile_strings = df.agg(quantiles.cast("array<string>")).first()[0] or []
    bounds = [
        F.lit(value).cast(df.schema[column].dataType)
        for value in dict.fromkeys(quantile_strings)
    ]
    cumulative_filters = [
        F.lit(False),
        *(F.col(column) <= bound for bound in bounds),
        F.lit(True),
    ]
    return [
        df.filter(~previous & current)
        for previous, current in pairwise(cumulative_filters)
    ]


def replay_feed(
    job: StreamJob, feed: DataFrame, max_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a recorded feed in arrival order, restarting the job for each batch."""
    input_dir = scratch_path(job.spark, "inbox")
    with fixed_partitions(job.spark):
        for batch_df in split_into_ordered_batches(feed, "received_at", max_batches):
            batch_df.select(*job.columns).write.mode("append").parquet(input_dir)
            job.catch_up(input_dir)
    return job.result()


def replay_dump(
    job: StreamJob, lines: DataFrame, max_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table of raw lines as JSON Lines files, restarting the job for each batch."""
    input_dir = scratch_path(job.spark, "inbox")
    for batch_df in split_into_ordered_batches(lines, "line_id", max_batches):
        unpack_dump(batch_df, input_dir)
        job.catch_up(input_dir)
    return job.result()
