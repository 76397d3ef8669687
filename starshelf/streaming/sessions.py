"""Sessionize each reviewer's events by inactivity gap to help detect bulk posting.

Spark's `session_window` shuffles all of a reviewer's rows to one task, and could count distinct
products only by collecting them into one value. Neither scales to a continuously active bot.
Instead, open sessions are stored as one row per product, and session boundaries are computed
over time buckets rather than individual rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starshelf.functions.dates import utc_instant
from starshelf.functions.ratings import has_stars
from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize_with_metrics
from starshelf.sources.versioned import AppendOnlyTable, VersionedTable
from starshelf.streaming.base import StreamJob, frees_scratch

_SESSION_KEYS = ("reviewer_id", "started_at", "ended_at")


def _to_unix_micros(column: str) -> Column:
    return F.unix_micros(utc_instant(F.col(column)))


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("review_count", "five_stars")]


def _merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial sessions at most `gap_micros` apart into one row per session and product."""
    # Buckets are one gap wide, so partial sessions that start in the same bucket always merge.
    bucketed_df = partial_sessions.withColumn(
        "slot", F.floor(_to_unix_micros("started_at") / gap_micros)
    )
    buckets = bucketed_df.groupBy("reviewer_id", "slot").agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    reviewer_window = Window.partitionBy("reviewer_id").orderBy("slot")
    previous_end = F.max(_to_unix_micros("last")).over(
        reviewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("reviewer_id", "session")
    bounds = (
        buckets.withColumn(
            "after_pause", _to_unix_micros("first") - previous_end > gap_micros
        )
        .withColumn("session", F.count_if("after_pause").over(reviewer_window))
        .select(
            "reviewer_id",
            "slot",
            F.min("first").over(session_window).alias("started_at"),
            F.max("last").over(session_window).alias("ended_at"),
        )
    )
    sessionized_df = lookup_join(
        bucketed_df.drop("started_at", "ended_at"), bounds, ["reviewer_id", "slot"]
    )
    return sessionized_df.groupBy(*_SESSION_KEYS, "asin").agg(*_sum_aggregates())


def _aggregate_sessions(session_products: DataFrame) -> DataFrame:
    return session_products.groupBy(*_SESSION_KEYS).agg(
        *_sum_aggregates(), F.count("asin").alias("products")
    )


class ReviewerSessions(StreamJob):
    """Appends each session once the feed advances past its gap. Requires input in arrival order."""

    columns = ("received_at", "reviewer_id", "asin", "overall")

    def __init__(
        self, spark: SparkSession, job_dir: str, gap_minutes: int = 30
    ) -> None:
        super().__init__(spark, job_dir)
        self._pause_micros = gap_minutes * 60_000_000
        self._open = VersionedTable(spark, f"{job_dir}/open")
        self._finished = AppendOnlyTable(spark, f"{job_dir}/finished")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        partial_sessions = stream_df.filter(F.col("reviewer_id").isNotNull()).select(
            "reviewer_id",
            F.col("received_at").alias("started_at"),
            F.col("received_at").alias("ended_at"),
            "asin",
            F.lit(1).alias("review_count"),
            F.when(has_stars(5), 1).otherwise(0).alias("five_stars"),
        )
        return partial_sessions.writeStream.foreachBatch(self._advance)

    @frees_scratch
    def _advance(self, partial_sessions: DataFrame, batch_id: int) -> None:
        if self._open.holds(batch_id):
            return
        if self._open.exists():
            partial_sessions = partial_sessions.unionByName(self._open.read())
        sessions, metrics = materialize_with_metrics(
            _merge_sessions(partial_sessions, self._pause_micros),
            now=F.max(_to_unix_micros("ended_at")),
        )
        is_closed = _to_unix_micros("ended_at") + self._pause_micros < F.lit(
            metrics["now"]
        )
        closed_sessions = _aggregate_sessions(sessions.filter(is_closed)).withColumn(
            "batch", F.lit(batch_id)
        )
        self._finished.append(closed_sessions, batch_id)
        self._open.replace(sessions.filter(~is_closed), batch_id)

    def finished(self) -> DataFrame:
        """Return the closed sessions, which no later event can extend."""
        # Until a batch commits to the open-session table, the sessions it closed still appear there.
        return (
            self._finished.read()
            .filter(F.col("batch") < self._open.next_batch())
            .drop("batch")
        )

    def result(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        return self.finished().unionByName(_aggregate_sessions(self._open.read()))
