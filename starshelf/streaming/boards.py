"""Streaming counts and leaderboards, republished after every micro-batch.

Running totals are kept in Spark's state store. The output depends only on those totals, so
republishing a batch after a restart is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starshelf.analyses.leaderboards import (
    ALL_TIME_TOP_K,
    CANDIDATE_POOL_SIZE,
    YEARLY_TOP_K,
    polarized_products,
    pool_members,
    top_rated_products,
)
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.ratings import STAR_COUNT_COLUMNS, has_stars, star_counts
from starshelf.operators.periods import fill_missing_years, with_year
from starshelf.operators.ranking import leaderboard_order, top_k
from starshelf.sources.scratch import materialize
from starshelf.sources.versioned import MergeOnReadTable, VersionedTable
from starshelf.streaming.base import StreamJob, frees_scratch


class _SnapshotJob(StreamJob):
    """A job that publishes its result by atomically overwriting a small table."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._published = VersionedTable(spark, f"{job_dir}/published")

    def result(self) -> DataFrame:
        return self._published.read()

    def _promote(
        self, updates: DataFrame, k: int, item_col: str, group_cols: Sequence[str]
    ) -> None:
        """Update the leaderboards from the items whose `review_count` changed.

        Counts only increase, so no other item can enter the top k and their state is not read.
        """
        order = leaderboard_order("review_count", item_col)
        leaderboard = top_k(updates, k, order, group_cols)
        if self._published.exists():
            candidates = leaderboard.unionByName(self._published.read()).repartition(
                *group_cols
            )
            counts = candidates.groupBy(*group_cols, item_col).agg(
                F.max("review_count").alias("review_count")
            )
            leaderboard = top_k(counts, k, order, group_cols)
        # Unlike `coalesce`, this keeps the ranking parallel and moves only its output to one task.
        self._published.replace(leaderboard.repartition(1))


class YearlyReviewCounts(_SnapshotJob):
    """Counts events per review year. No watermark is used, as reviews may arrive years late."""

    columns = ("review_time",)

    def __init__(
        self, spark: SparkSession, job_dir: str, years: YearRange = REPORT_YEARS
    ) -> None:
        super().__init__(spark, job_dir)
        self._years = years

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        per_year = with_year(stream_df, self._years).groupBy("year")
        counts = per_year.agg(F.count("*").alias("review_count"))
        return counts.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, counts: DataFrame, _batch_id: int) -> None:
        self._published.replace(
            fill_missing_years(counts, ["review_count"], self._years)
        )


class YearlyLeaderboards(_SnapshotJob):
    """Ranks each year's top reviewers, and top products by total, five- and one-star reviews."""

    columns = ("reviewer_id", "asin", "overall", "review_time")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        k: int = YEARLY_TOP_K,
        years: YearRange = REPORT_YEARS,
    ) -> None:
        super().__init__(spark, job_dir)
        self._k = k
        self._years = years

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        rating_category = F.when(has_stars(5), "five_star").when(
            has_stars(1), "one_star"
        )
        entries = F.stack(
            F.lit(3),
            *(F.lit("reviewers"), "reviewer_id"),
            *(F.lit("products"), "asin"),
            *(rating_category, "asin"),
        )
        counts = (
            with_year(stream_df, self._years)
            .select("year", entries.alias("board", "item_id"))
            .filter(F.col("board").isNotNull())
            .groupBy("board", "year", "item_id")
            .agg(F.count("*").alias("review_count"))
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._publish)

    @frees_scratch
    def _publish(self, updates: DataFrame, _batch_id: int) -> None:
        self._promote(updates, self._k, "item_id", ["board", "year"])


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "asin").agg(
        F.sum("review_count").alias("review_count")
    )


class TrendingProducts(_SnapshotJob):
    """Ranks products by event count over sliding windows of `days` days, starting each midnight.

    Open windows are also published. Daily counts are kept in a table instead of the state store,
    so there is no watermark: an event counts in all its windows, however late it arrives.
    """

    columns = ("received_at", "asin")

    def __init__(
        self, spark: SparkSession, job_dir: str, k: int = 5, days: int = 7
    ) -> None:
        super().__init__(spark, job_dir)
        self._k = k
        self._days = days
        self._daily = MergeOnReadTable(
            spark, f"{job_dir}/daily", ["day", "asin"], _sum_daily_counts
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        day = F.unix_date(F.col("received_at").cast("date")).alias("day")
        events = stream_df.select(day, "asin", F.lit(1).alias("review_count")).dropna()
        return events.writeStream.foreachBatch(self._publish)

    @frees_scratch
    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._daily.merge(_sum_daily_counts(batch_df), batch_id)
        # A batch covers few distinct dates, so read only the counts in the affected windows.
        days = batch_df.select("day").distinct().collect()
        offsets = range(self._days)
        window_starts = {row["day"] - offset for row in days for offset in offsets}
        window_days = {start + offset for start in window_starts for offset in offsets}
        day = F.col("day")
        counts = self._daily.read().filter(day.isin(window_days))
        counts = counts.join(batch_df.select("asin").distinct(), "asin", "semi")
        window_counts = (
            counts.withColumn("start", F.explode(F.sequence(day - offsets[-1], day)))
            .filter(F.col("start").isin(window_starts))
            .groupBy(F.date_from_unix_date("start").alias("window_start"), "asin")
            .agg(F.sum("review_count").alias("review_count"))
        )
        self._promote(window_counts, self._k, "asin", ["window_start"])


class TopRatedProducts(_SnapshotJob):
    """Maintains the all-time leaderboard of top-rated products.

    Each batch ranks only its updated products against the candidate pools. If negative ratings
    lower a pool member's total, any product may move up, so all products are ranked again.
    """

    columns = ("asin", "overall")
    _TOTALS = ("asin", "review_numbers", "total_points")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        k: int = ALL_TIME_TOP_K,
        pool: int = CANDIDATE_POOL_SIZE,
    ) -> None:
        super().__init__(spark, job_dir)
        self._k = k
        self._pool = pool
        self._members = VersionedTable(spark, f"{job_dir}/pools")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals = (
            stream_df.groupBy("asin")
            .agg(F.count("*"), F.sum("overall"))
            .toDF(*self._TOTALS)
        )
        return totals.writeStream.outputMode("update").foreachBatch(self._publish)

    @frees_scratch
    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        candidates = materialize(updates)
        if self._members.exists():
            latest = F.max(F.struct("review_numbers", "total_points")).alias("latest")
            versions = candidates.union(self._rivals(candidates, batch_id))
            candidates = versions.groupBy("asin").agg(latest).select("asin", "latest.*")
        self._members.replace(
            pool_members(candidates, self._pool).select(*self._TOTALS)
        )
        self._published.replace(
            top_rated_products(self._members.read(), self._k, pool=self._pool)
        )

    def _rivals(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return pre-batch totals for products that could qualify for a pool without an update."""
        members = self._members.read()
        same_product = updates["asin"].eqNullSafe(members["asin"])
        total_decreased = same_product & (
            updates["total_points"] < members["total_points"]
        )
        if updates.join(F.broadcast(members), total_decreased, "semi").isEmpty():
            return members
        state = self.spark.read.load(
            self.progress_dir, "statestore", batchId=batch_id - 1
        )
        return state.select("key.*", "value.*").toDF(*self._TOTALS)


def _get_current_controversial_products(versions: DataFrame) -> DataFrame:
    # Counts only increase, so the maximum is the latest value.
    latest = versions.groupBy("asin").agg(
        *(F.max(name).alias(name) for name in STAR_COUNT_COLUMNS)
    )
    return polarized_products(latest)


class ControversialProducts(StreamJob):
    """Maintains a table of currently controversial products.

    Each batch merges the updated counts into the table, upserting products that qualify and
    deleting those that no longer do.
    """

    columns = ("asin", "overall")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._products = MergeOnReadTable(
            spark, f"{job_dir}/published", ["asin"], _get_current_controversial_products
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts = (
            stream_df.filter(F.col("asin").isNotNull())
            .groupBy("asin")
            .agg(*star_counts())
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, updates: DataFrame, _batch_id: int) -> None:
        # A product with fewer than two five-star or two one-star ratings was never in the table.
        self._products.merge(updates.filter(F.least("five_stars", "one_stars") >= 2))

    def result(self) -> DataFrame:
        return self._products.read()
