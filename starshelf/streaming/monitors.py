"""Streaming monitors that flag late-arriving reviews and outlier ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starshelf.analyses.products import rated_reviews
from starshelf.functions.dates import REPORT_YEARS, YearRange, utc_day
from starshelf.operators.joins import lookup_join
from starshelf.sources.tables import FEED_SCHEMA
from starshelf.sources.versioned import AppendOnlyTable, VersionedTable
from starshelf.streaming.base import StreamJob, frees_scratch


class LateReviews(StreamJob):
    """Counts events by review date and quarantines those that are late or undated.

    Lateness is based on each event's own arrival time. A watermark would make it depend on batch
    boundaries, and would drop late rows instead of retaining them.
    """

    columns = tuple(FEED_SCHEMA.names)

    def __init__(self, spark: SparkSession, job_dir: str, grace_days: int = 7) -> None:
        super().__init__(spark, job_dir)
        self._grace_days = grace_days
        self._days = VersionedTable(spark, f"{job_dir}/days")
        self._set_aside = AppendOnlyTable(spark, f"{job_dir}/set_aside")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        review_day = utc_day(
            F.col("unix_review_time"), YearRange(REPORT_YEARS.first, 9999)
        )
        delay = F.col("delay_days")
        timeliness = (
            F.when(delay > self._grace_days, "late")
            .when(delay >= 0, "on_time")
            .otherwise("undated")
        )
        classified_df = (
            stream_df.withColumn("review_day", review_day)
            .withColumn(
                "delay_days",
                F.datediff(F.col("received_at").cast("date"), "review_day"),
            )
            .withColumn("timeliness", timeliness)
        )
        return classified_df.writeStream.foreachBatch(self._record)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.holds(batch_id):
            return
        timeliness = F.col("timeliness")
        self._set_aside.append(batch_df.filter(timeliness != "on_time"), batch_id)

        counts = batch_df.filter(timeliness != "undated").select(
            "review_day",
            (timeliness == "on_time").cast("long").alias("on_time_reviews"),
            (timeliness == "late").cast("long").alias("late_reviews"),
            F.col("delay_days").alias("max_delay_days"),
        )
        if self._days.exists():
            counts = counts.unionByName(self._days.read())
        daily_stats = counts.groupBy("review_day").agg(
            F.sum("on_time_reviews").alias("on_time_reviews"),
            F.sum("late_reviews").alias("late_reviews"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        self._days.replace(daily_stats, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined events, whose `timeliness` is 'late' or 'undated'."""
        return self._set_aside.read()


class OutlierRatings(StreamJob):
    """Appends events whose rating is at least `min_gap` from the product's archive average."""

    columns = ("delivery_id", "reviewer_id", "asin", "overall")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        archive: DataFrame,
        min_reviews: int = 10,
        min_gap: float = 2.0,
    ) -> None:
        super().__init__(spark, job_dir)
        self._archive = archive
        self._min_reviews = min_reviews
        self._min_gap = min_gap
        self._ratings = VersionedTable(spark, f"{job_dir}/archive_ratings")
        self._outliers = AppendOnlyTable(spark, f"{job_dir}/outliers")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Store the averages on first start, so batches and restarts do not rescan the archive.
        if not self._ratings.exists():
            per_product = rated_reviews(self._archive).groupBy("asin")
            ratings = per_product.agg(
                F.count("*").alias("archive_reviews"),
                F.avg("overall").alias("archive_rating"),
            )
            self._ratings.replace(
                ratings.filter(F.col("archive_reviews") >= self._min_reviews)
            )
        return (
            rated_reviews(stream_df)
            .select(*self.columns)
            .writeStream.foreachBatch(self._flag)
        )

    @frees_scratch
    def _flag(self, batch_df: DataFrame, batch_id: int) -> None:
        # Semi-join on the batch's products first, so the full ratings table is only scanned.
        ratings = self._ratings.read().join(
            batch_df.select("asin").distinct(), "asin", "semi"
        )
        deviation = F.abs(F.col("overall") - F.col("archive_rating"))
        outliers = lookup_join(batch_df, ratings, ["asin"]).filter(
            deviation >= self._min_gap
        )
        output_df = outliers.select(*self.columns, "archive_reviews", "archive_rating")
        self._outliers.append(output_df, batch_id)

    def result(self) -> DataFrame:
        return self._outliers.read()
