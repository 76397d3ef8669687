"""Streaming jobs that ingest reviews from JSON Lines files and deduplicate the review feed."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starshelf.plans.report import REPORT_COLUMNS
from starshelf.sources.json_lines import reviews_from_lines
from starshelf.sources.tables import REVIEW_SCHEMA
from starshelf.sources.versioned import AppendOnlyTable
from starshelf.streaming.base import FILE_SOURCE_OPTIONS, StreamJob


class JsonIngest(StreamJob):
    """Appends each JSON Lines file exactly once to a reviews table with only the report columns."""

    columns = ("raw_line",)

    def watch(self, input_dir: str, **options: Any) -> DataFrame:
        """Return a stream of raw lines from the JSON Lines files arriving in `input_dir`."""
        reader = self.spark.readStream.options(**(options or FILE_SOURCE_OPTIONS))
        return reader.text(input_dir, lineSep="\n").toDF(*self.columns)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reviews = reviews_from_lines(stream_df, REPORT_COLUMNS)
        return reviews.writeStream.format("parquet").option(
            "path", f"{self.job_dir}/reviews"
        )

    def result(self) -> DataFrame:
        schema = StructType([REVIEW_SCHEMA[name] for name in REPORT_COLUMNS])
        return self.spark.read.schema(schema).parquet(f"{self.job_dir}/reviews")


class DropRedeliveries(StreamJob):
    """Deduplicates reviews, keeping only the first delivery however late duplicates arrive.

    Uses an aggregation because `dropDuplicates` would keep an arbitrary duplicate within a batch,
    and would shuffle all duplicates of a review to the same task.
    """

    _IDENTITY = ("reviewer_id", "asin", "unix_review_time", "overall")
    columns = ("delivery_id", "received_at", *_IDENTITY)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._reviews = AppendOnlyTable(spark, f"{job_dir}/reviews")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a streaming query this is the micro-batch timestamp, checkpointed and reused on retry.
        timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
        reviews = timestamped_df.groupBy(*self._IDENTITY).agg(
            F.min(F.struct("received_at", "delivery_id", "overall")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return reviews.writeStream.outputMode("update").foreachBatch(self._append)

    def _append(self, reviews: DataFrame, batch_id: int) -> None:
        new_reviews = reviews.filter("is_new").select(
            "first.delivery_id",
            "reviewer_id",
            "asin",
            "unix_review_time",
            "first.overall",
        )
        # Spark updates state only when a batch is evaluated, so force it even if already committed.
        if self._reviews.holds(batch_id):
            reviews.write.format("noop").mode("append").save()
        self._reviews.append(new_reviews, batch_id)

    def result(self) -> DataFrame:
        return self._reviews.read()
