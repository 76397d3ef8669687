"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starshelf.session import default_settings
from starshelf.sources.scratch import short_lived_scratch
from starshelf.sources.tables import FEED_SCHEMA

# State grows with the number of products, reviewers or reviews, so it is stored off-heap. No job
# emits rows when a watermark advances, so no-data micro-batches would only republish results.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 16 * 2**30}


def frees_scratch(handle_batch: Callable[..., None]) -> Callable[..., None]:
    """Wrap a batch handler to delete its scratch data, so it does not accumulate across batches."""

    @wraps(handle_batch)
    def wrapper(job: "StreamJob", batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(job.spark):
            handle_batch(job, batch_df, batch_id)

    return wrapper


class StreamJob(ABC):
    """A restartable, exactly-once job that stores its checkpoint and output under `job_dir`."""

    # Input columns that the job reads from the feed.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.job_dir = job_dir
        self.progress_dir = f"{job_dir}/progress"

    def watch(self, input_dir: str, **options: Any) -> DataFrame:
        """Return a stream of review events from the Parquet files arriving in `input_dir`."""
        schema = StructType([FEED_SCHEMA[name] for name in self.columns])
        reader = self.spark.readStream.options(**(options or FILE_SOURCE_OPTIONS))
        return reader.schema(schema).parquet(input_dir)

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job on a stream from any source, with an optional Spark trigger."""
        writer = self._writer(stream_df).option("checkpointLocation", self.progress_dir)
        with default_settings(self.spark, STREAM_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files added to `input_dir` since the last run, then stop."""
        self.start(self.watch(input_dir), availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""
