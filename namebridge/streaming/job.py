"""Base class for streaming jobs. Each job keeps its checkpoint and the tables it maintains in one directory.

After a restart, Spark replays an unfinished micro-batch with the same rows and batch id. Tables track the
last batch they merged, so every row is applied exactly once no matter how often the job is restarted.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from namebridge.plans.staging import scratch
from namebridge.sources.merged_table import Fold, MergedTable

BATCH_RETENTION_CONFIG_KEY = "spark.sql.streaming.minBatchesToRetain"


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, e.g. '1 minute'. If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._process_and_tidy)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it is passed to ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed micro-batch."""

    def table(
        self, name: str, fold: Fold | None = None, order_by: str | None = None
    ) -> MergedTable:
        """Return one of the job's tables. It retains superseded parts for as many batches as Spark retains state."""
        batches_to_retain = int(self.spark.conf.get(BATCH_RETENTION_CONFIG_KEY))
        return MergedTable(
            self.spark, f"{self.folder}/{name}", fold, order_by, batches_to_retain
        )

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark):
            self.process(batch_df, batch_id)
