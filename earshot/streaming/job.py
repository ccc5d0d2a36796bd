"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.session import apply_required_settings


class StreamJob(ABC):
    """A restartable streaming job that stores its output and checkpoint under one ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_required_settings(spark)
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"6 hours"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


class MicroBatchJob(StreamJob):
    """A streaming job that writes each micro-batch to tables using ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark retries with the same rows and batch id."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that calls :meth:`apply` for each micro-batch."""
        return stream_df.writeStream.foreachBatch(self.apply)
