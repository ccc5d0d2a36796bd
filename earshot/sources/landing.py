"""Landing folders for raw records, readable as a batch or a stream."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from earshot.schema import POLLS, Table

Reader = DataFrameReader | DataStreamReader

RAW_LINE = "_raw_line"
# By default a stream ignores files over a week older than the newest. This value effectively disables maxFileAge.
NO_AGE_LIMIT = "3650000d"
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class LandingFolder:
    """A folder of JSON Lines or Parquet files with the schema of ``table``.

    Files must be written atomically and never modified, but may have any modification time. A malformed JSON
    line yields a row of nulls.
    """

    spark: SparkSession
    path: str
    table: Table
    file_format: Literal["json", "parquet"] = "json"

    def land(self, df: DataFrame) -> None:
        """Append rows to the folder as new files."""
        options = JSON_WRITE_OPTIONS if self.file_format == "json" else {}
        df.select(*self.table.columns).write.save(
            self.path, self.file_format, mode="append", **options
        )

    def read(self) -> DataFrame:
        """Read all landed records as a batch."""
        return self._load(self.spark.read)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream records in file arrival order, optionally limiting the micro-batch size."""
        rate_limit = (
            {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
        )
        return self._load(
            self.spark.readStream.options(maxFileAge=NO_AGE_LIMIT, **rate_limit)
        )

    def _load(self, reader: Reader) -> DataFrame:
        return reader.load(self.path, self.file_format, self.table.ddl)


class PollFolder(LandingFolder):
    """A landing folder of history service responses, one JSON record per line.

    Records that are malformed or have no id are preserved. Each gets a negative id hashed from its content,
    a null listener id and its text as the body, so that the load quarantines it exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, POLLS)

    def _load(self, reader: Reader) -> DataFrame:
        records = reader.json(
            self.path,
            f"{POLLS.ddl}, {RAW_LINE} string",
            columnNameOfCorruptRecord=RAW_LINE,
        )
        is_valid = col(RAW_LINE).isNull() & col("poll_id").isNotNull()
        fallback_id = xxhash64(RAW_LINE, *POLLS.columns).bitwiseOR(lit(-(2**63)))
        return records.select(
            when(is_valid, col("poll_id")).otherwise(fallback_id).alias("poll_id"),
            when(is_valid, col("listener_id")).alias("listener_id"),
            "fetched_at",
            coalesce(RAW_LINE, "body").alias("body"),
        )


class ResponseFolder(LandingFolder):
    """Responses of the history service as they were sent, one per file under ``listener_id=<n>/``.

    A file's modification time stands for the fetch time, and a hash of its path for the poll's id.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, POLLS)

    def _load(self, reader: Reader) -> DataFrame:
        responses = reader.schema("body string, listener_id bigint").text(
            self.path, wholetext=True
        )
        return responses.select(
            xxhash64("_metadata.file_path").alias("poll_id"),
            "listener_id",
            col("_metadata.file_modification_time").alias("fetched_at"),
            "body",
        )
