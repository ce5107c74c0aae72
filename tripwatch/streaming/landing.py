"""Streaming source for Parquet files that arrive in a landing directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

# By default Spark ignores files over a week older than the newest, such as a restored backlog.
_MAX_FILE_AGE = "36500d"
_LISTING_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"


@dataclass(frozen=True)
class Landing:
    """A job's landing ``folder`` and the ``checkpoint`` that tracks its processed files.

    Without a ``poll_interval``, the job processes the available files and exits, which suits a
    scheduler. With one, such as ``"5 minutes"``, it keeps polling until it is stopped.

    The checkpoint is tied to the job's output: to reprocess everything, use new locations for both.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame of the rows in new files."""
        return self._reader(spark).schema(schema).parquet(self.folder)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of new file paths, without opening the files."""
        reader = self._reader(spark).format("binaryFile").schema(_LISTING_SCHEMA)
        return reader.load(self.folder).select("path")

    def pending(self, name: str) -> str:
        """Return the batch staging directory for the named output."""
        return f"{self.checkpoint}/pending/{name}"

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query and block until it terminates."""
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
