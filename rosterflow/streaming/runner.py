"""Helpers for reading a folder as a file stream and processing it with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rosterflow.schemas import TABLE_SCHEMAS
from rosterflow.session import temporary_settings
from rosterflow.sources.keyed_table import BatchId

# These jobs have no watermark, so their state is unbounded. Use RocksDB to keep it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamConfig:
    """Settings for a file stream: its source folder and the checkpoint that tracks processed files.

    With a trigger ``interval`` such as ``"30 seconds"`` the job keeps running. Otherwise it processes the available
    files and stops. ``state_partitions`` is fixed on the first run, so size it for the expected state. It defaults to
    the session's number of shuffle partitions.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def read_log(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream incoming Parquet files with the table's declared schema."""
        return self.reader(spark).schema(TABLE_SCHEMAS[table_name]).parquet(self.folder)

    def read_paths(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each incoming file without reading its contents."""
        reader = self.reader(spark).schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            reader.option("recursiveFileLookup", "true")
            .load(self.folder, "binaryFile")
            .select("path")
        )

    def start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, BatchId], object]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with the new and updated rows of each micro-batch.

        On restart, an unfinished batch is replayed with the same ``BatchId``.
        """

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, BatchId(query_id, batch_no))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with temporary_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()
