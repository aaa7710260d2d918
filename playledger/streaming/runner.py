"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
# Values set on the session override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = Lock()


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a reader for files of any age, optionally limited to `batch_bytes` per trigger.

    By default Spark would skip a late file whose modification time is over a week old.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the result.

    The checkpoint is stored under `folder` with the tables, so a job using the same folder resumes.
    """

    changes: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if omitted.

        `partitions` overrides the session's shuffle partition count. The state partition count is
        fixed on the first start, so choose it for the expected state size.
        """
        spark = self.changes.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _temporary_settings(spark, settings):
            return (
                self.changes.writeStream.outputMode("update")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/progress")
            )

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
