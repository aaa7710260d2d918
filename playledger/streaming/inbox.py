"""Registry of named streaming jobs that read from a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playledger.sources import csv_files, schemas
from playledger.streaming import popularity, sales
from playledger.streaming.runner import file_stream_reader

# Maps each source's subdirectory to its schema and file format. CSV files go in `chart`.
SOURCES = {
    "game_sales": (schemas.SALES, "parquet"),
    "sales_revisions": (schemas.REVISIONS, "parquet"),
    "game_records": (schemas.GAMES, "parquet"),
    "popularity_records": (schemas.READINGS, "parquet"),
    "api_pages": (schemas.API_PAGES, "json"),
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory with a subdirectory per source. `batch_bytes` limits micro-batch size."""

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def stream(self, source: str) -> DataFrame:
        """Read one of `SOURCES` as a streaming DataFrame."""
        return self._load(file_stream_reader(self.spark, self.batch_bytes), source)

    def snapshot(self, source: str) -> DataFrame:
        """Read the files currently available for one of `SOURCES` as a static DataFrame."""
        return self._load(self.spark.read, source)

    def chart_lines(self) -> DataFrame:
        """Read the sales chart CSV files as a stream of raw lines."""
        reader = file_stream_reader(self.spark, self.batch_bytes)
        return csv_files.read_lines(reader, f"{self.folder}/chart")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, source: str
    ) -> DataFrame:
        schema, file_format = SOURCES[source]
        return reader.load(
            f"{self.folder}/{source}", file_format, schemas.to_ddl(schema)
        )


STREAMS = {
    "silver_sales": lambda inbox, target: sales.silver_sales(
        inbox.chart_lines(), target
    ),
    "sales_by_genre": lambda inbox, target: sales.sales_by_genre(
        inbox.stream("game_sales"), inbox.snapshot("game_records"), target
    ),
    "late_metadata": lambda inbox, target: sales.late_metadata(
        inbox.stream("game_sales"), inbox.stream("game_records"), target
    ),
    "revised_publisher_totals": lambda inbox, target: sales.revised_publisher_totals(
        inbox.stream("sales_revisions"), target
    ),
    "popularity_ingest": lambda inbox, target: popularity.ingest(
        inbox.stream("api_pages"), target
    ),
    "popularity_daily": lambda inbox, target: popularity.daily_stats(
        inbox.stream("popularity_records"), target
    ),
    "latest_popularity": lambda inbox, target: popularity.latest_scores(
        inbox.stream("popularity_records"), target
    ),
}
