"""Readers for the raw input tables, stored as Parquet under one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.sources import schemas


@dataclass(frozen=True)
class RawTables:
    """Reads each table on access from `<folder>/<table>.parquet`, a file or directory."""

    spark: SparkSession
    folder: str

    @property
    def sales(self) -> DataFrame:
        """The uncleaned sales chart: one row per title and platform, in millions of units."""
        return self._read("game_sales", schemas.SALES)

    @property
    def revisions(self) -> DataFrame:
        """Sales chart revisions, each a full replacement row for a listing or its withdrawal."""
        return self._read("sales_revisions", schemas.REVISIONS)

    @property
    def games(self) -> DataFrame:
        """Game catalog records. Rows with the same id are duplicates; names are not unique."""
        return self._read("game_records", schemas.GAMES)

    @property
    def readings(self) -> DataFrame:
        """Popularity readings per game, type and time. Rows with the same id are duplicates."""
        return self._read("popularity_records", schemas.READINGS)

    @property
    def types(self) -> DataFrame:
        """Lookup table of popularity type names, one row per id."""
        return self._read("popularity_types", schemas.TYPES)

    @property
    def csv_lines(self) -> DataFrame:
        """Raw CSV lines from an archived sales chart delivery, including headers."""
        return self._read("sales_csv_lines", schemas.CSV_LINES)

    @property
    def api_pages(self) -> DataFrame:
        """Archived catalog API responses, each with its HTTP status and unparsed body."""
        return self._read("api_pages", schemas.API_PAGES)

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{self.folder}/{table}.parquet"
        )
