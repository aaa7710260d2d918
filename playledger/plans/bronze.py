"""Bronze layer: ingest both sources into typed tables without applying business rules."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from playledger.plans import catalog, tables
from playledger.runtime import cached, staged
from playledger.sources import api_pages, csv_files, schemas
from playledger.sources.warehouse import Table, Warehouse

_ENDPOINT_TABLES = {
    "games": (tables.FETCHED_GAMES, tables.FAILED_GAME_PAGES),
    "popularity": (tables.FETCHED_READINGS, tables.FAILED_READING_PAGES),
}


def store_sales(warehouse: Warehouse, chart: DataFrame) -> DataFrame:
    """Overwrite bronze sales with an already typed sales chart."""
    with _reload_transaction(warehouse) as stage:
        stage(tables.BRONZE_SALES, chart)
    return warehouse.read(tables.BRONZE_SALES)


def load_sales(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite bronze sales with the chart's parsed CSV lines and quarantine malformed lines."""
    with cached(csv_files.parse_lines(lines, schemas.SALES)) as parsed:
        with _reload_transaction(warehouse) as stage:
            stage(tables.BRONZE_SALES, csv_files.accepted_rows(parsed, schemas.SALES))
            stage(tables.REJECTED_LINES, csv_files.rejected_lines(parsed))
    return warehouse.read(tables.BRONZE_SALES)


def load_endpoint(warehouse: Warehouse, pages: DataFrame, endpoint: str) -> DataFrame:
    """Overwrite the fetched records and failed pages for the `games` or `popularity` endpoint."""
    records_table, failures_table = _ENDPOINT_TABLES[endpoint]
    with cached(api_pages.parse_endpoint_pages(pages, endpoint)) as parsed:
        with warehouse.publishing() as stage:
            stage(records_table, api_pages.explode_page_records(parsed))
            stage(failures_table, api_pages.failed_pages(parsed))
    return warehouse.read(records_table)


def load_types(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite the popularity type lookup table with the latest API response."""
    return warehouse.replace(
        tables.FETCHED_TYPES, api_pages.latest_popularity_types(pages)
    )


def publish_metadata(warehouse: Warehouse, source: catalog.Catalog) -> DataFrame:
    """Rebuild bronze metadata for the titles in silver sales.

    `source` is treated as a full snapshot, so records merged into the previous catalog are cleared.
    """
    with warehouse.publishing() as stage:
        stage(
            tables.BRONZE_METADATA,
            build_title_metadata(warehouse.read(tables.SILVER_SALES), source),
        )
        _stage_truncate(warehouse, stage, tables.APPLIED_RECORDS)
    return warehouse.read(tables.BRONZE_METADATA)


def build_title_metadata(sales: DataFrame, source: catalog.Catalog) -> DataFrame:
    """Return the highest-priority catalog record and its scores for each title in `sales`.

    The result has a column for every popularity type with a reading for these records.
    """
    records = catalog.best_records_for_sales(source.games, sales)
    readings = catalog.prefilter_readings(source.readings, records)
    scores = staged(
        catalog.select_first_scores(catalog.score_readings(readings, source.types))
    )
    return catalog.with_all_scores(records, catalog.match_by_id(scores, records))


@contextmanager
def _reload_transaction(
    warehouse: Warehouse,
) -> Iterator[Callable[[Table, DataFrame], DataFrame]]:
    """Open a transaction that publishes a new sales chart and clears the old chart's revisions."""
    with warehouse.publishing() as stage:
        yield stage
        _stage_truncate(warehouse, stage, tables.APPLIED_REVISIONS)


def _stage_truncate(warehouse: Warehouse, stage: Callable, table: Table) -> None:
    if warehouse.exists(table):
        stage(table, warehouse.read(table).limit(0))
