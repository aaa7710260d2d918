"""Rebuild the whole warehouse, from its inputs to the scorecard view.

A refresh can be interrupted at any point. Rerunning it with its logged `run_id` skips the steps
already published; without one, everything is rebuilt. Either way the result is the same.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from playledger.operators.expectations import expect_all_or_fail
from playledger.plans import bronze, catalog, gold, silver, tables
from playledger.plans.catalog import Catalog
from playledger.plans.scorecard import publish_scorecard
from playledger.plans.silver import CleaningConfig
from playledger.runtime import run_concurrently, staged
from playledger.sources import api_pages, csv_files
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def refresh_from_files(
    warehouse: Warehouse,
    sales_folder: str,
    pages_folder: str,
    run_id: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Refresh from sales CSV files and landed catalog API pages, and return the scorecard.

    Malformed lines and failed pages are skipped and recorded in separate bronze tables.
    """
    run = warehouse.for_run(run_id)
    lines = csv_files.read_lines(run.spark.read, sales_folder)
    pages = api_pages.read_pages(run.spark, pages_folder)
    _, *catalog_tables = run_concurrently(
        run.spark,
        lambda: _publish_once(run, tables.BRONZE_SALES, bronze.load_sales, lines),
        lambda: _publish_once(
            run, tables.FETCHED_GAMES, bronze.load_endpoint, pages, "games"
        ),
        lambda: _publish_once(
            run, tables.FETCHED_READINGS, bronze.load_endpoint, pages, "popularity"
        ),
        lambda: _publish_once(run, tables.FETCHED_TYPES, bronze.load_types, pages),
    )
    return refresh_from_bronze(
        warehouse, Catalog(*catalog_tables), run.run_id, cleaning
    )


def refresh_from_responses(
    warehouse: Warehouse,
    sales_folder: str,
    json_folder: str,
    run_id: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Refresh from CSV files and JSON response bodies in `games/`, `popularity/` and `types/`."""
    run = warehouse.for_run(run_id)

    def read_records(endpoint: str) -> DataFrame:
        schema = api_pages.RECORD_SCHEMAS[endpoint]
        records = api_pages.read_json_records(
            run.spark, f"{json_folder}/{endpoint}", schema
        )
        return records.withColumnRenamed("value", "metric_value")

    source = Catalog(
        read_records("games"),
        read_records("popularity"),
        read_records("types").distinct(),
    )
    lines = csv_files.read_lines(run.spark.read, sales_folder)
    _publish_once(run, tables.BRONZE_SALES, bronze.load_sales, lines)
    return refresh_from_bronze(warehouse, source, run.run_id, cleaning)


def refresh_from_tables(
    warehouse: Warehouse,
    raw: RawTables,
    run_id: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Refresh from typed raw tables and return the scorecard."""
    return _build_gold(
        warehouse.for_run(refresh_up_to_silver(warehouse, raw, run_id, cleaning))
    )


def refresh_from_bronze(
    warehouse: Warehouse,
    source: Catalog,
    run_id: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Refresh from the stored bronze sales table, e.g. after a merge, and return the scorecard."""
    run = warehouse.for_run(run_id)
    _build_silver(run, source, cleaning)
    return _build_gold(run)


def refresh_up_to_silver(
    warehouse: Warehouse,
    raw: RawTables,
    run_id: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> str:
    """Refresh bronze and silver from typed raw tables and return the run id for resuming."""
    run = warehouse.for_run(run_id)
    _publish_once(run, tables.BRONZE_SALES, bronze.store_sales, raw.sales)
    _build_silver(run, Catalog.of(raw), cleaning)
    return run.run_id


def refresh_gold_only(warehouse: Warehouse, raw: RawTables) -> None:
    """Publish the same validated star schema as a full refresh, without publishing bronze or silver."""
    sales = silver.clean_sales(raw.sales)

    def build_validated_metadata() -> DataFrame:
        metadata = silver.clean_metadata(
            catalog.build_core_metadata(Catalog.of(raw), sales)
        )
        return expect_all_or_fail(staged(metadata), silver.METADATA_RULES)

    inputs = run_concurrently(
        warehouse.spark, lambda: staged(sales), build_validated_metadata
    )
    gold.publish_star(warehouse, *inputs)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return core table and scorecard row counts, with total units for silver sales and facts."""
    for table in tables.CORE:
        warehouse.attach(table)

    def summarize_table(table: Table) -> DataFrame:
        label = table.name if table.layer == "gold" else f"{table.layer}_{table.name}"
        has_unit_sales = table in (tables.SILVER_SALES, tables.FACT)
        return warehouse.spark.table(warehouse.identifier(table)).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{label}' AS table_name",
            "count(*) AS row_count",
            f"bigint({'coalesce(sum(global_sales), 0)' if has_unit_sales else 'NULL'}) AS global_units",
        )

    return reduce(
        DataFrame.union, map(summarize_table, (*tables.CORE, tables.SCORECARD))
    )


def _build_silver(
    warehouse: Warehouse, source: Catalog, cleaning: CleaningConfig
) -> None:
    """Publish silver sales, then metadata, since the sales determine which titles are looked up."""
    bronze_sales = warehouse.read(tables.BRONZE_SALES)
    _publish_once(
        warehouse, tables.SILVER_SALES, silver.publish_sales, bronze_sales, cleaning
    )
    metadata = _publish_once(
        warehouse, tables.BRONZE_METADATA, bronze.publish_metadata, source
    )
    _publish_once(warehouse, tables.SILVER_METADATA, silver.publish_metadata, metadata)


def _build_gold(warehouse: Warehouse) -> DataFrame:
    sales, metadata = map(warehouse.read, (tables.SILVER_SALES, tables.SILVER_METADATA))
    _publish_once(warehouse, tables.FACT, gold.publish_star, sales, metadata)
    return publish_scorecard(warehouse)


def _publish_once(
    warehouse: Warehouse, table: Table, publish: Callable, *inputs: object
) -> DataFrame:
    """Call `publish` unless this run has already published the table, then return the table."""
    if warehouse.written_by_this_run(table):
        log.info("Run %s has already published %s", warehouse.run_id, table.folder)
    else:
        log.info("Run %s is publishing %s", warehouse.run_id, table.folder)
        publish(warehouse, *inputs)
    return warehouse.read(table)
