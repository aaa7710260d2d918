"""Jobs that run an initial load from a directory of raw tables, then apply its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr

from playledger.changes import game_records, revisions, star
from playledger.operators.joins import lookup_join
from playledger.plans import bronze, gold, refresh, silver, tables
from playledger.plans.catalog import Catalog
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse


def sales_upsert(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load bronze sales, then merge revisions that update, insert or delete listings."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    bronze.store_sales(target, raw.sales)
    return revisions.merge_revisions(target, raw.revisions)


def fact_change_set(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the change set of fact rows inserted and deleted by the sales revisions."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    changes = revisions.fact_changes(raw.sales, raw.revisions, raw.games)
    return target.replace(tables.FACT_CHANGES, changes)


def dim_game_incremental(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the game dimension, add new million sellers, and return the keys before and after."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    initial_dim = target.replace(
        tables.DIM_GAME, gold.dim_game(silver.clean_sales(raw.sales))
    )
    initial_keys = initial_dim.selectExpr(
        "game_name AS first_name", "game_key AS first_key"
    )
    return (
        revisions.extend_dim_game(target, raw.revisions)
        .join(initial_keys, expr("game_name <=> first_name"), "left")
        .selectExpr("game_name", "first_key IS NULL AS is_new", "first_key", "game_key")
    )


def publisher_history(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write each listing's SCD Type 2 publisher history, built from the revisions."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    return target.replace(
        tables.PUBLISHER_HISTORY, revisions.publisher_history(raw.revisions)
    )


def game_records_upsert(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the catalog, then upsert the latest fetched version of each record."""
    raw = RawTables(spark, raw_dir)
    target = target or Warehouse.scratch(spark)
    target.replace(tables.GAME_RECORDS, raw.games.distinct())
    return game_records.merge_pages(target, raw.api_pages).drop("version")


def refresh_incremental(
    spark: SparkSession, raw_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the warehouse, then propagate revisions and fetched records to the scorecard.

    Each row also includes its game and publisher keys. The `first_*` columns hold the keys from
    before the update: identical for existing dimension members, null for new ones.
    """
    raw, target = RawTables(spark, raw_dir), target or Warehouse.scratch(spark)
    refresh.refresh_from_tables(target, raw)
    initial_dims = {
        table: target.read(table) for table in (tables.DIM_GAME, tables.DIM_PUBLISHER)
    }
    scorecard = star.merge_into_star(
        target, raw.revisions, Catalog.of(raw), pages=raw.api_pages
    )
    columns = scorecard.columns
    for prefix, read_dim in (("", target.read), ("first_", initial_dims.get)):
        for table in initial_dims:
            _, key, member = gold.DIMENSION_LINKS[table]
            key_lookup = read_dim(table).selectExpr(member, f"{key} AS {prefix}{key}")
            scorecard = lookup_join(scorecard, key_lookup, [member], "left")
            columns = [*columns, prefix + key]
    return scorecard.select(*columns).orderBy(desc_nulls_last("quality_gap"))
