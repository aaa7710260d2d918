"""Build facts directly from the raw tables, for jobs that don't need a materialised star schema.

These functions return the same rows as `gold.star_join`, with member names instead of surrogate
keys, and each computes only what its columns require. Every report accepts either source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playledger.functions.dates import epoch_to_date
from playledger.operators.joins import semi_join, lookup_join
from playledger.plans import catalog, gold, silver
from playledger.sources.raw import RawTables


def filter_to_catalog(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the listings whose `game_name` has an exact match in the catalog."""
    return semi_join(listings, games.selectExpr("name AS game_name"), "game_name")


def sales_facts(raw: RawTables) -> DataFrame:
    """Build facts with dimension members and sales, plus the chart's `id` and `sales_year`."""
    return filter_to_catalog(gold.listings(silver.clean_sales(raw.sales)), raw.games)


def catalog_titles(games: DataFrame) -> DataFrame:
    """Return each `game_name` with the `release_date` and `rating` of its highest-priority record."""
    return catalog.select_best_records(games.drop("total_rating_count")).select(
        col("name").alias("game_name"),
        epoch_to_date("first_release_date").alias("release_date"),
        expr(catalog.RATING_OR_ZERO).alias("rating"),
    )


def dated_facts(raw: RawTables) -> DataFrame:
    """Return `sales_facts` with `release_date` (null if unknown) and `rating` (0 if unrated)."""
    listings = gold.listings(silver.clean_sales(raw.sales))
    return lookup_join(listings, catalog_titles(raw.games), ["game_name"])


def scored_facts(raw: RawTables) -> DataFrame:
    """Return `dated_facts` with the rating count and the three popularity scores."""
    sales = silver.clean_sales(raw.sales)
    metadata = catalog.build_core_metadata(catalog.Catalog.of(raw), sales)
    titles = silver.clean_metadata(metadata).selectExpr(
        "name AS game_name", "release_date", *silver.MEASURES
    )
    return lookup_join(gold.listings(sales), titles, ["game_name"])
