"""Gold layer: a star schema with a listing-level fact table and five dimensions."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, month, monthname, year

from playledger.functions import dates
from playledger.functions.text import classify
from playledger.operators.joins import lookup_join
from playledger.operators.keys import few_surrogate_keys, surrogate_keys
from playledger.operators.reshape import date_spine
from playledger.plans import tables
from playledger.plans.silver import MEASURES
from playledger.runtime import run_concurrently
from playledger.sources.schemas import SALES_MEASURES
from playledger.sources.warehouse import Table, Warehouse

# Platform codes by manufacturer and by category. The sales chart classifies the PSV as a console.
MANUFACTURERS = {
    "Nintendo": ("Wii", "NES", "SNES", "N64", "GC", "WiiU", "GB", "DS", "GBA", "3DS"),
    "Sony": ("PS", "PS2", "PS3", "PS4", "PSV", "PSP"),
    "Microsoft": ("X360", "XB", "XOne"),
    "Sega": ("GEN", "DC", "SAT", "SCD"),
}
PLATFORM_CATEGORIES = {
    "Handheld": ("GB", "DS", "GBA", "3DS", "PSP"),
    "Console": tuple(code for codes in MANUFACTURERS.values() for code in codes),
    "PC": ("PC",),
}


class DimensionLink(NamedTuple):
    """A dimension's foreign key in the fact table, its primary key and its member name column."""

    fact_key: str
    key: str
    member: str


DIMENSION_LINKS = {
    tables.DIM_GAME: DimensionLink("game_key", "game_key", "game_name"),
    tables.DIM_PLATFORM: DimensionLink("platform_key", "platform_key", "platform_name"),
    tables.DIM_GENRE: DimensionLink("genre_key", "genre_key", "genre_name"),
    tables.DIM_PUBLISHER: DimensionLink(
        "publisher_key", "publisher_key", "publisher_name"
    ),
    tables.DIM_DATE: DimensionLink("release_date_key", "date_key", "full_date"),
}

# Maps the text columns of silver sales to their gold column names.
MEMBER_COLUMN_RENAMES = {
    "name": "game_name",
    "platform": "platform_name",
    "genre": "genre_name",
    "publisher": "publisher_name",
}


def dim_date(metadata: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the earliest `release_date` to the latest."""
    date_col = "full_date"
    return date_spine(metadata, "release_date", date_col).select(
        dates.date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        dates.quarter_label(date_col).alias("quarter"),
        month(date_col).alias("month"),
        monthname(date_col).alias("month_name"),
        dates.year_month(date_col).alias("year_month"),
        dayofweek(date_col).alias("day_of_week"),
        dates.is_weekend(date_col).alias("is_weekend"),
        dates.decade_label(date_col).alias("decade"),
    )


def with_platform_attributes(
    rows: DataFrame,
    categories: Mapping[str, tuple[str, ...]] = PLATFORM_CATEGORIES,
    manufacturers: Mapping[str, tuple[str, ...]] = MANUFACTURERS,
) -> DataFrame:
    """Add the category and manufacturer of `platform_name`, using `Other` for unmapped codes."""
    return rows.withColumns(
        {
            "platform_category": classify("platform_name", categories, "Other"),
            "manufacturer": classify("platform_name", manufacturers, "Other"),
        }
    )


def dim_platform(sales: DataFrame) -> DataFrame:
    """Build the platform dimension with category and manufacturer, keeping any null member."""
    return with_platform_attributes(_assign_surrogate_keys(sales, tables.DIM_PLATFORM))


def dim_genre(sales: DataFrame) -> DataFrame:
    """Build the genre dimension from silver sales, keeping any null member."""
    return _assign_surrogate_keys(sales, tables.DIM_GENRE)


def dim_publisher(sales: DataFrame) -> DataFrame:
    """Build the publisher dimension from silver sales, keeping any null member."""
    return _assign_surrogate_keys(sales, tables.DIM_PUBLISHER)


def dim_game(sales: DataFrame) -> DataFrame:
    """Build the game dimension from silver sales, keeping null and titles not in the catalog."""
    return _assign_surrogate_keys(sales, tables.DIM_GAME)


def listings(sales: DataFrame) -> DataFrame:
    """Drop silver sales rows with a null dimension member and apply the gold column names."""
    return sales.dropna(subset=list(MEMBER_COLUMN_RENAMES)).withColumnsRenamed(
        MEMBER_COLUMN_RENAMES
    )


def fact_game_stats(
    sales: DataFrame, metadata: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build the fact table: keys and measures for each listing with an exact metadata name match.

    A title's rating and scores repeat on each of its listings, so they must never be summed.
    """
    # Metadata and dim_game share a join key, so joining them first saves a shuffle of the listings.
    titles = metadata.select(
        col("name").alias("game_name"),
        dates.date_key("release_date").alias("release_date_key"),
        *MEASURES,
    ).join(dimensions[tables.DIM_GAME], "game_name")
    facts = lookup_join(listings(sales), titles, ["game_name"])
    for table in (tables.DIM_PLATFORM, tables.DIM_GENRE, tables.DIM_PUBLISHER):
        facts = lookup_join(facts, dimensions[table], [DIMENSION_LINKS[table].member])
    return facts.select(
        *[link.fact_key for link in DIMENSION_LINKS.values()],
        *SALES_MEASURES,
        *MEASURES,
    )


def publish_star(warehouse: Warehouse, sales: DataFrame, metadata: DataFrame) -> None:
    """Rebuild the star schema from silver, publishing all six tables together as keys may change."""
    builders = {
        tables.DIM_GAME: partial(dim_game, sales),
        tables.DIM_PLATFORM: partial(dim_platform, sales),
        tables.DIM_GENRE: partial(dim_genre, sales),
        tables.DIM_PUBLISHER: partial(dim_publisher, sales),
        tables.DIM_DATE: partial(dim_date, metadata),
    }
    with warehouse.publishing() as stage:

        def stage_dimension(table: Table) -> tuple[Table, DataFrame]:
            return table, stage(table, builders[table]())

        dimensions = run_concurrently(
            warehouse.spark, *[partial(stage_dimension, table) for table in builders]
        )
        stage(tables.FACT, fact_game_stats(sales, metadata, dict(dimensions)))


def star_join(
    warehouse: Warehouse, dimensions: Iterable[Table] = tuple(DIMENSION_LINKS)
) -> DataFrame:
    """Join the stored fact table to the given dimensions to add their member names.

    The date dimension supplies `release_date` and is left-joined to keep undated facts.
    """
    facts = warehouse.read(tables.FACT)
    for table in dimensions:
        link = DIMENSION_LINKS[table]
        is_date_dim = table == tables.DIM_DATE
        members = warehouse.read(table).selectExpr(
            f"{link.key} AS {link.fact_key}",
            f"{link.member} AS {'release_date' if is_date_dim else link.member}",
        )
        facts = lookup_join(
            facts, members, [link.fact_key], "left" if is_date_dim else "inner"
        )
    return facts


def _assign_surrogate_keys(sales: DataFrame, table: Table) -> DataFrame:
    link = DIMENSION_LINKS[table]
    is_low_cardinality = table in (tables.DIM_PLATFORM, tables.DIM_GENRE)
    generate_keys = few_surrogate_keys if is_low_cardinality else surrogate_keys
    return generate_keys(
        sales.withColumnsRenamed(MEMBER_COLUMN_RENAMES), link.member, link.key
    )
