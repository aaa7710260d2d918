"""Sales trend reports. Release dates come from the catalog; facts without one are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, struct, year

from playledger.functions import dates
from playledger.functions.numbers import percentage
from playledger.functions.statistics import share_of_total
from playledger.functions.text import franchise_name
from playledger.plans.gold import with_platform_attributes

_HAS_RELEASE_DATE = "release_date IS NOT NULL"


def genre_year_trend(facts: DataFrame) -> DataFrame:
    """Compute sales, YoY growth, running total and annual share by genre and release year."""
    genre_window = Window.partitionBy("genre_name").orderBy("release_year")
    prev_year_sales = F.sum("total_sales").over(genre_window.rangeBetween(-1, -1))
    return (
        facts.where(_HAS_RELEASE_DATE)
        .groupBy("genre_name", year("release_date").alias("release_year"))
        .agg(F.sum("global_sales").alias("total_sales"))
        .withColumns(
            {
                "growth_pct": percentage(
                    col("total_sales") - prev_year_sales, prev_year_sales
                ),
                "running_sales": F.sum("total_sales").over(genre_window),
                "year_share": share_of_total("total_sales", "release_year"),
            }
        )
    )


def manufacturer_decade_share(facts: DataFrame) -> DataFrame:
    """Compute each decade's unit sales and shares by manufacturer and platform category."""
    decade = dates.decade_label("release_date").alias("decade")
    return (
        with_platform_attributes(facts.where(_HAS_RELEASE_DATE))
        .groupBy(decade, "manufacturer", "platform_category")
        .agg(count("*").alias("fact_count"), F.sum("global_sales").alias("total_sales"))
        .withColumn("decade_share", share_of_total("total_sales", "decade"))
    )


def release_timing(facts: DataFrame) -> DataFrame:
    """Compute mean sales by genre, release month and weekend flag, with the ratio to genre mean."""
    genre_window = Window.partitionBy("genre_name")
    mean_sales = expr("units / fact_count")
    genre_mean = F.sum("units").over(genre_window) / F.sum("fact_count").over(
        genre_window
    )
    return (
        facts.where(_HAS_RELEASE_DATE)
        .groupBy(
            "genre_name",
            month("release_date").alias("release_month"),
            dates.is_weekend("release_date").alias("is_weekend"),
        )
        .agg(count("*").alias("fact_count"), expr("sum(double(global_sales)) AS units"))
        .withColumns({"mean_sales": mean_sales, "genre_index": mean_sales / genre_mean})
        .drop("units")
    )


def franchise_sales(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales per multi-title franchise, with its latest-to-first sales ratio."""
    title_struct = struct("first_year", "name", "units")
    return (
        sales.where("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.min("sales_year").alias("first_year"),
            F.sum("global_sales").alias("units"),
        )
        .groupBy(franchise_name("name").alias("franchise"))
        .agg(
            count("*").alias("entry_count"),
            F.sum("units").alias("total_sales"),
            F.min(title_struct).alias("first"),
            F.max(title_struct).alias("latest"),
        )
        .where("entry_count >= 2")
        .selectExpr(
            "franchise",
            "entry_count",
            "total_sales",
            "first.name AS first_title",
            "latest.name AS latest_title",
            "latest.units / first.units AS latest_to_first",
        )
    )
