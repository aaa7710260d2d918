"""Platform reports: average sales, reach, lifecycle and title overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
)

from playledger.functions.numbers import percentage
from playledger.functions.statistics import ceil_mean, argmax_label
from playledger.runtime import checkpoint


def platform_averages(facts: DataFrame) -> DataFrame:
    """Return each platform's mean unit sales per listing, rounded up, in descending order."""
    return (
        facts.groupBy("platform_name")
        .agg(
            ceil_mean("global_sales").alias("avg_sales_per_game"),
            count("*").alias("title_count"),
        )
        .orderBy(desc("avg_sales_per_game"), "platform_name")
    )


def platform_reach(facts: DataFrame) -> DataFrame:
    """Aggregate title sales by platform count, with the share from each title's top platform."""
    return (
        facts.groupBy("game_name", "platform_name")
        .agg(F.sum("global_sales").alias("units"))
        .groupBy("game_name")
        .agg(
            count("*").cast("int").alias("platform_count"),
            F.sum("units").alias("units"),
            F.max("units").alias("lead_units"),
        )
        .groupBy("platform_count")
        .agg(
            count("*").alias("game_count"),
            F.sum("units").alias("total_sales"),
            expr("sum(units) / count(*) AS mean_sales"),
            percentage(F.sum("lead_units"), F.sum("units")).alias("lead_share"),
        )
    )


def platform_lifecycle(sales: DataFrame) -> DataFrame:
    """Compute each platform's first, peak and last year from silver sales.

    Also returns the years when cumulative sales reached 50% and 90% of the total. Sales are
    pre-aggregated, so the window functions process one row per platform and year.
    """
    platform_window = Window.partitionBy("platform_name")
    return (
        sales.where("platform IS NOT NULL")
        .groupBy(expr("platform AS platform_name"), expr("int(sales_year) AS year"))
        .agg(F.sum("global_sales").alias("units"))
        .withColumns(
            {
                "so_far": F.sum("units").over(platform_window.orderBy("year")),
                "lifetime": F.sum("units").over(platform_window),
            }
        )
        .groupBy("platform_name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            argmax_label("year", "units").alias("peak_year"),
            F.max("units").alias("peak_sales"),
            expr("min(year) FILTER (WHERE so_far >= 0.5 * lifetime) AS half_year"),
            expr("min(year) FILTER (WHERE so_far >= 0.9 * lifetime) AS ninety_year"),
            F.sum("units").alias("total_sales"),
        )
    )


def platform_overlap(raw_sales: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard index for each overlapping platform pair.

    Titles are pre-aggregated by platform set, so pairs are generated once per distinct set instead
    of once per title. No set explodes into more pairs than there are output rows.
    """
    platform_sets = checkpoint(
        raw_sales.dropna(subset=["name", "platform"])
        .groupBy("name")
        .agg(sort_array(collect_set("platform")).alias("platforms"))
        .groupBy("platforms")
        .agg(count("*").alias("titles"))
    )
    exploded = platform_sets.select(
        "*", posexplode("platforms").alias("at", "platform_a")
    )
    title_counts = exploded.groupBy("platform_a").agg(F.sum("titles").alias("titles_a"))
    remaining_platforms = expr("slice(platforms, at + 2, size(platforms))")
    return (
        exploded.withColumn("platform_b", explode(remaining_platforms))
        .groupBy("platform_a", "platform_b")
        .agg(F.sum("titles").alias("shared_titles"))
        .join(title_counts, "platform_a")
        .join(title_counts.toDF("platform_b", "titles_b"), "platform_b")
        .select("platform_a", "platform_b", "shared_titles", "titles_a", "titles_b")
        .withColumn(
            "jaccard", expr("shared_titles / (titles_a + titles_b - shared_titles)")
        )
    )
