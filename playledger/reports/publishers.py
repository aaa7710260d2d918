"""Publisher reports: average sales, scorecards and underperforming listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc

from playledger.functions.numbers import is_finite, percentage
from playledger.functions.statistics import ceil_mean, argmax_label
from playledger.operators.joins import lookup_join
from playledger.operators.ranking import (
    median_per_key,
    top_n_per_key,
    with_descending_rank,
)
from playledger.runtime import run_concurrently, staged


def publisher_averages(facts: DataFrame, min_titles: int = 5) -> DataFrame:
    """Return each publisher's mean unit sales per listing, rounded up, in descending order.

    Publishers with fewer than `min_titles` listings are excluded.
    """
    return (
        facts.groupBy("publisher_name")
        .agg(
            F.count("*").alias("titles_released"),
            ceil_mean("global_sales").alias("avg_sales_per_title"),
        )
        .where(col("titles_released") >= min_titles)
        .orderBy(desc("avg_sales_per_title"), "publisher_name")
    )


def publisher_scorecard(facts: DataFrame, hit_units: int = 5_000_000) -> DataFrame:
    """Compute each publisher's totals, median sales, hit rate, top genre and market rank."""
    publisher_col = "publisher_name"
    facts = staged(
        facts.select(publisher_col, "genre_name", "game_name", "global_sales")
    )
    totals = (
        facts.groupBy(publisher_col, "genre_name")
        .agg(
            F.count("*").alias("listings"),
            count_if(col("global_sales") > hit_units).alias("hits"),
            F.sum("global_sales").alias("units"),
        )
        .groupBy(publisher_col)
        .agg(
            F.sum("listings").alias("fact_count"),
            F.sum("units").alias("total_sales"),
            percentage(F.sum("hits"), F.sum("listings")).alias("hit_pct"),
            argmax_label("genre_name", "units").alias("top_genre"),
        )
    )
    counts = facts.groupBy(publisher_col).agg(
        count_distinct("game_name").alias("game_count")
    )
    ranked, medians = run_concurrently(
        facts.sparkSession,
        lambda: with_descending_rank(totals, "total_sales", "market_rank"),
        lambda: median_per_key(facts, [publisher_col], "global_sales", "median_sales"),
    )
    return (
        ranked.join(counts, publisher_col)
        .join(medians, publisher_col)
        .select(
            publisher_col,
            "fact_count",
            "game_count",
            "total_sales",
            "median_sales",
            "hit_pct",
            "top_genre",
            "market_rank",
        )
    )


def publisher_underperformers(facts: DataFrame, count: int = 3) -> DataFrame:
    """Return each publisher's `count` top-rated listings with sales below the genre median."""
    listing_cols = ["game_name", "platform_name", "genre_name"]
    facts = staged(
        facts.select("publisher_name", *listing_cols, "rating", "global_sales")
    )
    medians = staged(
        median_per_key(facts, ["genre_name"], "global_sales", "genre_median")
    )
    rated = facts.where((col("rating") > 0) & is_finite("rating"))
    below_median = lookup_join(rated, medians, ["genre_name"]).where(
        "global_sales < genre_median"
    )
    order_by = [desc("rating"), "global_sales", *listing_cols]
    return top_n_per_key(below_median, ["publisher_name"], order_by, count).select(
        "publisher_name",
        "place",
        *listing_cols,
        "rating",
        "global_sales",
        "genre_median",
    )
