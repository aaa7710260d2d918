"""Aggregate tables for the executive, sales and engagement dashboard pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lit,
    try_divide,
    when,
    year,
)

from playledger.functions.dates import decade_label
from playledger.functions.numbers import is_finite
from playledger.functions.statistics import argmax_label
from playledger.sources.schemas import SALES_MEASURES


def executive_summary(facts: DataFrame) -> DataFrame:
    """Summarize sales, counts, mean rating and best seller per release decade, `Undated` and `All`.

    The first aggregation uses grouping sets to produce a row per title and a row per publisher, in
    each period and overall. The second rolls those rows up by period.
    """
    valid_rating = when((col("rating") > 0) & is_finite("rating"), col("rating"))
    release_period = coalesce(decade_label("release_date"), lit("Undated"))
    subtotals = (
        facts.withColumn("period", explode(array(release_period, lit("All"))))
        .groupingSets(
            [["period", "game_name"], ["period", "publisher_name"]],
            "period",
            "game_name",
            "publisher_name",
        )
        .agg(
            count("*").alias("listings"),
            F.sum("global_sales").alias("units"),
            F.max(valid_rating).alias("rating"),
        )
    )
    title_units = expr("if(game_name IS NULL, 0, units)")
    return subtotals.groupBy("period").agg(
        expr("sum(listings) FILTER (WHERE game_name IS NOT NULL) AS fact_count"),
        count("game_name").alias("game_count"),
        count("publisher_name").alias("publisher_count"),
        F.sum(title_units).alias("total_sales"),
        expr("avg(rating) FILTER (WHERE game_name IS NOT NULL) AS mean_rating"),
        argmax_label("game_name", title_units).alias("top_game"),
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of counts and regional unit sales over genre, platform and release year.

    `rollup_mask` has a bit per rolled-up column (4, 2 and 1 in that order), which distinguishes a
    subtotal from a group of undated facts.
    """
    dimension_cols = ["genre_name", "platform_name", "release_year"]
    return (
        facts.withColumn("release_year", year("release_date"))
        .cube(*dimension_cols)
        .agg(
            grouping_id().cast("int").alias("rollup_mask"),
            count("*").alias("fact_count"),
            count_distinct("game_name").alias("game_count"),
            *[F.sum(name).alias(name) for name in SALES_MEASURES],
        )
        .select(
            "rollup_mask", *dimension_cols, "fact_count", "game_count", *SALES_MEASURES
        )
    )


def engagement_summary(facts: DataFrame) -> DataFrame:
    """Summarize hype, played score and sales by genre and ten-point rating band (null if unrated).

    Scores are averaged over titles, so that a title doesn't count once per platform.
    """
    rating_band = expr("if(rating = 0, NULL, int(floor(least(rating, 90) / 10)) * 10)")
    return (
        facts.withColumn("rating_band", rating_band)
        .groupBy("genre_name", "rating_band", "game_name")
        .agg(
            F.max("want_to_play_score").alias("hype"),
            F.max("played_score").alias("played"),
            F.sum("global_sales").alias("units"),
        )
        .groupBy("genre_name", "rating_band")
        .agg(
            count("*").alias("game_count"),
            avg("hype").alias("mean_hype"),
            avg("played").alias("mean_played"),
            try_divide(avg("played"), avg("hype")).alias("played_per_hype"),
            F.sum("units").alias("total_sales"),
        )
    )
