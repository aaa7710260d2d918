"""Time-series reports on the catalog's popularity readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    expr,
    lag,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from playledger.functions.dates import utc_day
from playledger.functions.numbers import is_finite
from playledger.operators.joins import as_of_join, lookup_join
from playledger.operators.ranking import top_n_per_key
from playledger.plans import catalog

HYPE_TYPE = "Want to Play"
PLAY_TYPE = "Played"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null type and timestamp and a finite, non-negative value."""
    return readings.where(
        "popularity_type IS NOT NULL AND calculated_at IS NOT NULL AND metric_value >= 0"
    ).where(is_finite("metric_value"))


def monthly_movers(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` games per type and month by month-over-month gain in peak value."""
    window = Window.partitionBy("popularity_type", "game_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    increases = (
        filter_valid_readings(readings)
        .where("game_id IS NOT NULL")
        .withColumn("month_start", trunc(utc_day("calculated_at"), "month"))
        .groupBy("popularity_type", "game_id", "month_start")
        .agg(F.max("metric_value").alias("peak_value"))
        .withColumn(
            "previous_peak", when(is_consecutive, lag("peak_value").over(window))
        )
        .withColumn("rise", expr("peak_value - previous_peak"))
        .where("rise > 0")
    )
    keys = ["popularity_type", "month_start"]
    return top_n_per_key(increases, keys, [desc("rise"), "game_id"], count).select(
        *keys, "place", "game_id", "peak_value", "previous_peak", "rise"
    )


def launch_window_hype(source: catalog.Catalog, hours: int = 720) -> DataFrame:
    """Average each game's hype readings within `hours` before release and play readings after."""
    window_secs = hours * 3600
    # Readings span a much shorter period than the catalog, so their time range prunes most games.
    min_ts, max_ts = source.readings.selectExpr(
        "coalesce(unix_seconds(min(calculated_at)), 0)",
        "coalesce(unix_seconds(max(calculated_at)), 0)",
    ).first()
    games = source.games.selectExpr(
        "id AS game_id", "name", "first_release_date AS released"
    )
    releases = games.where(
        col("released").between(min_ts - window_secs, max_ts + window_secs)
    )
    readings = catalog.filter_readings_by_type(
        filter_valid_readings(source.readings), source.types, HYPE_TYPE, PLAY_TYPE
    ).select(
        "id",
        "game_id",
        "metric_value",
        (col("type_name") == HYPE_TYPE).alias("is_hype"),
        unix_seconds("calculated_at").alias("at"),
    )
    return (
        lookup_join(readings, releases.distinct(), ["game_id"])
        .where(
            f"""CASE WHEN is_hype THEN at < released AND released <= at + {window_secs}
                     ELSE at - {window_secs} < released AND released <= at END"""
        )
        .select("id", "game_id", "name", "is_hype", "metric_value")
        .distinct()
        .groupBy("game_id", "name")
        .agg(
            expr("count_if(is_hype) AS hype_count"),
            expr("count_if(NOT is_hype) AS play_count"),
            expr("avg(metric_value) FILTER (WHERE is_hype) AS mean_hype"),
            expr("avg(metric_value) FILTER (WHERE NOT is_hype) AS mean_played"),
        )
        .withColumn("conversion", try_divide("mean_played", "mean_hype"))
    )


def popularity_at_revision(revisions: DataFrame, source: catalog.Catalog) -> DataFrame:
    """As-of join each non-withdrawn sales revision to the title's latest play reading."""
    valid_revisions = (
        revisions.where("withdrawn IS NOT TRUE")
        .selectExpr(
            "revision_id",
            "name",
            "nanvl(global_sales, NULL) AS global_sales",
            "revised_at AS at",
        )
        .distinct()
    )
    matched_games = catalog.best_records_for_sales(source.games, valid_revisions)
    game_id_lookup = matched_games.selectExpr("name", "id AS game_id")
    readings = catalog.prefilter_readings(source.readings, matched_games)
    play_readings = (
        catalog.filter_readings_by_type(readings, source.types, PLAY_TYPE)
        .where(is_finite("metric_value"))
        .selectExpr(
            "game_id",
            "calculated_at AS at",
            "id AS reading_id",
            "metric_value AS played_value",
            "calculated_at",
        )
    )
    enriched = lookup_join(valid_revisions, game_id_lookup, ["name"], "left").drop(
        "name"
    )
    return as_of_join(
        enriched, play_readings, "game_id", "at", "reading_id"
    ).selectExpr(
        "revision_id",
        "global_sales",
        "game_id",
        "reading_id",
        "played_value",
        "(unix_micros(at) - unix_micros(calculated_at)) div 1000000 AS age_seconds",
    )
