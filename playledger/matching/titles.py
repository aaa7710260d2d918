"""Suggest catalog matches for sales titles that fail the exact name join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playledger.functions.text import match_key
from playledger.operators.edit_distance import nearest_text
from playledger.operators.joins import lookup_join
from playledger.operators.ranking import first_per_key
from playledger.runtime import checkpoint


def unmatched_titles(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Return silver titles missing from the catalog, with their sales and a suggested match.

    The suggestion is the lowest id whose name differs only in case, accents, spaces or punctuation.
    """
    records = games.where("name IS NOT NULL").select("id", "name")
    unmatched = (
        sales.where("name IS NOT NULL")
        .groupBy("name")
        .agg(count("*").alias("lost_rows"), F.sum("global_sales").alias("lost_sales"))
        .join(records.select("name").distinct(), "name", "left_anti")
    )
    keyed = records.distinct().select(
        match_key("name").alias("key"),
        col("id").alias("suggested_id"),
        col("name").alias("suggested_name"),
    )
    matches = first_per_key(
        keyed.where("key <> ''"),
        ["key"],
        ["suggested_id"],
        count("*").alias("candidate_count"),
    )
    joined = lookup_join(
        unmatched.withColumn("key", match_key("name")), matches, ["key"], "left"
    )
    return joined.drop("key").fillna(0, "candidate_count")


def fuzzy_matches(raw_sales: DataFrame, games: DataFrame) -> DataFrame:
    """Return the nearest catalog title within edit distance 2 for each unmatched sales title.

    Matching is case-insensitive, and ties go to the first title in code point order.
    """
    catalog_names = games.where("name IS NOT NULL").select("name").distinct()
    unmatched = checkpoint(
        raw_sales.where("name IS NOT NULL")
        .select("name")
        .distinct()
        .join(catalog_names, "name", "left_anti")
        .selectExpr("name", "lower(name) AS text")
    )
    nearest = nearest_text(
        unmatched.selectExpr("'' AS scope", "text").distinct(),
        catalog_names.selectExpr("'' AS scope", "lower(name) AS text", "name AS label"),
    )
    return lookup_join(unmatched, nearest, ["text"]).selectExpr(
        "name", "label AS matched_name", "distance AS edit_distance"
    )
