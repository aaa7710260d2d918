"""Recommend platforms to port a title to, based on where similar titles were released."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    expr,
    posexplode,
    row_number,
    sort_array,
)

from playledger.functions.statistics import share_of_total
from playledger.operators.joins import lookup_join
from playledger.plans.silver import VALID_YEAR_OR_NULL
from playledger.runtime import spread, staged

# Pseudo-count, in titles, for smoothing a platform's affinities towards the year's overall shares.
PRIOR_TITLES = 10


def releases(raw_sales: DataFrame) -> DataFrame:
    """Return the earliest valid `year` and maximum `sales_rank` for each title and platform."""
    return (
        raw_sales.where("name IS NOT NULL AND platform IS NOT NULL")
        .groupBy("name", "platform")
        .agg(
            expr(f"min({VALID_YEAR_OR_NULL}) AS year"),
            F.max("sales_rank").alias("sales_rank"),
        )
    )


def recommend_platforms(title_releases: DataFrame, top_k: int = 3) -> DataFrame:
    """Recommend up to `top_k` known platforms that each title is not yet on, ranked by `place`.

    Titles with the same first year and platform set get the same recommendations, so each such
    group is scored once. Candidates are scored and ranked within the group's row, which keeps them
    from accumulating in a single task.
    """
    group_keys = ["year", "platforms"]
    titles = staged(
        title_releases.groupBy("name").agg(
            expr("coalesce(min(year), 0) AS year"),
            sort_array(collect_set("platform")).alias("platforms"),
        )
    )
    platform_sets = staged(titles.groupBy(*group_keys).agg(count("*").alias("titles")))
    recommendations = staged(
        spread(platform_sets, *group_keys)
        .join(broadcast(_platform_affinities(platform_sets)), "year", "left")
        .withColumn("largest", _rank_platforms_by_title_count(platform_sets).scalar())
        .withColumn("largest", F.slice(array_except("largest", "platforms"), 1, top_k))
        .select(
            *group_keys, F.slice(_rank_candidate_platforms(), 1, top_k).alias("offers")
        )
    )
    return (
        lookup_join(titles, recommendations, group_keys)
        .select("name", posexplode("offers").alias("at", "platform"))
        .selectExpr("name", "at + 1 AS place", "platform")
    )


def recommend_hidden_ports(raw_sales: DataFrame, top_k: int = 3) -> DataFrame:
    """Hold out each multi-platform title's worst-ranked release, and flag it if recommended."""
    title_window = Window.partitionBy("name")
    rank_window = title_window.orderBy(desc_nulls_last("sales_rank"), "platform")
    is_held_out = (row_number().over(rank_window) == 1) & (
        count("*").over(title_window) > 1
    )
    flagged = staged(
        releases(raw_sales).withColumn("is_hidden", is_held_out).drop("sales_rank")
    )
    return (
        recommend_platforms(flagged.where("NOT is_hidden"), top_k)
        .join(flagged.where("is_hidden"), ["name", "platform"], "left")
        .selectExpr("name", "place", "platform", "is_hidden IS TRUE AS is_hidden")
    )


def _platform_affinities(platform_sets: DataFrame) -> DataFrame:
    """Return a row per year, where `affinity[platform][own]` scores `platform` for titles on `own`.

    The score is the platforms' co-occurrence frequency in that year, smoothed towards the candidate
    platform's share of the year. The result size depends on the number of years and platforms, not
    the number of titles.
    """
    cooccurrences = staged(
        platform_sets.withColumn("own", explode("platforms"))
        .withColumn("platform", explode("platforms"))
        .groupBy("year", "own", "platform")
        .agg(F.sum("titles").alias("together"))
    )
    year_shares = cooccurrences.where("own = platform").select(
        "year",
        "platform",
        (share_of_total("together", "year") / 100).alias("year_share"),
    )
    smoothed_count = expr(f"nvl(together, 0) + {PRIOR_TITLES} * year_share")
    return (
        year_shares.selectExpr("year", "platform AS own")
        .join(year_shares, "year")
        .where("own <> platform")
        .join(cooccurrences, ["year", "own", "platform"], "left")
        .withColumn("score", share_of_total(smoothed_count, "year", "own"))
        .groupBy("year", "platform")
        .agg(expr("map_from_entries(collect_list(struct(own, score))) AS scores"))
        .groupBy("year")
        .agg(
            expr("map_from_entries(collect_list(struct(platform, scores))) AS affinity")
        )
    )


def _rank_platforms_by_title_count(platform_sets: DataFrame) -> DataFrame:
    """Return a single row with an array of all platforms, sorted by descending title count."""
    return (
        platform_sets.select(explode("platforms").alias("platform"), "titles")
        .groupBy("platform")
        .agg(F.sum("titles").alias("library"))
        .selectExpr("sort_array(collect_list(struct(-library, platform))).platform")
    )


def _rank_candidate_platforms() -> Column:
    """Rank platforms outside a platform set by their total `affinity` to those in it.

    The most popular other platforms (`largest`) win ties and pad the list for years with sparse data.
    """
    candidates = "array_except(array_union(nvl(map_keys(affinity), array()), largest), platforms)"
    score = "aggregate(platforms, 0D, (total, own) -> total + affinity[platform][own])"
    scored_candidates = f"""transform({candidates}, platform -> struct(
        coalesce(-round({score}, 12), double('inf')) AS score_rank,
        array_position(array_append(largest, platform), platform) AS size_rank,
        platform AS platform))"""
    return sort_array(expr(scored_candidates))["platform"]
