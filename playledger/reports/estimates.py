"""Approximate aggregations using mergeable sketches, which shuffle summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from playledger.functions import dates
from playledger.functions.numbers import is_finite, percentage
from playledger.operators.joins import lookup_join
from playledger.runtime import staged

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# A HyperLogLog sketch has 2^14 registers: 8 KB at most, for a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_game_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of game ids per popularity type and UTC month."""
    return (
        readings.dropna(subset=["game_id", "popularity_type", "calculated_at"])
        .groupBy(
            "popularity_type",
            trunc(dates.utc_day("calculated_at"), "month").alias("month"),
        )
        .agg(hll_sketch_agg("game_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_games(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games from the sketches, per type and month and across `All` months."""
    periods = explode(array(dates.year_month("month"), lit("All")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("popularity_type", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_games"))
    )


def popularity_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each type's finite values, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        readings.where(isnotnull("popularity_type") & is_finite("metric_value"))
        .groupBy("popularity_type")
        .agg(
            count("*").alias("reading_count"),
            percentile_approx("metric_value", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", explode(percentile_map).alias("percentile", "approx_value"))
        .select("popularity_type", "percentile", "reading_count", "approx_value")
    )


def platform_top_decile_share(chart: DataFrame) -> DataFrame:
    """Estimate the top decile's share of sales for each platform with at least ten listings.

    The first pass estimates the 90th percentile cutoff and the second sums the sales above it.
    Listings tied at the cutoff are included only until the decile is full.
    """
    valid_sales = chart.where("platform IS NOT NULL AND global_sales > 0").where(
        is_finite("global_sales")
    )
    cutoffs = staged(
        valid_sales.groupBy("platform").agg(
            percentile_approx("global_sales", 0.9, QUANTILE_ACCURACY).alias("cutoff")
        )
    )
    remaining_slots = "(count(*) + 9) div 10 - count_if(global_sales > cutoff)"
    top_decile_sales = expr(
        "sum(if(global_sales > cutoff, global_sales, 0))"
        f" + max(cutoff) * greatest(0, least({remaining_slots}, count_if(global_sales = cutoff)))"
    )
    return (
        lookup_join(valid_sales, cutoffs, ["platform"])
        .groupBy("platform")
        .agg(
            count("*").alias("listing_count"),
            percentage(top_decile_sales, F.sum("global_sales")).alias("approx_share"),
        )
        .where("listing_count >= 10")
    )
