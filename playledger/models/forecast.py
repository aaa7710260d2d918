"""Forecast sales of future releases by genre, platform and region.

A single genre on a single platform has only a few listings a year, which is too noisy to fit a
trend. Instead, a damped linear trend is fitted to each platform's yearly total to capture its
growth and decline, and the forecast is allocated to genres and regions by their recent shares.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
)

from playledger.functions.numbers import percentage
from playledger.reports.market import unpivot_regional_sales
from playledger.runtime import staged
from playledger.sources.schemas import REGIONS

SERIES_KEYS = ["genre_name", "platform_name", "region"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DampedTrend:
    """A weighted linear trend over recent years, with its slope damped over the horizon."""

    history: int = 6
    decay: float = 0.5
    """Weight of each year relative to the following year."""
    damping: float = 0.5
    """Factor applied to the slope for each additional forecast year."""

    def weights(self, years_ahead: int) -> list[float]:
        """Return each past year's forecast weight, newest first. Missing years count as 0 sales."""
        lags = np.arange(self.history)
        fit_weights = np.sqrt(self.decay**lags)
        slope, level = np.polyfit(-lags, np.eye(self.history), 1, w=fit_weights)
        damped_steps = sum(self.damping**step for step in range(1, years_ahead + 1))
        return (level + damped_steps * slope).tolist()


def forecast_sales(
    facts: DataFrame,
    horizon: int = 3,
    trend: DampedTrend = DampedTrend(),
    last_year: int | None = None,
) -> DataFrame:
    """Forecast unit sales for the `horizon` years after `last_year`, alongside that year's sales.

    `last_year` defaults to the end of the longest run of consecutive years in the data. Later
    listings are excluded, logged by year and counted in `stray_listings`. Series with no listings
    in the history window are treated as discontinued and produce no rows.
    """
    yearly, last_year, excluded_count = _yearly_sales(facts, last_year)
    forecast = _forecast_sales(yearly, last_year, horizon, trend)
    return forecast.withColumn("stray_listings", lit(excluded_count).cast("bigint"))


def backtest(
    facts: DataFrame,
    horizon: int = 3,
    trend: DampedTrend = DampedTrend(),
    last_year: int | None = None,
) -> DataFrame:
    """Backtest the forecast on the last `horizon` years against a naive last-value baseline.

    Errors are WAPE: the sum of absolute errors over all series, as a percentage of actual sales.
    """
    yearly, last_year, _ = _yearly_sales(facts, last_year)
    origin = last_year - horizon
    actual = yearly.where(col("year").between(origin + 1, last_year)).selectExpr(
        *SERIES_KEYS, "year AS forecast_year", "region_sales AS actual"
    )

    def wape(prediction_col: str) -> Column:
        return percentage(expr(f"sum(abs({prediction_col} - actual))"), F.sum("actual"))

    return (
        _forecast_sales(yearly, origin, horizon, trend)
        .join(actual, [*SERIES_KEYS, "forecast_year"], "full")
        .fillna(0)
        .groupBy("forecast_year")
        .agg(
            count("*").alias("series_count"),
            F.sum("actual").alias("actual_sales"),
            F.sum("forecast_sales").alias("forecast_sales"),
            wape("forecast_sales").alias("error_pct"),
            wape("last_year_sales").alias("naive_error_pct"),
        )
    )


def _yearly_sales(
    facts: DataFrame, last_year: int | None
) -> tuple[DataFrame, int, int]:
    """Return unit sales per series and year, the last year, and the count of listings after it."""
    totals = staged(
        facts.groupBy(
            "genre_name", "platform_name", expr("int(sales_year) AS year")
        ).agg(
            count("*").alias("listings"), *[F.sum(name).alias(name) for name in REGIONS]
        )
    )
    # Valid years have four digits, which bounds the number of rows collected to the driver.
    counts = dict(totals.groupBy("year").sum("listings").collect())
    last_year = _last_year_of_longest_run(counts) if last_year is None else last_year
    excluded = {year: counts[year] for year in sorted(counts) if year > last_year}
    if excluded:
        log.warning("The forecast leaves out these listings per year: %s", excluded)
    return (
        unpivot_regional_sales(totals, "genre_name", "platform_name", "year"),
        last_year,
        sum(excluded.values()),
    )


def _last_year_of_longest_run(counts: Mapping[int, int]) -> int:
    """Return the end of the longest run of consecutive years, breaking ties by most listings."""
    groups = groupby(enumerate(sorted(counts)), lambda pair: pair[1] - pair[0])
    runs = [[year for _, year in run] for _, run in groups]
    return max(
        runs, key=lambda run: (len(run), sum(map(counts.get, run))), default=[0]
    )[-1]


def _forecast_sales(
    yearly: DataFrame, origin: int, horizon: int, trend: DampedTrend
) -> DataFrame:
    weights = lit([trend.weights(years_ahead) for years_ahead in range(1, horizon + 1)])
    platform_window = Window.partitionBy("platform_name", "forecast_year")
    platform_total = greatest(F.sum("projected").over(platform_window), lit(0.0))
    share = coalesce(
        try_divide("recent", F.sum("recent").over(platform_window)), lit(0.0)
    )
    return (
        yearly.withColumn("age", origin - col("year"))
        .where(col("age").between(0, trend.history - 1))
        .select("*", posexplode(weights).alias("step", "weights"))
        .groupBy(*SERIES_KEYS, (col("step") + origin + 1).alias("forecast_year"))
        .agg(
            expr("sum(if(age = 0, region_sales, 0)) AS last_year_sales"),
            expr("sum(region_sales * weights[age]) AS projected"),
            F.sum("region_sales").alias("recent"),
        )
        .withColumn("forecast_sales", F.round(platform_total * share).cast("bigint"))
        .drop("projected", "recent")
    )
