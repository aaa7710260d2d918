"""Jobs that fit and apply a model on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.models import drivers, effects, forecast, hits, ports, ratings, regions
from playledger.plans.facts import sales_facts, scored_facts
from playledger.plans.silver import clean_sales
from playledger.sources.raw import RawTables


def sales_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sales on rating, hype and engagement for each genre."""
    return drivers.fit_sales_drivers(scored_facts(RawTables(spark, folder)))


def title_platform_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate separate title and platform effects on sales."""
    return effects.title_platform_effects(RawTables(spark, folder).sales)


def hit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which of the held-out titles become million sellers."""
    raw = RawTables(spark, folder)
    return hits.classify_hits(raw.sales, raw.games, raw.readings)


def rating_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a rating for every catalog record from its popularity."""
    raw = RawTables(spark, folder)
    return ratings.impute_ratings(raw.games, raw.readings)


def regional_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster titles into four segments by regional sales share, to guide regional marketing."""
    return regions.taste_clusters(clean_sales(RawTables(spark, folder).sales))


def comparable_games(spark: SparkSession, folder: str) -> DataFrame:
    """Find each title's five nearest neighbours by regional sales, as benchmarks for planning."""
    return regions.comparable_games(clean_sales(RawTables(spark, folder).sales))


def next_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three additional platforms for every title, based on all known releases."""
    return ports.recommend_platforms(ports.releases(RawTables(spark, folder).sales))


def port_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three platforms per title with one actual port held out, and flag any match."""
    return ports.recommend_hidden_ports(RawTables(spark, folder).sales)


def genre_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next three years' sales per genre, platform and region."""
    return forecast.forecast_sales(sales_facts(RawTables(spark, folder)))


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast on the last three years against a naive last-value baseline."""
    return forecast.backtest(sales_facts(RawTables(spark, folder)))
