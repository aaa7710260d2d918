"""Jobs that compute a report from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.plans import tables
from playledger.plans.catalog import Catalog
from playledger.plans.facts import dated_facts, sales_facts, scored_facts
from playledger.plans.silver import clean_sales
from playledger.reports import (
    correlations,
    dashboards,
    estimates,
    market,
    platforms,
    popularity,
    publishers,
    trends,
)
from playledger.sources.raw import RawTables
from playledger.sources.warehouse import Warehouse


def sales_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by total sales."""
    return market.sales_by_genre(sales_facts(RawTables(spark, folder)))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unit sales and percentage share for each of the four regions."""
    return market.region_share(sales_facts(RawTables(spark, folder)))


def genre_region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each genre's regional sales shares with those of the overall market."""
    return market.genre_region_share(sales_facts(RawTables(spark, folder)))


def top_games_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten best-selling games per genre and region."""
    return market.top_games_by_region(sales_facts(RawTables(spark, folder)))


def sales_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate listings into low, mid (1.7 to 5 million units) and high sales tiers."""
    return market.sales_tiers(sales_facts(RawTables(spark, folder)))


def top_decile_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of total sales from the top decile of listings."""
    return market.top_decile_share(sales_facts(RawTables(spark, folder)))


def sales_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listing to a sales decile."""
    return market.sales_deciles(sales_facts(RawTables(spark, folder)))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each genre's sales concentration across listings and publishers."""
    return market.market_concentration(sales_facts(RawTables(spark, folder)))


def publisher_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank publishers with five or more listings by their mean sales."""
    return publishers.publisher_averages(sales_facts(RawTables(spark, folder)))


def publisher_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute portfolio metrics and market rank for each publisher."""
    return publishers.publisher_scorecard(sales_facts(RawTables(spark, folder)))


def publisher_underperformers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each publisher's well-rated listings that sold poorly and may deserve more marketing."""
    return publishers.publisher_underperformers(dated_facts(RawTables(spark, folder)))


def platform_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank platforms by their mean sales per listing."""
    return platforms.platform_averages(sales_facts(RawTables(spark, folder)))


def platform_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales of platform-exclusive and multi-platform titles."""
    return platforms.platform_reach(sales_facts(RawTables(spark, folder)))


def platform_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the milestone years in each platform's sales lifecycle."""
    return platforms.platform_lifecycle(clean_sales(RawTables(spark, folder).sales))


def platform_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the title overlap between pairs of platforms."""
    return platforms.platform_overlap(RawTables(spark, folder).sales)


def genre_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales, growth and market share by genre and release year."""
    return trends.genre_year_trend(dated_facts(RawTables(spark, folder)))


def manufacturer_decade_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each decade's sales shares by manufacturer and platform category."""
    return trends.manufacturer_decade_share(dated_facts(RawTables(spark, folder)))


def release_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each genre's sales by release month and weekend flag, to help pick a launch date."""
    return trends.release_timing(dated_facts(RawTables(spark, folder)))


def franchise_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Group titles by franchise and compare sales of the latest and first titles."""
    return trends.franchise_sales(clean_sales(RawTables(spark, folder).sales))


def popularity_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each popularity score with sales."""
    return correlations.popularity_sales_correlation(
        scored_facts(RawTables(spark, folder))
    )


def sales_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank correlation of title sales with rating and popularity."""
    return correlations.sales_rank_correlation(scored_facts(RawTables(spark, folder)))


def popularity_monthly_movers(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten games with the largest popularity increase per type and month."""
    return popularity.monthly_movers(RawTables(spark, folder).readings)


def launch_window_hype(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each game's 30-day pre-release hype score with its 30-day post-release play score."""
    return popularity.launch_window_hype(Catalog.of(RawTables(spark, folder)))


def popularity_at_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sales revision to the title's latest play reading as of the revision time."""
    raw = RawTables(spark, folder)
    return popularity.popularity_at_revision(raw.revisions, Catalog.of(raw))


def dashboard_executive(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the market per decade and overall for the executive dashboard."""
    return dashboards.executive_summary(dated_facts(RawTables(spark, folder)))


def dashboard_sales_cube(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write a cube with totals for every filter combination on the sales dashboard."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    return target.replace(tables.SALES_CUBE, dashboards.sales_cube(dated_facts(raw)))


def dashboard_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise hype, play and sales metrics by genre and rating for the engagement dashboard."""
    return dashboards.engagement_summary(scored_facts(RawTables(spark, folder)))


def approx_tracked_games(
    spark: SparkSession, folder: str, target: Warehouse | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct games per popularity type."""
    raw = RawTables(spark, folder)
    target = target or Warehouse.scratch(spark)
    sketches = estimates.monthly_game_sketches(raw.readings)
    return estimates.estimate_distinct_games(
        target.replace(tables.GAME_SKETCHES, sketches)
    )


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles per popularity type as outlier-robust reference values."""
    return estimates.popularity_quantiles(RawTables(spark, folder).readings)


def approx_top_decile_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each platform's top-decile share from raw sales, including the long tail."""
    return estimates.platform_top_decile_share(RawTables(spark, folder).sales)
