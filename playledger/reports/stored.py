"""Reports on the published star schema, each joining only the dimensions it needs."""

from pyspark.sql import DataFrame

from playledger.plans.gold import star_join
from playledger.plans.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_GENRE,
    DIM_PLATFORM,
    DIM_PUBLISHER,
)
from playledger.reports import (
    correlations,
    dashboards,
    market,
    platforms,
    publishers,
    trends,
)
from playledger.sources.warehouse import Warehouse

STAR_REPORTS = {
    "sales_by_genre": (market.sales_by_genre, [DIM_GENRE]),
    "region_share": (market.region_share, []),
    "genre_region_share": (market.genre_region_share, [DIM_GENRE]),
    "top_games_by_region": (market.top_games_by_region, [DIM_GAME, DIM_GENRE]),
    "sales_tiers": (market.sales_tiers, []),
    "top_decile_share": (market.top_decile_share, []),
    "market_concentration": (market.market_concentration, [DIM_PUBLISHER, DIM_GENRE]),
    "publisher_averages": (publishers.publisher_averages, [DIM_PUBLISHER]),
    "publisher_scorecard": (
        publishers.publisher_scorecard,
        [DIM_GAME, DIM_PUBLISHER, DIM_GENRE],
    ),
    "publisher_underperformers": (
        publishers.publisher_underperformers,
        [DIM_GAME, DIM_PUBLISHER, DIM_GENRE, DIM_PLATFORM],
    ),
    "platform_averages": (platforms.platform_averages, [DIM_PLATFORM]),
    "platform_reach": (platforms.platform_reach, [DIM_GAME, DIM_PLATFORM]),
    "genre_year_trend": (trends.genre_year_trend, [DIM_GENRE, DIM_DATE]),
    "manufacturer_decade_share": (
        trends.manufacturer_decade_share,
        [DIM_PLATFORM, DIM_DATE],
    ),
    "release_timing": (trends.release_timing, [DIM_GENRE, DIM_DATE]),
    "popularity_sales_correlation": (correlations.popularity_sales_correlation, []),
    "sales_rank_correlation": (correlations.sales_rank_correlation, [DIM_GAME]),
    "dashboard_executive": (
        dashboards.executive_summary,
        [DIM_GAME, DIM_PUBLISHER, DIM_DATE],
    ),
    "dashboard_sales_cube": (
        dashboards.sales_cube,
        [DIM_GAME, DIM_GENRE, DIM_PLATFORM, DIM_DATE],
    ),
    "dashboard_engagement": (dashboards.engagement_summary, [DIM_GAME, DIM_GENRE]),
}


def run_star_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one of `STAR_REPORTS` on the warehouse's gold tables."""
    report, dimensions = STAR_REPORTS[name]
    return report(star_join(warehouse, dimensions))
