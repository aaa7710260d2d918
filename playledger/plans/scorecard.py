"""Scorecard view: each game's commercial and critical performance, scaled from 0 to 100."""

from pyspark.sql import DataFrame

from playledger.functions.numbers import UNITS_PER_MILLION
from playledger.plans import tables
from playledger.plans.gold import DIMENSION_LINKS
from playledger.sources.warehouse import Warehouse

# The aggregate for each score. Duplicate listings have additive sales but identical other measures.
SCORES = {
    "commercial_score": "sum(global_sales)",
    "quality_score": "max(rating)",
    "pre_launch_hype": "max(want_to_play_score)",
    "player_engagement": "max(played_score)",
}


def min_max_scale(value: str, low: str, high: str) -> str:
    """Return SQL that min-max scales a value to 0-100, yielding null if the bounds are equal."""
    return f"100D * ({value} - {low}) / nullif({high} - {low}, 0)"


def publish_scorecard(warehouse: Warehouse) -> DataFrame:
    """Create or replace the view and return its rows ordered by `quality_gap` descending.

    A large gap marks a game that was rated far better than it sold. Undated games are excluded.

    The fact table is aggregated on its integer keys before joining the dimensions. The bounds come
    from a scalar subquery, because an unpartitioned window would move all rows to one partition.
    Making the joins' implied null filters explicit lets the subquery reuse the main query's shuffle.
    """
    identifier = warehouse.identifier
    measures = ", ".join(
        f"{measure} AS raw_{score}" for score, measure in SCORES.items()
    )
    bounds = ", ".join(
        f"min(raw_{s}) AS low_{s}, max(raw_{s}) AS high_{s}" for s in SCORES
    )
    scaled = {
        s: min_max_scale(f"raw_{s}", f"bounds.low_{s}", f"bounds.high_{s}")
        for s in SCORES
    }
    query = f"""
        WITH measured AS (
            SELECT game_key, genre_key, publisher_key, platform_key, release_date_key AS date_key,
                   {measures}
            FROM {identifier(tables.FACT)}
            WHERE {" AND ".join(f"{link.fact_key} IS NOT NULL" for link in DIMENSION_LINKS.values())}
            GROUP BY ALL
        )
        SELECT game_name, genre_name, publisher_name, platform_name, year AS release_year,
               round(raw_commercial_score / {UNITS_PER_MILLION}, 2) AS total_sales_millions,
               {", ".join(f"round({value}, 1) AS {score}" for score, value in scaled.items())},
               round({scaled["quality_score"]} - {scaled["commercial_score"]}, 1) AS quality_gap
        FROM (SELECT *, (SELECT struct({bounds}) FROM measured) AS bounds FROM measured)
        JOIN {identifier(tables.DIM_DATE)} USING (date_key)
        JOIN {identifier(tables.DIM_PUBLISHER)} USING (publisher_key)
        JOIN {identifier(tables.DIM_GAME)} USING (game_key)
        JOIN {identifier(tables.DIM_GENRE)} USING (genre_key)
        JOIN {identifier(tables.DIM_PLATFORM)} USING (platform_key)
        ORDER BY quality_gap DESC NULLS LAST
    """
    return warehouse.create_view(tables.SCORECARD, query, reads=tables.STAR)
