"""Market reports: sales by genre, region and tier, and sales concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, inline, try_divide

from playledger.functions.numbers import percentage
from playledger.functions.statistics import share_of_total
from playledger.operators.ranking import with_ntile, value_rank_counts, top_n_per_key
from playledger.runtime import staged
from playledger.sources.schemas import REGIONS


def unpivot_regional_sales(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the four regional columns per key and unpivot them to `region` and `region_sales`."""
    totals = df.groupBy(*keys).agg(
        *[F.sum(name).alias(label) for name, label in REGIONS.items()]
    )
    return totals.unpivot(list(keys), list(REGIONS.values()), "region", "region_sales")


def sales_by_genre(facts: DataFrame) -> DataFrame:
    """Return total unit sales per genre in descending order."""
    totals = facts.groupBy("genre_name").agg(F.sum("global_sales").alias("total_sales"))
    return totals.orderBy(desc("total_sales"), "genre_name")


def region_share(facts: DataFrame) -> DataFrame:
    """Return unit sales and percentage share per region in descending order.

    The denominator is the sum of the four regions rather than `global_sales`, so shares sum to 100.
    """
    totals = facts.agg(
        *[F.sum(name).alias(label) for name, label in REGIONS.items()],
        sum(F.sum(name).cast("double") for name in REGIONS).alias("all_regions"),
    )
    share = percentage("region_sales", "all_regions").alias("region_share")
    return (
        totals.unpivot("all_regions", list(REGIONS.values()), "region", "region_sales")
        .select("region", "region_sales", share)
        .orderBy(desc("region_sales"), "region")
    )


def genre_region_share(facts: DataFrame) -> DataFrame:
    """Compute each region's share of sales within each genre.

    A `market_index` above 1 means the share exceeds the region's share of the overall market.
    """
    regional_sales = unpivot_regional_sales(facts, "genre_name").withColumns(
        {
            "genre_sales": F.sum("region_sales").over(Window.partitionBy("genre_name")),
            "region_share": share_of_total("region_sales", "genre_name"),
        }
    )
    # Every genre has a row in every region, so `genre_sales` sums to the market total per region.
    window = Window.partitionBy("region")
    market_share = percentage(
        F.sum("region_sales").over(window), F.sum("genre_sales").over(window)
    )
    market_index = try_divide("region_share", market_share)
    return regional_sales.withColumn("market_index", market_index).drop("genre_sales")


def top_games_by_region(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` games per genre and region by sales summed across platforms."""
    games = unpivot_regional_sales(facts, "genre_name", "game_name").where(
        "region_sales > 0"
    )
    keys = ["genre_name", "region"]
    top_games = top_n_per_key(games, keys, [desc("region_sales"), "game_name"], count)
    return top_games.select(*keys, "place", "game_name", "region_sales")


def sales_tiers(
    facts: DataFrame, low: int = 1_700_000, high: int = 5_000_000
) -> DataFrame:
    """Aggregate listing counts and sales by tier. The mid tier spans `low` to `high` inclusive."""
    tiers = {"low": f"< {low}", "mid": f"BETWEEN {low} AND {high}", "high": f"> {high}"}
    tier_aggs = [
        expr(
            f"""struct('{tier}' AS tier,
                       count_if(global_sales {condition}) AS title_count,
                       sum(global_sales) FILTER (WHERE global_sales {condition}) AS total_sales)"""
        )
        for tier, condition in tiers.items()
    ]
    return (
        facts.agg(
            array(*tier_aggs).alias("tiers"), F.sum("global_sales").alias("market")
        )
        .select(inline("tiers"), "market")
        .where("title_count > 0")
        .withColumn("sales_share", percentage("total_sales", "market"))
        .drop("market")
    )


def top_decile_share(facts: DataFrame, n: int = 10) -> DataFrame:
    """Compute the percentage of total sales from the top `n`-tile of listings.

    Each distinct sales value is weighted by its row count in the top bucket, which avoids ranking
    individual listings.
    """
    top_count = f"greatest(0, least(tied, (group_size + {n - 1}) div {n} - above))"
    top, total = (
        expr(f"sum(double(global_sales) * {count})") for count in (top_count, "tied")
    )
    share = percentage(top, total).alias("top_10pct_sales_share")
    return value_rank_counts(facts, [], "global_sales").agg(share)


def sales_deciles(facts: DataFrame) -> DataFrame:
    """Assign each listing a sales decile, where 1 is highest. Requires the raw sales `id`."""
    listing_cols = ["id", "game_name", "platform_name"]
    listings = facts.select(*listing_cols, "global_sales")
    return with_ntile(listings, [desc("global_sales"), *listing_cols], 10, "decile")


def market_concentration(facts: DataFrame) -> DataFrame:
    """Compute each genre's Gini coefficient over listings and Herfindahl index over publishers."""
    facts = staged(facts.select("genre_name", "publisher_name", "global_sales"))
    gini_by_genre = (
        value_rank_counts(facts, ["genre_name"], "global_sales")
        .withColumn("units", expr("double(global_sales) * tied"))
        .groupBy("genre_name")
        .agg(
            expr("sum(tied) AS fact_count"),
            expr("sum(units * (below - above)) / (sum(tied) * sum(units)) AS gini"),
        )
    )
    hhi_by_genre = (
        facts.groupBy("genre_name", "publisher_name")
        .agg(expr("sum(double(global_sales)) AS units"))
        .groupBy("genre_name")
        .agg(
            expr("count(*) AS publisher_count"),
            expr("10000 * (sum(units * units) / (sum(units) * sum(units))) AS hhi"),
        )
    )
    return gini_by_genre.join(hhi_by_genre, "genre_name").select(
        "genre_name", "fact_count", "publisher_count", "gini", "hhi"
    )
