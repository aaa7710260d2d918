"""Audits of the catalog's game records and popularity readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from playledger.functions.numbers import percentage
from playledger.operators.expectations import violates
from playledger.operators.joins import lookup_join
from playledger.plans import catalog, silver


def rating_coverage(games: DataFrame, sales: DataFrame) -> DataFrame:
    """Count rated records for sold titles, before and after deduplicating by name."""
    counts_by_name = games.groupBy("name").agg(
        count("*").alias("records"), count_if(expr(catalog.IS_RATED)).alias("rated")
    )
    totals = catalog.match_by_name(counts_by_name, sales).selectExpr(
        "coalesce(sum(records), 0) AS records",
        "coalesce(sum(rated), 0) AS rated_records",
        "count(*) AS names",
        "count_if(rated > 0) AS rated_names",
    )
    return totals.selectExpr(
        """stack(2, 'matched', records, rated_records, 'deduplicated', names, rated_names)
           AS (stage, record_count, rated_count)"""
    ).withColumn("rated_pct", F.round(percentage("rated_count", "record_count"), 1))


def explain_record_selection(games: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each sold title's records with `chosen_id` and the deciding selection criterion."""
    records = games.distinct().withColumn("rated", expr(catalog.IS_RATED))
    best_records = catalog.match_by_name(
        catalog.select_best_records(games), sales
    ).selectExpr(
        "name",
        "id AS chosen_id",
        "first_release_date AS chosen_date",
        f"{catalog.IS_RATED} AS chosen_rated",
    )
    return lookup_join(records, best_records, ["name"]).selectExpr(
        "name",
        "id",
        "chosen_id",
        """CASE WHEN id = chosen_id THEN 'chosen'
                WHEN rated <> chosen_rated THEN 'unrated'
                WHEN first_release_date <=> chosen_date THEN 'higher_id'
                WHEN first_release_date IS NULL THEN 'undated'
                ELSE 'later_release' END AS outcome""",
    )


def stale_scores(source: catalog.Catalog, sales: DataFrame) -> DataFrame:
    """Find sold titles' scores whose first and last readings differ; the warehouse uses the first."""
    sold_records = catalog.best_records_for_sales(source.games, sales)
    return (
        catalog.score_readings(
            catalog.prefilter_readings(source.readings, sold_records), source.types
        )
        .groupBy("game_id", "score_column")
        .agg(
            min_by("score", "reading_order").alias("first_value"),
            max_by("score", "reading_order").alias("last_value"),
        )
        .where(col("first_value") != col("last_value"))
        .join(sold_records.selectExpr("id AS game_id", "name"), "game_id")
        .select("game_id", "name", "score_column", "first_value", "last_value")
    )


def rule_violations(source: catalog.Catalog) -> DataFrame:
    """Return one row per metadata rule a title's best record violates, with the unscaled value."""
    checked_columns = ["id", *silver.MEASURES]
    rule_checks = [
        struct(
            lit(f"valid_{name}").alias("rule_name"),
            col(name).cast("double").alias("bad_value"),
            expr(violates(silver.METADATA_RULES[f"valid_{name}"])).alias("broken"),
        )
        for name in checked_columns
    ]
    return (
        catalog.with_core_scores(
            catalog.select_best_records(source.games), source.readings, source.types
        )
        .fillna(0, silver.MEASURES)
        .select("id", "name", inline(array(*rule_checks)))
        .where("broken")
        .drop("broken")
    )


def type_usage(readings: DataFrame, popularity_types: DataFrame) -> DataFrame:
    """Return the label and usage counts of each popularity type in the lookup table or readings."""
    usage = (
        readings.where("popularity_type IS NOT NULL")
        .selectExpr(
            "popularity_type", "game_id", "id", f"{catalog.HAS_VALUE} AS valued"
        )
        .distinct()
        .groupBy("popularity_type")
        .agg(
            count("*").alias("reading_count"),
            count_if("valued").alias("valued_count"),
            count_distinct("game_id").alias("game_count"),
        )
    )
    lookup = popularity_types.selectExpr(
        "id AS popularity_type",
        "true AS in_lookup",
        "name AS type_name",
        "popularity_source",
    )
    count_columns = usage.columns[1:]
    return (
        catalog.with_score_column(
            lookup.join(usage, "popularity_type", "full"), popularity_types
        )
        .fillna({"in_lookup": False, **dict.fromkeys(count_columns, 0)})
        .select(*lookup.columns, "score_column", *count_columns)
        .orderBy("popularity_type")
    )
