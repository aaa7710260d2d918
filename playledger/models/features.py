"""Model features derived from the catalog, each scaled to roughly unit magnitude."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, avg, expr

from playledger.functions.numbers import is_finite
from playledger.operators.reshape import collect_pivot_rows

# Predicate for the holdout set, which is excluded from training and used for evaluation.
HELD_OUT = "id % 5 = 0"

# Decades since the year 2000, with a flag for records that have no date.
RELEASE_FEATURES = (
    "greatest(-10, least(10, nvl(first_release_date / 315576000 - 3, 0)))",
    "int(first_release_date IS NULL)",
)


def with_popularity(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a `popularity` feature array to records with a unique `id`.

    Every popularity type, however rare, gets three features: the game's mean log value centred on
    the type's mean, a presence indicator, and the type's contribution to the game's average across
    types. The last lets a linear model downweight each type when many are present. Games without
    readings get all zeros.
    """
    log_values = (
        readings.where(
            "game_id IS NOT NULL AND popularity_type IS NOT NULL AND metric_value > 0"
        )
        .where(is_finite("metric_value"))
        .selectExpr("game_id AS id", "popularity_type", "ln(metric_value) AS level")
    )
    type_means = log_values.groupBy("popularity_type").agg(avg("level"))
    level_exprs = [
        f"avg(level) FILTER (WHERE popularity_type = {type_id}) - {mean}D"
        for type_id, mean in collect_pivot_rows(type_means, "popularity_type")
    ] or ["avg(level)"]
    game_levels = log_values.groupBy("id").agg(
        expr(f"array({', '.join(level_exprs)}) AS levels")
    )
    features = [
        f"nvl(levels[{i}], 0), int(levels[{i}] IS NOT NULL), nvl(levels[{i}] / (1 + seen), 0)"
        for i in range(len(level_exprs))
    ]
    return (
        records.join(game_levels, "id", "left")
        .withColumn("seen", array_size(array_compact("levels")))
        .selectExpr(
            "* EXCEPT (levels, seen)", f"array({', '.join(features)}) AS popularity"
        )
    )
