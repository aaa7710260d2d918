"""Correlations of popularity scores and ratings with sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from playledger.functions.statistics import pearson
from playledger.operators.ranking import with_average_ranks
from playledger.plans.catalog import CORE_SCORES
from playledger.runtime import staged


def popularity_sales_correlation(facts: DataFrame) -> DataFrame:
    """Compute each score's Pearson correlation with unit sales over all facts, including zeros."""
    correlations = [
        struct(
            lit(score).alias("score_name"),
            count("*").alias("fact_count"),
            pearson(score, "global_sales").alias("correlation"),
        )
        for score in CORE_SCORES
    ]
    return facts.agg(array(*correlations).alias("results")).select(inline("results"))


def sales_rank_correlation(facts: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of positive ratings and scores with unit sales per title.

    Using ranks prevents a few best-selling outliers from dominating the result.
    """
    measures = ["rating", *CORE_SCORES]
    games = staged(
        facts.groupBy("game_name")
        .agg(
            F.sum("global_sales").alias("units"),
            *[F.max(name).alias(name) for name in measures]
        )
        .selectExpr("double(units) AS units", *measures)
    )
    positive_values = games.unpivot("units", measures, "measure_name", "value").where(
        "value > 0"
    )
    correlations = (
        with_average_ranks(positive_values, ["measure_name"], ["value", "units"])
        .groupBy("measure_name")
        .agg(
            count("*").alias("game_count"),
            pearson("value_rank", "units_rank").alias("spearman"),
        )
    )
    measure_names = facts.sparkSession.tvf.explode(lit(measures)).toDF("measure_name")
    return measure_names.join(correlations, "measure_name", "left").fillna(
        0, "game_count"
    )
