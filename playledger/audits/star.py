"""Audits of the gold layer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.functions.statistics import argmax_label
from playledger.plans import tables
from playledger.plans.gold import DIMENSION_LINKS, MEMBER_COLUMN_RENAMES
from playledger.plans.scorecard import SCORES, min_max_scale
from playledger.sources.warehouse import Warehouse


def scorecard_anchors(facts: DataFrame) -> DataFrame:
    """Return the min-max scaling bounds, top game and scaled mean for each score.

    A mean close to 0 indicates that an outlier has compressed all other scores toward 0.
    """
    measures = [
        F.expr(f"double({measure}) AS {score}") for score, measure in SCORES.items()
    ]
    return (
        facts.where("release_date IS NOT NULL")
        .groupBy(*MEMBER_COLUMN_RENAMES.values())
        .agg(*measures)
        .unpivot("game_name", list(SCORES), "score_name", "value")
        .groupBy("score_name")
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            argmax_label("game_name", "value").alias("top_game"),
            F.expr(min_max_scale("avg(value)", "min(value)", "max(value)")).alias(
                "mean_score"
            ),
        )
    )


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Report null and unused members, duplicate keys and referential integrity per dimension.

    A valid star schema has no duplicate keys or orphan facts. The fact table is scanned once, and
    its foreign keys are matched to the dimensions with a union and aggregate instead of five joins.
    """
    foreign_keys = [
        col(link.fact_key).cast("bigint").alias(table.name)
        for table, link in DIMENSION_LINKS.items()
    ]
    fact_references = (
        warehouse.read(tables.FACT)
        .unpivot([], foreign_keys, "dimension_name", "key")
        .selectExpr("*", "true AS is_fact", "false AS is_unnamed")
    )
    dimension_members = [
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS dimension_name",
            f"bigint({link.key}) AS key",
            "false AS is_fact",
            f"{link.member} IS NULL AS is_unnamed",
        )
        for table, link in DIMENSION_LINKS.items()
    ]
    metric_exprs = {
        "member_count": "sum(members)",
        "null_members": "sum(unnamed)",
        "unused_members": "sum(members) FILTER (WHERE key IS NULL OR facts = 0)",
        "duplicate_keys": "count_if(key IS NOT NULL AND members > 1)",
        "linked_facts": "sum(facts) FILTER (WHERE key IS NOT NULL AND members > 0)",
        "keyless_facts": "sum(facts) FILTER (WHERE key IS NULL)",
        "orphan_facts": "sum(facts) FILTER (WHERE key IS NOT NULL AND members = 0)",
    }
    metrics = (
        reduce(DataFrame.unionByName, dimension_members, fact_references)
        .groupBy("dimension_name", "key")
        .agg(
            F.expr("count_if(is_fact) AS facts"),
            F.expr("count_if(NOT is_fact) AS members"),
            F.expr("count_if(is_unnamed) AS unnamed"),
        )
        .groupBy("dimension_name")
        .agg(*[F.expr(expr).alias(name) for name, expr in metric_exprs.items()])
    )
    dimension_names = warehouse.spark.tvf.explode(
        lit([table.name for table in DIMENSION_LINKS])
    )
    return (
        dimension_names.toDF("dimension_name")
        .join(metrics, "dimension_name", "left")
        .fillna(0)
    )
