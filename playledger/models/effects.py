"""Estimate each platform's effect on sales, controlling for the titles released on it.

Centred log sales are modelled as a title effect plus a platform effect, with a ridge penalty of 1
on every effect. At the optimum, `effect * (row_count + 1)` for each title or platform equals the
sum of its rows' centred log sales minus the other factor's effects on those rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ln,
    sort_array,
    struct,
)

from playledger.functions.numbers import is_finite
from playledger.operators.reshape import collect_pivot_rows
from playledger.runtime import checkpoint, staged


def title_platform_effects(raw_sales: DataFrame) -> DataFrame:
    """Estimate the sales `multiplier` for each title and each platform.

    Title effects are eliminated by substitution in Spark, leaving one equation per platform. That
    system is solved exactly on the driver, and title effects are recovered by back-substitution.
    """
    stats = staged(
        raw_sales.where(
            "name IS NOT NULL AND platform IS NOT NULL AND global_sales > 0"
        )
        .where(is_finite("global_sales"))
        .groupBy("name", "platform")
        .agg(count("*").alias("n"), F.sum(ln("global_sales")).alias("logs"))
    )
    totals = stats.groupBy("platform").agg(
        F.sum("n").alias("n"), F.sum("logs").alias("logs")
    )
    platforms = collect_pivot_rows(totals, "platform")
    counts, log_sums = (
        np.array([row[name] for row in platforms], float) for name in ("n", "logs")
    )
    mean = float(log_sums.sum() / max(counts.sum(), 1))
    platform_names = lit([row.platform for row in platforms]).cast("array<string>")
    index = array_position(platform_names, col("platform")).cast("int") - 1
    titles = checkpoint(
        stats.groupBy("name").agg(
            F.sum("n").alias("row_count"),
            (F.sum("logs") - F.sum("n") * mean).alias("centred"),
            sort_array(collect_list(struct(index.alias("at"), "n"))).alias("line_up"),
        )
    )
    # Titles with the same `line_up` contribute identical matrix terms, so group before exploding.
    cross_terms = (
        titles.groupBy("line_up", "row_count")
        .agg(count("*").alias("titles"), F.sum("centred").alias("centred"))
        .withColumn("one", explode("line_up"))
        .withColumn("other", explode("line_up"))
        .groupBy("one.at", "other.at")
        .agg(
            expr("sum(titles / (row_count + 1) * one.n * other.n)"),
            expr("sum(centred / (row_count + 1) * one.n)"),
        )
    )
    matrix = np.diag(counts + 1)
    rhs = log_sums - counts * mean
    for i, j, weight, explained in cross_terms.collect():
        matrix[i, j] -= weight
        if i == j:
            rhs[i] -= explained
    coefs = lit(np.linalg.solve(matrix, rhs).tolist()).cast("array<double>")

    platform_effect_sum = aggregate(
        "line_up", lit(0.0), lambda acc, entry: acc + entry.n * coefs[entry.at]
    )
    title_effects = titles.select(
        lit("title").alias("factor"),
        col("name").alias("member"),
        "row_count",
        ((col("centred") - platform_effect_sum) / (col("row_count") + 1)).alias(
            "effect"
        ),
    )
    effects = title_effects.union(
        totals.select(lit("platform"), "platform", "n", coefs[index])
    )
    return effects.selectExpr(
        "factor", "member", "row_count", "exp(effect) AS multiplier"
    )
