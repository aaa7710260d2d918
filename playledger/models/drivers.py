"""Multiple regression of sales on rating, hype and engagement."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from playledger.functions.statistics import pearson

MIN_FACTS = 10

# Predictors are treated as collinear unless their correlation matrix's determinant exceeds this.
_SINGULARITY_TOLERANCE = 1e-12

# Aliases for the three predictors and the target. Correlation columns combine two, e.g. `ab`.
_VARIABLES = {
    "a": "rating",
    "b": "ln(want_to_play_score)",
    "c": "ln(played_score)",
    "y": "ln(global_sales)",
}


def fit_sales_drivers(facts: DataFrame) -> DataFrame:
    """Fit an OLS regression of log unit sales on rating, log hype and log engagement per genre.

    A single aggregation computes means, standard deviations and correlations for all genres, and
    Cramer's rule solves each genre's three normal equations. All estimates are null if the solution
    is not unique.
    """
    is_valid = " AND ".join(
        f"{name} > 0 AND {name} < double('inf')"
        for name in ("rating", "want_to_play_score", "played_score")
    )
    moments = (
        facts.where(is_valid)
        .selectExpr(
            "genre_name", *[f"{expr} AS {name}" for name, expr in _VARIABLES.items()]
        )
        .groupBy("genre_name")
        .agg(
            count("*").alias("fact_count"),
            *[avg(name).alias(f"mean_{name}") for name in _VARIABLES],
            *[stddev_pop(name).alias(f"sd_{name}") for name in _VARIABLES],
            *[pearson(x, y).alias(x + y) for x, y in combinations(_VARIABLES, 2)],
        )
        .where(col("fact_count") >= MIN_FACTS)
    )
    determinant = F.expr("1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc")
    with_det = moments.withColumn(
        "det", when(determinant > _SINGULARITY_TOLERANCE, determinant)
    )
    # Correlations are undefined when sales are constant, so the slopes default to zero.
    standardised = with_det.selectExpr(
        "*",
        "nvl(ay * (1 - bc * bc) + `by` * (ac * bc - ab) + cy * (ab * bc - ac), 0) / det AS beta_a",
        "nvl(ay * (ac * bc - ab) + `by` * (1 - ac * ac) + cy * (ab * ac - bc), 0) / det AS beta_b",
        "nvl(ay * (ab * bc - ac) + `by` * (ab * ac - bc) + cy * (1 - ab * ab), 0) / det AS beta_c",
    )
    coefficients = standardised.selectExpr(
        "*",
        "try_divide(beta_a * sd_y, sd_a) AS rating_coef",
        "try_divide(beta_b * sd_y, sd_b) AS hype_coef",
        "try_divide(beta_c * sd_y, sd_c) AS played_coef",
    )
    return coefficients.selectExpr(
        "genre_name",
        "fact_count",
        "mean_y - rating_coef * mean_a - hype_coef * mean_b - played_coef * mean_c AS intercept",
        "rating_coef",
        "hype_coef",
        "played_coef",
        "beta_a * ay + beta_b * `by` + beta_c * cy AS r_squared",
    )
