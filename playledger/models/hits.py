"""Predict whether a title will sell a million units on any platform, without sales features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    zip_with,
)

from playledger.functions.numbers import is_finite
from playledger.models.features import HELD_OUT, RELEASE_FEATURES, with_popularity
from playledger.plans import catalog, silver
from playledger.runtime import checkpoint

_TITLE_FEATURES = (
    *RELEASE_FEATURES,
    "if(total_rating BETWEEN 0 AND 100, (total_rating - 70) / 10, 0)",
    "if(total_rating BETWEEN 0 AND 100, 1, 0)",
    "ln(1D + greatest(total_rating_count, 0))",
    "ln(listings)",
)


def classify_hits(
    raw_sales: DataFrame, games: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the predicted `hit_probability` and actual `is_hit` label for each held-out title.

    A logistic regression is trained on the remaining titles present in both sources, using ratings,
    release date, popularity, platforms and genres as features.
    """
    titles = catalog.select_best_records(games).join(_chart_titles(raw_sales), "name")
    title_features = checkpoint(
        with_popularity(titles, readings).selectExpr(
            "name",
            "id AS game_id",
            "is_hit",
            f"{HELD_OUT} AS held_out",
            "tags",
            f"popularity || array({', '.join(_TITLE_FEATURES)}) AS measures",
        )
    )
    encoded = with_tag_flags(title_features).withColumn(
        "measures", array_to_vector(col("measures"))
    )
    assembler = VectorAssembler(
        inputCols=["measures", "tag_flags"], outputCol="features"
    )
    examples = (
        assembler.transform(encoded) if not title_features.isEmpty() else title_features
    )
    probability = _fit(examples.where("NOT held_out")).alias("hit_probability")
    return examples.where("held_out").select("name", "game_id", "is_hit", probability)


def with_tag_flags(titles: DataFrame) -> DataFrame:
    """Add `tag_flags`, a sparse multi-hot encoding of `tags` with one index per distinct tag."""
    encoder = CountVectorizer(
        inputCol="tags", outputCol="tag_flags", binary=True, vocabSize=2**30
    )
    return encoder.fit(titles).transform(titles)


def _chart_titles(raw_sales: DataFrame) -> DataFrame:
    """Return the hit label, listing count, and platform and genre tags for each sales title."""
    global_sales = col("global_sales")
    is_million_seller = (global_sales >= silver.MIN_SALES_MILLIONS) & is_finite(
        global_sales
    )
    return raw_sales.groupBy("name").agg(
        (count_if(is_million_seller) > 0).alias("is_hit"),
        count("*").alias("listings"),
        expr(
            "sort_array(collect_set('on ' || platform) || collect_set('of ' || genre)) AS tags"
        ),
    )


def _fit(training: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over `features`.

    The model itself is not sent to the executors: it references the session, which Spark can't
    serialise once an `Observation` has been used in it.
    """
    hit_count, row_count = training.agg(count_if("is_hit"), count("*")).first()
    if hit_count in (0, row_count):
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        return lit((hit_count + 1) / (row_count + 2))
    labelled = training.selectExpr("double(is_hit) AS label", "features")
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    weights = ", ".join(f"{weight}D" for weight in model.coefficients.toArray())
    features = vector_to_array(col("features"))
    terms = zip_with(
        features, expr(f"array({weights})"), lambda value, weight: value * weight
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))
