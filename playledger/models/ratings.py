"""Impute missing game ratings from popularity instead of filling them with zero."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playledger.functions.numbers import clamp
from playledger.models.features import HELD_OUT, RELEASE_FEATURES, with_popularity
from playledger.runtime import checkpoint

LOWEST_RATING, HIGHEST_RATING = 0.0, 100.0

# Divided by the training size, so it regularises rare types and weakens as the catalog grows.
_RIDGE_PENALTY = 20.0


def impute_ratings(games: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each record's `predicted_rating` by ridge regression on popularity and release date.

    `usage` is `impute` for records without a valid rating, `test` for rated records held out for
    evaluation, and `train` otherwise. If the training set is empty, the prediction is the midpoint
    of the rating scale.
    """
    rating = f"if(total_rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}, total_rating, NULL)"
    records = games.selectExpr(
        "id", "first_release_date", f"{rating} AS known_rating"
    ).distinct()
    examples = checkpoint(
        with_popularity(records, readings).selectExpr(
            "id",
            "known_rating",
            f"""CASE WHEN known_rating IS NULL THEN 'impute' WHEN {HELD_OUT} THEN 'test'
                     ELSE 'train' END AS usage""",
            f"popularity || array({', '.join(RELEASE_FEATURES)}) AS features",
        )
    ).withColumn("features", array_to_vector(col("features")))
    training = examples.where("usage = 'train'")
    training_size = training.count()
    if training_size == 0:
        scored = examples.withColumn(
            "prediction", lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    else:
        estimator = LinearRegression(
            labelCol="known_rating",
            regParam=_RIDGE_PENALTY / training_size,
            standardization=False,
        )
        scored = estimator.fit(training).transform(examples)
    predicted = clamp("prediction", LOWEST_RATING, HIGHEST_RATING).alias(
        "predicted_rating"
    )
    return scored.select("id", "known_rating", "usage", predicted)
