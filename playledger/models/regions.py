"""Cluster and compare titles by regional sales."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct

from playledger.functions.numbers import UNITS_PER_MILLION
from playledger.functions.statistics import has_multiple_values
from playledger.operators.neighbours import nearest_neighbours
from playledger.runtime import checkpoint, run_concurrently
from playledger.sources.schemas import REGIONS

SHARES = {name: name.replace("_sales", "_share") for name in REGIONS}


def taste_clusters(
    sales: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each silver title's regional sales shares and k-means cluster.

    Clusters are numbered by descending NA share. K-means can converge to a poor local optimum, so
    it is run with several seeds and the lowest-cost model is used.
    """
    total = " + ".join(REGIONS)
    titles = checkpoint(
        _regional_units(sales, "name")
        .where(f"{total} > 0")
        .selectExpr(
            "name",
            *[f"{name} / ({total}) AS {share}" for name, share in SHARES.items()],
        )
    )
    if not titles.agg(has_multiple_values(struct(*SHARES.values()))).first()[0]:
        # K-means requires at least two distinct points.
        return titles.withColumn("cluster_id", lit(1))
    points = titles.withColumn("features", array_to_vector(array(*SHARES.values())))
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-5)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        sales.sparkSession, *[partial(est.fit, points) for est in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    cluster_ranks = [1 + sum(other > centre for other in centres) for centre in centres]
    cluster_id = lit(cluster_ranks)[col("prediction")].alias("cluster_id")
    return best_model.transform(points).select(*titles.columns, cluster_id)


def comparable_games(sales: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each silver title's nearest neighbours in its genre by sales across all four regions.

    Sales are scaled as ln(1 + millions), so the same difference matters less between top sellers.
    """
    points = _regional_units(sales, "genre", "name").withColumns(
        {name: expr(f"ln(1 + {name} / {UNITS_PER_MILLION})") for name in REGIONS}
    )
    nearest = nearest_neighbours(points, "genre", "name", list(REGIONS), top_k)
    return nearest.withColumnRenamed("neighbour", "comparable_name")


def _regional_units(sales: DataFrame, *keys: str) -> DataFrame:
    sums = [expr(f"sum(double({name})) AS {name}") for name in REGIONS]
    return sales.dropna(subset=keys).groupBy(*keys).agg(*sums)
