"""Connected components of a graph stored as an edge list.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). A chain of n nodes takes about log n iterations. Each step is a min aggregation and
a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from playledger.operators.joins import lookup_join
from playledger.runtime import release_staged, staged


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each `node` in the edge list with the minimum node of its component as `root`.

    Roots and nodes without an edge to another node are omitted.
    """
    edges = staged(
        df.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = staged(_small_star(_large_star(edges)).distinct())
        release_staged(previous_edges)
    return edges.selectExpr("high AS node", "low AS root")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its lowest neighbour."""
    return lookup_join(edges, _lowest_neighbours(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "side", "node")
        .groupBy("node")
        .agg(expr("bool_or(side = 'high') AND count(*) > 1").alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
