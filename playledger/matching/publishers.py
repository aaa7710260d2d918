"""Group publishers into connected components based on shared titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playledger.operators.components import connected_components
from playledger.operators.joins import lookup_join


def publisher_groups(raw_sales: DataFrame) -> DataFrame:
    """Return each publisher with the name and size of its connected component.

    A group is named after the publisher that sorts first. For each title, publishers are linked
    only to the one that sorts first, which yields the same components as linking all pairs.
    """
    pairs = raw_sales.where("name IS NOT NULL AND publisher IS NOT NULL").select(
        "name", "publisher"
    )
    shared_titles = (
        pairs.groupBy("name")
        .agg(F.min("publisher").alias("first"), F.max("publisher").alias("last"))
        .where("first < last")
    )
    edges = lookup_join(pairs, shared_titles, ["name"])
    roots = connected_components(edges, "publisher", "first").toDF("publisher", "root")
    sizes = roots.groupBy(expr("root AS group_name")).agg(
        expr("count(*) + 1 AS group_size")
    )
    members = (
        raw_sales.where("publisher IS NOT NULL")
        .select("publisher")
        .distinct()
        .join(roots, "publisher", "left")
        .selectExpr("publisher", "coalesce(root, publisher) AS group_name")
    )
    return lookup_join(members, sizes, ["group_name"], "left").selectExpr(
        "publisher", "group_name", "coalesce(group_size, 1) AS group_size"
    )
