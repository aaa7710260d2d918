"""Exact k-nearest neighbour search in low dimensions, using joins over a bounding box tree.

Points with identical coordinates are deduplicated into sites, which are numbered along a Z-order
curve. A site's neighbours on that curve, and on a shifted curve with different discontinuities,
give a search radius guaranteed to contain enough candidates. Ranges of consecutive sites form the
nodes of a balanced tree, and each site traverses only the bounding boxes within its radius.

The lowest levels account for most bounding box checks, so they are nested into one row per subtree.
A site is shuffled once to each candidate subtree, which is then traversed locally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from playledger.operators.joins import lookup_join
from playledger.operators.ranking import top_n_per_key
from playledger.operators.windows import add_row_numbers
from playledger.runtime import spread, staged

_FAN_OUT = 16
_LEAF_SITES = 4
_CURVE_CHUNK = 1024
_NESTED_LEVELS = 3
_SITES_PER_TASK = 25_000


def nearest_neighbours(
    points: DataFrame,
    group_col: str,
    label_col: str,
    axes: Sequence[str],
    k: int,
    broadcast_nodes: int = 200_000,
) -> DataFrame:
    """Find each point's `k` nearest neighbours in its group by Euclidean distance, excluding itself.

    Labels must be unique within a group, and points must have one to five finite coordinates. The
    result contains the group, the label, `place` (1-based rank), `neighbour` and `distance`. Upper
    tree levels with at most `broadcast_nodes` nodes are broadcast; Spark chooses the join strategy
    for the others based on their size.
    """
    points = staged(points.select(group_col, label_col, *axes))
    site_keys = [group_col, *axes]
    # Keep one extra candidate throughout, since each point also matches itself.
    num_candidates = k + 1
    sites = top_n_per_key(points, site_keys, [label_col], num_candidates).groupBy(
        *site_keys
    )
    min_coord, max_coord, num_groups = points.agg(
        F.min(array_min(array(*axes))),
        F.max(array_max(array(*axes))),
        count_distinct(group_col),
    ).first()
    curve, shifted_curve = (
        _z_order(axes, min_coord or 0.0, max_coord or 0.0, shift)
        for shift in (0.0, 1 / 3)
    )
    numbered, num_sites = add_row_numbers(
        sites.agg(collect_list(label_col).alias("labels")).withColumns(curve),
        [group_col, *curve, *axes],
        "number",
    )
    reordered, _ = add_row_numbers(
        numbered.select("number", *site_keys).withColumns(shifted_curve),
        [group_col, *shifted_curve, *axes],
        "place",
    )
    num_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        num_sites // _SITES_PER_TASK,
    )

    frontier = _with_radius(
        reordered, group_col, axes, num_candidates, num_partitions
    ).withColumn("node", expr("0L"))
    spans = _node_spans(num_sites)
    upper_spans = spans[:-_NESTED_LEVELS]
    lower_spans = spans[-_NESTED_LEVELS:]
    for span in upper_spans:
        nodes = _build_tree_level(numbered, group_col, axes, span)
        should_broadcast = num_sites // span + num_groups <= broadcast_nodes
        frontier = _expand_to_children(
            frontier, broadcast(nodes) if should_broadcast else nodes, group_col, axes
        )
        frontier = frontier.where(_within_radius(axes, exactly=span == upper_spans[-1]))

    frontier = (
        frontier.select("number", *site_keys, "radius", "node")
        .repartition(num_partitions, "node", group_col)
        .join(
            _build_subtrees(
                numbered, group_col, axes, lower_spans, num_partitions
            ).hint("shuffle_hash"),
            ["node", group_col],
        )
    )
    for span in lower_spans:
        frontier = frontier.select(
            "number", *axes, "radius", explode("children").alias("child")
        )
        frontier = frontier.select("number", *axes, "radius", "child.*")
        if span > 1:
            frontier = frontier.where(_within_radius(axes, exactly=span == _LEAF_SITES))

    candidates = (
        frontier.withColumn("squared", expr(_squared_distance_sql("low_", axes)))
        .where("sqrt(squared) <= radius")
        .select("number", "squared", explode("labels").alias("neighbour"))
    )
    nearest = (
        top_n_per_key(candidates, ["number"], ["squared", "neighbour"], num_candidates)
        .groupBy("number")
        .agg(sort_array(collect_list(struct("squared", "neighbour"))).alias("nearest"))
    )
    # Sparse sites store all their labels. Dense sites already contain all their points' neighbours.
    sparse_sites = numbered.where(size("labels") < num_candidates).select(
        "number", group_col, "labels"
    )
    sparse_results = nearest.join(sparse_sites, "number").withColumn(
        label_col, explode("labels")
    )
    same_site_expr = "transform(sort_array(labels), other -> (0D AS squared, other AS neighbour)) AS nearest"
    dense_sites = staged(
        numbered.where(size("labels") == num_candidates).selectExpr(
            *site_keys, same_site_expr
        )
    )
    results = sparse_results.select(group_col, label_col, "nearest").unionByName(
        lookup_join(points, dense_sites, site_keys).select(
            group_col, label_col, "nearest"
        )
    )
    neighbours_expr = (
        f"slice(filter(nearest, other -> other.neighbour <> {label_col}), 1, {k})"
    )
    exploded = results.selectExpr(
        group_col, label_col, f"posexplode({neighbours_expr}) AS (at, other)"
    )
    return exploded.selectExpr(
        group_col,
        label_col,
        "at + 1 AS place",
        "other.neighbour",
        "sqrt(other.squared) AS distance",
    )


def _expand_to_children(
    frontier: DataFrame, nodes: DataFrame, group_col: str, axes: Sequence[str]
) -> DataFrame:
    """Replace each node in a site's search frontier with its children."""
    sites = frontier.selectExpr("number", group_col, *axes, "radius", "node AS parent")
    return sites.join(nodes, ["parent", group_col])


def _within_radius(axes: Sequence[str], exactly: bool) -> str:
    """Return a SQL predicate that checks whether a bounding box is within the search radius.

    Uses Euclidean distance if `exactly` is set, and a per-axis check otherwise. Whole-stage codegen
    fuses successive levels into one method, and too many exact checks make it too large to JIT.
    """
    if not exactly:
        return " AND ".join(
            f"low_{x} - {x} <= radius AND {x} - high_{x} <= radius" for x in axes
        )
    gaps = [f"greatest(low_{x} - {x}, {x} - high_{x}, 0D)" for x in axes]
    return f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)}) <= radius"


def _z_order(
    axes: Sequence[str], min_coord: float, max_coord: float, shift: float
) -> dict[str, Column]:
    """Compute the Z-order value as coarse and fine columns, each interleaving the axes' bits.

    The curve covers twice the points' extent and starts `shift` times that extent below `min_coord`.
    """
    num_cells = 2 ** min(60 // len(axes), 26)
    extent = max_coord - min_coord or 1.0
    min_coord, scale = min_coord - shift * extent, num_cells * num_cells / (2 * extent)

    def interleave_bits(operator: str) -> Column:
        # Parsing binary digits in base 2^d leaves room between bits for the other d - 1 axes.
        digits = [
            f"bin(bigint(({x} - {min_coord}D) * {scale}D) {operator} {num_cells})"
            for x in axes
        ]
        spaced_bits = [f"bigint(conv({text}, {2 ** len(axes)}, 10))" for text in digits]
        return expr(
            " + ".join(
                f"shiftleft({bits}, {offset})"
                for offset, bits in enumerate(spaced_bits)
            )
        )

    return {"coarse": interleave_bits("div"), "fine": interleave_bits("%")}


def _squared_distance_sql(prefix: str, axes: Sequence[str]) -> str:
    """Return SQL for the squared distance to the point whose column names start with `prefix`."""
    return " + ".join(f"({prefix}{x} - {x}) * ({prefix}{x} - {x})" for x in axes)


def _with_radius(
    sites: DataFrame,
    group_col: str,
    axes: Sequence[str],
    num_candidates: int,
    num_partitions: int,
) -> DataFrame:
    """Add a `radius` covering `num_candidates` sites, from neighbours in `place` or `number` order."""
    site_cols = ["number", group_col, *axes]
    frame_offset = 2 * num_candidates
    distances_expr = f"transform(nearby, other -> ({_squared_distance_sql('other.', axes)} AS squared, other.number))"

    def with_nearest(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
        chunks = df.withColumn("chunk", expr(f"{order_col} div {_CURVE_CHUNK}"))
        window = (
            Window.partitionBy("chunk", group_col)
            .orderBy(order_col)
            .rowsBetween(-frame_offset, frame_offset)
        )
        return (
            chunks.repartition(num_partitions, "chunk", group_col)
            .withColumn("nearby", collect_list(struct("number", *axes)).over(window))
            .selectExpr(
                *df.columns,
                f"slice(sort_array({distances_expr}), 1, {num_candidates}) AS {output_col}",
            )
        )

    candidates = with_nearest(with_nearest(sites, "place", "two"), "number", "one")
    squared_radius_expr = (
        f"get(sort_array(array_union(one, two)), {num_candidates - 1}).squared"
    )
    radii = candidates.selectExpr(
        *site_cols, f"coalesce(sqrt({squared_radius_expr}), double('inf')) AS radius"
    )
    return spread(staged(radii), "number")


def _node_spans(num_sites: int) -> list[int]:
    """Return the number of sites per node at each level, from below the root to single sites."""
    spans = [_LEAF_SITES, 1]
    while spans[0] * _FAN_OUT < num_sites:
        spans.insert(0, spans[0] * _FAN_OUT)
    return spans


def _build_tree_level(
    sites: DataFrame, group_col: str, axes: Sequence[str], span: int
) -> DataFrame:
    """Build one tree level, with the `parent` and bounding box of each `node`."""
    nodes = sites.groupBy(group_col, expr(f"(number - 1) div {span} AS node")).agg(
        *[F.min(x).alias(f"low_{x}") for x in axes],
        *[F.max(x).alias(f"high_{x}") for x in axes],
    )
    return nodes.withColumn("parent", expr(f"node div {_FAN_OUT}"))


def _build_subtrees(
    sites: DataFrame,
    group_col: str,
    axes: Sequence[str],
    spans: list[int],
    num_partitions: int,
) -> DataFrame:
    """Build a row for each `node` just above the given levels, nesting its subtree in `children`."""
    low_cols = [f"low_{x}" for x in axes]
    high_cols = [f"high_{x}" for x in axes]
    nested = (
        sites.withColumn("node", expr(f"(number - 1) div {spans[0] * _FAN_OUT}"))
        .select("node", "number", group_col, *axes, "labels")
        .repartition(num_partitions, "node", group_col)
        .withColumns(
            {f"{bound}_{x}": col(x) for x in axes for bound in ("low", "high")}
        )
        .withColumn("child", struct(*low_cols, "labels"))
    )
    for span in reversed(spans[:-1]):
        nested = nested.groupBy(
            "node", group_col, expr(f"(number - 1) div {span}")
        ).agg(
            *[F.min(name).alias(name) for name in ("number", *low_cols)],
            *[F.max(name).alias(name) for name in high_cols],
            collect_list("child").alias("children"),
        )
        nested = nested.withColumn("child", struct(*low_cols, *high_cols, "children"))
    return nested.groupBy("node", group_col).agg(
        collect_list("child").alias("children")
    )
