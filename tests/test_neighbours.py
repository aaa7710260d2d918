"""Tests for shuffle behaviour and tie-breaking in the nearest-neighbour search."""

import random
import re

from playledger.operators.neighbours import nearest_neighbours
from tests.support import explain_output, make_df, collect_sorted_tuples


def test_avoids_shuffles_at_lower_tree_levels_and_breaks_ties_by_label(wide_spark):
    rng = random.Random(8)
    points = [(rng.randrange(60), rng.randrange(60)) for _ in range(1500)]
    points += [(70 + copies, 0) for copies in range(1, 7) for _ in range(copies)]
    rows = [("grid", i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    points_df = make_df(wide_spark, "kind string, id int, x double, y double", rows)
    neighbours_df = nearest_neighbours(
        points_df, "kind", "id", ["x", "y"], 3, broadcast_nodes=5
    )
    assert not re.search(
        r"hashpartitioning\(parent#", explain_output(neighbours_df, "simple")
    )

    expected = []
    for i, (x, y) in enumerate(points):
        distances = [
            ((x - a) ** 2 + (y - b) ** 2, j)
            for j, (a, b) in enumerate(points)
            if j != i
        ]
        expected += [
            (i, rank, j) for rank, (_, j) in enumerate(sorted(distances)[:3], start=1)
        ]
    assert (
        collect_sorted_tuples(neighbours_df.select("id", "place", "neighbour"))
        == expected
    )
