"""Check joins, connected components and nearest-match searches against brute-force results."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playledger.operators import edit_distance as blocks
from playledger.operators.components import connected_components
from playledger.operators.edit_distance import nearest_text
from playledger.operators.joins import (
    as_of_join,
    semi_join,
    lookup_join,
    approx_semi_join,
)
from playledger.operators.neighbours import nearest_neighbours
from tests.support import final_plan, make_df, collect_sorted_tuples, collect_tuples


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 30 = 0, id, 1) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.max("id").alias("highest"))

    def uses_skew_join(joined_df):
        return "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.sum(expr("highest - id")))
        )

    assert not uses_skew_join(df.join(lookup_df, "key"))
    assert uses_skew_join(lookup_join(df, lookup_df, ["key"]))


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(spark):
    left_df = make_df(spark, "key string", [("a",), ("a",), ("A",), (None,)])
    right_df = make_df(spark, "key string", [("a",), ("a",), ("a",), (None,)])
    assert collect_tuples(semi_join(left_df, right_df, "key")) == [("a",), ("a",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 300_000, 3).selectExpr("int(id) AS id")
    df = approx_semi_join(spark.range(300_000), keys_df, "id")
    matches, false_positives = df.selectExpr(
        "count_if(id % 3 = 0)", "count_if(id % 3 <> 0)"
    ).first()
    assert matches == 100_000 and false_positives < 100


def test_as_of_join_finds_the_latest_entry(wide_spark):
    rng = random.Random(2)

    def sample_key_and_time():
        return rng.choice([1] * 8 + [2, 3, None]), rng.choice([*range(40), None])

    rows = [(*sample_key_and_time(), row_id) for row_id in range(300)]
    history = [(*sample_key_and_time(), entry) for entry in range(40)]

    def get_latest_entry(key, as_of):
        entries = [
            (t, entry)
            for k, t, entry in history
            if k == key and None not in (k, t, as_of)
        ]
        candidates = [(t, entry) for t, entry in entries if t <= as_of]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(wide_spark, "key int, at int, number int", rows),
        make_df(wide_spark, "key int, at int, entry int", history * 2),
        "key",
        "at",
        "entry",
    )
    expected = [(row_id, get_latest_entry(key, as_of)) for key, as_of, row_id in rows]
    assert collect_sorted_tuples(joined_df.select("number", "entry")) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(150), 150)
    hub_edges = [(999, spoke) for spoke in range(200, 300)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (500, 500),
        (600, None),
        (701, 700),
        (700, 701),
    ]
    roots_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted_tuples(roots_df) == [
        *[(node, 0) for node in range(1, 150)],
        *[(node, 200) for node in range(201, 300)],
        (701, 700),
        (999, 200),
    ]


def edit_distance(one, other):
    """Compute the Levenshtein distance using the standard dynamic programming algorithm."""
    prev_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        row = [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("max_pairs", [0, 4, 10**6])
def test_nearest_text_matches_brute_force_for_any_block_size(spark, max_pairs):
    rng = random.Random(4)
    alphabet = "abc \N{VIDEO GAME}é"

    def generate_word(length):
        return "".join(rng.choices(alphabet, k=length))

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + generate_word(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return text

    # Generate random targets, many sharing a phrase, then add typos to create the probes.
    texts = [generate_word(rng.randrange(12)) for _ in range(120)]
    texts += [f"the tale of {generate_word(4)} the great" for _ in range(25)] + [
        generate_word(70)
    ]
    targets = [(rng.choice("xy"), text, f"{i:03}") for i, text in enumerate(texts)]
    probes = {(scope, add_typos(text)) for scope, text, _ in targets * 2}
    expected = []
    for scope, text in probes:
        candidates = [target for target in targets if target[0] == scope]
        distance, label = min(
            (edit_distance(text, other), label) for _, other, label in candidates
        )
        if distance <= 2:
            expected.append((scope, text, label, distance))

    matches_df = nearest_text(
        make_df(spark, "scope string, text string", probes),
        make_df(spark, "scope string, text string, label string", targets),
        max_pairs,
    )
    assert collect_sorted_tuples(matches_df) == sorted(expected)


def test_nearest_text_splits_block_with_few_probes_and_many_targets(spark, monkeypatch):
    pair_counts, original_join = [], blocks._meet

    def join_spy(probes_df, targets_df):
        pair_counts.append(original_join(probes_df, targets_df).count())
        return original_join(probes_df, targets_df)

    monkeypatch.setattr(blocks, "_meet", join_spy)
    title_expr = "'the long shared start of a title ' || left(md5(string(id)), 8)"
    titles_df = spark.range(80_000).selectExpr(
        "'' AS scope", f"{title_expr} AS text", "id"
    )
    probes_df = titles_df.where("id < 120").selectExpr(
        "scope", "left(text, 40) || 'z' AS text"
    )
    matches_df = nearest_text(
        probes_df, titles_df.selectExpr("scope", "text", "string(id) AS label")
    )
    assert collect_tuples(matches_df.groupBy("distance").count()) == [(1, 120)]
    assert sum(pair_counts) < 120 * 80_000 / 50


@pytest.mark.parametrize(("fan_out", "broadcast_nodes"), [(5, 30), (64, 200_000)])
def test_nearest_neighbours_match_brute_force(
    wide_spark, monkeypatch, fan_out, broadcast_nodes
):
    monkeypatch.setattr("playledger.operators.neighbours._FAN_OUT", fan_out)
    rng = random.Random(5)
    point_cloud = [[rng.expovariate(1) ** 2 for _ in range(3)] for _ in range(500)]
    points = {
        "cloud": [*point_cloud, [90.0, 0, 0]],
        "lattice": [
            [float(rng.randrange(-3, 3)) for _ in range(3)] for _ in range(300)
        ],
        "copies": [[1.0, 1.0, 1.0]] * 40 + [[2.0, 1.0, 1.0]],
        "few": [[0.0, 0.0, float(z)] for z in range(3)],
        "alone": [[0.0, 0.0, 0.0]],
    }
    rows = [
        (group, i, *point) for group in points for i, point in enumerate(points[group])
    ]
    points_df = make_df(
        wide_spark, "kind string, id int, x double, y double, z double", rows
    )

    actual = {}
    neighbours_df = nearest_neighbours(
        points_df, "kind", "id", ["x", "y", "z"], 4, broadcast_nodes
    )
    for group, i, rank, neighbour, distance in collect_sorted_tuples(neighbours_df):
        distances = actual.setdefault((group, i), {})
        assert (
            neighbour != i and neighbour not in distances and rank == len(distances) + 1
        )
        assert distance == pytest.approx(
            math.dist(points[group][i], points[group][neighbour])
        )
        distances[neighbour] = distance
    for group, i, *point in rows:
        expected = sorted(math.dist(point, other) for other in points[group])[1:5]
        assert list(actual.get((group, i), {}).values()) == pytest.approx(expected)
