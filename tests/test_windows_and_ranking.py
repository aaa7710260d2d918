"""Tests comparing distributed window and ranking operators with native windows and plain Python."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    isnull,
    last,
    lead,
    ntile,
    spark_partition_id,
    zeroifnull,
)

from playledger.operators import keys, ranking, windows
from tests.support import final_plan, make_df, collect_sorted_tuples, collect_tuples


@pytest.fixture(scope="module")
def skewed(wide_spark):
    """Return a skewed DataFrame in which the key `hot` spans most range partitions.

    One key is null, and `rare` contains long runs of nulls.
    """
    rng = random.Random(1)
    key_values = ["hot"] * 12 + ["a", "b", "z", None]
    rows = [
        (
            rng.choice(key_values),
            i,
            rng.randrange(9),
            i if rng.random() < 0.01 else None,
        )
        for i in range(600)
    ]
    rng.shuffle(rows)
    return make_df(wide_spark, "key string, at bigint, value bigint, rare bigint", rows)


@pytest.mark.parametrize("group", [["key"], []])
def test_range_partitioned_window_matches_native_window(skewed, group):
    range_window = windows.RangePartitionedWindow.over(
        skewed, group, [desc("at")]
    ).with_columns(
        before=windows.preceding_sum("value"),
        total=windows.group_total("value"),
        last=windows.last_preceding_value("rare"),
        following=windows.next_value("value"),
    )
    window = Window.partitionBy(*group).orderBy(desc("at"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.sum("value").over(Window.partitionBy(*group)),
        last("rare", ignorenulls=True).over(preceding_window),
        lead("value").over(window),
    )
    assert collect_sorted_tuples(range_window.rows) == collect_sorted_tuples(
        expected_df
    )


def test_range_partitioned_window_skips_partitions_emptied_by_filter(skewed):
    filtered_window = windows.RangePartitionedWindow.over(skewed, [], ["at"]).where(
        "at IN (0, 599)"
    )
    df = filtered_window.with_columns(following=windows.next_value("at")).rows
    assert collect_sorted_tuples(df.select("at", "following")) == [
        (0, 599),
        (599, None),
    ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(wide_spark):
    duplicates_df = wide_spark.range(10_000, numPartitions=20).selectExpr(
        "int(id < 0) AS same"
    )
    numbered_df, row_count = windows.add_row_numbers(duplicates_df, ["same"], "number")
    assert row_count == 10_000
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 10_001))
    assert (
        max(
            row[1]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 3000
    )


@pytest.mark.parametrize("size", [0, 3, 10, 23, 101])
def test_with_ntile_matches_native_ntile(wide_spark, size):
    df = wide_spark.range(size)
    expected_df = df.withColumn("tile", ntile(10).over(Window.orderBy(desc("id"))))
    actual_df = ranking.with_ntile(df, [desc("id")], 10, "tile")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("column", ["at", "value"])
def test_medians_are_exact(skewed, column):
    rows = collect_tuples(skewed.select("key", column))
    expected = {
        key: statistics.median(v for k, v in rows if k == key) for key, _ in rows
    }
    assert (
        dict(collect_tuples(ranking.median_per_key(skewed, ["key"], column, "median")))
        == expected
    )


def test_ties_share_a_rank(wide_spark):
    df = make_df(
        wide_spark, "key string, value bigint", [("k", v) for v in (5, 9, 9, 1, 5, 5)]
    )
    desc_rank_df = ranking.with_descending_rank(df, "value", "rank").select(
        "value", "rank"
    )
    assert collect_sorted_tuples(desc_rank_df) == [
        (1, 6),
        (5, 3),
        (5, 3),
        (5, 3),
        (9, 1),
        (9, 1),
    ]
    avg_rank_df = ranking.with_average_ranks(df, ["key"], ["value"]).select(
        "value", "value_rank"
    )
    assert dict(collect_tuples(avg_rank_df)) == {1: 1, 5: 3, 9: 5.5}


def test_first_and_last_per_key_return_whole_rows(spark):
    df = make_df(
        spark,
        "note string, key int, at int",
        [(None, 1, 1), ("b", 1, 2), ("c", 1, None)],
    )
    assert collect_tuples(ranking.first_per_key(df, ["key"], [isnull("at"), "at"])) == [
        (None, 1, 1)
    ]
    assert collect_tuples(ranking.last_per_key(df, ["key"], ["at"])) == [("b", 1, 2)]


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = final_plan(ranking.top_n_per_key(skewed, ["key"], ["at"], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("numbered", [keys.surrogate_keys, keys.few_surrogate_keys])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, wide_spark, numbered):
    members = [(name,) for name in ("b", None, "a", "B", "a ", "b")]
    for session, num_partitions in ((spark, 1), (wide_spark, 4)):
        df = make_df(session, "name string", members).repartition(num_partitions)
        keyed_df = numbered(df, "name", "key")
        assert collect_sorted_tuples(keyed_df) == [
            (1, "B"),
            (2, "a"),
            (3, "a "),
            (4, "b"),
            (5, None),
        ]


def test_new_member_keys_start_after_max_existing_key(spark):
    dimension_df = make_df(spark, "key bigint, name string", [(1, "m"), (7, None)])
    incoming_df = make_df(
        spark, "name string", [("z",), ("m",), (None,), ("a",), ("z",)]
    )
    new_members_df = keys.new_members(dimension_df, incoming_df, "name", "key")
    assert collect_sorted_tuples(new_members_df) == [(8, "a"), (9, "z")]
