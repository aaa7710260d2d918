"""Test data quality expectations and reshape operators."""

from datetime import date

import pytest
from pyspark.sql import Observation

from playledger.operators import expectations, reshape
from tests.support import make_df, collect_sorted_tuples, collect_tuples


@pytest.fixture
def rows(spark):
    values = [
        (1.0, "a"),
        (2.0, None),
        (2.5, "b"),
        (-0.5, "c"),
        (None, "d"),
        (float("inf"), "e"),
    ]
    return make_df(spark, "x double, label string", values)


@pytest.fixture
def rules():
    return {
        "whole": expectations.is_whole_number("x"),
        "positive": "x > 0",
        "text": expectations.has_type("label", "string"),
    }


def test_keeps_only_rows_passing_all_rules(rows, rules):
    assert collect_tuples(expectations.expect_all_or_drop(rows, rules)) == [
        (1.0, "a"),
        (2.0, None),
    ]
    assert expectations.expect_all_or_drop(rows, {}).count() == 6


def test_type_rule_checks_schema_not_values(rows):
    rules = {"text": expectations.has_type("x", "string")}
    assert expectations.expect_all_or_drop(rows, rules).isEmpty()


def test_failed_rules_are_listed_alphabetically(rows, rules):
    names = [row[0] for row in rows.select(expectations.failed_rules(rules)).collect()]
    assert names == ["", "", "whole", "positive,whole", "positive,whole", "whole"]


def test_observed_metrics_match_separate_scan(spark, rows, rules):
    observation = Observation()
    expectations.expect_all_or_drop(rows, rules, observation).collect()
    expected = [("positive", 4, 2), ("text", 6, 0), ("whole", 2, 4)]
    assert (
        collect_sorted_tuples(expectations.observed_metrics(spark, observation, rules))
        == expected
    )
    assert collect_sorted_tuples(expectations.rule_metrics(rows, rules)) == expected


def test_violation_lists_failed_rules_and_counts_each_row_once(rows, rules):
    with pytest.raises(
        expectations.RuleViolation, match=r"whole \(4\), positive \(2\)"
    ) as exc_info:
        expectations.expect_all_or_fail(rows, rules)
    assert (exc_info.value.invalid_rows, exc_info.value.checked_rows) == (4, 6)


def test_pivot_keeps_first_value_and_allows_special_characters_in_labels(spark):
    records = [(1, "a.b", 0.2, 9), (1, "a.b", 0.1, 3), (2, "3 `d`'s \\ ${x}", 0.0, 1)]
    long_df = make_df(spark, "key int, label string, value double, at int", records)
    labels = reshape.collect_pivot_labels(long_df, "label")
    wide_df = reshape.pivot_first(long_df, "key", "label", "value", "at", labels)
    assert wide_df.columns == ["key", "3 `d`'s \\ ${x}", "a.b"]
    assert collect_sorted_tuples(wide_df) == [(1, None, 0.1), (2, 0.0, None)]


def test_raises_when_labels_exceed_pivot_max_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "3")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        reshape.collect_pivot_labels(session.range(4), "id")


def test_date_spine_has_no_gaps_and_is_empty_for_all_null_input(spark):
    days_df = make_df(
        spark, "day date", [(date(2024, 3, 1),), (None,), (date(2024, 2, 28),)]
    )
    spine_df = reshape.date_spine(days_df, "day", "full")
    assert [row.full.day for row in spine_df.collect()] == [28, 29, 1]
    assert reshape.date_spine(days_df.where("day IS NULL"), "day", "full").isEmpty()
