"""Test column expressions on edge cases."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from playledger.functions import dates, numbers, statistics, text
from tests.support import make_df

NAN, INF = float("nan"), float("inf")


def evaluate(spark, expression, type_name, values):
    """Evaluate an expression over a column `x` containing `values` and collect the results."""
    df = make_df(spark, {"x": type_name}, [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_units_are_truncated_and_invalid_values_become_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    millions = [2.01, 2148.0, -0.25, -1e-9, None, NAN, INF, 1e13]
    units = evaluate(session, numbers.millions_to_units("x"), "double", millions)
    assert units == [2_009_999, 2_148_000_000, -250_000, 0, None, None, None, None]


def test_exact_unit_conversion_preserves_precision(spark):
    millions = [hundredths / 100 for hundredths in range(1, 1001)]
    units_expr = numbers.millions_to_units("x", exact=True)
    units = evaluate(spark, units_expr, "double", [*millions, NAN, 9.9e12])
    assert units == [*range(10_000, 10_010_000, 10_000), None, None]


def test_is_finite_rejects_nan_and_infinity(spark):
    actual = evaluate(
        spark, numbers.is_finite("x"), "double", [-1e308, NAN, INF, -INF, None]
    )
    assert actual == [True, False, False, False, None]


def test_percentage_with_zero_denominator_is_null(spark):
    assert evaluate(spark, numbers.percentage(lit(1), "x"), "bigint", [8, 0]) == [
        12.5,
        None,
    ]


def test_ceil_mean_is_exact_beyond_double_precision(spark):
    values = [2**62, 2**62, 2**62 + 1]
    assert evaluate(spark, statistics.ceil_mean("x"), "bigint", values) == [2**62 + 1]
    assert evaluate(spark, statistics.ceil_mean("x"), "bigint", []) == [None]


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(1000, numPartitions=7).withColumn("constant", lit(0.1))
    actual_df = df.agg(
        statistics.pearson("id", "constant"), statistics.pearson("id", -col("id"))
    )
    assert tuple(actual_df.first()) == (None, pytest.approx(-1))


def test_converts_epoch_seconds_to_utc_date(spark):
    days = evaluate(
        spark, dates.epoch_to_date("x"), "bigint", [0, 86_399, -1, None, 2**62]
    )
    assert days == [date(1970, 1, 1), date(1970, 1, 1), date(1969, 12, 31), None, None]


def test_converts_timestamp_to_utc_date(spark):
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    assert evaluate(spark, dates.utc_day("x"), "timestamp", [midnight]) == [
        date(2024, 3, 1)
    ]


@pytest.mark.parametrize(
    ("function", "of_saturday", "of_null"),
    [
        (dates.date_key, 19870905, None),
        (dates.year_month, "1987-09", None),
        (dates.quarter_label, "Q3", None),
        (dates.decade_label, "1980s", None),
        (dates.is_weekend, True, False),
    ],
)
def test_calendar_labels(spark, function, of_saturday, of_null):
    labels = evaluate(spark, function("x"), "date", [date(1987, 9, 5), None])
    assert labels == [of_saturday, of_null]


def test_classify_returns_first_matching_label(spark):
    label_expr = text.classify("x", {"first": ["a"], "second": ["a", "b"]}, "rest")
    labels = evaluate(spark, label_expr, "string", ["a", "b", "B", None])
    assert labels == ["first", "second", "rest", "rest"]


def test_score_labels_keep_punctuation_and_accents(spark):
    labels = evaluate(
        spark, text.score_label("x"), "string", ["Want to Play", "DÉMO (v.2)"]
    )
    assert labels == ["want_to_play_score", "démo_(v.2)_score"]


def test_match_keys_keep_only_letters_and_digits(spark):
    titles = [
        "Café - Rush™ 2!",
        "CAFE\N{COMBINING ACUTE ACCENT} RUSH 2",
        "ソツネ ²",
        "?!",
        None,
    ]
    keys = evaluate(spark, text.match_key("x"), "string", titles)
    assert keys == ["caferush2", "caferush2", "ソツネ", "", ""]


def test_title_words_normalizes_sequel_numbers(spark):
    words = evaluate(
        spark, text.title_words("x"), "string", ["Élan IV: Dawn", "X-Wing 4"]
    )
    assert words == [["elan", "4", "dawn"], ["x", "wing", "4"]]


def test_franchise_name_strips_subtitle_and_one_trailing_number(spark):
    titles = [" Saga IV : Dawn: Part 2", "Saga 2 3", "Saga2", "Saga iv", "1942"]
    franchises = evaluate(spark, text.franchise_name("x"), "string", titles)
    assert franchises == ["Saga", "Saga 2", "Saga2", "Saga iv", "1942"]
