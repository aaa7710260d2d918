"""Quality filtering with adaptive per-language and per-source thresholds, using only built-ins.

Metrics are computed once per text. Signal values are counted in logarithmic buckets, giving a
quantile sketch with a fixed relative error (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge
by adding counts, so thresholds don't depend on partitioning, small groups can fall back to their
language's sketch, and sketches from several batches can be combined. A text is rejected if a signal
lies far outside its group's quartiles; this drops no rows from a group without outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    first,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playledger.llm.columns import text_or_empty, with_value
from playledger.operators.joins import lookup_join
from playledger.runtime import staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 8

# Each sketch bucket is 2% wider than the last. Values below the minimum go in the first bucket.
_BUCKET_GROWTH = 1.02
_SMALLEST_VALUE = 1e-4

# Fraction of texts trimmed from each tail when computing a group's spread.
_TAIL = 0.05


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, used for outlier detection.

    If a group's quartiles are equal, as with rare events or many duplicates, the thresholds lie
    `tolerance` beyond them. Otherwise `tolerance` only caps how far the group's tails can widen
    the thresholds, since the tails may themselves be low quality.
    """

    name: str
    part: str
    whole: str
    tolerance: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio for a row of metrics, or 0 if the denominator is zero."""
        return ifnull(try_divide(self.part, self.whole), lit(0.0))

    @property
    def error(self) -> Column:
        """The ratio's Poisson standard error, which is large for short texts."""
        return ifnull(try_divide(sqrt(self.part), self.whole), lit(0.0))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 3.0, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.2),
    QualitySignal("stutter", "n_stutters", "n_words", 0.15),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.5),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Every text needs `min_words` words, at most `max_repeat_percent` of them in repeated passages.
    A signal may lie outside its group's quartiles by `reach` times the sum of the group's spread
    and its own standard error, and always by `reach` interquartile ranges. Groups with fewer than
    `min_group` texts fall back to language-level thresholds, then to corpus-level ones.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    min_group: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, `COUNTS`, `base_failed`, `kept` and `outliers` (signal names).

    Reads `doc_id`, `text`, `lang` and `source`. Null and empty texts have no words and fail. A null
    language or source is a regular grouping value. Duplicate rows are each counted and returned,
    and a value exactly on a threshold passes.
    """
    assessed = _apply_quality_rules(
        docs.select("doc_id", "text", "lang", "source"), struct("doc_id"), rules
    )
    return assessed.select("row.doc_id", *COUNTS, "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return _apply_quality_rules(docs, struct("*"), rules).where("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Compute each text's `group`, counts and `base_failed`, keeping `passthrough` as `row`."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        docs.select(
            passthrough.alias("row"),
            group.alias("group"),
            text_or_empty().alias("text"),
        )
        .withColumn("words", regexp_extract_all(text, lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .select(
            "row",
            "group",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
    )


def sketch(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Count the texts that pass the base rules per `group`, `signal` and `bucket`.

    Sketches are mergeable: their union is the sketch of the combined texts.
    """
    values = array(*(signal.value for signal in rules.signals))
    bucket = F.round(
        log(greatest("value", lit(_SMALLEST_VALUE))) / math.log(_BUCKET_GROWTH)
    )
    return (
        metrics.where(~col("base_failed"))
        .select("group", posexplode(values).alias("signal", "value"))
        .groupBy("group", "signal", bucket.cast("int").alias("bucket"))
        .count()
    )


def quartiles(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `group` with its `quartiles` as (`signal`, `low`, `high`), in signal order.

    `spreads` holds the distances from the 5th to the 95th percentile, in the same order.
    """

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, F.pow(_BUCKET_GROWTH, "bucket")))

    def summarize_scope(scope: Column, min_texts: int, name: str) -> DataFrame:
        window = Window.partitionBy("scope", "signal")
        cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(
            window
        )
        signal_stats = struct("signal", "low", "high", "spread")
        return (
            sketches.groupBy(scope.alias("scope"), "signal", "bucket")
            .agg(F.sum("count").alias("count"))
            .repartition("scope")
            .withColumn("share", cdf)
            .groupBy("scope", "signal")
            .agg(
                quantile(0.25).alias("low"),
                quantile(0.75).alias("high"),
                (quantile(1 - _TAIL) - quantile(_TAIL)).alias("spread"),
                F.sum("count").alias("texts"),
            )
            .where(col("texts") >= min_texts)
            .groupBy("scope")
            .agg(sort_array(collect_list(signal_stats)).alias(name))
        )

    scopes = {
        "of_group": (col("group"), rules.min_group),
        "of_language": (struct("group.lang"), rules.min_group),
    }
    groups = sketches.select("group").distinct()
    for name, (scope, min_texts) in scopes.items():
        scoped = groups.withColumn("scope", scope)
        groups = lookup_join(
            scoped, summarize_scope(scope, min_texts, name), ["scope"], "left"
        )
    corpus_stats = (
        summarize_scope(lit("corpus"), 1, "of_corpus").agg(first("of_corpus")).scalar()
    )
    return groups.select(
        "group", coalesce(*scopes, corpus_stats).alias("signals")
    ).select(
        "group",
        transform("signals", lambda signal: signal.dropFields("spread")).alias(
            "quartiles"
        ),
        col("signals.spread").alias("spreads"),
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics = staged(compute_text_metrics(docs, passthrough, rules))
    group_stats = staged(quartiles(staged(sketch(metrics, rules)), rules))

    def flag_outlier(index: int, signal: QualitySignal) -> Column:
        low, high = (col("quartiles")[index][side] for side in ("low", "high"))
        spread_margin = when(
            high > low, rules.reach * (col("spreads")[index] + signal.error)
        )
        margin = greatest(
            rules.reach * (high - low), least(spread_margin, lit(signal.tolerance))
        )
        too_low = lit(signal.two_sided) & (signal.value < low - margin)
        return when(too_low | (signal.value > high + margin), signal.name)

    outliers = array(
        *(flag_outlier(index, signal) for index, signal in enumerate(rules.signals))
    )
    return (
        lookup_join(metrics, group_stats, ["group"], "left")
        .withColumn("outliers", array_compact(outliers))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-gram hashes."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        starts = with_value(sort_array(ngrams), find_duplicate_starts)
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(with_value(starts, count_covered_words))

    positions = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(F.slice(words, pos, _REPEAT_WINDOW))
    )
    return when(
        size(words) > _REPEAT_WINDOW, with_value(hashes, count_from_hashes)
    ).otherwise(0)
