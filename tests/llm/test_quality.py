"""Test quality metrics against a pure Python reference, and check per-group thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, struct

from playledger.llm import jobs
from playledger.llm.quality import (
    COUNTS,
    QualityRules,
    assess_quality,
    filter_by_quality,
    compute_text_metrics,
    quartiles,
    sketch,
)
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    random_text,
    split_on_whitespace,
    with_conflicting_columns,
    with_edge_case_rows,
)


def counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def text_with_symbols(seed):
    return random_text(seed, 60).replace(" ", "$ ", 25 + seed % 10)


def test_counts_match_reference_on_edge_case_rows(wide_spark):
    repeated_text = f"{random_text(1, 15)} {random_text(1, 15)}"
    texts = [
        f"{repeated_text} {random_text(2, 70)}",
        f"{repeated_text} {random_text(2, 69)}",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "x\n\n \n \nx\nx\r\nx \n<#>\n",
        random_text(3, 19),
        random_text(3, 20),
        random_text(4, 30_000) * 3,
    ]
    texts += [
        " ".join(random.Random(seed).choices(["a", "b", "ab"], k=200))
        for seed in range(5)
    ]
    ids, texts = with_edge_case_rows(texts)
    actual_df = assess_quality(
        with_conflicting_columns(documents(wide_spark, texts, ids, None, None))
    )
    expected = [(i, *counts(text)) for i, text in zip(ids, texts)]
    assert [row[-1] for row in expected[:2]] == [False, True]
    assert_rows(actual_df.select("doc_id", *COUNTS, "base_failed"), expected)
    assert actual_df.where("kept AND base_failed").isEmpty()


def test_detects_outliers_per_group(wide_spark):
    symbol_heavy_text = text_with_symbols(0)
    groups = {
        ("en", "prices"): [text_with_symbols(seed) for seed in range(1, 60)],
        ("en", "news"): [random_text(seed, 60) for seed in range(300)],
        ("en", "tiny"): [],
        (None, None): [text_with_symbols(seed) for seed in range(1, 60)],
        (None, "tiny"): [],
        ("de", "copies"): [random_text(1, 60)] * 200
        + [random_text(seed, 60) for seed in range(9)],
        ("xx", "tiny"): [],
    }
    docs_df = documents(wide_spark, [])
    for (lang, source), texts in groups.items():
        docs_df = docs_df.union(
            documents(wide_spark, [*texts, symbol_heavy_text], None, lang, source)
        )
    docs_df = with_conflicting_columns(docs_df)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    dropped = Counter(docs_df.collect()) - Counter(filtered_df.collect())
    expected_groups = [("de", "copies"), ("en", "news"), ("en", "tiny"), ("xx", "tiny")]
    assert (
        sorted((row.lang, row.source) for row in dropped.elements()) == expected_groups
    )
    assert {row.text for row in dropped} == {symbol_heavy_text}


def test_thresholds_adapt_to_group_spread_and_short_texts(spark):
    def make_text(seed, upper_ratio, n_words=400):
        text = random_text(seed, n_words)
        n_upper = round(upper_ratio * len(text))
        return text[:n_upper].upper() + text[n_upper:]

    # Both groups have the same quartiles, and differ only in their tails.
    central_ratios = [0.02 + step / 10_000 for step in range(60)]
    groups = {"even": [0.019, 0.027] * 10, "varied": [0.0, 0.06] * 10}
    docs_df = documents(spark, [])
    for source, tail_ratios in groups.items():
        texts = [make_text(100, 0.15), make_text(101, 0.1, n_words=20)]
        texts += [
            make_text(seed, ratio)
            for seed, ratio in enumerate(central_ratios + tail_ratios)
        ]
        docs_df = docs_df.union(documents(spark, texts, source=source))
    dropped = Counter(docs_df.collect()) - Counter(filter_by_quality(docs_df).collect())
    assert [(row.source, row.doc_id) for row in dropped.elements()] == [("even", 0)]


def test_merged_sketches_match_full_dataset_quartiles(spark):
    rules = QualityRules()
    texts = [
        random_text(seed, 40, ["abcdefg"[: 1 + seed % 7], "x", "yz"])
        for seed in range(200)
    ]

    def build_sketch(batch):
        return sketch(
            compute_text_metrics(documents(spark, batch), struct("doc_id"), rules),
            rules,
        )

    merged = quartiles(
        build_sketch(texts[:70]).union(build_sketch(texts[70:])), rules
    ).first()
    assert merged == quartiles(build_sketch(texts), rules).first()
    lengths = [
        n_chars / n_words
        for n_words, n_chars, *_, failed in map(counts, texts)
        if not failed
    ]
    assert merged.quartiles[0][1:] == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.02
    )


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_job_matches_reference_counts_and_quality_labels(spark, sample_data):
    docs = read_table(spark, sample_data, "documents").collect()
    actual_df = jobs.quality_verdicts(spark, sample_data)
    expected = [(row.doc_id, *counts(row.text)) for row in docs]
    assert_rows(actual_df.select("doc_id", *COUNTS, "base_failed"), expected)
    labels_df = read_table(spark, sample_data, "labels")
    labelled_df = actual_df.where("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98
    assert pass_rates[0] <= 0.1
