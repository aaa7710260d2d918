"""Test bit-sliced Bloom filters against exact n-gram sets, and check held-out accuracy."""

import itertools
import re
from collections import Counter
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import jobs
from playledger.llm.languages import (
    NgramFilterConfig,
    fit_languages,
    identify_languages,
)
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df

# Ten synthetic languages with overlapping alphabets, too many for a one-byte bitmask.
SYLLABLES = {
    f"l{index}": list(
        map("".join, itertools.product("bcdfgжзλμ漢字ß"[index : index + 3], "aeiou"))
    )
    for index in range(10)
}


def training_rows(word_count_fn):
    return [
        (random_text(seed, word_count_fn(lang), SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]


def grams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        padded[start : start + n]
        for n in (1, 3, 5)
        for start in range(len(padded) - n + 1)
    ]


def test_votes_match_exact_ngram_sets(spark):
    rows = training_rows(lambda _: 30)
    model = fit_languages(
        make_df(spark, "text string, lang string", rows * 2),
        NgramFilterConfig(probes=4),
    )
    freqs = {}
    for lang in SYLLABLES:
        counts = Counter(
            ngram for text, label in rows if label == lang for ngram in grams(text)
        )
        freqs[lang] = Counter(
            {ngram: count / counts.total() for ngram, count in counts.items()}
        )
    texts = [
        random_text(9, 40, syllables).title() + " 42!"
        for syllables in SYLLABLES.values()
    ]
    max_freqs = reduce(or_, freqs.values())
    expected = [
        [
            sum(0 < freqs[lang][ngram] >= max_freqs[ngram] / 2 for ngram in ngrams)
            for lang in model.languages
        ]
        for ngrams in map(grams, texts)
    ]
    assert model.votes(pa.array(texts))[0] == pytest.approx(
        np.array(expected), abs=0.01
    )


def test_false_positive_correction_offsets_saturated_filter(spark):
    rows = training_rows(lambda lang: 3000 if lang == "l0" else 10)
    model = fit_languages(
        make_df(spark, "text string, lang string", rows),
        NgramFilterConfig(cell_bits=11),
    )
    text = pa.array([random_text(9, 3000, SYLLABLES["l6"])])
    assert model.false_positive_rates[0] > 0.6
    assert model.languages[model.votes(text)[0].argmax()] == "l6"
    model.false_positive_rates[:] = 0
    assert model.languages[model.votes(text)[0].argmax()] == "l0"


def test_handles_edge_case_rows_and_scores_full_text(wide_spark):
    rows = [
        *training_rows(lambda _: 100),
        (None, "l1"),
        ("stray", None),
        ("", "l3"),
        ("1", "l3"),
    ]
    train_df = make_df(wide_spark, "text string, lang string", rows)
    model = fit_languages(with_conflicting_columns(train_df))
    mixed_text = f"{random_text(1, 5000, SYLLABLES['l0'])} {random_text(2, 60_000, SYLLABLES['l9'])}"
    ids, texts = with_edge_case_rows(
        [mixed_text, random_text(7, 20, SYLLABLES["l4"]), "😀 ½ 7"]
    )
    docs_df = with_conflicting_columns(documents(wide_spark, texts, ids, lang="l2"))
    actual = identify_languages(docs_df, model).collect()
    undetermined = [
        (i, not any(map(str.isalpha, text or ""))) for i, text in zip(ids, texts)
    ]
    assert Counter((row.doc_id, row.lang_pred == "und") for row in actual) == Counter(
        undetermined
    )
    assert {(0, "l9"), (1, "l4"), (None, "l4")} <= {row[:2] for row in actual}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_handles_empty_input(spark):
    model = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert_rows(
        identify_languages(documents(spark, ["word"]), model), [(0, "und", 0.0)]
    )


def test_held_out_accuracy(spark, sample_data):
    docs_df = read_table(spark, sample_data, "documents")
    held_out_df = (
        jobs.language_predictions(spark, sample_data)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
