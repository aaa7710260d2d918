"""Test license template automata against equivalent regular expressions."""

import itertools
import re

import pyarrow as pa
import pytest

from playledger.llm import jobs
from playledger.llm.batches import PUNCTUATION_TRANSLATION, Words
from playledger.llm.license_templates import TEMPLATES
from playledger.llm.licenses import TemplateAutomaton, scan_licenses
from playledger.llm.tables import read_table
from tests.llm.support import (
    assert_rows,
    documents,
    normalized_words,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

LICENSE_GRANT_TEMPLATE = """Permission is hereby granted, free of charge, to any person obtaining a copy of {}, to
deal in the Software {} restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software"""


def matches(templates, *texts):
    return TemplateAutomaton(templates).scan(
        Words.split(pa.array(texts), PUNCTUATION_TRANSLATION)
    )


def expected_license_mentions(text):
    words = normalized_words(text)
    mentions = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a [b [c]] a", "a(bc?)?a"),
        ("a <x:2> b", "a.{0,2}b"),
        ("[a <x:1>] (b c|c|a a) [b]", "(a.?)?(bc|c|aa)b?"),
        ("c", "c"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    texts = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product("abcz", repeat=n)
    ]
    for text, actual in zip(texts, matches([("t", markup)], *map(" ".join, texts))):
        spans = itertools.combinations(range(len(text) + 1), 2)
        matched = [(a, b) for a, b in spans if re.fullmatch(pattern, text[a:b])]
        outermost = [
            (a, b)
            for a, b in matched
            if sum(c <= a and b <= d for c, d in matched) == 1
        ]
        assert [(match.start, match.end) for match in actual] == outermost


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            LICENSE_GRANT_TEMPLATE.format("this software and its files", "without"),
            {"mit"},
        ),
        (LICENSE_GRANT_TEMPLATE.format("Widgets", "without"), {"mit"}),
        (LICENSE_GRANT_TEMPLATE.format("Widgets", "with"), set()),
        (LICENSE_GRANT_TEMPLATE.format(random_text(1, 13), "without"), set()),
        ("Licensed under the APACHE\nLicense, Version 2.0", {"apache", "apache-2.0"}),
        ("the GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
        ("GNU Lesser General Public License", {"gpl", "lgpl"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("Copyright 2020 Some Firm. All rights reserved.", {"all-rights-reserved"}),
        ("Komm mit, licensed drivers submit license plates", set()),
    ],
)
def test_required_wording_must_match_exactly(text, labels):
    assert {match.label for match in matches(TEMPLATES, text)[0]} == labels


@pytest.mark.parametrize("markup", ["a [b", "a b)", "[a]", "<x:2> a", "(a]", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TemplateAutomaton([("t", markup)])


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_counts_all_license_mentions(spark, small_data, tmp_path):
    texts = [
        "MIT license mit-LICENSE apache",
        "license. General public",
        "license émit license",
    ]
    texts += [f"{random_text(1, 9)} general Public license " * 5000]
    texts += [row.text for row in read_table(spark, small_data, "documents").collect()]
    ids, texts = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = jobs.license_labels(spark, str(tmp_path))
    assert_rows(
        actual_df.drop("labels", "score"),
        [(i, *expected_license_mentions(text)) for i, text in zip(ids, texts)],
    )
    for row in actual_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
