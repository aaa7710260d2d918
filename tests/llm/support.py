"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "group",
        "count",
        "score",
        "kept",
        "words",
        "spans",
        "fingerprint",
        "root",
    ),
    *(
        "component_id",
        "identity",
        "copy",
        "clean",
        "toxic",
        "ids",
        "n_words",
        "_key_hash",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ non breaking   line",
    "😀 a😀b 𝔘𝔫𝔦 漢字かな \x00 nul\x7f ▁ mark",
    "1234 5678 ... !!!",
]


def documents(spark, texts, ids=None, lang="en", source="web"):
    """Build a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, t, lang, source, None if t is None else len(t)) for i, t in zip(ids, texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_edge_case_rows(texts):
    """Return (ids, texts), adding edge-case texts, duplicate rows, an ID collision and null IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [*range(len(texts)), 0, 0, 1, None, None]
    return ids, [*texts, texts[0], texts[0], texts[2], texts[1], None]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "an", "el"),
):
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    """Lowercase A-Z and split on ASCII punctuation, whitespace and control characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def assert_rows(actual_df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
