"""Check Kneser-Ney log ratios against per-class reference models, and test held-out accuracy."""

import math
import random
import zlib
from collections import Counter

import pytest

from playledger.llm import jobs
from playledger.llm.tables import read_table
from playledger.llm.toxicity import KneserNeyConfig, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    normalized_words,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic terms: a unigram, and a bigram whose words are non-toxic on their own.
INSULTS = ("grobnik", "shut up")
NON_TOXIC_WORDS = [f"w{index}" for index in range(150)] + ["shut", "up"] * 2


def random_comment(seed, insult=None, num_words=60):
    rng = random.Random(seed)
    parts = rng.choices(NON_TOXIC_WORDS, k=num_words) + ([insult] * 2 if insult else [])
    return " ".join(rng.sample(parts, len(parts)))


EXAMPLES = [
    (random_comment(n, INSULTS[n % 2] if n < 60 else None), int(n < 60))
    for n in range(200)
]


def reference_language_model(discount=0.75):
    """Return a function that computes P(word | context) for a given class."""
    padded = [(["", "", *normalized_words(text)], label) for text, label in EXAMPLES]
    trigrams = {
        (label, *trigram) for w, label in padded for trigram in zip(w, w[1:], w[2:])
    }
    bigrams = [
        Counter((b, c) for label, _, b, c in trigrams if label == class_id)
        for class_id in (0, 1)
    ]
    unigrams = [Counter(word for _, word in counts) for counts in bigrams]

    def select_discriminative_counts(counts, is_eligible):
        totals = [class_counts.total() for class_counts in counts]
        selected = [Counter(), Counter()]
        for ngram, pooled_count in (counts[0] + counts[1]).items():
            rates = [
                class_counts[ngram] / total
                for class_counts, total in zip(counts, totals)
            ]
            gain = sum(
                r * n * math.log(r * sum(totals) / pooled_count)
                for r, n in zip(rates, totals)
                if r
            )
            if (
                is_eligible(ngram)
                and gain >= math.log(sum(totals))
                and max(rates) >= 4 * min(rates)
            ):
                for class_id in (0, 1):
                    selected[class_id][ngram] = max(
                        counts[class_id][ngram] - discount, 0
                    )
        return selected

    selected_unigrams = select_discriminative_counts(unigrams, lambda _: True)
    selected_bigrams = select_discriminative_counts(
        bigrams, lambda bigram: not selected_unigrams[0].keys() & set(bigram)
    )
    shared_counts = (
        unigrams[0] + unigrams[1] - selected_unigrams[0] - selected_unigrams[1]
    )
    context_counts = [
        Counter(context for context, _ in counts.elements()) for counts in bigrams
    ]

    def probability(label, context, word):
        backoff_mass = unigrams[label].total() - selected_unigrams[label].total()
        backoff_count = backoff_mass * shared_counts[word] / shared_counts.total()
        unigram_prob = (selected_unigrams[label][word] + backoff_count) / unigrams[
            label
        ].total()
        total = context_counts[label][context] or 1
        selected_total = sum(
            count
            for (first, _), count in selected_bigrams[label].items()
            if first == context
        )
        return (
            selected_bigrams[label][context, word]
            + (total - selected_total) * unigram_prob
        ) / total

    assert ("shut", "up") in selected_bigrams[1]
    for label in (0, 1):
        assert sum(
            probability(label, "shut", word) for word in shared_counts
        ) == pytest.approx(1)
    return probability


@pytest.fixture(scope="module")
def training(spark):
    texts = [text for text, _ in EXAMPLES]
    docs = documents(spark, [*texts, *texts[:1] * 50, None, "zzz"], [*range(251), None])
    labels = [(i, label) for i, (_, label) in enumerate(EXAMPLES)]
    labels += [(i, 1) for i in range(200, 250)]
    labels += [(0, 0), (250, 0), (70, None), (None, 1), (999, 1)]
    return with_conflicting_columns(docs), make_df(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


@pytest.mark.parametrize("max_shipped", [1000, 0])
def test_log_ratios_match_reference_models(spark, model, max_shipped):
    texts = [random_comment(1000 + n, (*INSULTS, None)[n % 3]) for n in range(30)]
    probability = reference_language_model()
    for row in score_toxicity(documents(spark, texts), model, max_shipped).collect():
        words = normalized_words(texts[row.doc_id])
        bigrams = list(zip(["", *words], words))
        total = sum(
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in bigrams
        )
        assert row.log_ratio == pytest.approx(total / len(words))
        assert (row.score >= 0.5) == (row.doc_id % 3 < 2) or "shut up" in texts[
            row.doc_id
        ]


@pytest.mark.parametrize("max_shipped", [1000, 0])
def test_scores_edge_case_rows_and_long_texts_without_truncation(
    spark, model, max_shipped
):
    ids, texts = with_edge_case_rows(
        ["w1 w2", "w3", "w4", "w5 " * 50_000 + "Shut UP! " * 3000]
    )
    docs = with_conflicting_columns(documents(spark, texts, ids))
    actual = score_toxicity(docs, model, max_shipped).collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 3)
        for row in actual
    )


def test_model_trained_on_capped_sample_separates_classes(spark, training):
    model = fit_toxicity(*training, KneserNeyConfig(max_examples=40))
    docs = documents(spark, [random_comment(500), random_comment(501, "grobnik")])
    non_toxic, toxic = sorted(score_toxicity(docs, model).collect())
    assert non_toxic.score < 0.5 <= toxic.score


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, ["a b", "c"])
    model = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([share] * 2)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_data):
    labels = read_table(spark, sample_data, "labels")
    rows = jobs.toxicity_scores(spark, sample_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
