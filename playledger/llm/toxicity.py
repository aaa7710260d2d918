"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

Each class has an interpolated bigram model. All counts are continuation counts (the number of
distinct words preceding an n-gram), so duplicates and boilerplate count once.

    P(word | context) = own(context, word) + backoff(context) * P(word)
    P(word)           = own(word)          + backoff          * shared(word)

A class keeps its own discounted count only for n-grams whose rates differ significantly between
the classes. All other counts, and the discounts, are pooled into the shared base distribution. A
rare n-gram is therefore equally likely under both models and adds no noise to their comparison.

A text's per-word log-likelihood ratio is converted to a score by logistic calibration.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    expr,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    log,
    log1p,
    try_divide,
)

from playledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    Columns,
    Words,
    build_list_array,
    map_slices,
    offsets_to_parent_indices,
)
from playledger.llm.columns import content_hash, text_or_empty
from playledger.llm.hashing import HashTable, extend_hash
from playledger.operators.joins import semi_join, lookup_join
from playledger.runtime import release_staged, short_lived_shuffles, staged

# Words are 64-bit hashes. These sentinels are the wildcard and the start-of-text token.
ANY, START = 0, 1

_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class KneserNeyConfig:
    """Training parameters for the language models.

    Training uses at most `max_examples` distinct labelled texts per class, sampled by content hash.
    An n-gram keeps its class-specific counts, minus `discount`, if it is at least `min_ratio` times
    as frequent in one class as in the other and the difference is statistically significant.
    """

    max_examples: int = 10_000
    discount: float = 0.75
    min_ratio: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratio weights of the two models, with logistic calibration parameters.

    The log ratio of a word in a context is `neutral` plus the `weight` of each of (ANY, word),
    (context, ANY) and (context, word) present in the `weights` table.
    """

    weights: DataFrame
    neutral: float
    slope: float = 1.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: KneserNeyConfig = KneserNeyConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null ids and labels are ignored. Duplicate texts count once, as toxic if any is labelled toxic.
    If either class has no examples, every text is scored with the smoothed toxic class prior.
    """
    with short_lived_shuffles(docs.sparkSession):
        examples, class_counts = _sample_examples(docs, labels, config.max_examples)
        bigrams = staged(_continuation_counts(examples))
        model = _build_log_ratio_model(bigrams, config)
    scored = _compute_log_ratios(examples, model, "toxic boolean").toArrow()
    release_staged(examples, bigrams)
    slope, intercept = _fit_platt_scaling(
        scored["log_ratio"].to_numpy(),
        scored["toxic"].to_numpy().astype(int),
        class_counts,
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_map_side_weights: int = 500_000
) -> DataFrame:
    """Return each row's `doc_id`, per-word `log_ratio` and `score` from 0 to 1.

    A score depends only on the row's full text. Null or wordless texts get the neutral log ratio.
    Duplicate rows and null ids are scored independently. Models with up to `max_map_side_weights`
    weights use a map-side lookup; larger ones use a join, with the same result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    logit = model.slope * col("log_ratio") + model.intercept
    scored = _compute_log_ratios(texts, model, "doc_id bigint", max_map_side_weights)
    return scored.withColumn("score", 1 / (1 + exp(-logit)))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, np.ndarray]:
    """Return sampled (`toxic`, `text`) rows and distinct text counts per class before sampling."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("key", content_hash(col("text")))
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = lookup_join(texts.drop("text"), doc_labels, ["doc_id"])
    deduplicated = staged(labelled.groupBy("key").agg(F.max("toxic").alias("toxic")))
    class_counts = deduplicated.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)"
    ).first()
    toxic, ordinary = (
        deduplicated.where(label).orderBy("key").limit(limit)
        for label in ("toxic", "NOT toxic")
    )
    sampled = texts.join(broadcast(toxic.union(ordinary)), "key").select(
        "toxic", "text"
    )
    return staged(sampled.distinct()), np.array(class_counts)


def _word_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's row index and the word hashes of the n-gram it ends, in text order."""
    words = Words.split(texts, PUNCTUATION_TRANSLATION)
    columns = [words.hashes()]
    for _ in range(width - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][words.offsets[:-1][words.counts > 0]] = START
    return offsets_to_parent_indices(words.offsets), columns


def _continuation_counts(examples: DataFrame) -> DataFrame:
    """Count the distinct words preceding each (`context`, `word`) bigram, per class."""

    def extract_trigrams(batch: pa.RecordBatch) -> Columns:
        row_idx, (preceding, context, word) = _word_windows(batch["text"], 3)
        return {
            "label": batch["toxic"].take(row_idx),
            "before": preceding.astype(np.int32),
            "context": context.view(np.int64),
            "word": word.view(np.int64),
        }

    return (
        map_slices(
            examples,
            extract_trigrams,
            "label boolean, before int, context bigint, word bigint",
        )
        .distinct()
        .groupBy("context", "word")
        .agg(
            count_if(~col("label")).alias("ordinary"), count_if("label").alias("toxic")
        )
    )


def _class_totals(counts: DataFrame, prefix: str = "") -> dict[str, float]:
    sums = counts.agg(*(F.sum(prefix + name) for name in _CLASSES)).first()
    return {name: total or 0 for name, total in zip(_CLASSES, sums)}


def _select_discriminative_ngrams(
    counts: DataFrame, totals: dict[str, float], config: KneserNeyConfig
) -> DataFrame:
    """Return the n-grams that distinguish the classes, with their discounted `own_<class>` counts.

    Significance uses a G-test with threshold 2 ln n, roughly the maximum of n test statistics under
    the null hypothesis.
    """
    if not all(totals.values()):
        is_discriminative = lit(False)
    else:
        grand_total = sum(totals.values())
        pooled_rate = (col("ordinary") + col("toxic")) / grand_total
        rates = {name: col(name) / totals[name] for name in _CLASSES}
        terms = (col(name) * log(rate / pooled_rate) for name, rate in rates.items())
        is_significant = sum(ifnull(term, lit(0.0)) for term in terms) >= math.log(
            grand_total
        )
        meets_min_ratio = greatest(*rates.values()) >= config.min_ratio * least(
            *rates.values()
        )
        is_discriminative = is_significant & meets_min_ratio
    discounted = {
        f"own_{c}": greatest(col(c) - config.discount, lit(0.0)) for c in _CLASSES
    }
    return counts.where(is_discriminative).withColumns(discounted)


def _log_ratio_shift(backoff_counts: dict[str, Column]) -> Column:
    """Return the log-ratio shift from class-specific counts, given each class's backoff counts."""
    ordinary, toxic = (
        log1p(ifnull(try_divide(f"own_{name}", backoff_counts[name]), lit(0.0)))
        for name in _CLASSES
    )
    return (toxic - ordinary).alias("weight")


def _build_log_ratio_model(
    bigrams: DataFrame, config: KneserNeyConfig
) -> ToxicityModel:
    """Combine both language models into a single table of log-ratio weights."""
    contexts_per_class = (count_if(col(name) > 0).alias(name) for name in _CLASSES)
    unigrams = staged(bigrams.groupBy("word").agg(*contexts_per_class))
    totals = _class_totals(unigrams)
    selected_unigrams = _select_discriminative_ngrams(unigrams, totals, config)
    retained_mass = _class_totals(selected_unigrams, "own_")
    backoff_mass = {name: totals[name] - retained_mass[name] for name in _CLASSES}
    shared_total = sum(backoff_mass.values()) or 1
    backoff = {
        name: backoff_mass[name] / totals[name] if totals[name] else 1
        for name in _CLASSES
    }

    shared_prob = (
        sum(col(name) - col(f"own_{name}") for name in _CLASSES) / shared_total
    )
    wildcard = lit(ANY).cast("long")
    unigram_weights = selected_unigrams.select(
        wildcard.alias("context"),
        "word",
        _log_ratio_shift({c: backoff_mass[c] * shared_prob for c in _CLASSES}),
    )

    # Keep a bigram only if neither of its words is discriminative on its own.
    selected_bigrams = _select_discriminative_ngrams(
        bigrams, _class_totals(bigrams), config
    )
    for join_key in ("context", "word"):
        unigram_keys = selected_unigrams.select(col("word").alias(join_key))
        selected_bigrams = lookup_join(
            selected_bigrams, unigram_keys, [join_key], "left_anti"
        )
    selected_bigrams = staged(selected_bigrams.drop(*_CLASSES))
    by_context = semi_join(bigrams, selected_bigrams, "context").groupBy("context")
    context_totals = by_context.agg(
        *(F.sum(c).alias(f"seen_{c}") for c in _CLASSES)
    ).join(
        selected_bigrams.groupBy("context").agg(
            *(F.sum(f"own_{c}").alias(f"kept_{c}") for c in _CLASSES)
        ),
        "context",
    )
    context_backoff_mass = {
        name: col(f"seen_{name}") - col(f"kept_{name}") for name in _CLASSES
    }
    ordinary, toxic = (
        ifnull(try_divide(context_backoff_mass[c], f"seen_{c}"), lit(1.0))
        for c in _CLASSES
    )
    context_weights = context_totals.select("context", wildcard, log(toxic / ordinary))

    word_probs = unigrams.select(
        "word", (expr("ordinary + toxic") / shared_total).alias("shared")
    )
    bigram_stats = lookup_join(
        lookup_join(selected_bigrams, context_totals, ["context"]), word_probs, ["word"]
    )
    bigram_weights = bigram_stats.select(
        "context",
        "word",
        _log_ratio_shift(
            {c: context_backoff_mass[c] * backoff[c] * col("shared") for c in _CLASSES}
        ),
    )
    weights = staged(unigram_weights.union(context_weights).union(bigram_weights))
    release_staged(unigrams, selected_bigrams)
    return ToxicityModel(weights, math.log(backoff["toxic"] / backoff["ordinary"]))


def _weight_lookup_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row index, context and word arrays for the three weight lookups per word."""
    row_idx, (context, word) = _word_windows(texts, 2)
    wildcard = np.full_like(word, ANY)
    return (
        np.tile(row_idx, 3),
        np.r_[wildcard, context, context],
        np.r_[word, wildcard, word],
    )


def _compute_log_ratios(
    texts: DataFrame,
    model: ToxicityModel,
    carried: str,
    max_map_side_weights: int = 500_000,
) -> DataFrame:
    """Return each text's per-word `log_ratio` and the passthrough column declared in `carried`."""
    use_map_side = model.weights.count() <= max_map_side_weights
    sums = (_sum_weights_map_side if use_map_side else _sum_weights_by_join)(
        texts, model.weights, carried
    )
    mean = ifnull(try_divide("total", "n_words"), lit(0.0))
    return sums.select(carried.split()[0], (mean + model.neutral).alias("log_ratio"))


def _sum_weights_map_side(
    texts: DataFrame, weights: DataFrame, carried: str
) -> DataFrame:
    context, word, weight = (column.to_numpy() for column in weights.toArrow().columns)
    table = HashTable.of(
        extend_hash(context.view(np.uint64), word.view(np.uint64)), weight, 0.0
    )

    def sum_weights(batch: pa.RecordBatch) -> Columns:
        row_idx, contexts, words = _weight_lookup_keys(batch["text"])
        return {
            "total": np.bincount(
                row_idx, table.get(extend_hash(contexts, words)), len(batch)
            ),
            "n_words": np.bincount(row_idx, minlength=len(batch)) // 3,
        }

    return map_slices(texts, sum_weights, f"{carried}, total double, n_words bigint")


def _sum_weights_by_join(
    texts: DataFrame, weights: DataFrame, carried: str
) -> DataFrame:
    def build_lookup_keys(batch: pa.RecordBatch) -> Columns:
        row_idx, contexts, words = _weight_lookup_keys(batch["text"])
        fields = {"context": contexts.view(np.int64), "word": words.view(np.int64)}
        return {
            "lookups": build_list_array(row_idx, len(batch), fields),
            "n_words": np.bincount(row_idx, minlength=len(batch)) // 3,
        }

    keyed = texts.withColumn("key", content_hash(col("text")))
    schema = "key binary, n_words bigint, lookups array<struct<context: bigint, word: bigint>>"
    lookups = map_slices(
        keyed.select("key", "text").distinct(), build_lookup_keys, schema
    )
    exploded = lookups.select("key", "n_words", inline("lookups"))
    sums = (
        lookup_join(exploded, weights, ["context", "word"])
        .groupBy("key", "n_words")
        .agg(F.sum("weight").alias("total"))
    )
    return lookup_join(keyed, sums, ["key"], "left")


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting examples by inverse sampling rate."""
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all() or np.ptp(log_ratios) == 0:
        return 0.0, math.log((class_counts[1] + 1) / (class_counts[0] + 2))
    weights = (class_counts / sample_counts)[labels]
    targets = np.array([1 / (class_counts[0] + 2), 1 - 1 / (class_counts[1] + 2)])[
        labels
    ]
    inputs = np.column_stack(
        [(log_ratios - log_ratios.mean()) / log_ratios.std(), np.ones(len(labels))]
    )

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (weights * (probs - targets)))
        next_coefs = min(
            (coefs - newton_step / 4**backtracks for backtracks in range(6)), key=loss
        )
        if loss(coefs) - loss(next_coefs) < 1e-9:
            break
        coefs = next_coefs
    slope = coefs[0] / log_ratios.std()
    return float(slope), float(coefs[1] - slope * log_ratios.mean())
