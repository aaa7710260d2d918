"""Detect benchmark contamination in training documents using winnowing.

Each sliding window of words is fingerprinted by its minimum n-gram hash. Identical windows select
the same n-gram, so joining on fingerprints has no false negatives. Each match is then expanded to
the windows that selected it, and those are compared exactly, so hash collisions cause no false
positives.

The benchmark is never collected to the driver and can be any size. A fixed-size bitset of its
fingerprints is broadcast to filter out nearly all of a clean document before the shuffle.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from playledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    Columns,
    Words,
    build_list_array,
    map_slices,
)
from playledger.llm.columns import content_hash, text_or_empty
from playledger.llm.hashing import collect_bitset, ngram_hashes, mix, winnow
from playledger.operators.joins import semi_join, lookup_join
from playledger.runtime import staged

_FINGERPRINTS_SCHEMA = "picks array<struct<fingerprint: bigint, span: int, first: bigint, passage: string>>"
_WINDOW_JOIN_KEYS = ("fingerprint", "window")


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters for contamination detection.

    A match is any `window_words` consecutive words shared by a document and a benchmark item.
    `gram_words` and `filter_bits` affect performance only, never the result.
    """

    window_words: int = 10
    gram_words: int = 5
    filter_bits: int = 1 << 26

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words, self.filter_bits) < 1:
            raise ValueError(f"Invalid settings: {self}")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched word positions (`hit_words`) and `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, compared ignoring ASCII case.
    A benchmark item shorter than a window is treated as one window. Null and empty texts have no
    words or matches. Item ids are deduplicated and sorted as strings; an item with a null id
    contributes to `hit_words` but not to `item_ids`. Every input row produces one output row,
    including duplicate rows and rows with null or duplicate document ids.
    """
    fingerprinted_df, doc_windows_df, item_windows_df = _find_candidate_windows(
        docs_df, benchmark_df, config
    )
    matches_df = lookup_join(
        doc_windows_df,
        item_windows_df.select(*_WINDOW_JOIN_KEYS, "item_id").distinct(),
        _WINDOW_JOIN_KEYS,
    )
    matches_by_text_df = matches_df.groupBy("key").agg(
        collect_set(struct("start", "span")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = expr(
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.span - 1)))"
    )
    return lookup_join(
        fingerprinted_df.drop("picks"), matches_by_text_df, ["key"], "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce(sort_array(array_distinct(positions)), array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return uncontaminated rows unchanged, including null texts, empty texts and duplicates.

    Uses a semi join, so text shared by many benchmark items doesn't cause join fan-out.
    """
    _, doc_windows_df, item_windows_df = _find_candidate_windows(
        docs_df, benchmark_df, config
    )
    contaminated_df = staged(
        semi_join(doc_windows_df, item_windows_df, *_WINDOW_JOIN_KEYS)
        .select("key")
        .distinct()
    )
    keyed_df = docs_df.select(
        content_hash(text_or_empty()).alias("key"), struct("*").alias("row")
    )
    return lookup_join(keyed_df, contaminated_df, ["key"], "left_anti").select("row.*")


def _find_candidate_windows(
    docs_df: DataFrame, benchmark_df: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprinted documents, their candidate windows and the benchmark windows.

    A candidate window shares its fingerprint with a benchmark item.
    """
    items_df = _fingerprint_items(benchmark_df, config)
    fingerprinted_df = _fingerprint_docs(docs_df, items_df, config)
    candidates_df = semi_join(
        fingerprinted_df.select("key", inline("picks")), items_df, "fingerprint"
    )
    return (
        fingerprinted_df,
        _expand_to_windows(candidates_df),
        _expand_to_windows(items_df),
    )


def _expand_to_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected its n-gram.

    This allows an equi-join, avoiding pairwise comparisons for phrases shared by many items.
    """
    starts = sequence(lit(1), size("words") - col("span") + 1)
    windows = transform(
        starts, lambda i: array_join(F.slice("words", i, col("span")), " ")
    )
    return (
        fingerprints_df.withColumn("words", split("passage", " "))
        .select("*", posexplode_outer(windows).alias("shift", "window"))
        .withColumn("start", col("first") + col("shift"))
    )


def _fingerprint_items(benchmark_df: DataFrame, config: WinnowingConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], PUNCTUATION_TRANSLATION)
        spans = np.clip(words.counts, 1, config.window_words)
        fingerprints = _select_fingerprints(
            words,
            np.unique(spans).tolist(),
            config,
            lambda span, text_idx, _: spans[text_idx] == span,
        )
        return {"picks": fingerprints}

    texts_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    fingerprinted_df = map_slices(
        texts_df, fingerprint_batch, f"item_id string, {_FINGERPRINTS_SCHEMA}"
    )
    return staged(fingerprinted_df.select("item_id", inline("picks")))


def _fingerprint_docs(
    docs_df: DataFrame, items_df: DataFrame, config: WinnowingConfig
) -> DataFrame:
    num_bits = config.filter_bits
    spans = {row.span for row in items_df.select("span").distinct().collect()}
    spans.add(config.window_words)
    bitset = collect_bitset(
        items_df.select(pmod("fingerprint", lit(num_bits)).alias("bit")), num_bits
    )
    broadcast_bitset = docs_df.sparkSession.sparkContext.broadcast(bitset)

    def may_match(
        _span: int, _text_idx: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        bit = fingerprints % num_bits
        return (broadcast_bitset.value[bit >> 3] >> (bit & 7) & 1).astype(bool)

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], PUNCTUATION_TRANSLATION)
        return {
            "n_words": words.counts,
            "picks": _select_fingerprints(words, spans, config, may_match),
        }

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    texts_df = texts_df.withColumn("key", content_hash(col("text")))
    return staged(
        map_slices(
            texts_df,
            fingerprint_batch,
            f"doc_id bigint, key binary, n_words bigint, {_FINGERPRINTS_SCHEMA}",
        )
    )


def _select_fingerprints(
    words: Words,
    spans: Iterable[int],
    config: WinnowingConfig,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Return each text's fingerprints that satisfy `predicate`, with their surrounding passages.

    Fingerprints are computed for every window size in `spans`.
    """
    word_hashes = words.hashes()
    span_results, passages = [], []
    for span in spans:
        ngram_size = min(config.gram_words, span)
        ngrams = mix(ngram_hashes(word_hashes, ngram_size) + np.uint64(span))
        selected = winnow(ngrams, words.offsets, span, span - ngram_size + 1)
        fingerprints = ngrams[selected.position].view(np.int64)
        mask = predicate(span, selected.owner, fingerprints)
        starts = selected.first[mask]
        span_results.append(
            (
                selected.owner[mask],
                fingerprints[mask],
                np.full(len(starts), span),
                starts,
            )
        )
        passages += words.phrases(starts, selected.last[mask] + span)
    text_idx, fingerprints, window_sizes, starts = map(
        np.concatenate, zip(*span_results)
    )
    fields = {
        "fingerprint": fingerprints,
        "span": window_sizes,
        "first": starts - words.offsets[text_idx],
        "passage": pa.array(passages, pa.string()),
    }
    return build_list_array(text_idx, len(words.counts), fields)
