"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash
functions and are stored with one bit per language in every cell, so the AND of an n-gram's cells is
a bitmask of the languages that contain it. A text's votes are its hit counts per language, minus
each filter's expected false positives: a more saturated filter would otherwise win on unseen
n-grams.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from playledger.llm.batches import (
    SPACE,
    Columns,
    code_points,
    map_slices,
    offsets_to_parent_indices,
)
from playledger.llm.columns import text_or_empty
from playledger.llm.hashing import GOLDEN_RATIO_64, collect_bitset, mix
from playledger.runtime import release_staged, staged

UNDETERMINED = "und"

_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class NgramFilterConfig:
    """Training parameters for the n-gram Bloom filters.

    Each language is trained on about `max_examples` texts, sampled by text hash. Its filter stores
    the n-grams of the given `orders` whose relative frequency is at least `min_share` times the
    maximum across languages. A filter has 2 ** `cell_bits` cells and `probes` hash functions.
    Input with more than `max_languages` is rejected, which bounds the model at 64 MB by default.
    """

    orders: tuple[int, ...] = (1, 3, 5)
    max_examples: int = 2_000
    min_share: float = 0.5
    cell_bits: int = 21
    probes: int = 2
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for `languages` (most frequent first), packed eight per byte in `cells`."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    letters: np.ndarray
    settings: NgramFilterConfig

    def votes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hits per language and whether it contains a letter.

        Hit counts are corrected for false positives.
        """
        chars, text_indices = _normalize_texts(texts, self.letters)
        hits = np.zeros((len(texts), len(self.cells), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, ngram_rows in _iter_ngram_hashes(
            chars, text_indices, self.settings.orders
        ):
            ngram_counts[:, 0] += np.diff(
                ngram_rows.searchsorted(np.arange(len(texts) + 1))
            )
            probe_indices = [
                hashes + probe * (hashes >> 32) & (self.cells.shape[1] - 1)
                for probe in range(self.settings.probes)
            ]
            for index, plane in enumerate(self.cells):
                masks = np.bitwise_and.reduce(
                    [plane.take(indices) for indices in probe_indices]
                )
                mask_counts = np.bincount(
                    ngram_rows * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        corrected_hits = (hits - ngram_counts * fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return corrected_hits, np.bincount(text_indices, minlength=len(texts)) > 1


def fit_languages(
    docs: DataFrame, settings: NgramFilterConfig = NgramFilterConfig()
) -> LanguageModel:
    """Fit the Bloom filters on `text` and `lang`, skipping rows where either is null.

    Texts are deduplicated within each language.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    text_counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    text_counts = dict(
        text_counts_df.orderBy(desc("texts"), "lang").take(settings.max_languages + 1)
    )
    if len(text_counts) > settings.max_languages:
        raise ValueError(
            f"There are over {settings.max_languages} languages; raise max_languages"
        )
    letter_table = _letter_table()
    num_cells = 1 << settings.cell_bits
    if not text_counts:
        empty_cells = np.zeros((1, 1), np.uint8)
        return LanguageModel(
            [UNDETERMINED], empty_cells, np.zeros(1), letter_table, settings
        )

    language_index = array_position(lit(list(text_counts)), col("lang")).cast("int") - 1
    hash_bucket = pmod(
        xxhash64("text"), lit(list(text_counts.values()))[language_index]
    )
    sample_df = labelled_df.where(hash_bucket < settings.max_examples).select(
        language_index.alias("language"), text_or_empty().alias("text")
    )
    ngram_counts_df = staged(
        _count_ngrams(sample_df.distinct(), letter_table, settings.orders)
    )
    totals = dict(ngram_counts_df.groupBy("language").sum("count").collect())
    frequency = (
        col("count")
        / lit([totals.get(i, 1) for i in range(len(text_counts))])[col("language")]
    )
    selected_ngrams_df = ngram_counts_df.withColumn(
        "best", F.max(frequency).over(Window.partitionBy("gram"))
    ).where(frequency >= settings.min_share * col("best"))
    cell_index = expr(
        f"((gram & {num_cells - 1}) + probe * shiftright(gram, 32)) & {num_cells - 1}"
    )
    bits_df = selected_ngrams_df.withColumn(
        "probe", explode(lit(list(range(settings.probes))))
    ).select(
        (
            (expr("language DIV 8") * num_cells + cell_index) * 8 + col("language") % 8
        ).alias("bit")
    )
    num_planes = -(-len(text_counts) // 8)
    cells = collect_bitset(bits_df, num_planes * num_cells * 8).reshape(
        num_planes, num_cells
    )
    release_staged(ngram_counts_df)
    set_bit_counts = np.concatenate(
        [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in cells]
    )
    fp_rates = (set_bit_counts[: len(text_counts)] / num_cells) ** settings.probes
    return LanguageModel(list(text_counts), cells, fp_rates, letter_table, settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, and that language's vote share as `score`.

    Predictions use the full text and no other column. Null texts and texts without letters get
    `und` with score 0, as does every text if the model had no training data. Ties, such as a text
    with no known n-grams, resolve to the most frequent language. Each input row produces one output
    row, including duplicates and rows with null ids.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        votes, has_letter = model.votes(batch["text"])
        votes = np.maximum(votes, 0) * has_letter[:, None]
        predicted_indices = np.where(
            has_letter, votes.argmax(axis=1), len(model.languages)
        )
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(
                predicted_indices
            ),
            "score": votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9),
        }

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return map_slices(
        texts_df, predict_batch, "doc_id bigint, lang_pred string, score double"
    )


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space.

    The table ends one entry past the last letter.
    """
    letters = [
        code_point for code_point in range(sys.maxunicode) if chr(code_point).isalpha()
    ]
    table = np.full(letters[-1] + 2, SPACE, np.uint32)
    table[letters] = [ord(chr(code_point).lower()[0]) for code_point in letters]
    return table


def _normalize_texts(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, separated and padded by single spaces.

    Return the concatenated code points and the text index of each.
    """
    chars, offsets = code_points(texts)
    padded = np.insert(
        letter_table.take(chars, mode="clip"), np.repeat(offsets, 2)[1:-1], SPACE
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = padded != SPACE
    keep_mask[1:] |= padded[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return (
        padded[keep_mask].astype(np.uint64),
        offsets_to_parent_indices(offsets)[keep_mask],
    )


def _iter_ngram_hashes(
    chars: np.ndarray, text_indices: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, text indices) for each order, excluding n-grams that cross a text boundary."""
    rolling_hashes = chars
    for order in range(1, max(orders) + 1):
        if order > 1:
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + chars[order - 1 :]
        if order in orders:
            same_text = text_indices[: len(rolling_hashes)] == text_indices[order - 1 :]
            yield mix(rolling_hashes[same_text]).view(np.int64), text_indices[
                order - 1 :
            ][same_text]


def _count_ngrams(
    sample_df: DataFrame, letter_table: np.ndarray, orders: tuple[int, ...]
) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams_by_order = _iter_ngram_hashes(
            *_normalize_texts(batch["text"], letter_table), orders
        )
        hashes, text_indices = map(np.concatenate, zip(*ngrams_by_order))
        languages = batch["language"].to_numpy()
        partial_counts = []
        for language in np.unique(languages):
            unique_hashes, counts = np.unique(
                hashes[(languages == language)[text_indices]], return_counts=True
            )
            partial_counts.append(
                (np.full(len(counts), language), unique_hashes, counts)
            )
        return dict(
            zip(
                ("language", "gram", "count"), map(np.concatenate, zip(*partial_counts))
            )
        )

    return (
        map_slices(sample_df, count_batch, "language int, gram bigint, count bigint")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
