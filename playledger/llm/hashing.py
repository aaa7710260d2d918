"""Vectorized hashing, winnowing, hash tables and bitsets."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

# The increment and first multiplier of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more element."""
    return mix(hashes) + next_values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive elements."""
    ngrams = hashes
    for offset in range(1, ngram_size):
        ngrams = extend_hash(ngrams[:-1], hashes[offset:])
    return ngrams


class WinnowedNgrams(NamedTuple):
    """Winnowed n-grams, each selected by the windows starting at `first` through `last`."""

    owner: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> WinnowedNgrams:
    """Select the minimum hash among the first `num_candidates` positions of each window in a text.

    Ties go to the leftmost position. Selection depends only on the window's contents, so identical
    windows select the same n-gram at the same offset (Schleimer, Wilkerson and Aiken, 2003).
    """
    minima = hashes & ~_LOW_32_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        stride = min(width, num_candidates - width)
        minima = np.minimum(minima[:-stride], minima[stride:])
        width += stride
    is_boundary = np.ones(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    is_boundary[offsets[offsets < len(minima)]] = True
    boundaries = np.flatnonzero(is_boundary)
    first = boundaries[:-1]
    text_idx = offsets.searchsorted(first, "right") - 1
    last = np.minimum(boundaries[1:] - 1, offsets[text_idx + 1] - window_size)
    position = (minima[first] & _LOW_32_MASK).astype(np.int64)
    return WinnowedNgrams(
        *(column[first <= last] for column in (text_idx, position, first, last))
    )


@dataclass(frozen=True)
class HashTable:
    """A linear-probing hash table from 64-bit keys to numbers, with vectorized lookups."""

    keys: np.ndarray
    values: np.ndarray
    default: float

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "HashTable":
        """Build a table from distinct keys, with a load factor of at most 0.25.

        Missing keys map to `default`.
        """
        capacity = 4 << len(keys).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.full(capacity, default, values.dtype),
            default,
        )
        keys = keys[values != default]
        values = values[values != default]
        slots = table._first_slots(keys)
        while len(keys):
            is_empty = table.values[slots] == default
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (table.keys[slots] == keys)
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `default` if the key is missing."""
        slots = self._first_slots(keys)
        results = self.values[slots]
        pending = np.flatnonzero((results != self.default) & (self.keys[slots] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self.keys)
            results[pending] = values = self.values[next_slots]
            pending = pending[
                (values != self.default) & (self.keys[next_slots] != keys[pending])
            ]
        return results

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys * GOLDEN_RATIO_64 >> np.uint64(65 - len(self.keys).bit_length())
        ).view(np.int64)


def collect_bitset(positions_df: DataFrame, num_bits: int) -> np.ndarray:
    """Collect the positions in the `bit` column into a `num_bits`-bit bitset, as LSB-first bytes.

    Executors aggregate the bits into 64-bit words, so at most `num_bits / 64` rows are collected.
    """
    words = (
        positions_df.groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(-(-num_bits // 64), "<i8")
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitset.view(np.uint8)[: -(-num_bits // 8)]
