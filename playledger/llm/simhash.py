"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two fingerprints within a few
bits of each other are closer still in at least one segment, so probing a small Hamming ball per
segment finds every matching pair (Norouzi, Punjani and Fleet, 2012).

Only distinct fingerprints are searched, so exact duplicates add no search cost. Near duplicates
create hot buckets, which are searched without pairwise comparison and give the same components.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from playledger.llm.batches import (
    WHITESPACE_TRANSLATION,
    Words,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from playledger.llm.columns import content_hash, text_or_empty
from playledger.operators.components import connected_components
from playledger.operators.joins import lookup_join
from playledger.runtime import staged

SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching documents whose fingerprints differ in at most `max_distance` bits.

    `segments` and `crowd` (the maximum bucket size for pairwise comparison) affect the cost of the
    search but never its result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowd: int = 16

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= 64
        ):
            raise ValueError(f"Invalid settings: {self}")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (lowest connected id).

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have
    fingerprint 0 and are matched normally. Duplicate rows are all returned. Rows with a null id are
    included, but `component_id` is null only if every id in the component is null.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    components = _assign_components(texts, "doc_id bigint", settings)
    min_ids = components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(components, min_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the lowest id, nulls last.

    Ties on id are broken by the text hash, then by a hash of the whole row.
    """
    key = content_hash(text_or_empty()).alias("key")
    texts = docs.select("doc_id", key, text_or_empty().alias("text"))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), col("doc_id").cast("long"), "key"
    )
    representatives = (
        _assign_components(texts, "doc_id bigint, key binary", settings)
        .groupBy("root")
        .agg(F.min(sort_key).alias("identity"))
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        docs.select("doc_id", key, struct("*").alias("row"))
        .select(sort_key.alias("identity"), "row")
        .withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
        .join(representatives, "identity")
        .select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = Words.split(texts, WHITESPACE_TRANSLATION)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    offsets = lengths_to_offsets(counts)
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.arange(offsets[-1]) + (words.offsets - offsets)[text_indices]
    shingles = words.phrases(starts, starts + lengths[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
    )
    result = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(counts)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), offsets[non_empty])
        result[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def find_hamming_edges(
    distinct_fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return enough verified edges (`fingerprint`, `partner`) to preserve connected components."""
    segments = _segments(settings)
    entries = _union(
        [_generate_probes(distinct_fingerprints, bits, 0) for bits, _ in segments]
    ).drop("spent")
    probes = _union(
        [
            _generate_probes(distinct_fingerprints, bits, radius)
            for bits, radius in segments
        ]
    )
    bucket_keys = ["segment", "value"]
    hot_buckets = staged(
        entries.groupBy(*bucket_keys).count().where(col("count") > settings.crowd)
    )

    regular_entries = lookup_join(entries, hot_buckets, bucket_keys, "left_anti")
    pair_dfs = [
        lookup_join(
            probes,
            regular_entries.selectExpr(*bucket_keys, "fingerprint AS partner"),
            bucket_keys,
        )
    ]
    if not hot_buckets.isEmpty():
        hot_entries, hot_probes = (
            lookup_join(df, hot_buckets, bucket_keys, "semi")
            for df in (entries, probes)
        )
        pair_dfs.append(_link_via_midpoints(hot_entries, hot_probes, settings))
    distance = bit_count(col("fingerprint").bitwiseXOR(col("partner")))
    candidates = _union([pairs.select("fingerprint", "partner") for pairs in pair_dfs])
    return candidates.where(distance.between(1, settings.max_distance))


def _assign_components(
    texts: DataFrame, passthrough_schema: str, settings: SimHashConfig
) -> DataFrame:
    """Return the passthrough columns, `fingerprint` and `root` (the lowest in its component)."""
    shingle_words = settings.shingle_words
    fingerprints = staged(
        map_slices(
            texts,
            lambda batch: {
                "fingerprint": compute_fingerprints(batch["text"], shingle_words)
            },
            f"{passthrough_schema}, fingerprint bigint",
        )
    )
    edges = find_hamming_edges(fingerprints.select("fingerprint").distinct(), settings)
    roots = connected_components(edges, "fingerprint", "partner").toDF(
        "fingerprint", "root"
    )
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _segments(settings: SimHashConfig) -> list[tuple[range, int]]:
    """Return each segment's bits and search radius, covering all pairs within `max_distance`."""
    bounds = [64 * index // settings.segments for index in range(settings.segments + 1)]
    return [
        (range(low, high), (settings.max_distance - index) // settings.segments)
        for index, (low, high) in enumerate(pairwise(bounds))
        if index <= settings.max_distance
    ]


def _mask(bits) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits, radius: int) -> Column:
    """Return an array of all masks that flip at most `radius` of the given bits."""
    masks = [
        _mask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
    return lit(np.array(masks, np.int64))


def _generate_probes(
    distinct_fingerprints: DataFrame, bits: range, radius: int
) -> DataFrame:
    """Generate the bucket keys in a Hamming ball around each fingerprint's segment.

    Edges are symmetric, so only the side with the higher value probes for the other.
    """
    segment_value = col("fingerprint").bitwiseAND(lit(_mask(bits)).cast("long"))
    probe_value = segment_value.bitwiseXOR(col("flip"))
    return (
        distinct_fingerprints.withColumn(
            "flip", explode(_hamming_ball_masks(bits, radius))
        )
        .where(probe_value <= segment_value)
        .select(
            lit(bits.start).alias("segment"),
            probe_value.alias("value"),
            "fingerprint",
            col("flip").alias("spent"),
        )
    )


def _link_via_midpoints(
    entries: DataFrame, probes: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Find edges for hot-bucket probes in linear time with a meet-in-the-middle search.

    Both sides flip bits outside the segment, up to half the distance each, and join on the
    midpoint. All fingerprints sharing a midpoint are within `max_distance` of its lowest entry,
    so that entry serves as their representative.
    """
    entry_radius = settings.max_distance // 2
    probe_radius = settings.max_distance - entry_radius

    def build_masks(radius: int) -> Column:
        segment_masks = [
            when(
                col("segment") == bits.start,
                _hamming_ball_masks(sorted({*range(64)} - {*bits}), radius),
            )
            for bits, _ in _segments(settings)
        ]
        return coalesce(*segment_masks)

    representatives = (
        entries.withColumn("step", explode(build_masks(entry_radius)))
        .groupBy(expr("fingerprint ^ step").alias("midpoint"))
        .agg(F.min("fingerprint").alias("partner"))
    )
    probe_masks = F.filter(
        build_masks(probe_radius),
        lambda mask: bit_count(mask) + bit_count("spent") <= probe_radius,
    )
    probe_midpoints = probes.withColumn("step", explode(probe_masks)).selectExpr(
        "fingerprint", "fingerprint ^ spent ^ step AS midpoint"
    )
    return lookup_join(probe_midpoints, representatives, ["midpoint"])


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
