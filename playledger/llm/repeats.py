"""Exact substring deduplication: remove all long repeated byte strings with a sparse suffix array.

A full suffix array would be dozens of times the size of the corpus. This one is far smaller but
still exact, because winnowing gives equal windows (minimum-length substrings) the same anchor:

1. Filter out text whose anchors are followed by unique bytes, since it can't repeat, and
   deduplicate the remaining candidate regions.
2. Encode each region as a sequence of symbols, one per anchor. A symbol hashes enough bytes to
   determine the next anchor, so equal text gives equal symbols.
3. Sort the suffixes of these sequences with the difference-cover algorithm.
4. Compare adjacent suffixes. The anchors of equal windows share a long prefix and so fall in one
   contiguous run, within which the windows are matched byte for byte.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from playledger.llm.batches import (
    Columns,
    build_list_array,
    map_rows,
    map_slices,
    text_bytes,
)
from playledger.llm.columns import content_hash
from playledger.llm.hashing import GOLDEN_RATIO_64, WinnowedNgrams, winnow
from playledger.llm.suffix_array import (
    BUCKET_SHIFT,
    suffix_ranks,
    num_tasks_for_buckets,
)
from playledger.operators.joins import lookup_join
from playledger.runtime import release_staged, short_lived_shuffles, staged

_GRAM_BYTES = 8

# Longer spans are split into overlapping regions to bound sequence length for any document size.
_REGION_WINDOWS = 1 << 14

# Start offsets of the first and last window in a range of consecutive windows.
Span = tuple[int, int]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for removing all occurrences of repeated substrings of at least `min_bytes`.

    A task sorts about `bucket_rows` suffixes (see `suffix_ranks`) and matches at most `run_rows`
    at a time. These two control task memory and never change the result.
    """

    min_bytes: int = 400
    bucket_rows: int = 50_000
    run_rows: int = 1_000

    def __post_init__(self) -> None:
        if self.min_bytes < 2 * _GRAM_BYTES or min(self.bucket_rows, self.run_rows) < 1:
            raise ValueError(f"Invalid settings: {self}")


class _Suffix(NamedTuple):
    """An anchor's suffix. `context` starts at `first` and covers all windows that selected it."""

    rank: int
    sequence: int
    first: int
    lead: int
    prefix_bytes: int
    context: bytes

    @property
    def run(self) -> tuple[int, bytes]:
        """The grouping key: the bucket and the prefix shared by the anchors of equal windows."""
        return (
            self.rank >> BUCKET_SHIFT,
            self.context[self.lead : self.lead + self.prefix_bytes],
        )


def remove_repeats(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and `kept` bytes.

    Texts are treated as UTF-8 bytes, so a removal may split a character. Matches may overlap or
    occur within one text, but never cross text boundaries, and all are found on the original input.
    Spans are maximal and sorted. Null text is treated as empty. Every row counts as an occurrence
    regardless of its id, so duplicate rows count as repeats.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        "doc_id", content_hash(content).alias("key"), content.alias("text")
    )
    with short_lived_shuffles(docs.sparkSession):
        occurrences = _find_candidate_regions(texts, settings.min_bytes)
        regions = staged(_parse_regions(occurrences, settings.min_bytes))
        matches = _find_suffix_matches(regions, settings)
        doc_spans = staged(
            _map_spans_to_documents(
                _resolve_repeated_spans(matches),
                regions,
                occurrences,
                settings.min_bytes,
            )
        )
        release_staged(occurrences, regions, matches)

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, first_starts, last_starts in rows:
            ends = (last + settings.min_bytes for last in last_starts or ())
            spans = _merge_ranges(zip(first_starts or (), ends), gap=0)
            span_pairs = pairwise([(0, 0), *spans, (len(text), len(text))])
            yield doc_id, len(text), spans, b"".join(
                text[a:b] for (_, a), (b, _) in span_pairs
            )

    return map_rows(
        lookup_join(texts, doc_spans, ["key"], "left").select(
            "doc_id", "text", "stretches.first", "stretches.last"
        ),
        remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary",
    )


def _merge_ranges(ranges: Iterable[Span], gap: int) -> list[Span]:
    """Sort ranges and merge those that start at most `gap` after the end of an earlier one."""
    merged: list[Span] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + gap:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        collect_set(struct("first", "last")).alias("stretches")
    )


def _select_anchors(
    texts: pa.Array, window_size: int, num_candidates: int, hashed_bytes: int
) -> tuple[WinnowedNgrams, np.ndarray]:
    """Return anchors with text-relative offsets, and a hash of `hashed_bytes` bytes at each."""
    data, offsets = text_bytes(texts)
    content = data.tobytes()
    ngrams = np.ndarray(
        max(0, len(content) - _GRAM_BYTES + 1), "<u8", content, strides=1
    )
    text_index, position, first, last = winnow(
        ngrams * GOLDEN_RATIO_64, offsets, window_size, num_candidates
    )
    ends = np.minimum(position + hashed_bytes, offsets[text_index + 1])
    substrings = (content[start:end] for start, end in zip(position.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(position)
    )
    base = offsets[text_index]
    positive_hashes = np.maximum(hashes >> np.uint64(1), 1).view(np.int64)
    return (
        WinnowedNgrams(text_index, position - base, first - base, last - base),
        positive_hashes,
    )


def _find_candidate_regions(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key`, `start`, `text` and text hash (`region`) of each region that might repeat.

    A window can only repeat if the half window starting at its anchor does. Hash collisions only
    add false positives. Consecutive equal anchors, common in periodic text, are emitted as one.
    """

    def extract_cores(batch: pa.RecordBatch) -> Columns:
        anchors, hashes = _select_anchors(
            batch["text"], min_bytes, min_bytes // 2, min_bytes - min_bytes // 2 + 1
        )
        run_starts = np.flatnonzero(
            np.diff(hashes, prepend=0) | np.diff(anchors.owner, prepend=0)
        )
        run_lengths = np.diff(run_starts, append=len(hashes))
        first = anchors.first[run_starts]
        last = anchors.last[run_starts + run_lengths - 1]
        fields = {
            "core": hashes[run_starts],
            "times": run_lengths,
            "first": first,
            "last": last,
        }
        return {
            "cores": build_list_array(anchors.owner[run_starts], len(batch), fields)
        }

    def extract_regions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, first_starts, last_starts in rows:
            for first, last in _merge_ranges(zip(first_starts, last_starts), gap=1):
                for start in range(first, last + 1, _REGION_WINDOWS):
                    yield key, start, text[
                        start : min(start + _REGION_WINDOWS - 1, last) + min_bytes
                    ]

    schema = "key binary, cores array<struct<core: bigint, times: int, first: int, last: int>>"
    doc_cores = staged(map_slices(texts.select("key", "text"), extract_cores, schema))
    cores = doc_cores.select("key", inline("cores"))
    core_counts = cores.groupBy("core").agg(F.sum("times").alias("times"))
    duplicate_cores = staged(core_counts.where("times > 1").select("core"))
    candidates = staged(
        _collect_spans_by_document(
            lookup_join(cores, duplicate_cores, ["core"], "left_semi")
        )
    )
    release_staged(doc_cores, duplicate_cores)
    candidate_texts = lookup_join(texts, candidates, ["key"])
    regions = map_rows(
        candidate_texts.select("key", "text", "stretches.first", "stretches.last"),
        extract_regions,
        "key binary, start int, text binary",
    )
    occurrences = staged(regions.withColumn("region", content_hash(col("text"))))
    release_staged(candidates)
    return occurrences


def _parse_regions(occurrences: DataFrame, min_bytes: int) -> DataFrame:
    """Return each distinct region with its count (`copies`), a `sequence` id and its `anchors`.

    An anchor's prefix consists of the symbols contained in every window that can select it.
    """
    num_candidates = (min_bytes - _GRAM_BYTES) // 3
    symbol_bytes = num_candidates + _GRAM_BYTES
    max_symbol_offset = min_bytes - (num_candidates - 1) - symbol_bytes

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        anchors, symbols = _select_anchors(
            batch["text"], symbol_bytes - 1, num_candidates, symbol_bytes
        )
        sort_keys = (anchors.owner << 32) + anchors.position
        ends = sort_keys.searchsorted(sort_keys + max_symbol_offset, "right")
        fields = {
            "symbol": symbols,
            "prefix_symbols": ends - np.arange(len(ends)),
            "prefix_bytes": sort_keys[ends - 1] - sort_keys + symbol_bytes,
            "position": anchors.position,
            "first": anchors.first,
            "last": anchors.last,
        }
        return {"anchors": build_list_array(anchors.owner, len(batch), fields)}

    schema = """region binary, copies bigint, text binary, anchors array<struct<
        symbol: bigint, prefix_symbols: int, prefix_bytes: int,
        position: int, first: int, last: int>>"""
    distinct_regions = occurrences.groupBy("region", "text").agg(
        count("*").alias("copies")
    )
    parsed = map_slices(distinct_regions, extract_anchors, schema)
    return parsed.withColumn("sequence", monotonically_increasing_id())


def _find_suffix_matches(
    regions: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Sort the anchor suffixes and compare neighbours; see `_compare_neighbours` for the output."""
    min_bytes = settings.min_bytes

    def build_suffixes(rows: Iterator[tuple]) -> Iterator[_Suffix]:
        for sequence, text, *anchors in rows:
            for rank, position, first, last, prefix_bytes in zip(*anchors):
                if first + min_bytes <= len(text):
                    context = text[first : last + min_bytes]
                    yield _Suffix(
                        rank, sequence, first, position - first, prefix_bytes, context
                    )

    depth = regions.agg(F.max(array_max("anchors.prefix_symbols"))).first()[0] or 1
    sequences = regions.selectExpr("sequence", "anchors.symbol AS symbols")
    ranks = suffix_ranks(sequences, depth, settings.bucket_rows)
    ordered_ranks = sort_array(collect_list(struct("position", "rank")))["rank"]
    ranked = regions.join(
        ranks.groupBy("sequence").agg(ordered_ranks.alias("ranks")), "sequence"
    )
    anchor_cols = (
        f"anchors.{name}" for name in ("position", "first", "last", "prefix_bytes")
    )
    suffix_array = map_rows(
        ranked.select("sequence", "text", "ranks", *anchor_cols),
        build_suffixes,
        "rank bigint, sequence bigint, first int, lead int, prefix_bytes int, context binary",
    )
    bucket = shiftright("rank", BUCKET_SHIFT).cast("int")
    last_bucket = ranks.agg(F.max(bucket)).first()[0] or 0
    partitioned = suffix_array.repartitionById(
        num_tasks_for_buckets(last_bucket + 1), bucket
    )
    matches = staged(
        map_rows(
            partitioned.sortWithinPartitions("rank"),
            lambda rows: _compare_neighbours(map(_Suffix._make, rows), settings),
            "sequence bigint, first int, last int, digest binary",
        )
    )
    release_staged(ranks)
    return matches


def _compare_neighbours(
    suffixes: Iterator[_Suffix], settings: SubstringDedupConfig
) -> Iterator[tuple]:
    """Yield (sequence, first, last, None) for each span that repeats within its run.

    A run that is too long, or may continue in another bucket, is matched in chunks. Each chunk also
    yields its distinct windows with a digest, so that duplicates can be counted across chunks.
    """

    def iter_chunks() -> Iterator[tuple[int, bytes, list[_Suffix]]]:
        for (bucket, prefix), run in groupby(suffixes, lambda suffix: suffix.run):
            while chunk := list(islice(run, settings.run_rows)):
                yield bucket, prefix, chunk

    sentinel = [(None, None, [])]
    neighbours = pairwise(chain(sentinel, iter_chunks(), sentinel))
    for (before, (bucket, prefix, chunk)), (_, after) in pairwise(neighbours):
        is_complete_run = all(
            other[0] == bucket and other[1] != prefix for other in (before, after)
        )
        if len(chunk) > 1 or not is_complete_run:
            yield from _match_windows(chunk, is_complete_run, settings.min_bytes)


def _match_windows(
    chunk: list[_Suffix], is_complete_run: bool, min_bytes: int
) -> Iterator[tuple]:
    by_context = defaultdict(list)
    for suffix in chunk:
        by_context[suffix.context].append(suffix)
    duplicate_contexts = [
        context for context, group in by_context.items() if len(group) > 1
    ]
    for context in duplicate_contexts:
        for suffix in by_context[context]:
            yield suffix.sequence, suffix.first, suffix.first + len(
                context
            ) - min_bytes, None
    if is_complete_run and len(duplicate_contexts) == len(by_context):
        return

    windows = {
        context: [
            context[pos : pos + min_bytes]
            for pos in range(len(context) - min_bytes + 1)
        ]
        for context in by_context
    }
    counts = Counter(
        chain.from_iterable(
            windows[context] for context in (*by_context, *duplicate_contexts)
        )
    )
    seen = set()
    for context, (suffix, *duplicates) in by_context.items():
        indexed_windows = list(enumerate(windows[context], suffix.first))
        if not duplicates:
            repeated = (
                (pos, pos) for pos, window in indexed_windows if counts[window] > 1
            )
            for span in _merge_ranges(repeated, gap=1):
                yield suffix.sequence, *span, None
        for pos, window in () if is_complete_run else indexed_windows:
            if window not in seen:
                seen.add(window)
                yield suffix.sequence, pos, pos, xxhash.xxh3_128_digest(window)


def _resolve_repeated_spans(matches: DataFrame) -> DataFrame:
    """Return the spans that repeat within or across the chunks of their run."""
    unresolved = matches.where("digest IS NOT NULL")
    duplicate_digests = unresolved.groupBy("digest").count().where("count > 1")
    cross_chunk_matches = lookup_join(
        unresolved, duplicate_digests, ["digest"], "left_semi"
    )
    return (
        matches.where("digest IS NULL").unionByName(cross_chunk_matches).drop("digest")
    )


def _map_spans_to_documents(
    repeated_spans: DataFrame,
    regions: DataFrame,
    occurrences: DataFrame,
    min_bytes: int,
) -> DataFrame:
    """Map spans to document offsets at each region occurrence. Duplicate regions repeat in full."""
    unique_regions = regions.where("copies = 1").select("sequence", "region")
    partial_spans = lookup_join(repeated_spans, unique_regions, ["sequence"]).select(
        "region", "first", "last"
    )
    full_spans = regions.where("copies > 1").select(
        "region", lit(0), length("text") - min_bytes
    )
    spans = lookup_join(
        occurrences.drop("text"), partial_spans.union(full_spans), ["region"]
    )
    return _collect_spans_by_document(
        spans.selectExpr("key", "start + first AS first", "start + last AS last")
    )
