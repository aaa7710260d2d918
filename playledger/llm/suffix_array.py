"""Distributed suffix sorting with the difference cover modulo 3.

Implements DC3 (Kärkkäinen and Sanders, 2003) for a table of sequences. Triples at positions not
divisible by 3 are sorted and given lexicographic names. Recursively sorting the suffixes of the
names ranks those two thirds of the suffixes. Any two suffixes can then be compared by at most two
symbols and one such rank, so the remaining third is merged in by a sample sort (as in Kulla and
Sanders, 2007).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from playledger.operators.joins import lookup_join
from playledger.runtime import release_staged, staged

BUCKET_SHIFT = 32

_TRIPLE = ["symbol_0", "symbol_1", "symbol_2"]
_RECORD_COLUMNS = [
    "position",
    "symbol_0",
    "symbol_1",
    "rank_0",
    "rank_1",
    "rank_2",
    "lot",
]
_POSITION, _SYMBOL_0, _SYMBOL_1, _RANK_0, _RANK_1, _RANK_2, _LOT = range(
    len(_RECORD_COLUMNS)
)

# Smallest offset that moves two positions onto DC3 sample positions, indexed by their residues.
_STEPS_TO_SAMPLES = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])
_OVERSAMPLING = 32
_MIN_BUCKET_ROWS = 5_000

# Limits a sort to about 128 MB of collected samples and 6 MB of splitters sent to tasks, for any
# input. The value is prime so that evenly spaced bucket ids are spread across all tasks.
_MOST_TASKS = 32_749

# Sentinel sequence id for suffix copies that are used only to select splitters.
_SAMPLE = -1

# Indexed by suffix residue, then splitter residue; each array is sorted by that pair's sort key.
_Splitters = list[list[np.ndarray]]


def suffix_ranks(
    sequences: DataFrame, depth: int, bucket_rows: int = 50_000
) -> DataFrame:
    """Assign a unique `rank` to every `sequence` and `position`, in suffix order.

    `sequences` has a unique, non-negative id `sequence` and an array of positive `symbols`.
    Suffixes are sorted by at least their first `depth` symbols, shorter suffixes first; the order
    of ties is unspecified. The bits of a rank from `BUCKET_SHIFT` up hold its bucket id. A bucket
    has at most about `bucket_rows` consecutive suffixes, regardless of input size or skew.
    """
    samples = _explode_positions(sequences).where("position % 3 != 0")
    sorted_triples = samples.select(_TRIPLE).distinct().orderBy(_TRIPLE)
    triple_ranks = staged(
        sorted_triples.withColumn("rank", monotonically_increasing_id() + 1)
    )
    ranks = lookup_join(samples, triple_ranks, _TRIPLE)
    staged_ranks = triple_ranks
    if depth > 3 and triple_ranks.count() < samples.count():
        ranks_by_residue = ranks.selectExpr(
            "2 * sequence + position % 3 - 1 AS sequence",
            "position DIV 3 AS position",
            "rank",
        )
        reduced = staged(_collect_rank_arrays(ranks_by_residue, "symbols"))
        release_staged(triple_ranks)
        staged_ranks = suffix_ranks(reduced, -(-depth // 3), bucket_rows)
        release_staged(reduced)
        ranks = staged_ranks.selectExpr(
            "sequence DIV 2 AS sequence",
            "3 * position + sequence % 2 + 1 AS position",
            "rank",
        )
    ranked = sequences.join(_collect_rank_arrays(ranks, "ranks"), "sequence", "left")
    tiebreaker = F.hash("sequence", "position")
    records = staged(
        _explode_positions(ranked)
        .withColumn("lot", tiebreaker)
        .select("sequence", *_RECORD_COLUMNS)
    )
    merged = staged(_merge(records, bucket_rows))
    release_staged(staged_ranks, records)
    return merged


def num_tasks_for_buckets(num_buckets: int) -> int:
    """Return the task count, aiming for two buckets per task to even out partition sizes."""
    return min(num_buckets // 2 + 1, _MOST_TASKS)


def _collect_rank_arrays(ranks: DataFrame, name: str) -> DataFrame:
    """Collect each sequence's ranks into an array ordered by position."""
    sorted_ranks = sort_array(collect_list(struct("position", "rank")))
    return ranks.groupBy("sequence").agg(sorted_ranks["rank"].alias(name))


def _explode_positions(sequences: DataFrame) -> DataFrame:
    """Return one row per position with the next three symbols and, if available, sample ranks."""
    lookahead = [
        f"nvl(get(symbols, position + {step}), 0) AS symbol_{step}" for step in range(3)
    ]
    if "ranks" in sequences.columns:
        for step in range(3):
            pos_expr = f"(position + {step})"
            sample_rank = f"nvl(get(ranks, int({pos_expr} - {pos_expr} DIV 3) - 1), 0)"
            lookahead.append(f"if({pos_expr} % 3 = 0, 0, {sample_rank}) AS rank_{step}")
    exploded = sequences.selectExpr("*", "posexplode(symbols) AS (position, symbol)")
    return exploded.selectExpr("sequence", "position", *lookahead)


def _merge(records: DataFrame, bucket_rows: int) -> DataFrame:
    """Range-partition suffixes into buckets using sampled splitters, then rank each bucket.

    If more than `_MOST_TASKS` buckets are needed, partition into coarse ranges and subdivide them.
    """
    num_rows = records.count()
    rows_per_core = num_rows // records.sparkSession.sparkContext.defaultParallelism
    spacing = -(-min(bucket_rows, max(rows_per_core, _MIN_BUCKET_ROWS)) // 2)
    buckets_per_range = num_rows // (spacing * _MOST_TASKS) + 1
    sample, step = _sample(records, spacing * buckets_per_range)
    splitters = _select_splitters(_to_matrix(sample.toArrow()), step)
    num_buckets = sum(map(len, splitters[0])) + 1

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        first_rank = (bucket["bucket"][0].as_py() << BUCKET_SHIFT) + 1
        ordered = bucket.select(["sequence", "position"]).take(
            _argsort_suffixes(_to_matrix(bucket))
        )
        return ordered.append_column(
            "rank", pa.array(first_rank + np.arange(len(bucket)))
        )

    if buckets_per_range == 1:
        bucketed = _assign_buckets(records, splitters)
    else:
        # A range can be three times the average size, plus sampling error.
        max_buckets_per_range = 4 * buckets_per_range
        sample, step = _sample(records, spacing)
        ranges = _assign_buckets(
            records.union(sample.withColumn("sequence", lit(_SAMPLE))), splitters
        )
        bucketed = _subdivide(
            ranges.repartitionById(num_buckets, "bucket"), step, max_buckets_per_range
        )
        num_buckets *= max_buckets_per_range
    return (
        bucketed.repartitionById(num_tasks_for_buckets(num_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(rank_bucket, "sequence bigint, position int, rank bigint")
    )


def _sample(records: DataFrame, spacing: int) -> tuple[DataFrame, int]:
    """Return a suffix sample and the step within it that puts splitters `spacing` rows apart."""
    stride = max(1, spacing // _OVERSAMPLING)
    return records.where(col("lot") % stride == 0), spacing // stride


def _select_splitters(sample: np.ndarray, step: int) -> _Splitters:
    """Select every `step`-th suffix of each residue class as a splitter.

    Comparisons across residues are inconsistent for suffixes that match beyond the sort depth, so a
    single splitter list would skew them into one bucket. Each per-residue list has one sort key.
    """
    splitters = []
    for residue, prefix_len in enumerate(_STEPS_TO_SAMPLES.diagonal()):
        group = sample[sample[:, _POSITION] % 3 == residue]
        splitters.append(
            group[_argsort_by_prefix_and_rank(group, prefix_len)][step::step]
        )
    return [
        [
            group[_argsort_by_prefix_and_rank(group, prefix_len)]
            for group, prefix_len in zip(splitters, prefix_lens)
        ]
        for prefix_lens in _STEPS_TO_SAMPLES
    ]


def _compute_bucket_ids(splitters: _Splitters, batch: pa.RecordBatch) -> np.ndarray:
    """Return each suffix's bucket id, which is the number of splitters that precede it."""
    records = _to_matrix(batch)
    bucket_ids = np.zeros(len(batch), np.int32)
    for residue, splitter_groups in enumerate(splitters):
        mask = records[:, _POSITION] % 3 == residue
        suffixes = records[mask]
        bucket_ids[mask] = sum(
            _count_before(group, suffixes) for group in splitter_groups
        )
    return bucket_ids


def _assign_buckets(records: DataFrame, splitters: _Splitters) -> DataFrame:
    def add_bucket_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket", pa.array(_compute_bucket_ids(splitters, batch))
            )

    return records.mapInArrow(add_bucket_ids, f"{records.schema.toDDL()}, bucket int")


def _subdivide(ranges: DataFrame, step: int, max_buckets_per_range: int) -> DataFrame:
    """Split each partition's range into buckets, buffering its samples and streaming the rest."""

    def refine_bucket_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        samples, splitters = [], None
        for batch in batches:
            if splitters is None:
                num_samples = np.count_nonzero(batch["sequence"].to_numpy() == _SAMPLE)
                samples.append(_to_matrix(batch[:num_samples]))
                if not len(batch := batch[num_samples:]):
                    continue
                sample = np.concatenate(samples)
                splitters = _select_splitters(
                    sample, max(step, len(sample) // max_buckets_per_range + 1)
                )
            bucket_ids = batch[
                "bucket"
            ].to_numpy() * max_buckets_per_range + _compute_bucket_ids(splitters, batch)
            yield batch.drop_columns("bucket").append_column(
                "bucket", pa.array(bucket_ids)
            )

    samples_first = ranges.sortWithinPartitions(col("sequence") != _SAMPLE)
    return samples_first.mapInArrow(refine_bucket_ids, ranges.schema)


def _to_matrix(records: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([records[name].to_numpy() for name in _RECORD_COLUMNS])


def _argsort_by_prefix_and_rank(records: np.ndarray, prefix_len: int) -> np.ndarray:
    """Argsort by the first `prefix_len` symbols, the sample rank at that offset, then `lot`."""
    sort_key = [*range(_SYMBOL_0, _SYMBOL_0 + prefix_len), _RANK_0 + prefix_len, _LOT]
    return np.lexsort(records[:, sort_key[::-1]].T)


def _argsort_suffixes(records: np.ndarray) -> np.ndarray:
    """Argsort suffixes by sorting the DC3 sample and non-sample separately, then merging."""
    is_sample = records[:, _POSITION] % 3 != 0
    sample_idx = np.flatnonzero(is_sample)
    nonsample_idx = np.flatnonzero(~is_sample)
    sample_idx = sample_idx[_argsort_by_prefix_and_rank(records[sample_idx], 0)]
    nonsample_idx = nonsample_idx[
        _argsort_by_prefix_and_rank(records[nonsample_idx], 1)
    ]
    insert_idx = np.maximum.accumulate(
        _count_before(records[sample_idx], records[nonsample_idx])
    )
    return np.insert(sample_idx, insert_idx, nonsample_idx)


def _count_before(sorted_suffixes: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Count the sorted suffixes that precede each record, using a vectorized binary search."""
    first_symbols = np.ascontiguousarray(sorted_suffixes[:, _SYMBOL_0])
    low, high = (
        first_symbols.searchsorted(records[:, _SYMBOL_0], side)
        for side in ("left", "right")
    )
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_before = _precedes(sorted_suffixes[mid], records[active])
        low[active[is_before]], high[active[~is_before]] = (
            mid[is_before] + 1,
            mid[~is_before],
        )
        active = active[low[active] < high[active]]
    return low


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compare suffixes row-wise, breaking ties on the `lot` hash to spread them across buckets."""
    prefix_lens = _STEPS_TO_SAMPLES[left[:, _POSITION] % 3, right[:, _POSITION] % 3]
    signs = np.sign(left - right)
    comparison = (
        8 * signs[:, _SYMBOL_0] * (prefix_lens >= 1)
        + 4 * signs[:, _SYMBOL_1] * (prefix_lens >= 2)
        + 2 * signs[np.arange(len(signs)), _RANK_0 + prefix_lens]
        + signs[:, _LOT]
    )
    return comparison < 0
