"""Helpers for vectorized text processing over cache-sized slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
SLICE_ROWS = 512
SPACE = 0x20

Columns = Mapping[str, object]


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to slices of whole rows, each with about `SLICE_BYTES` in the `by` column.

    Task memory therefore scales with the longest text rather than the partition size. Columns in
    `schema` that `func` doesn't return are passed through from the input.
    """
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_list = pa.types.is_list(batch[by].type)
            sizes = (
                pc.list_value_length(batch[by])
                if is_list
                else pc.binary_length(batch[by])
            )
            slice_ids = (
                np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                chunk = batch.slice(start, end - start)
                yield _to_record_batch(
                    dict(zip(chunk.schema.names, chunk.columns)) | func(chunk),
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, converting `SLICE_ROWS` rows at a time."""
    arrow_schema = _arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield from zip(
                    *map(python_values, batch.slice(start, SLICE_ROWS).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while rows := list(islice(results, SLICE_ROWS)):
            yield _to_record_batch(
                dict(zip(arrow_schema.names, zip(*rows))), arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def python_values(column: pa.Array) -> list:
    """Return the same values as `to_pylist`, using a much faster NumPy path where possible."""
    if column.null_count == 0:
        if pa.types.is_integer(column.type) or pa.types.is_binary(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_list(column.type):
            flat_values = python_values(column.flatten())
            offsets = lengths_to_offsets(
                pc.list_value_length(column).to_numpy()
            ).tolist()
            return [flat_values[start:end] for start, end in pairwise(offsets)]
    return column.to_pylist()


def _arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema such as `a int, b string` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""

    def to_arrow(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow(columns[field.name], field.type) for field in schema], schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    parent_indices: np.ndarray, num_rows: int, fields: Columns
) -> pa.ListArray:
    """Group flat columns by parent index into one list of structs for each of `num_rows` rows."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = lengths_to_offsets(
        np.bincount(parent_indices, minlength=num_rows)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, structs.take(np.argsort(parent_indices, kind="stable"))
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and their offsets, treating nulls as empty."""
    utf32 = text_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of `text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Lowercase word tokens for a batch of texts.

    `spaced` holds the concatenated words, each followed by one space. Word i begins at byte
    `starts[i]`, and text t contains the words from `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    spaced: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenize texts using `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`.

        Null texts produce no words.
        """
        data, offsets = text_bytes(texts)
        terminated = np.insert(data, offsets[1:], SPACE)
        normalized = np.frombuffer(
            terminated.tobytes().translate(translation), np.uint8
        )
        in_word = normalized != SPACE
        prev_in_word = np.concatenate([[False], in_word[:-1]])
        spaced = normalized[in_word | prev_in_word]
        starts = np.concatenate([[0], np.flatnonzero(spaced == SPACE) + 1])
        ends = np.flatnonzero(prev_in_word & ~in_word)
        return cls(
            spaced.tobytes(),
            starts,
            ends.searchsorted(offsets + np.arange(len(offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = binary_array(self.spaced, self.starts).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def index_in(self, vocabulary: list[str]) -> np.ndarray:
        """Return each word's vocabulary index, or `len(vocabulary)` for out-of-vocabulary words."""
        vocabulary_array = pa.array(
            [f"{word} ".encode() for word in vocabulary], pa.large_binary()
        )
        indices = pc.index_in(binary_array(self.spaced, self.starts), vocabulary_array)
        return indices.fill_null(len(vocabulary)).to_numpy()

    def phrases(self, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined words for each index range from `start` to `end` (exclusive)."""
        spaced = self.spaced
        byte_starts = self.starts[start]
        byte_ends = self.starts[end] - 1
        return (spaced[low:high] for low, high in zip(byte_starts.data, byte_ends.data))
