"""SentencePiece byte-pair encoding (BPE) with seeded merge dropout and lossless decoding.

Encoding starts from characters and merges adjacent pairs in rank order, breaking ties by leftmost
position. Each candidate merge is skipped if a hash of the seed, the document id, the position and
the piece falls below the dropout rate (based on Provilkov et al., "BPE-Dropout", 2020). Changing
the seed therefore changes the segmentation, while task retries are deterministic.

Some character pairs never occur within a piece, so a text splits into short, independent segments.
Merges are vectorized across these segments.
"""

import heapq
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from playledger.llm.batches import (
    SPACE,
    Columns,
    binary_array,
    code_points,
    map_slices,
    lengths_to_offsets,
    text_bytes,
)
from playledger.llm.hashing import GOLDEN_RATIO_64, HashTable, mix

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"

# A merge candidate packs the piece's rank above this many bits for its position in the segment.
_POSITION_BITS = 6
_MAX_SHORT_SEGMENT_LENGTH = 1 << _POSITION_BITS
_NO_RANK = 1 << 24
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. Their size depends on the model file, not the corpus.

    Arrays indexed by piece id have a trailing sentinel entry for `_NO_PIECE`.
    """

    surfaces: pa.Array
    byte_ids: np.ndarray
    char_ids: np.ndarray
    ranks: np.ndarray
    merges: HashTable
    char_classes: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model, which must use byte fallback and no normalization to be lossless.

        Defaults to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)) or model.normalize("A  ﬁ") != "▁A▁▁ﬁ":
            raise ValueError(
                f"{path} needs byte fallback, a space prefix and no normalisation"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(index).replace(_SPACE_MARK, " "): index
            for index in range(len(model))
            if not any(check(index) for check in special_checks)
        }
        surfaces = {index: piece.encode() for piece, index in piece_to_id.items()}
        surfaces |= {index: bytes([byte]) for byte, index in enumerate(byte_ids)}

        char_to_id = {
            ord(piece): index for piece, index in piece_to_id.items() if len(piece) == 1
        }
        char_ids = np.full(max(char_to_id) + 2, _NO_PIECE, np.int32)
        char_ids[list(char_to_id)] = list(char_to_id.values())
        scores = np.array([model.get_score(index) for index in range(len(model))])
        ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_RANK)
        merges = [
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]], index)
            for piece, index in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        left, right, merged = np.array(merges, np.int32).T

        char_pairs = np.array(
            list(
                {
                    (piece_to_id[a], piece_to_id[b])
                    for piece in piece_to_id
                    for a, b in pairwise(piece)
                }
            )
        )
        joinable_ids = np.unique(char_pairs)
        char_classes = np.zeros(len(model) + 1, np.intp)
        char_classes[joinable_ids] = np.arange(1, len(joinable_ids) + 1)
        joinable = np.zeros((len(joinable_ids) + 1,) * 2, bool)
        joinable[*char_classes[char_pairs.T]] = True
        return cls(
            pa.array(
                [surfaces.get(index, b"") for index in range(len(model))],
                pa.large_binary(),
            ),
            np.array(byte_ids, np.int32),
            char_ids,
            ranks.astype(np.int32),
            HashTable.of(_pair_keys(left, right), merged, _NO_PIECE),
            char_classes,
            joinable,
        )

    @cached_property
    def merge_dict(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Return `merges` as a dict of (left, right) to (rank, merged id), for scalar lookups."""
        occupied = self.merges.values != _NO_PIECE
        pairs = (divmod(key, 1 << 32) for key in self.merges.keys[occupied].tolist())
        merged = self.merges.values[occupied]
        return dict(zip(pairs, zip(self.ranks[merged].tolist(), merged.tolist())))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, piece `ids`, and `round_trip` (whether they decode to its text).

    Without dropout the ids match SentencePiece, except that a literal U+2581 uses byte fallback,
    since it would otherwise decode to a space. A null text gives null ids and an empty text gives
    an empty array. Invalid UTF-8 is replaced with U+FFFD. Rows with the same text and `doc_id`,
    even a null one, get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout rate must be from 0 to 1, not {dropout}")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        keys = batch["key"].to_numpy().view(np.uint64)
        ids = encode_texts(batch["text"], keys, vocabulary, dropout)
        round_trip = pc.equal(
            decode_ids(ids, vocabulary), batch["text"].cast(pa.large_binary())
        )
        return {"ids": ids, "round_trip": round_trip.fill_null(True)}

    texts_df = docs.select(
        "doc_id",
        xxhash64(lit(seed).cast("long"), col("doc_id").cast("long")).alias("key"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    return map_slices(
        texts_df, encode_batch, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`.

    Null ids give a null text. Control pieces, null elements and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded_df = map_slices(
        encoded_df.select("doc_id", "ids"),
        lambda batch: {"text": decode_ids(batch["ids"], vocabulary)},
        "doc_id bigint, text binary",
        by="ids",
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def encode_texts(
    texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, dropout: float
) -> pa.ListArray:
    """Encode texts as piece ids, using one 64-bit dropout key per text."""
    chars, offsets = code_points(texts)
    lengths = np.diff(offsets)
    chars = np.insert(chars, offsets[:-1][lengths > 0], SPACE)
    lengths += lengths > 0
    offsets = lengths_to_offsets(lengths)
    position_keys = np.repeat(keys - offsets[:-1].view(np.uint64), lengths)
    position_keys += np.arange(len(chars), dtype=np.uint64)

    symbols = vocabulary.char_ids.take(chars, mode="clip")
    merge_state = _MergeState(vocabulary, symbols, offsets, mix(position_keys), dropout)
    starts = merge_state.work_off()
    ids = merge_state.ids[starts]
    offsets = starts.searchsorted(offsets)

    unknown_indices = np.flatnonzero(ids == _NO_PIECE)
    unknown_chars = chars[starts[unknown_indices]]
    insert_indices = np.repeat(
        unknown_indices, np.searchsorted([0x80, 0x800, 0x10000], unknown_chars, "right")
    )
    ids = np.insert(ids, insert_indices, _NO_PIECE)
    fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
    ids[ids == _NO_PIECE] = vocabulary.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    offsets += insert_indices.searchsorted(offsets)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids, mask=texts.is_null())


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode lists of piece ids to bytes, stripping the space prefix added during encoding."""
    flat_ids = ids.flatten().fill_null(_NO_PIECE).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.surfaces))
    )
    data, piece_offsets = text_bytes(vocabulary.surfaces.take(valid_ids))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = binary_array(data, piece_offsets[lengths_to_offsets(counts)])
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(ids.is_valid(), texts, None)


def should_skip_merge(
    salt: np.ndarray | int, piece_id: np.ndarray | int, dropout: float
) -> np.ndarray | bool:
    """Return whether dropout skips a merge. `salt` is the hash of its dropout key and position.

    Accepts integers or uint64 arrays.
    """
    return ((salt ^ piece_id) * int(GOLDEN_RATIO_64) >> 32 & 0xFFFFFFFF) < round(
        dropout * 2**32
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.int64) << 32) + right).view(np.uint64)


class _MergeState:
    """Doubly linked lists of symbols for a batch of texts, with each symbol's pending merge.

    A symbol is stored at the position of its first character. The extra position at the end is a
    sentinel for "no neighbour".
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        ids: np.ndarray,
        text_offsets: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.salts = salts
        self.dropout = dropout
        self.end = len(ids)
        self.ids = np.append(ids, np.int32(_NO_PIECE))
        classes = vocabulary.char_classes[self.ids]
        can_join_next = vocabulary.joinable[classes[:-1], classes[1:]]
        can_join_next[text_offsets[text_offsets > 0] - 1] = False
        self.bounds = np.concatenate([[0], np.flatnonzero(~can_join_next) + 1])
        positions = np.arange(self.end + 1)
        self.after = positions + 1
        self.before = positions - 1
        self.after[self.bounds - 1] = self.before[self.bounds] = self.end
        relative_positions = positions[:-1] - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        self.places = relative_positions.astype(np.int32) & (
            _MAX_SHORT_SEGMENT_LENGTH - 1
        )
        self.alive = np.ones(self.end, bool)
        self.waiting_for = np.full(self.end, _NO_PIECE, np.int32)
        self.entries = np.full(self.end, _NO_RANK << _POSITION_BITS, np.int32)
        self._propose(np.flatnonzero(can_join_next))

    def work_off(self) -> np.ndarray:
        """Merge until no candidate is left, and return the positions of the remaining symbols."""
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        for index in np.flatnonzero(lengths > _MAX_SHORT_SEGMENT_LENGTH):
            self._work_off_long(starts[index], self.bounds[index + 1])
        while len(starts):
            best_candidates = np.minimum.reduceat(self.entries, starts)
            active_segments = np.flatnonzero(
                best_candidates < _NO_RANK << _POSITION_BITS
            )
            starts = starts[active_segments]
            self._merge(
                starts
                + (best_candidates[active_segments] & (_MAX_SHORT_SEGMENT_LENGTH - 1))
            )
        return np.flatnonzero(self.alive)

    def _work_off_long(self, start: int, end: int) -> None:
        """Merge a long segment using a heap, as rescanning it for every merge is quadratic."""
        merges = self.vocabulary.merge_dict
        ids = [*self.ids[start:end].tolist(), _NO_PIECE]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        salts, heap = self.salts[start:end].data, []

        def push_candidate(left: int) -> None:
            merge = merges.get((ids[left], ids[next_pos[left]])) if left >= 0 else None
            if merge and not should_skip_merge(salts[left], merge[1], self.dropout):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for left in range(end - start):
            push_candidate(left)
        while heap:
            rank, left, piece_id = heapq.heappop(heap)
            right = next_pos[left]
            if merges.get((ids[left], ids[right])) == (rank, piece_id):
                ids[left], ids[right] = piece_id, _NO_PIECE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        self.ids[start:end] = ids[:-1]
        self.alive[start:end] = self.ids[start:end] != _NO_PIECE
        self.entries[start:end] = _NO_RANK << _POSITION_BITS

    def _merge(self, left: np.ndarray) -> None:
        """Merge the symbols at `left`, one per segment, with their right neighbours."""
        right = self.after[left]
        self.ids[left] = self.waiting_for[left]
        self.alive[right] = False
        self.entries[left] = self.entries[right] = _NO_RANK << _POSITION_BITS
        self.after[left] = next_pos = self.after[right]
        self.before[next_pos] = left
        prev_pos = self.before[left]
        self._propose(
            np.concatenate([prev_pos[prev_pos != self.end], left[next_pos != self.end]])
        )

    def _propose(self, left: np.ndarray) -> None:
        """Queue merges of the symbols at `left` with their right neighbours, subject to dropout."""
        piece_ids = self.vocabulary.merges.get(
            _pair_keys(self.ids[left], self.ids[self.after[left]])
        )
        piece_ids[
            should_skip_merge(
                self.salts[left], piece_ids.astype(np.uint64), self.dropout
            )
        ] = _NO_PIECE
        self.waiting_for[left] = piece_ids
        self.entries[left] = (
            self.vocabulary.ranks[piece_ids] << _POSITION_BITS | self.places[left]
        )
