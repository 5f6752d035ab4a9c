"""SentencePiece BPE encoding and decoding, with deterministic BPE-dropout.

The encoder applies candidate merges in priority order, leftmost first on ties. With dropout
(Provilkov et al., 2020), a merge is skipped if a hash of the seed, the document, the position and
the resulting piece falls below the dropout rate. A word's segmentation therefore varies across
positions and seeds, but is reproducible across retries.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from switchyard.llm.rows import null_to_empty, pack_rows, unpack_rows
from switchyard.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    segment_positions,
    to_list_array,
    mix64,
    counts_to_offsets,
)
from switchyard.llm.workers import (
    CHUNK_BYTES,
    chunked_udf,
    iter_chunks,
    to_struct_array,
)
from switchyard.sources.files import Folder

SPACE_MARK = "▁"

# A merge candidate packs (rank, position in word, piece id) into one integer; lower values merge first.
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_PIECE_MASK = (1 << _PLACE_SHIFT) - 1
_NO_MERGE = 1 << 62
_UNKNOWN, _GONE = _PIECE_MASK - 1, _PIECE_MASK

# Word length buckets for vectorized merging. Longer words are merged individually.
_WORD_LENGTHS = (1, 4, 8, 12, 16, 32, 64, 256)
_TABLE_BITS = 20
_PASSAGE_CHARACTERS = 1 << 16


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, adding ``piece_ids`` and a ``lossless`` flag for whether the text round-trips.

    Without dropout the ids match the SentencePiece library, except that a literal U+2581 uses byte
    fallback so that it doesn't decode as a space. Null or empty text produces no pieces. Rows with
    the same id (including null) and text get the same pieces. Invalid UTF-8 is encoded as U+FFFD,
    which is the only lossy case.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("the dropout rate must be from 0 to 1")
    model = _read_model(documents.sparkSession, model_path)

    def encode_batch(column: pa.Array, keys: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(model)
        ids = vocabulary.encode(column, keys.to_numpy().view(np.uint64), dropout)
        return to_struct_array(
            ids=ids, same=pc.equal(vocabulary.decode(ids), column.cast(pa.binary()))
        )

    text = null_to_empty(text_column)
    encoded = chunked_udf(
        documents.sparkSession, encode_batch, "ids array<int>, same boolean"
    )(make_valid_utf8(text), xxhash64(lit(f"{seed}:dropout"), id_column))
    packed = pack_rows(documents, encoded=encoded, valid=is_valid_utf8(text))
    return unpack_rows(
        packed, piece_ids=col("encoded.ids"), lossless=expr("encoded.same AND valid")
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | None = None, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each row's piece ids into a ``text`` column.

    A null or empty list decodes to an empty string. Control, null and out-of-vocabulary ids are
    ignored, and invalid UTF-8 byte sequences are replaced with U+FFFD.
    """
    model = _read_model(encoded.sparkSession, model_path)
    decode_udf = chunked_udf(
        encoded.sparkSession, lambda ids: load_vocabulary(model).decode(ids), "binary"
    )
    return encoded.withColumn(
        "text", make_valid_utf8(decode_udf(ids_column).cast("string"))
    )


def _read_model(spark: SparkSession, path: str | None) -> bytes:
    """The model file, by default ``piece_bpe_32k.model`` in the local folder ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a model_path or set TOKENIZER_DIR")
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/piece_bpe_32k.model"
    )
    folder, filename = os.path.split(path)
    model = Folder(spark, folder or ".").read_file(filename)
    processor = SentencePieceProcessor(model_proto=model)
    probe = "A  ﬁ\n "
    normalizes_text = not processor.normalize(probe).endswith(
        probe.replace(" ", SPACE_MARK)
    )
    if normalizes_text or not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(
            f"{path} loses text: it needs byte fallback and no normalisation"
        )
    return model


class Vocabulary:
    """Array-backed lookup tables for a model's pieces and merges."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(processor) + 1)]
        )

        codepoint_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(0x110000, _UNKNOWN, np.int32)
        self.character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        # A character bigram that appears in no piece can never be merged, so it marks a word boundary.
        self._inside = {pair for piece in ids for pair in pairwise(map(ord, piece))}
        self.may_join = np.zeros(1 << _TABLE_BITS, bool)
        self.may_join[
            _hash_to_slots(
                _pairs(*self.character_ids[np.array([*self._inside]).T].astype(int))
            )
        ] = True

        scores = [processor.get_score(piece_id) for piece_id in range(len(processor))]
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self.merges = {
            _pairs(ids[piece[:split]], ids[piece[split:]]): ranks[piece_id]
            << _RANK_SHIFT
            | piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Also store the merges in a linear-probing hash table for vectorized lookups.
        pairs, candidates = np.array(list(self.merges.items())).T
        order = np.argsort(_hash_to_slots(pairs), kind="stable")
        indices = np.arange(len(pairs))
        self._entries = np.full((1 << _TABLE_BITS) + len(pairs), -1, np.int32)
        self._entries[
            np.maximum.accumulate(_hash_to_slots(pairs)[order] - indices) + indices
        ] = order
        self._pairs = np.append(pairs, -1)
        self._candidates = np.append(candidates, _NO_MERGE)

    def candidates(self, pairs: np.ndarray) -> np.ndarray:
        """Return the merge candidate for each pair of pieces, or ``_NO_MERGE`` if there is none."""
        slots = _hash_to_slots(pairs)
        entries = self._entries[slots].astype(int)
        collisions = np.flatnonzero((entries >= 0) & (self._pairs[entries] != pairs))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._entries[slots[collisions]]
            collisions = collisions[
                (probed >= 0) & (self._pairs[probed] != pairs[collisions])
            ]
        return self._candidates[entries]

    def encode(self, column: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids. Long texts are split into passages without affecting the result."""
        texts = [text and self.prefix + text for text in column.to_pylist()]
        starts = [list(self._passage_starts(text)) for text in texts]
        passages = pa.array(
            text[start:end]
            for text, splits in zip(texts, starts)
            for start, end in pairwise([*splits, None])
        )
        passage_counts = list(map(len, starts))
        # Offset each passage's key by its start position so that splitting doesn't affect dropout.
        keys = (
            np.repeat(keys, passage_counts)
            + np.concatenate(starts).astype(np.uint64) * GOLDEN_RATIO_64
        )
        batches = (
            _BpeMergeState(self, passages[rows], keys[rows], dropout)
            for rows in iter_chunks(passages, 2 * CHUNK_BYTES)
        )
        ids = pa.concat_arrays([batch.piece_ids() for batch in batches])
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(passage_counts)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy().astype(np.uint64)
        pieces = TextBatch.of(
            self.spellings.take(np.minimum(flat_ids, len(self.spellings) - 1))
        )
        row_offsets = counts_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        )
        texts = TextBatch(pieces.data, pieces.offsets[row_offsets]).to_arrow()
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts).cast(
            pa.binary()
        )

    def _passage_starts(self, text: str) -> Iterator[int]:
        """Yield offsets that no merge crosses, starting at 0 and at least ``_PASSAGE_CHARACTERS`` apart."""
        yield 0
        position = _PASSAGE_CHARACTERS
        while position < len(text):
            if (ord(text[position - 1]), ord(text[position])) in self._inside:
                position += 1
            else:
                yield position
                position += _PASSAGE_CHARACTERS


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class _BpeMergeState:
    """Doubly linked list of BPE symbols for a batch of passages, initially one symbol per character."""

    def __init__(
        self, vocabulary: Vocabulary, column: pa.Array, keys: np.ndarray, dropout: float
    ):
        # Add an unmergeable sentinel before each passage and at the end of the batch.
        texts = ["\0" + text for text in column.to_pylist()] + ["\0"]
        lengths = np.array([len(text) for text in texts])
        self.vocabulary = vocabulary
        self.threshold = round(dropout * 2**64)
        self.firsts = counts_to_offsets(lengths)[:-1]
        self.characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.symbols = vocabulary.character_ids[self.characters].astype(int)
        self.symbols[self.firsts] = _GONE
        self.keys = np.repeat(np.resize(keys, len(texts)), lengths)
        self.keys += segment_positions(lengths).view(np.uint64) * GOLDEN_RATIO_64
        self.following = np.arange(len(self.symbols)) + 1
        self.preceding = self.following - 2

    def piece_ids(self) -> pa.Array:
        pairs = _pairs(self.symbols[:-1], self.symbols[1:])
        candidates = self._offers(slice(-1), pairs)
        starts = np.flatnonzero(
            np.append(True, ~self.vocabulary.may_join[_hash_to_slots(pairs)])
        )
        lengths = np.diff(starts, append=len(self.symbols))
        for lower_bound, upper_bound in pairwise(_WORD_LENGTHS):
            words = np.flatnonzero((lengths > lower_bound) & (lengths <= upper_bound))
            self._merge_side_by_side(
                starts[words], lengths[words], upper_bound, candidates
            )
        for word in np.flatnonzero(lengths > _WORD_LENGTHS[-1]):
            self._merge_long_word(
                starts[word], candidates[starts[word] :][: lengths[word] - 1]
            )
        return self._with_byte_fallback()

    def _skips(
        self, left_indices: np.ndarray | slice, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            mix64(self.keys[left_indices] + (candidates & _PIECE_MASK).view(np.uint64))
            < self.threshold
        )

    def _offers(
        self, left_indices: np.ndarray | slice, pairs: np.ndarray
    ) -> np.ndarray:
        """Look up merge candidates and apply dropout eagerly, since it doesn't depend on merge order."""
        candidates = self.vocabulary.candidates(pairs)
        return candidates | self._skips(left_indices, candidates) * _NO_MERGE

    def _merge_side_by_side(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_length: int,
        candidates: np.ndarray,
    ) -> None:
        """Apply every word's best merge in each vectorized step, using one queue column per word."""
        offsets = np.arange(max_length)[:, None]
        queues = (
            candidates.take(starts + offsets, mode="clip") | offsets << _PLACE_SHIFT
        )
        queues |= (offsets >= lengths - 1) * _NO_MERGE
        while len(active := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            best, active_starts = best[active], starts[active]
            if 2 * len(active) < len(starts):
                queues = queues.take(active, axis=1)
                starts = active_starts
                active = np.arange(len(active))
            left = active_starts + (best >> _PLACE_SHIFT & 255)
            piece_id = best & _PIECE_MASK
            predecessor = self.preceding[left]
            right = self.following[left]
            successor = self.following[right]
            self.symbols[left], self.symbols[right] = piece_id, _GONE
            self.following[left], self.preceding[successor] = successor, left
            updates = (
                (right, _NO_MERGE),
                (left, self._offers(left, _pairs(piece_id, self.symbols[successor]))),
                (
                    predecessor,
                    self._offers(
                        predecessor, _pairs(self.symbols[predecessor], piece_id)
                    ),
                ),
            )
            for position, candidate in updates:
                # A position before the word has no valid merge, so its update goes to the unused last slot.
                offset = np.maximum(position - active_starts, -1)
                queues.ravel()[offset * len(starts) + active] = (
                    candidate | (offset & 255) << _PLACE_SHIFT
                )

    def _merge_long_word(self, start: int, candidates: np.ndarray) -> None:
        """Merge one word using a heap, which is O(n log n) even for a long run of a single character."""
        heap = [
            (candidate >> _RANK_SHIFT, left, candidate)
            for left, candidate in enumerate(candidates.tolist(), int(start))
            if candidate < _NO_MERGE
        ]
        heapq.heapify(heap)
        symbols = memoryview(self.symbols)
        following = memoryview(self.following)

        def lookup_merge(left: int) -> int | None:
            return self.vocabulary.merges.get(
                _pairs(symbols[left], symbols[following[left]])
            )

        while heap:
            _, left, candidate = heapq.heappop(heap)
            if lookup_merge(left) != candidate or self._skips(
                slice(left, left + 1), np.int64(candidate)
            ):
                continue
            right = following[left]
            symbols[left], symbols[right] = candidate & _PIECE_MASK, _GONE
            following[left], self.preceding[following[right]] = following[right], left
            for position in (int(self.preceding[left]), left):
                if (candidate := lookup_merge(position)) is not None:
                    heapq.heappush(
                        heap, (candidate >> _RANK_SHIFT, position, candidate)
                    )

    def _with_byte_fallback(self) -> pa.Array:
        positions = np.flatnonzero(self.symbols != _GONE)
        ids = self.symbols[positions]
        id_counts = np.ones(len(positions), int)
        unknown_chars = self.characters[positions[ids == _UNKNOWN]]
        id_counts[ids == _UNKNOWN] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids.astype(np.int32), id_counts)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _UNKNOWN] = self.vocabulary.byte_ids[utf8_bytes]
        return to_list_array(
            ids, counts_to_offsets(id_counts)[np.searchsorted(positions, self.firsts)]
        )


def _pairs(left, right):
    return left << _PLACE_SHIFT | right


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _TABLE_BITS)
    ).view(np.int64)
