"""Encode and decode text with a unigram or BPE SentencePiece model.

The ``sentencepiece`` library is only used to load the model and normalise text. Segmentation is
done by ``piece_lattice``, which produces the same ids as the library.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from coverbook.llm import arrays
from coverbook.llm.columns import apply_batched, sanitize_text, expand_struct
from coverbook.llm.piece_lattice import NO_PIECE, PieceLattice
from coverbook.llm.vocabularies import read_vocabulary
from coverbook.llm.words import WordEncoder, Words

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Unknown characters score this much lower than the least likely piece.
UNKNOWN_PENALTY = 10.0

# Lowest lead byte of a multi-byte (non-ASCII) UTF-8 character.
_FIRST_LEAD_BYTE = 0xC2

_PieceType = ModelProto.SentencePiece


def encode(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` for each full text. Null and empty texts have no pieces.

    ``round_trip`` is true if the ids decode to exactly the input text. It is false if the model's
    normalisation changes the text, or if it contains a literal space mark or an unknown character.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(read_vocabulary(model_file))
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = model.value.encode(texts)
        counts = pc.list_value_length(ids).cast(pa.int64())
        is_lossless = pc.equal(model.value.decode(ids), texts)
        return arrays.records(piece_ids=ids, n_pieces=counts, round_trip=is_lossless)

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return expand_struct(
        docs, apply_batched(encode_batch, sanitize_text(text_col), schema)
    )


def decode(df: DataFrame, model_file: str, ids_col: str = "piece_ids") -> DataFrame:
    """Decode each list of ids into a ``text`` column.

    Null lists are treated as empty and control ids are skipped. Null and out-of-vocabulary ids
    decode to the model's unknown symbol, and invalid UTF-8 bytes decode to U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(
        PieceModel(read_vocabulary(model_file))
    )
    ids = coalesce(col(ids_col).try_cast("array<int>"), array())
    return df.withColumn(
        "text",
        apply_batched(lambda id_lists: model.value.decode(id_lists), ids, "string"),
    )


class PieceModel:
    """Encodes and decodes Arrow batches using a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = ModelProto.FromString(model_bytes)
        ids = {
            p.piece: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.type == _PieceType.NORMAL
        }
        _validate_model(model, ids)
        self._normaliser = SentencePieceProcessor(model_proto=model_bytes)
        self._unknown = self._normaliser.unk_id()
        self._has_dummy_prefix = model.normalizer_spec.add_dummy_prefix

        scores = np.array([piece.score for piece in model.pieces])
        scores[self._unknown] = scores[list(ids.values())].min() - UNKNOWN_PENALTY
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._lattice = PieceLattice(ids, scores, self._unknown, is_bpe)
        self._words = WordEncoder(self._encode_words)
        self._never_joined = _never_joined(ids, model.trainer_spec.byte_fallback)

        self._byte_ids = None
        if model.trainer_spec.byte_fallback:
            byte_pieces = [f"<0x{value:02X}>" for value in range(256)]
            self._byte_ids = np.array(
                self._normaliser.piece_to_id(byte_pieces), np.int32
            )
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.binary()
        )
        self._begins_word = np.array(
            [piece.piece[0] == SPACE_MARK for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of piece ids."""
        normalised = pa.array(
            map(self._normaliser.normalize, texts.to_pylist()), pa.large_string()
        )
        return self._words.encode(Words.cut(normalised, self._piece_starts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode non-null lists of piece ids to text."""
        ids = arrays.to_numpy(id_lists.flatten().fill_null(self._unknown))
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = arrays.flatten(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            arrays.lengths_to_offsets(arrays.to_numpy(pc.list_value_length(id_lists)))
        ]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        if self._has_dummy_prefix:
            non_empty = starts < ends
            first_visible = (
                np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self._begins_word[ids[first_visible]]
        content = data.tobytes()
        texts = [
            content[start:end].decode(errors="replace")
            for start, end in zip(starts, ends)
        ]
        return pa.array(texts, pa.string())

    def _piece_starts(self, data: np.ndarray) -> np.ndarray:
        """Find split points no piece can span. Shorter words repeat more and need fewer steps."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.concatenate(
            [
                _find_word_starts(data),
                np.flatnonzero(self._never_joined[byte_pairs]) + 1,
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = arrays.to_code_points(words)
        ids = self._lattice.segment(code_points, offsets)
        if self._byte_ids is None:
            # Collapse consecutive unknown characters into one unknown piece.
            is_repeated_unk = (ids == self._unknown) & (
                np.roll(ids, 1) == self._unknown
            )
            is_repeated_unk[offsets[:-1]] = False
            ids[is_repeated_unk] = NO_PIECE
        else:
            data, offsets = arrays.flatten(words)
            is_start_byte = arrays.is_utf8_start_byte(data)
            ids = ids[np.cumsum(is_start_byte) - 1]
            known_ids = np.where(is_start_byte, ids, NO_PIECE)
            ids = np.where(ids == self._unknown, self._byte_ids[data], known_ids)
        counts = arrays.sum_segments(ids != NO_PIECE, offsets)
        return arrays.to_int_list_array(
            ids[ids != NO_PIECE], arrays.lengths_to_offsets(counts)
        )


def _validate_model(model: ModelProto, ids: dict[str, int]) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and byte-pair models are supported")
    if any(
        piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    if any(map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, ids)):
        raise ValueError("models with pieces that span words are not supported")


def _never_joined(ids: dict[str, int], has_byte_fallback: bool) -> np.ndarray:
    """Build a lookup table of the byte pairs whose second byte always starts a new piece.

    Splits are considered before in-vocabulary ASCII non-letters and, with byte fallback, before
    non-ASCII characters (without it, consecutive unknown characters must form a single piece).
    This also splits scripts written without spaces into short words.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[
        :, [code for code in range(128) if chr(code) in ids and not chr(code).isalpha()]
    ] = True
    can_split[:, _FIRST_LEAD_BYTE:] = has_byte_fallback
    for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split.ravel()


def _piece_to_bytes(piece: _PieceType, model: ModelProto) -> bytes:
    """Return the bytes that a piece decodes to."""
    match piece.type:
        case _PieceType.BYTE:
            return bytes.fromhex(piece.piece[3:-1])
        case _PieceType.CONTROL:
            return b""
        case _PieceType.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
    return piece.piece.replace(SPACE_MARK, " ").encode()


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of space marks."""
    mark = SPACE_MARK.encode()
    positions = np.flatnonzero(data == mark[0])
    positions = positions[
        (data[positions + 1] == mark[1]) & (data[positions + 2] == mark[2])
    ]
    return positions[np.diff(positions, prepend=-1) != len(mark)]
