"""SentencePiece BPE encoding by dynamic programming over prefixes, and the matching decoder.

BPE has a locality property: a sequence of pieces is the encoding of its text if and only if every
adjacent pair is the encoding of its own concatenated text. Each prefix therefore has a unique last
piece: of those that end there, the one compatible with the last piece of the preceding prefix. An
Aho-Corasick automaton lists the pieces that end at each character, one pass fills the table, and
backtracking recovers the ids. The ``sentencepiece`` library only reads the model file and
normalises texts.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from termweave.llm.ragged import RaggedArray
from termweave.llm.segments import SegmentCache, Segments, decode_segments
from termweave.llm.tasks import Columns, map_column, cache_per_worker

_SPACE_MARKER = "▁"
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 2**19
# Synthetic text used to detect unsupported model types and piece types.
_PROBE_TEXT = (
    "Unbelievably, thirty-two  quizzical walruses transcontinentalised 1234 ☃☃ émigrés"
)

_DECODE_ERROR_HANDLER = "termweave.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))
# Small enough that a batch's lists are freed before the garbage collector scans them.
_SEGMENTS_PER_CALL = 512


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and ``ids``, the SentencePiece encoding of each row's ``text``.

    No BOS or EOS ids are added. ``decode_again`` adds ``decoded``, the result of
    ``decode_pieces``, in the same pass. The model must be of type BPE with byte fallback.

    Null and empty texts produce no ids. Rows are independent, so null document ids and duplicates
    pass through. Long texts are encoded whole, so memory use grows with text length. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, partial(PieceCodec, Path(model_path).read_bytes())
    )

    def encode(texts: pa.Array) -> Columns:
        ids = get_codec().encode(texts.fill_null("").to_pylist())
        id_lists = pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values)
        return (
            [id_lists, list(map(get_codec().decode, ids))]
            if decode_again
            else [id_lists]
        )

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return map_column(docs, "text", encode, schema, keep)


def decode_pieces(
    df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``decoded``, the SentencePiece decoding of each row's ``ids``.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids map to the
    unknown piece. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    get_codec = cache_per_worker(
        df.sparkSession, partial(PieceCodec, Path(model_path).read_bytes())
    )

    def decode(id_lists: pa.Array) -> Columns:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            get_codec().known(id_lists.flatten().fill_null(-1).to_numpy()), lengths
        )
        return [list(map(get_codec().decode, ids))]

    return map_column(df, "ids", decode, "decoded string", keep)


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged piece, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._id_of = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._score_of = {
            piece: processor.get_score(i) for piece, i in self._id_of.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._build_encoder()
        self._build_decoder(pieces)
        if self.encode([_PROBE_TEXT]).values.tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError("only models of type BPE with byte fallback are supported")

    def encode(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text.

        A merge cannot span a byte pair that occurs in no piece. Texts are split at those
        positions, and each distinct segment is encoded once.
        """
        normalised = RaggedArray.of_binary(
            pa.array(map(self._model.normalize, texts), pa.large_utf8())
        )
        data = normalised.values
        split_mask = self._may_cut.take(np.roll(data, 1).astype(np.uint16) << 8 | data)
        return self._cache.ids(Segments.cut(normalised, split_mask))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        control_indices = np.flatnonzero(self._is_control[ids])
        parts = np.split(ids, control_indices) if len(control_indices) else [ids]
        buffers = (self._surfaces.take(part).buffers()[2] for part in parts)
        text = "".join(
            str(buffer, "utf-8", _DECODE_ERROR_HANDLER) for buffer in buffers
        )
        n_added_spaces = 0
        for piece_id in (
            piece_id for piece_id in ids if not self._is_control[piece_id]
        ):
            n_added_spaces += int(self._opens_with_space[piece_id])
            if not (self._trims_spaces and piece_id == self._id_of.get(_SPACE_MARKER)):
                break
        return text[n_added_spaces:]

    def known(self, ids: np.ndarray) -> np.ndarray:
        """Replace out-of-vocabulary ``ids`` with the id of the unknown piece."""
        return np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )

    def _build_encoder(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._histories: list[list[_MergeState]] = []
        self._pieces: list[str] = []
        # A character that is not itself a piece can still be merged into one.
        for piece in dict.fromkeys([*self._id_of, *"".join(self._id_of)]):
            history = self._merge_history(piece)
            if history[-1].first == piece:
                self._automaton.add_word(piece, (len(self._pieces), len(piece)))
                self._histories.append(history)
                self._pieces.append(piece)
        self._automaton.make_automaton()
        self._verdicts: dict[int, bool] = {}
        self._cache = SegmentCache(self._encode_segments, np.int32, _SEGMENTS_PER_CALL)
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for encoded in map(str.encode, self._id_of)
            for pair in zip(encoded, encoded[1:])
        }
        can_split[tuple(zip(*byte_pairs))] = False
        self._may_cut = can_split.ravel()

    def _build_decoder(self, pieces: list[str]) -> None:
        processor = self._model
        self._is_control = np.array(
            [processor.is_control(i) for i in range(len(pieces))]
        )
        surfaces = np.array(
            [piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces], object
        )
        surfaces[self._byte_ids] = np.array(
            [bytes([byte]) for byte in range(256)], object
        )
        surfaces[self._is_control] = b""
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._trims_spaces = processor.normalize(" a") == processor.normalize("a")
        adds_space = self._trims_spaces or processor.normalize("a").startswith(
            _SPACE_MARKER
        )
        self._opens_with_space = np.array(
            [adds_space and piece[0] == _SPACE_MARKER for piece in pieces]
        )

    def _encode_segments(self, segments: pa.Array) -> RaggedArray:
        return RaggedArray.of_lists(
            list(map(self._encode_segment, decode_segments(segments))), np.int32
        )

    def _encode_segment(self, text: str) -> list[int]:
        # ``last_piece[i]`` is the last piece of ``text[:i + 1]``, or -1 if ``text[i]`` is in no piece.
        # The extra slot, ``last_piece[-1]``, is a sentinel for the empty prefix.
        last_piece = [-1] * (len(text) + 1)
        pair_cache = self._verdicts
        n_pieces = len(self._pieces)
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end, (candidate, length) in self._automaton.iter(text):
            if last_piece[end] < 0:
                prev = last_piece[end - length]
                compatible = prev < 0 or pair_cache.get(prev * n_pieces + candidate)
                if compatible is None:
                    compatible = pair_cache[prev * n_pieces + candidate] = (
                        self._compatible(prev, candidate)
                    )
                if compatible:
                    last_piece[end] = candidate
        ids, end = [], len(text) - 1
        while end >= 0:
            piece = self._pieces[last_piece[end]] if last_piece[end] >= 0 else text[end]
            if piece in self._id_of:
                ids.append(self._id_of[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE on the two concatenated pieces never merges across their boundary.

        Each piece's merges are replayed in score order, with ties going to the leftmost merge.
        """
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        left_state = next(left_history)
        right_state = next(right_history)
        while True:
            boundary_score = self._score_of.get(
                left_state.last + right_state.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == _NO_MERGE_SCORE:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_history)
            else:
                right_state = next(right_history)

    def _merge_history(self, text: str) -> list[_MergeState]:
        symbols, history = list(text), []
        while True:
            scores = [
                self._score_of.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            history.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
