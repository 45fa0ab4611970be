"""Parse the vocabulary of a SentencePiece model file and score transitions between its pieces."""

from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece's marker for a space within a piece. This module always converts it back to a space.
SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_UNIGRAM, _BPE = 1, 2

# A unigram model scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class SentencePieceModel:
    """A unigram or BPE model without user-defined or unused pieces."""

    def __init__(self, content: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        fields = _parse_protobuf_fields(content)
        trainer, normalizer = (
            _parse_protobuf_fields(dict(fields).get(field_number, b""))
            for field_number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        trainer, normalizer = dict(trainer), dict(normalizer)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {
            dict(_parse_protobuf_fields(piece)).get(_PIECE_TYPE)
            for field_number, piece in fields
            if field_number == _PIECE
        }
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_WHITESPACE_AS_SUFFIX)
            or piece_types & {_USER_DEFINED, _UNUSED}
        ):
            raise ValueError(
                "only unigram and BPE models of ordinary, space-prefixed pieces are supported"
            )
        self.drops_first_space = any(
            normalizer.get(flag, 1)
            for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES)
        )

        self.ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece] = piece_id
                surfaces.append(piece.encode())
        self.unknown_id = processor.unk_id()
        self.surfaces = pa.array(surfaces, pa.large_binary())

        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.step_score = (
            self._likelihood
            if model_type == _UNIGRAM
            else lru_cache(1 << 18)(self._merge_consistency)
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules to the text."""
        return self._processor.normalize(text).replace(SPACE_MARKER, " ")

    def word_starts(self) -> np.ndarray:
        """Return an ``[a, b]`` word boundary mask: true if byte b is whitespace and no piece has byte a followed by b."""
        is_word_start = np.zeros((256, 256), bool)
        is_word_start[
            :, [ord(space) for space in " \n" if space in self.ids or self._byte_ids]
        ] = True
        for piece in self.ids:
            piece_bytes = list(piece.encode())
            is_word_start[piece_bytes[:-1], piece_bytes[1:]] = False
        return is_word_start

    def piece_ids(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids

    def _likelihood(self, previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_consistency(self, previous: str, piece: str) -> float:
        """Return 0 if greedy BPE merging of both pieces' characters reproduces exactly these pieces, otherwise -inf.

        A text has exactly one segmentation in which this holds for every adjacent pair: the one
        produced by merging the whole text. The best path under this score is therefore the BPE encoding.
        """
        symbols = list(previous + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return 0.0 if symbols == ([previous, piece] if previous else [piece]) else -inf


def _parse_protobuf_fields(content: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a serialized protobuf message into (field number, value) pairs."""
    fields, offset = [], 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(content, offset)
        else:
            size, offset = (
                _read_varint(content, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = content[offset : offset + size]
            offset = offset + size
        fields.append((tag >> 3, value))
    return fields


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while content[offset] & 0x80:
        value = value | (content[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | content[offset] << shift, offset + 1
