"""SentencePiece encoding and decoding, with the same results as the ``sentencepiece`` library.

Pieces never span words, so each task segments only the distinct words in its texts. Sorting the words
is equivalent to a depth-first traversal of their trie, and the Viterbi algorithm runs in that order,
so the forward scores of a prefix are computed once for all words that share it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.piece_model import SentencePieceModel
from laurelink.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    split_balanced_slices,
    map_batches,
    map_text_slices,
    cache_per_worker,
)
from laurelink.llm.texts import split_texts, select_id_and_valid_text, get_utf8_buffer
from laurelink.llm.tokenizing import WordCache


class PieceCodec:
    """SentencePiece encoder and decoder for the texts of a single task."""

    def __init__(self, model_bytes: bytes):
        self.model = model = SentencePieceModel(model_bytes)
        self._word_starts = model.word_starts().ravel()
        self._cache = WordCache(lambda words: map(model.piece_ids, self.segment(words)))
        # Map every suffix of a piece to whether that suffix is itself a piece.
        self._endings = {
            piece[start:]: False
            for piece in model.ids
            for start in range(1, len(piece))
        }
        self._endings |= dict.fromkeys(model.ids, True)
        self._opens_word = np.isin(
            np.arange(len(model.surfaces)),
            [id_ for piece, id_ in model.ids.items() if piece[0] == " "],
        )

    def segment(self, words: Sequence[str]) -> list[list[str]]:
        """Return the highest-scoring segmentation of each word, breaking ties by the longest final piece."""
        suffixes = self._endings
        step_score = self.model.step_score
        # Score and final piece of the best segmentation for each prefix of the current word.
        forward_scores, last_pieces = [0.0], [""]
        segmentations, prev_word = {}, ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del forward_scores[prefix_length + 1 :], last_pieces[prefix_length + 1 :]

            for end in range(prefix_length + 1, len(word) + 1):
                best_piece = word[end - 1]
                best_score = forward_scores[-1] + step_score(
                    last_pieces[-1], best_piece
                )
                for start in range(end - 2, -1, -1):
                    piece = word[start:end]
                    is_piece = suffixes.get(piece)
                    if is_piece is None:
                        break
                    if (
                        is_piece
                        and (
                            score := forward_scores[start]
                            + step_score(last_pieces[start], piece)
                        )
                        >= best_score
                    ):
                        best_score, best_piece = score, piece
                forward_scores.append(best_score)
                last_pieces.append(best_piece)

            pieces, end = [], len(word)
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            segmentations[word], prev_word = pieces[::-1], word
        return [segmentations[word] for word in words]

    def encode(self, texts: Sequence[str]) -> pa.Array:
        data, byte_offsets = get_utf8_buffer(
            pa.array(map(self.model.normalize, texts), pa.large_string())
        )
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._word_starts[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        words, word_offsets = split_texts(data, byte_offsets, is_word_start)
        ids, id_offsets = self._cache.encode(words)
        return pa.LargeListArray.from_arrays(id_offsets[word_offsets], ids)

    def decode(self, id_lists: pa.Array) -> list[str]:
        id_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.model.surfaces)), ids, self.model.unknown_id
        )
        data, byte_offsets = get_utf8_buffer(self.model.surfaces.take(ids))
        starts = byte_offsets[id_offsets[:-1]]
        ends = byte_offsets[id_offsets[1:]]
        if self.model.drops_first_space:
            is_nonempty = starts < ends
            starts[is_nonempty] += self._opens_word[
                ids[np.searchsorted(byte_offsets, starts[is_nonempty], "right") - 1]
            ]
        # Control tokens have no text, but the bytes on either side of one must not combine into a character.
        control_offsets = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        control_slices = map(
            slice,
            control_offsets.searchsorted(starts),
            control_offsets.searchsorted(ends),
        )
        splits = (
            [start, *control_offsets[part], end]
            for start, part, end in zip(starts, control_slices, ends, strict=True)
        )
        return [
            "".join(
                _text_of(data[slice(*span)].tobytes()) for span in pairwise(offsets)
            )
            for offsets in splits
        ]


def _text_of(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


def _load_codec(model_file: str | Path) -> Callable[[], PieceCodec]:
    model_bytes = Path(model_file).read_bytes()
    SentencePieceModel(model_bytes)
    return cache_per_worker(partial(PieceCodec, model_bytes))


def encode_texts(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Encode every row, returning ``doc_id``, token ``ids`` and ``lossless`` (whether the ids decode to the original text).

    Null or empty text yields no token ids. Null and duplicate ``doc_id`` values are passed through.
    Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    get_codec = _load_codec(model_file)

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        texts = batch["text"].to_pylist()
        ids = get_codec().encode(texts)
        lossless = [
            text == decoded
            for text, decoded in zip(texts, get_codec().decode(ids), strict=True)
        ]
        return {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}

    return map_text_slices(
        select_id_and_valid_text(documents),
        encode_batch,
        "doc_id long, ids array<int>, lossless boolean",
    )


def decode_texts(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode every (``doc_id``, ``ids``) row into ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. A null or out-of-vocabulary id decodes to the
    unknown piece, and each invalid UTF-8 byte to U+FFFD. Id lists are never truncated, other
    columns are ignored, and empty input yields no rows.
    """
    get_codec = _load_codec(model_file)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row_slice in split_balanced_slices(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": get_codec().decode(batch["ids"][row_slice]),
                }

    ids = F.coalesce("ids", F.array()).cast("array<long>").alias("ids")
    return map_batches(
        encoded_df.select(F.col("doc_id").cast("long"), ids),
        decode_partition,
        "doc_id long, text string",
    )
