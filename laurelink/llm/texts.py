"""Texts and their words, as columns and as arrays inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.llm.tasks import sizes_to_offsets

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The ``text`` column, with null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame, *more: Column) -> DataFrame:
    """The two columns that operators read, in the types that their tasks expect."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty(), *more)


def select_id_and_valid_text(documents: DataFrame) -> DataFrame:
    """``id_and_text`` for tokenizers, which need Unicode: bytes that are not UTF-8 become U+FFFD."""
    return select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_texts(
    data: np.ndarray, bounds: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Cut the ``utf8_bytes`` of texts before the marked bytes. Returns all parts, and each text's bounds among them."""
    is_start = np.append(is_start, False)
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start)
    parts = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return parts, np.searchsorted(offsets, bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of word sequences after one more word each."""
    return splitmix64(sequences) + words


class Words(NamedTuple):
    """The words of some texts, with A-Z lower-cased: ``ids[bounds[i]:bounds[i + 1]]`` index those of text i."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[ids]
        return cls(
            ids[is_word],
            sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
            vocabulary,
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
