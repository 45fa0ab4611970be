"""Fast encoding with a ``tokenizers`` file.

These tokenizers never merge across pre-token boundaries, and most pre-tokens repeat. Texts are
therefore split at guaranteed pre-token boundaries, and each distinct part is encoded only once.
"""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laurelink.llm.tasks import cache_per_worker
from laurelink.llm.texts import split_texts, get_utf8_buffer

CACHE_BYTES = 64 << 20

# Number of characters on either side of a character that determine whether the text is split before it.
SPLIT_CONTEXT = 1

_VISIBLE, _LETTER, _STOP, _UNSURE, _SPACE = range(5)
_BYTE_KINDS = np.full(256, _VISIBLE, np.uint8)
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(b".,:;!?")] = _STOP
# Control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
_BYTE_KINDS[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE

# Synthetic text covering every kind of split. A tokenizer must encode it identically whole and in parts.
_PROBE_TEXT = "It's 12.5, or  so...\n\n\tNew York: e.g. a;b!?   É́ ́ Σ. 語 \r\nend,'s  "


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / filename


class WordCache:
    """A caching encoder that only tokenizes distinct, uncached words. When full, it evicts the newest half.

    Words and token ids are stored in contiguous buffers that grow in place, using about 35 bytes per word.
    """

    def __init__(
        self,
        encode_distinct: Callable[[Sequence[str]], Iterable[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_distinct = encode_distinct
        self._max_bytes = max_bytes
        self._letters = array("B")
        self._word_bounds = array("i", [0])
        self._ids = array("i")
        self._id_bounds = array("i", [0])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's offsets into them."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        new_words = (
            dict_encoded.dictionary.filter(cache_indices < 0)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        cache_indices[cache_indices < 0] = (
            len(self._word_bounds) - 1 + np.arange(len(new_words))
        )
        for word, ids in zip(new_words, self._encode_distinct(new_words), strict=True):
            self._letters.frombytes(word.encode())
            self._word_bounds.append(len(self._letters))
            self._ids.fromlist(ids)
            self._id_bounds.append(len(self._ids))

        encodings = pa.ListArray.from_arrays(
            np.asarray(self._id_bounds), np.asarray(self._ids)
        ).take(cache_indices)
        self._make_room()
        encodings = encodings.take(dict_encoded.indices)
        return encodings.values.to_numpy(), encodings.offsets.to_numpy()

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a cache miss. The words must be distinct."""
        buffers = map(pa.py_buffer, (self._word_bounds, self._letters))
        cached_words = pa.StringArray.from_buffers(len(self._word_bounds) - 1, *buffers)
        input_indices = pc.index_in(cached_words, words.cast(pa.string()))
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        return cache_indices

    def _make_room(self) -> None:
        buffers = (self._letters, self._word_bounds, self._ids, self._id_bounds)
        while (
            self._letters
            and sum(len(buffer) * buffer.itemsize for buffer in buffers)
            > self._max_bytes
        ):
            for values, offsets in (buffers[:2], buffers[2:]):
                del offsets[(len(offsets) + 1) // 2 :]
                del values[offsets[-1] :]


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the whitespace character preceding a word, and between a letter and a punctuation mark."""
    data, offsets = get_utf8_buffer(texts)
    byte_kinds = np.frombuffer(
        data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
    )
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (byte_kinds[:-1] == _SPACE) & (byte_kinds[1:] < _UNSURE)
    is_start[offsets[offsets > 0] - 1] = False
    is_start[1:] |= (byte_kinds[:-1] == _LETTER) & (byte_kinds[1:] == _STOP)
    return split_texts(data, offsets, is_start)


def _build_word_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordCache(
        lambda words: (
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        )
    )
    probe = (
        _PROBE_TEXT
        + " a  ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        + " a"
    )
    ids, _ = cache.encode(pre_tokenize(pa.array([probe]))[0])
    if ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            "this tokenizer does not end its pre-tokens at white space and punctuation"
        )
    return cache


def load_encoder(tokenizer_file: str | Path) -> Callable[[], WordCache]:
    """Return a getter for a per-worker encoder of ``pre_tokenize`` output.

    The file is read and validated on the driver, so executors do not need a copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _build_word_cache(definition)
    return cache_per_worker(partial(_build_word_cache, definition))
