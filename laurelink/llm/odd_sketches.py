"""Shingle sets, MinHash samples and odd sketches for estimating Jaccard similarity.

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel in the XOR of their
bitmaps, so its popcount tracks the few samples that differ and estimates high similarities almost
as accurately as the full signature (Mitzenmacher, Pagh and Pham, WWW 2014).
"""

from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelink.llm.tasks import ColumnBatch, sizes_to_offsets, enumerate_runs
from laurelink.llm.texts import Words, extend_hashes, splitmix64

SKETCH_BITS = 512

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    Two texts are similar if the Jaccard index of their word shingles is at least ``percent`` / 100.

    With the default bands, the probability that a pair shares no bucket is 5e-7 at 80% similarity and
    1e-10 at 85%. A lower ``percent`` needs more bands or fewer samples per band; see ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_samples: int = 6
    sketch_miss_rate: float = 1e-8
    fresh_miss_rate: float = 2e-7

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def miss_rate(self) -> float:
        """Upper bound on the false negative rate. Pairs in dense neighbourhoods are re-banded up to twice."""
        lsh_miss_rate = (1 - (self.percent / 100) ** self.band_samples) ** self.bands
        return lsh_miss_rate + 2 * self.sketch_miss_rate + 2 * self.fresh_miss_rate

    @property
    def max_distance(self) -> int:
        return sketch_bound(self.samples, SKETCH_BITS, self)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(texts)
        ids_by_position, offsets = self._shingles(words)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        return _deduplicate_runs(
            splitmix64(
                reduce(extend_hashes, (word_hashes[ids] for ids in ids_by_position))
            ),
            offsets,
        )

    def summaries(self, texts: pa.Array) -> ColumnBatch:
        """Return the size, digest, odd sketch and per-band LSH buckets of each text's shingle set."""
        shingle_sets = self.hashed_sets(texts)
        samples = compute_min_hash_samples(shingle_sets, self.samples)
        buckets = reduce(extend_hashes, samples.reshape(-1, self.band_samples).T).view(
            np.int64
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "sketch": list(compute_odd_sketches(samples, SKETCH_BITS)),
            "buckets": list(buckets.reshape(len(shingle_sets), -1)),
        }

    def may_be_similar(self, sketches: pa.ChunkedArray) -> np.ndarray:
        """Return an ``[i, j]`` mask of the sketch pairs whose Hamming distance is at most ``max_distance``."""
        sketch_words = (
            pc.list_flatten(sketches)
            .to_numpy()
            .view(np.uint64)
            .reshape(len(sketches), -1)
        )
        distances = np.zeros((len(sketch_words), len(sketch_words)), np.uint16)
        for column in sketch_words.T:
            distances += np.bitwise_count(column[:, None] ^ column)
        return distances <= self.max_distance

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as dense integer ids that, unlike hashes, cannot collide."""
        words = Words.of(texts)
        ids_by_position, offsets = self._shingles(words)
        shingle_ids = np.zeros(offsets[-1], np.int64)
        for ids in ids_by_position:
            shingle_ids = np.unique(
                shingle_ids * (len(words.vocabulary) + 1) + ids, return_inverse=True
            )[1]
        return _deduplicate_runs(shingle_ids, offsets)

    def are_similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return whether ``shingles`` is similar to each candidate. All must be non-empty ``exact_sets`` results."""
        sizes = np.array([len(candidate) for candidate in candidates])
        overlap = np.add.reduceat(
            np.isin(np.concatenate(candidates), shingles, kind="table"),
            sizes_to_offsets(sizes)[:-1],
        )
        return 100 * overlap >= self.percent * (len(shingles) + sizes - overlap)

    def _shingles(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return an array of word ids for each position within a shingle, and each text's offsets into those arrays.

        A text shorter than a shingle yields one shingle, padded with an out-of-vocabulary id.
        """
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        text_indices, shingle_indices = enumerate_runs(shingle_counts)
        starts = words.bounds[text_indices] + shingle_indices
        text_lengths = word_counts[text_indices]
        ids_by_position = [
            np.where(
                position < text_lengths,
                words.ids.take(starts + position, mode="clip"),
                len(words.vocabulary),
            )
            for position in range(self.shingle_words)
        ]
        return ids_by_position, sizes_to_offsets(shingle_counts)


def compute_min_hash_samples(
    shingle_sets: list[np.ndarray], n_samples: int, skipped: int = 0
) -> np.ndarray:
    """Return rehashed MinHash values as ``[set, sample]``, for ``n_samples`` permutations after the first ``skipped``."""
    seeds = np.arange(skipped + 1, skipped + n_samples + 1, dtype=np.uint64)
    multipliers = splitmix64(seeds).astype(np.uint32)[:, None] | 1
    return splitmix64(
        seeds << 32
        | np.array(
            [_compute_min_hashes(shingles, multipliers) for shingles in shingle_sets]
        )
    )


def compute_odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """Return bit-packed sketches as ``[set, word]``. Each bit is the parity of the number of samples mapped to it."""
    bit_indices = (samples % bits).astype(np.intp) + bits * np.arange(len(samples))[
        :, None
    ]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=bits * len(samples)).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(samples), -1)


@cache
def sketch_bound(samples: int, bits: int, similarity: SimilarityConfig) -> int:
    """Return the sketch Hamming distance that a similar pair exceeds with probability at most ``sketch_miss_rate``."""
    fill_ratio = np.arange(bits + 1) / bits

    def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - fill_ratio), 1) + np.roll(pmf * fill_ratio, -1)

    pmf, match_probability = (fill_ratio == 0).astype(float), similarity.percent / 100
    for _ in range(samples):
        pmf = match_probability * pmf + (1 - match_probability) * flip_random_bit(
            flip_random_bit(pmf)
        )
    return int(
        np.flatnonzero(np.cumsum(pmf[::-1])[::-1] > similarity.sketch_miss_rate)[-1]
    )


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two sketches."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word]))
        for word in range(SKETCH_BITS // 64)
    )


def _deduplicate_runs(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    runs = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in runs]


def _compute_min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a set's minimum hash under each permutation. An odd multiplier permutes the odd 32-bit integers."""
    odd_hashes = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (multipliers * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes
