"""Find similar pairs among texts with high background similarity, without an all-pairs comparison.

Numeric tables and logs have no rare shingles, and the standard LSH bands are too short to separate
them. Such texts get many more MinHash samples and a wider odd sketch. New bands are drawn from these
samples, with the band length tuned to the group's size and background similarity, and the band count
set by the target miss rate. For n texts, the cost then scales as
n ** (1 + ln(threshold) / ln(background similarity)) (Indyk and Motwani, STOC 1998).
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from laurelink.llm.odd_sketches import (
    SimilarityConfig,
    compute_min_hash_samples,
    compute_odd_sketches,
    sketch_bound,
)
from laurelink.llm.tasks import ColumnBatch
from laurelink.llm.texts import splitmix64, get_utf8_buffer

NUM_SAMPLES = 2048
WIDE_SKETCH_BITS = 4096
SIGNATURE_BYTES = NUM_SAMPLES + WIDE_SKETCH_BITS // 8
# Approximate number of texts sampled to estimate a group's background similarity. Affects cost, never the miss rate.
PILOT_SAMPLE_SIZE = 64

# Approximate cost of comparing one pair, relative to hashing one text into a band.
_PAIR_COST = 10
_MAX_BAND_LENGTH = 64
_KEY_BATCH_SIZE = 1 << 19
_PAIR_BATCH_SIZE = 1 << 11


def compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> ColumnBatch:
    """Compute each text's additional MinHash ``samples``, truncated to one byte each, and their wide odd ``sketch``."""
    samples = compute_min_hash_samples(
        similarity.hashed_sets(texts), NUM_SAMPLES, skipped=similarity.samples
    )
    return {
        "samples": [row.tobytes() for row in (samples >> 56).astype(np.uint8)],
        "sketch": [
            row.tobytes() for row in compute_odd_sketches(samples, WIDE_SKETCH_BITS)
        ],
    }


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return get_utf8_buffer(values)[0].reshape(len(values), -1)


class Bands(NamedTuple):
    """LSH parameters: ``number`` bands of ``length`` samples. A single zero-length band puts all texts in one bucket."""

    number: int
    length: int

    @classmethod
    def cheapest(
        cls, pilot: np.ndarray, comparison_cost: float, similarity: SimilarityConfig
    ) -> "Bands":
        """Choose the bands with the lowest estimated cost, based on a pilot sample.

        ``comparison_cost`` is the cost of comparing one text with all others, measured in band entries.
        """
        pair_similarities = (pilot[:, None] == pilot).mean(axis=2)[
            np.triu_indices(len(pilot), 1)
        ]
        # Exclude similar pairs: they are merged early and add no cost after that.
        pair_similarities = np.append(
            pair_similarities[100 * pair_similarities < similarity.percent], 0
        )
        options = [
            cls(_required_band_count(length, similarity), length)
            for length in range(_MAX_BAND_LENGTH + 1)
        ]
        return min(
            options,
            key=lambda bands: bands.number
            * (1 + comparison_cost * np.mean(pair_similarities**bands.length)),
        )

    def keys(self, sample_matrix: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Compute ``[band, text]`` bucket keys for a range of bands from a ``[sample, text]`` matrix."""
        band_ids = np.arange(start, min(stop, self.number), dtype=np.uint64)
        keys = np.zeros((len(band_ids), sample_matrix.shape[1]), np.uint32)
        for position in range(self.length):
            keys *= np.uint32(0x9E3779B1)
            keys += sample_matrix[
                splitmix64(band_ids * _MAX_BAND_LENGTH + position) % NUM_SAMPLES
            ]
        return keys


@cache
def _required_band_count(length: int, similarity: SimilarityConfig) -> int:
    """Return the minimum number of bands that meets the target miss rate.

    All bands draw from the same samples, so the miss probability is summed over the number of samples a pair shares.
    """
    shared_counts = np.arange(NUM_SAMPLES + 1)
    match_prob = min(similarity.percent / 100, 1 - 1e-9)
    log_binomials = np.append(
        0, np.cumsum(np.log(shared_counts[:0:-1] / shared_counts[1:]))
    )
    pmf = np.exp(
        log_binomials
        + shared_counts * np.log(match_prob)
        + (NUM_SAMPLES - shared_counts) * np.log(1 - match_prob)
    )
    log_miss_probs = np.log1p(
        -np.minimum((shared_counts / NUM_SAMPLES) ** length, 1 - 1e-12)
    )

    def meets_miss_rate(band_count: int) -> bool:
        return (
            np.sum(pmf * np.exp(band_count * log_miss_probs))
            <= similarity.fresh_miss_rate
        )

    return bisect_left(range(1 << 62), True, key=meets_miss_rate)


class BandSearch:
    """Merges a tile's similar texts into connected components. ``compared`` counts the sketch comparisons."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        self._similarity = similarity
        self._texts = tile["text"].combine_chunks()
        self._samples = to_byte_matrix(tile["samples"].combine_chunks())
        self._sketches = to_byte_matrix(tile["sketch"].combine_chunks()).view(np.uint64)
        self._bound = sketch_bound(NUM_SAMPLES, WIDE_SKETCH_BITS, similarity)
        self._before = tile["component"].to_numpy()
        self._after = self._before.copy()
        # A tile that spans two parts only compares pairs with one text from each part.
        is_single_part = tile["low_part"][0] == tile["high_part"][0]
        self._sides = (
            np.arange(len(tile)) if is_single_part else tile["part"].to_numpy()
        )
        self._refuted = np.zeros((len(tile), -(-len(tile) // 8)), np.uint8)
        self._sets: dict[int, np.ndarray] = {}
        self.compared = 0

    def links(self) -> ColumnBatch:
        """Return edges from each merged ``component`` to the ``other`` component it was merged into."""
        text_count = len(self._samples)
        pilot = self._samples[:: -(-text_count // PILOT_SAMPLE_SIZE)]
        bands = Bands.cheapest(pilot, _PAIR_COST * text_count / 2, self._similarity)
        sample_matrix = self._samples.T.copy()
        # Start with small batches: the first bands merge near-duplicate clusters whose pairs would dominate later ones.
        start = 0
        while start < bands.number:
            stop = start + max(min(start, _KEY_BATCH_SIZE // text_count), 1)
            for left, right in self._meetings(bands.keys(sample_matrix, start, stop)):
                for offset in range(0, len(left), _PAIR_BATCH_SIZE):
                    self._settle(
                        left[offset : offset + _PAIR_BATCH_SIZE],
                        right[offset : offset + _PAIR_BATCH_SIZE],
                    )
            start = stop
        is_merged = self._before != self._after
        return {"component": self._before[is_merged], "other": self._after[is_merged]}

    def _meetings(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that share a bucket but belong to different components.

        The first batch pairs each entry with its first candidate, the next with its second, and so on.
        """
        component_order = np.argsort(self._after)
        entries = np.sort(
            keys.astype(np.uint64) << 32 | np.argsort(component_order).astype(np.uint64)
        ).ravel()
        matches_next = (entries[1:] ^ entries[:-1]) >> 32 == 0
        entries = entries[
            np.append(matches_next, False) | np.append(False, matches_next)
        ]
        text_indices = component_order[entries & 0xFFFFFFFF]
        is_new_bucket = np.diff(entries >> 32) != 0
        bucket_ends = _find_run_ends(is_new_bucket)
        next_candidates = _find_run_ends(
            is_new_bucket
            | (self._after[text_indices[1:]] != self._after[text_indices[:-1]])
        )
        positions = np.flatnonzero(next_candidates < bucket_ends)
        while len(positions):
            yield text_indices[positions], text_indices[next_candidates[positions]]
            next_candidates[positions] += 1
            positions = positions[next_candidates[positions] < bucket_ends[positions]]

    def _settle(self, left: np.ndarray, right: np.ndarray) -> None:
        needs_comparison = (self._sides[left] != self._sides[right]) & (
            self._after[left] != self._after[right]
        )
        left, right = (
            np.minimum(left, right)[needs_comparison],
            np.maximum(left, right)[needs_comparison],
        )
        self.compared += len(left)
        distances = np.bitwise_count(self._sketches[left] ^ self._sketches[right]).sum(
            axis=1, dtype=np.uint16
        )
        is_candidate = (distances <= self._bound) & (
            self._refuted[left, right // 8] >> right % 8 & 1 == 0
        )
        for low, high in zip(
            left[is_candidate].tolist(), right[is_candidate].tolist(), strict=True
        ):
            target_component, source_component = sorted(
                (self._after[low], self._after[high])
            )
            if (
                target_component == source_component
                or self._refuted[low, high // 8] >> high % 8 & 1
            ):
                continue
            if self._are_similar(low, high):
                self._after[self._after == source_component] = target_component
            else:
                self._refuted[low, high // 8] |= 1 << high % 8

    def _are_similar(self, left: int, right: int) -> bool:
        """Check Jaccard similarity. Cached shingle hashes reject most pairs; matches are verified on exact shingles."""
        similarity = self._similarity
        for index in (left, right):
            if index not in self._sets:
                self._sets[index] = similarity.hashed_sets(
                    self._texts[index : index + 1]
                )[0]
        overlap = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        if 100 * overlap < similarity.percent * (
            len(self._sets[left]) + len(self._sets[right]) - overlap
        ):
            return False
        shingles, *other_sets = similarity.exact_sets(self._texts.take([left, right]))
        return bool(similarity.are_similar(shingles, other_sets)[0])


def _find_run_ends(is_boundary: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run. ``is_boundary[i]`` is true if a run starts at ``i + 1``."""
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(is_boundary) + 1)
    return np.repeat(ends, np.diff(ends, prepend=0))
