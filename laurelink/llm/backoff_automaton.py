"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

States are the histories seen in training, and arcs are the n-grams seen in training. A word with no
arc backs off along failure arcs to shorter histories, down to the empty one, which accepts any word.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from laurelink.llm.tasks import enumerate_runs
from laurelink.llm.texts import extend_hashes

# The state of the empty history.
ROOT_STATE = -1

# Traversal is vectorized across lanes of this length. Each lane first reads the preceding tokens to initialize its state.
_TOKENS_PER_LANE = 256


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with the next shorter history h': P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m).

    As in Witten-Bell smoothing, m reflects the number of distinct words that follow h, here estimated
    by Heaps' law as ``strength * c(h) ** growth``. The unigram probability is P(w) = c(w) / (N + 1),
    and an out-of-vocabulary word gets the remaining 1 / (N + 1).
    """

    order: int = 2
    strength: float = 4.0
    growth: float = 0.8


class NGrams:
    """The distinct n-grams in a batch of texts: unigrams first, then the rest sorted by size, history and last word.

    ``tokens`` are indices into ``word_hashes``. Every text ends with the same end token, which also
    marks the start of the next text, so an n-gram may begin or end with it but never spans two texts.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        count_mask: np.ndarray,
        word_hashes: np.ndarray,
        order: int,
    ):
        self.tokens = tokens
        self.word_count = len(word_hashes)
        self.hashes = word_hashes
        self.suffixes = np.full(self.word_count, ROOT_STATE)
        # Encoded as history * word_count + last word, which increases monotonically with the n-gram ID.
        self.labels = ROOT_STATE * self.word_count + np.arange(self.word_count)
        self.size_bounds = [0, self.word_count]

        text_indices, token_offsets = enumerate_runs(lengths)
        is_counted = count_mask[text_indices]
        ngram_ids = tokens.astype(np.int64)
        self.counts = np.bincount(ngram_ids[is_counted], minlength=self.word_count)
        for size in range(2, order + 1):
            positions = np.flatnonzero(token_offsets >= size - 2)
            labels, inverse = np.unique(
                ngram_ids[positions - 1] * self.word_count + tokens[positions],
                return_inverse=True,
            )
            histories, words = np.divmod(labels, self.word_count)
            suffixes = np.empty_like(labels)
            suffixes[inverse] = ngram_ids[positions]
            ngram_ids[positions] = len(self.labels) + inverse
            self.labels = np.append(self.labels, labels)
            self.suffixes = np.append(self.suffixes, suffixes)
            self.hashes = np.append(
                self.hashes, extend_hashes(self.hashes[histories], word_hashes[words])
            )
            self.counts = np.append(
                self.counts,
                np.bincount(inverse[is_counted[positions]], minlength=len(labels)),
            )
            self.size_bounds.append(len(self.labels))


class BackoffAutomaton:
    """The subset of the model reachable by a batch of texts, built from the training ``counts`` of their n-grams."""

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        num_training_tokens: int,
        smoothing: Smoothing,
    ):
        self._word_count = ngrams.word_count
        self._order = smoothing.order
        counts = counts.astype(float)
        histories, words = np.divmod(ngrams.labels, ngrams.word_count)
        backoff_mass = (
            smoothing.strength
            * np.maximum(counts[: ngrams.size_bounds[-2]], 1) ** smoothing.growth
        )
        total_mass = counts[: len(backoff_mass)] + backoff_mass
        self._failure_targets = ngrams.suffixes
        self._failure_weights = np.log10(backoff_mass / total_mass)

        probabilities = np.maximum(counts, 1) / (num_training_tokens + 1)
        for order_slice in (
            slice(*bounds) for bounds in pairwise(ngrams.size_bounds[1:])
        ):
            pseudo_counts = (
                backoff_mass[histories[order_slice]]
                * probabilities[ngrams.suffixes[order_slice]]
            )
            probabilities[order_slice] = (
                counts[order_slice] + pseudo_counts
            ) / total_mass[histories[order_slice]]

        targets = np.append(
            np.arange(len(backoff_mass)), ngrams.suffixes[len(backoff_mass) :]
        )
        targets[counts == 0] = ROOT_STATE
        targets[words == ngrams.tokens[-1]] = targets[ngrams.tokens[-1]]
        is_arc = (counts > 0) | (histories == ROOT_STATE)
        self._labels = ngrams.labels[is_arc]
        self._targets = targets[is_arc]
        self._weights = np.log10(probabilities[is_arc])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens."""
        context_size = self._order - 1
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        lanes = tokens.take(
            np.arange(-context_size, _TOKENS_PER_LANE)[:, None] + starts, mode="wrap"
        )
        states = np.full(lanes.shape[1], ROOT_STATE)
        weights = np.empty(lanes.shape)
        for step, words in enumerate(lanes):
            states, weights[step] = self._read(states, words)
        return weights[context_size:].T.ravel()[: len(tokens)]

    def _read(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word. Root arcs are stored first, so a word's ID is also its root arc index."""
        arcs = words.astype(np.int64)
        penalties = np.zeros(len(words))
        pending = np.flatnonzero(states != ROOT_STATE)
        while len(pending):
            labels = states[pending] * self._word_count + words[pending]
            positions = np.searchsorted(self._labels, labels, "right") - 1
            has_arc = self._labels[positions] == labels
            arcs[pending[has_arc]] = positions[has_arc]
            unmatched = pending[~has_arc]
            penalties[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failure_targets[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT_STATE]
        return self._targets[arcs], penalties + self._weights[arcs]
