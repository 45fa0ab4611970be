"""Top-k document retrieval within a shard, using score upper bounds to skip most documents.

Each term has a bitmap of the documents that contain it. The bitmaps of a query's terms are transposed
into one presence *mask* per document, and documents are grouped by mask. A group's scores are bounded
by the sum of the maximum scores of its terms. Groups are therefore scored in descending order of
upper bound, until the next bound falls below the current top-k threshold.
"""

import numpy as np

from laurelink.llm.tasks import sizes_to_offsets, enumerate_runs

_LOOKUP_BATCH_SIZE = 1 << 18
# Indexed by [bit, byte value].
_BYTE_BIT_TABLE = np.arange(256) >> np.arange(8)[:, None] & 1


class PresenceIndex:
    """Bitmap inverted index built from distinct (term, document index) postings with positive impact scores."""

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        term_count: int,
    ):
        self._size = int(documents.max()) + 1
        self._bitmaps = np.zeros((term_count, -(-self._size // 64)), np.uint64)
        np.bitwise_or.at(
            self._bitmaps.reshape(-1),
            self._cells(terms, documents),
            _document_bit_mask(documents),
        )
        # The number of set bits before a posting's bit is its offset in the impacts array.
        self._postings_before = sizes_to_offsets(
            np.bitwise_count(self._bitmaps).reshape(-1)
        )
        self._impacts = np.empty_like(impacts)
        self._impacts[self._postings(terms, documents)[0]] = impacts
        self._peaks = np.zeros(term_count, np.int64)
        np.maximum.at(self._peaks, terms, impacts)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring at least ``min_score``, and their scores. Ties go to the lower index."""
        documents, scores = np.empty((2, 0), np.int64)
        max_scores = weights * self._peaks[terms]
        if max_scores.sum() < min_score:
            return documents, scores
        terms = terms[max_scores > 0]
        weights = weights[max_scores > 0]
        max_scores = max_scores[max_scores > 0]
        grouped_docs, offsets, masks = self._groups(terms)
        bound_tables = (
            np.append(max_scores, np.zeros(-len(max_scores) % 8, np.int64)).reshape(
                -1, 8
            )
            @ _BYTE_BIT_TABLE
        )
        upper_bounds = sum(
            table[row] for table, row in zip(bound_tables, masks, strict=True)
        )

        pending, batch_size = np.argsort(-upper_bounds), k
        while len(pending := pending[upper_bounds[pending] >= min_score]):
            groups = pending[:batch_size]
            pending = pending[batch_size:]
            group_indices, positions = enumerate_runs(
                offsets[groups + 1] - offsets[groups]
            )
            candidates = grouped_docs[offsets[groups][group_indices] + positions]
            documents = np.append(documents, candidates)
            scores = np.append(scores, self.scores(terms, weights, candidates))
            selected = np.flatnonzero(scores >= min_score)
            selected = selected[
                np.lexsort((documents[selected], -scores[selected]))[:k]
            ]
            documents = documents[selected]
            scores = scores[selected]
            batch_size = 4 * batch_size
            min_score = scores[-1] if len(scores) == k else min_score
        return documents, scores

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each given document."""
        scores = []
        for batch in np.array_split(
            documents, -(-len(terms) * len(documents) // _LOOKUP_BATCH_SIZE)
        ):
            offsets, is_present = self._postings(terms[:, None], batch)
            scores.append(
                weights @ (self._impacts.take(offsets, mode="clip") * is_present)
            )
        return np.concatenate(scores)

    def _groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all documents sorted by group, the group offsets, and the masks indexed by ``[byte, group]``."""
        masks = np.zeros((-(-len(terms) // 8), self._size), np.uint8)
        for term_index, bitmap in enumerate(self._bitmaps[terms].view(np.uint8)):
            masks[term_index // 8] |= (
                np.unpackbits(bitmap, count=self._size, bitorder="little")
                << term_index % 8
            )
        grouped_docs = np.lexsort(masks)
        masks = masks[:, grouped_docs]
        starts = np.flatnonzero(
            np.append(True, (masks[:, 1:] != masks[:, :-1]).any(axis=0))
        )
        return grouped_docs, np.append(starts, self._size), masks[:, starts]

    def _cells(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return terms * self._bitmaps.shape[1] + (documents >> 6)

    def _postings(
        self, terms: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting offset of each (term, document) pair, and whether that posting exists."""
        word_indices = self._cells(terms, documents)
        bits = _document_bit_mask(documents)
        words = self._bitmaps.take(word_indices)
        return (
            self._postings_before[word_indices] + np.bitwise_count(words & (bits - 1)),
            words & bits > 0,
        )


def _document_bit_mask(documents: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (documents & 63).astype(np.uint64)
