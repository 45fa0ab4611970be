"""Rebucket a large group of texts by their rarest shingles, so that content common to all no longer groups them.

This is prefix filtering: with shingles sorted by ascending frequency, two similar sets must overlap in
their prefixes, because each must fit the whole intersection from the first shared shingle onwards (Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008). The filter has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.odd_sketches import SimilarityConfig
from laurelink.llm.tallies import compute_corpus_totals, read_totals
from laurelink.llm.tasks import (
    ColumnBatch,
    map_cogroups,
    map_text_slices,
    enumerate_runs,
)
from laurelink.llm.texts import WORD_PATTERN
from laurelink.sources.scratch import stage

_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, hashes binary"


def build_rare_shingle_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``anchor`` rows such that two similar texts share a bucket where one is an anchor.

    A bucket is a shingle that occurs in several texts. A text is an anchor if enough shingles remain from
    that one onwards to match a text of at least its own size. Texts without words are excluded.
    """
    threshold_pct = config.percent

    def encode_block(batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = config.hashed_sets(batch["text"])
        sizes = [len(shingles) for shingles in shingle_sets]
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "sizes": [sizes],
            "hashes": [np.concatenate(shingle_sets).tobytes()],
        }

    def select_prefixes(block: pa.Table, block_totals: pa.Table) -> ColumnBatch:
        hashes = _read_block_hashes(block)
        sizes = block["sizes"][0].values.to_numpy()
        frequencies = read_totals(block_totals)[
            np.unique(hashes, return_inverse=True)[1]
        ]
        doc_indices, ranks = enumerate_runs(sizes)
        order = np.lexsort((hashes, frequencies, doc_indices))
        set_sizes = sizes[doc_indices]
        remaining = sizes[doc_indices] - ranks
        is_candidate = (100 * remaining >= threshold_pct * set_sizes) & (
            frequencies[order] > 1
        )
        return {
            "doc_id": block["doc_ids"][0].values.take(doc_indices[is_candidate]),
            "bucket": hashes[order[is_candidate]].view(np.int64),
            "anchor": (
                (100 + threshold_pct) * remaining >= 2 * threshold_pct * set_sizes
            )[is_candidate],
        }

    blocks = map_text_slices(
        texts.where(F.col("text").rlike(WORD_PATTERN)), encode_block, _BLOCK_SCHEMA
    )
    blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()))
    totals = compute_corpus_totals(
        blocks,
        blocks.count(),
        lambda block: np.unique(_read_block_hashes(block), return_counts=True),
    )
    return map_cogroups(
        blocks,
        totals,
        ["block"],
        select_prefixes,
        "doc_id long, bucket long, anchor boolean",
    )


def _read_block_hashes(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(block["hashes"][0].as_py(), np.uint64)
