"""Score documents with an n-gram model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never collected on one node. Documents are
encoded in blocks; each block receives the corpus-wide counts of its own n-grams, builds that part of
the backoff automaton, and traverses it. N-grams are identified across blocks by 64-bit hashes.
"""

from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.llm.backoff_automaton import BackoffAutomaton, NGrams, Smoothing
from laurelink.llm.tallies import (
    BLOCKS_PER_SUM,
    compute_corpus_totals,
    pack_numbers,
    read_totals,
    get_partition_count,
    unpack_numbers,
)
from laurelink.llm.tasks import (
    ColumnBatch,
    sizes_to_offsets,
    map_cogroups,
    map_text_slices,
)
from laurelink.llm.texts import Words, select_id_and_text
from laurelink.sources.scratch import stage

BLOCK_BYTES = 8 << 20

_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, size long, words binary, tokens binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, types double, score double"


def score_documents(
    documents: DataFrame,
    training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    blocks_per_sum: int = BLOCKS_PER_SUM,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score all rows.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has
    only the end token. Every row is included, even with a null or duplicate id. The result has
    ``doc_id``, ``training``, ``n_tokens``, and:

    - ``n_known``: the number of tokens seen in training, and ``train_tokens``: the training token count N
    - ``base_score``: the log10 probability under the add-one unigram model, (c + 1) / (N + V + 1)
    - ``score``: the log10 probability under the n-gram model

    Both scores are 0 if there are no training rows. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(
        documents, F.coalesce(training, F.lit(False)).alias("training")
    )
    blocks = stage(
        map_text_slices(texts, _encode_block, _BLOCK_SCHEMA, block_bytes).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    block_count, training_tokens = blocks.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()

    def count_ngrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _extract_ngrams(block, smoothing.order)
        keys, key_indices = np.unique(ngrams.hashes, return_inverse=True)
        return keys, np.bincount(key_indices, ngrams.counts)

    def score_block(block: pa.Table, block_totals: pa.Table) -> ColumnBatch:
        ngrams = _extract_ngrams(block, smoothing.order)
        lengths = _listed(block, "lengths")
        counts = read_totals(block_totals)[
            np.unique(ngrams.hashes, return_inverse=True)[1]
        ]
        unigram_counts = counts[: ngrams.word_count]
        doc_offsets = sizes_to_offsets(lengths)[:-1]
        log_probs = BackoffAutomaton(
            ngrams, counts, training_tokens, smoothing
        ).traverse(ngrams.tokens)
        word_stats = {
            "n_known": unigram_counts > 0,
            "log_counts": np.log10(unigram_counts + 1),
            "types": 1 / unigram_counts.clip(1),
        }
        return {
            "doc_id": block["doc_ids"][0].values,
            "training": block["training"][0].values,
            "n_tokens": lengths,
            "score": np.add.reduceat(log_probs, doc_offsets),
            **{
                name: np.add.reduceat(values[ngrams.tokens], doc_offsets)
                for name, values in word_stats.items()
            },
        }

    totals = compute_corpus_totals(blocks, block_count, count_ngrams, blocks_per_sum)
    copartitioned = [
        df.repartition(get_partition_count(df.sparkSession, block_count), "block")
        for df in (blocks, totals)
    ]
    scores = stage(map_cogroups(*copartitioned, ["block"], score_block, _SCORE_SCHEMA))
    # Each of a word's c training occurrences adds 1 / c to ``types``, so the sum is the vocabulary size.
    vocabulary_size = round(
        scores.where("training").selectExpr("coalesce(sum(types), 0)").first()[0]
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * log10(
        training_tokens + vocabulary_size + 1
    )
    return scores.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(training_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )


def _encode_block(rows: pa.RecordBatch) -> ColumnBatch:
    words = Words.of(rows["text"])
    is_training = rows["training"].to_numpy(zero_copy_only=False)
    lengths = np.diff(words.bounds) + 1
    return {
        "doc_ids": [rows["doc_id"].to_pylist()],
        "training": [is_training],
        "lengths": [lengths],
        "size": [lengths[is_training].sum()],
        "words": [np.append(words.hashes(), _END_TOKEN_HASH).tobytes()],
        "tokens": [
            pack_numbers(
                np.insert(words.ids, words.bounds[1:], len(words.vocabulary)), 4
            )
        ],
    }


def _listed(block: pa.Table | pa.RecordBatch, column_name: str) -> np.ndarray:
    return block[column_name][0].values.to_numpy(zero_copy_only=False)


def _extract_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> NGrams:
    tokens = unpack_numbers(block["tokens"][0].as_py(), 4)
    hashes = np.frombuffer(block["words"][0].as_py(), np.uint64)
    return NGrams(
        tokens, _listed(block, "lengths"), _listed(block, "training"), hashes, order
    )
