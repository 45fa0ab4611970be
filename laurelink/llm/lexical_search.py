"""Exact BM25 ranking of a corpus for a set of queries, using integer scores.

Queries are sent to the document partitions in size-bounded blocks. One pass records each document's
length and its frequencies of the block's terms, and corpus statistics are aggregated from those. Each
document shard then finds its local top k using ``presence_masks``; only these results are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.presence_masks import PresenceIndex
from laurelink.llm.tasks import ColumnBatch, map_batches, map_text_slices
from laurelink.llm.texts import (
    Words,
    select_id_and_valid_text,
    get_utf8_buffer,
    text_or_empty,
)
from laurelink.operators.groups import top_n_per_group, union_all
from laurelink.operators.ordering import with_running_totals
from laurelink.session import create_literal_df
from laurelink.sources.scratch import stage

# Query weight per block, which one query may overflow. A query weighs its byte length plus 64. Each block scans the corpus.
BLOCK_WEIGHT = 1 << 20
# Maximum total size of a shard's bitmaps, in bits.
SHARD_BITS = 1 << 27

_QUERY_WEIGHT = 64
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"
_POSTINGS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: k1 in tenths and b in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, document_count: int, document_frequency: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(
            1000 * math.log((2 * document_count + 2) / (2 * document_frequency + 1))
        )

    def norm(self, length: int, document_count: int, total_terms: int) -> int:
        """Return the document length normalization factor, in hundredths."""
        return (
            100
            - self.b_percent
            + self.b_percent * length * document_count // total_terms
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def search(
    documents: DataFrame,
    queries: DataFrame,
    size: int = 20,
    scoring: Bm25Params = Bm25Params(),
    block_weight: int = BLOCK_WEIGHT,
    shard_bits: int = SHARD_BITS,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``size`` documents per query (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    A score is the sum of weight times impact over the query's terms, including repeats. Only
    positive scores are ranked. Ties are broken by ascending id, with nulls last.

    Texts are never truncated. A text that is null or has no terms never matches and is excluded from
    the document count. Every row is a separate document or query, even with a null or duplicate id.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    items = stage(
        queries.select(
            F.monotonically_increasing_id().alias("item_no"),
            F.col("item_id").cast("long"),
            text,
        )
    )
    items = with_running_totals(
        items.withColumn("weight", F.octet_length("text") + _QUERY_WEIGHT),
        [],
        "item_no",
        "weight",
    )
    items = stage(
        items.withColumn("block", F.expr(f"weight_before DIV {block_weight}"))
    )

    rankings = [create_literal_df(documents.sparkSession, [], _RANKING_SCHEMA)]
    for (block_id,) in items.select("block").distinct().collect():
        query_block = (
            items.where(F.col("block") == block_id).select("item_id", "text").toArrow()
        )
        candidates = _top_k_per_shard(documents, query_block, size, scoring, shard_bits)
        ranked = top_n_per_group(
            candidates,
            ["item_no"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            size,
            "rank",
        )
        rankings.append(stage(ranked.select(rankings[0].columns)))
    return union_all(rankings)


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_utf8_buffer(texts)
    normalized = data.tobytes().translate(_SEPARATORS_TO_SPACES)
    return Words.of(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> ColumnBatch:
    """Return each text's ``length``, the vocabulary ``terms`` it contains, and their ``counts``."""
    words = _tokenize(texts)
    stride = max(len(vocabulary), 1)
    lengths = np.diff(words.bounds)
    terms = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    )
    pairs = np.repeat(np.arange(len(texts)) * stride, lengths) + terms
    pairs, counts = np.unique(pairs[terms >= 0], return_counts=True)
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * stride).astype(
        np.int32
    )
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (pairs % stride, counts)
    ]
    return {"length": lengths, "terms": lists[0], "counts": lists[1]}


def _flatten_to_numpy(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of at most ``size`` documents, each sorted by ``doc_id`` for tie-breaking."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size).sort_by("doc_id")


def _top_k_per_shard(
    documents: DataFrame,
    query_block: pa.Table,
    size: int,
    scoring: Bm25Params,
    shard_bits: int,
) -> DataFrame:
    """Return each shard's top documents per query, pruning those outranked by earlier shards in the same task."""
    texts = query_block["text"].combine_chunks()
    item_ids = query_block["item_id"].combine_chunks()
    vocabulary = _tokenize(texts).vocabulary

    def build_postings(rows: pa.RecordBatch) -> ColumnBatch:
        return {"doc_id": rows["doc_id"], **_count_terms(rows["text"], vocabulary)}

    postings = stage(
        map_text_slices(
            select_id_and_valid_text(documents), build_postings, _POSTINGS_SCHEMA
        )
    )
    document_count, total_terms = postings.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    idf_weights = np.zeros(len(vocabulary), np.int64)
    for term, document_frequency in (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        idf_weights[term] = scoring.weight(document_count, document_frequency)

    query_postings = _count_terms(texts, vocabulary)
    query_terms = _flatten_to_numpy(query_postings["terms"])
    offsets = query_postings["terms"].offsets.to_pylist()
    query_weights = idf_weights[query_terms] * _flatten_to_numpy(
        query_postings["counts"]
    )
    shard_size = max(shard_bits // max(len(vocabulary), 1), 1)

    def build_index(shard: pa.RecordBatch) -> PresenceIndex:
        doc_indices = np.repeat(
            np.arange(len(shard)), shard["terms"].value_lengths().to_numpy()
        )
        norms = np.array(
            [
                scoring.norm(length, document_count, total_terms)
                for length in shard["length"].to_pylist()
            ]
        )
        impacts = scoring.impacts(
            _flatten_to_numpy(shard["counts"]), norms[doc_indices]
        )
        return PresenceIndex(
            _flatten_to_numpy(shard["terms"]), doc_indices, impacts, len(vocabulary)
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        thresholds = [1] * len(item_ids)
        for shard in _iter_shards(batches, shard_size):
            index = build_index(shard)
            results = [
                index.best(
                    query_terms[start:end], query_weights[start:end], size, threshold
                )
                for (start, end), threshold in zip(
                    pairwise(offsets), thresholds, strict=True
                )
            ]
            doc_indices, scores = zip(*results, strict=True)
            thresholds = [
                top_k[-1] if len(top_k) == size else threshold
                for top_k, threshold in zip(scores, thresholds, strict=True)
            ]
            query_indices = np.repeat(
                np.arange(len(results)), [len(top_k) for top_k in scores]
            )
            candidates = {
                "doc_id": shard["doc_id"].take(np.concatenate(doc_indices)),
                "score": np.concatenate(scores),
            }
            yield {
                "item_no": query_indices,
                "item_id": item_ids.take(query_indices),
                **candidates,
            }

    return map_batches(
        postings.where("size(terms) > 0"),
        search_partition,
        "item_no long, item_id long, doc_id long, score long",
    )
