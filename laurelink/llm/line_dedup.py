"""Line-level deduplication: keep a line shared by several documents only in the first of them.

The first pass builds a ``RepeatFilter`` from the hashes of all lines. The second shuffles only the
candidate lines it flags and compares them by content, so false positives and hash collisions never
remove a line. The third drops the confirmed duplicates. The texts are never materialized, and
unaffected texts skip the shuffle whenever ``sparse_lookup`` can rule them out.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.repeat_filter import RepeatFilter, compute_bit_masks, holds
from laurelink.llm.tasks import (
    ColumnBatch,
    sizes_to_offsets,
    map_text_slices,
    enumerate_runs,
)
from laurelink.llm.texts import select_id_and_text
from laurelink.operators.lookup import lookup
from laurelink.operators.sparse_lookup import sparse_lookup
from laurelink.sources.scratch import stage

MIN_CHARS = 10
# Broadcast threshold for the filter, enough for about 20 million repeated lines. Larger filters use a join instead.
MAX_FILTER_BYTES = 64 << 20

_ORIGIN_COLUMNS = ("holder", "text_hash")
_CANDIDATE_SCHEMA = "holder long, text_hash long, doc_id long, line_no int, key binary"


class _Lines(NamedTuple):
    """The text index, line number and normalized key of each line whose key meets the minimum length."""

    owners: np.ndarray
    numbers: np.ndarray
    keys: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> "_Lines":
        lines = pc.split_pattern(texts, "\n")
        keys = _keys(lines.flatten())
        text_indices, line_numbers = enumerate_runs(lines.value_lengths().to_numpy())
        is_long = pc.utf8_length(keys).to_numpy() >= min_chars
        return cls(
            text_indices[is_long],
            line_numbers[is_long].astype(np.int32),
            keys.filter(is_long),
        )

    def hashes(self) -> np.ndarray:
        keys = self.keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)
        ).view(np.int64)


def _keys(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(lines))


def drop_shared_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original line count
    ``n_lines``, and the ``dropped`` line numbers.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. If a key of at least
    ``min_chars`` code points appears in several documents, only the document with the lowest id keeps
    it, including any repeats within that document. Other lines are unchanged.

    A null or empty text counts as one empty line; texts and lines may be of any length. Rows that share
    an id count as one document, so duplicate rows do not remove lines from each other. Rows with a null
    id count as one document, ordered last. Other columns are ignored, and empty input returns no rows.
    """

    def emit_line_hashes(rows: pa.RecordBatch) -> ColumnBatch:
        """Emit each hash once, or twice if several texts in the batch have it, to cap the output for frequent lines."""
        lines = _Lines.of(rows["text"], min_chars)
        hashes, first_indices, inverse = np.unique(
            lines.hashes(), return_index=True, return_inverse=True
        )
        return {
            "hash": np.append(
                hashes,
                hashes[
                    np.unique(
                        inverse[lines.owners != lines.owners[first_indices][inverse]]
                    )
                ],
            )
        }

    texts = _with_origin(select_id_and_text(documents))
    repeat_filter = RepeatFilter.of(
        map_text_slices(texts.select("text"), emit_line_hashes, "hash long")
    )
    candidates = stage(
        _find_candidate_lines(texts, repeat_filter, min_chars, max_filter_bytes)
    )
    annotated = sparse_lookup(
        texts, _ORIGIN_COLUMNS, _confirm_duplicate_lines(candidates), ["doc_id"]
    )
    rows = annotated.select(
        "doc_id", "text", F.coalesce("dropped", F.array()).alias("dropped")
    )
    return map_text_slices(
        rows,
        _remove_dropped_lines,
        "doc_id long, text string, n_lines long, dropped array<int>",
    )


def _with_origin(texts: DataFrame) -> DataFrame:
    """Add the join key from a line to its source row: the id and a text hash, or two hashes if the id is null."""
    origin_id = F.coalesce("doc_id", F.xxhash64(F.lit(0), "text"))
    return texts.withColumns(
        {"holder": origin_id, "text_hash": F.xxhash64("doc_id", "text")}
    )


def _take_origin_columns(rows: pa.RecordBatch, text_indices: np.ndarray) -> ColumnBatch:
    return {
        name: rows[name].take(text_indices)
        for name in rows.column_names
        if name in (*_ORIGIN_COLUMNS, "doc_id")
    }


def _places(lines: pa.Array, line_numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text lists of line numbers to text indices and indices into the flattened lines."""
    text_indices, _ = enumerate_runs(line_numbers.value_lengths().to_numpy())
    return (
        text_indices,
        lines.offsets.to_numpy()[text_indices] + line_numbers.flatten().to_numpy(),
    )


def _remove_dropped_lines(rows: pa.RecordBatch) -> ColumnBatch:
    lines = pc.split_pattern(rows["text"], "\n")
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[_places(lines, rows["dropped"])[1]] = False
    offsets = sizes_to_offsets(keep_mask)[lines.offsets.to_numpy()].astype(np.int32)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines.values.filter(keep_mask)), "\n"
    )
    return {
        "doc_id": rows["doc_id"],
        "text": texts,
        "n_lines": lines.value_lengths(),
        "dropped": rows["dropped"],
    }


def _find_candidate_lines(
    texts: DataFrame, repeat_filter: RepeatFilter, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the origin, line number and key of every line that the filter flags as a possible duplicate."""
    filter_words = repeat_filter.folded(max_filter_bytes)
    if filter_words is None:
        return _find_candidate_lines_by_join(texts, repeat_filter, min_chars)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(filter_words)

    def probe_filter(rows: pa.RecordBatch) -> ColumnBatch:
        lines = _Lines.of(rows["text"], min_chars)
        is_candidate = holds(broadcast_filter.value, lines.hashes())
        keys = lines.keys.filter(is_candidate).cast(pa.binary())
        return _take_origin_columns(rows, lines.owners[is_candidate]) | {
            "line_no": lines.numbers[is_candidate],
            "key": keys,
        }

    return map_text_slices(texts, probe_filter, _CANDIDATE_SCHEMA)


def _find_candidate_lines_by_join(
    texts: DataFrame, repeat_filter: RepeatFilter, min_chars: int
) -> DataFrame:
    """Join the line hashes to the filter, then extract the keys of matching lines from their texts."""

    def build_probes(rows: pa.RecordBatch) -> ColumnBatch:
        lines = _Lines.of(rows["text"], min_chars)
        hashes = lines.hashes()
        return _take_origin_columns(rows, lines.owners) | {
            "line_no": lines.numbers,
            "hash": hashes,
            "mask": compute_bit_masks(hashes),
        }

    def extract_keys(rows: pa.RecordBatch) -> ColumnBatch:
        lines = pc.split_pattern(rows["text"], "\n")
        text_indices, line_indices = _places(lines, rows["suspects"])
        keys = _keys(lines.values.take(line_indices)).cast(pa.binary())
        return _take_origin_columns(rows, text_indices) | {
            "line_no": rows["suspects"].flatten(),
            "key": keys,
        }

    probes = map_text_slices(
        texts.drop("doc_id"),
        build_probes,
        "holder long, text_hash long, line_no int, hash long, mask long",
    )
    candidates_by_text = (
        repeat_filter.suspects(probes)
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(F.collect_set("line_no").alias("suspects"))
    )
    candidate_texts = sparse_lookup(
        texts, _ORIGIN_COLUMNS, candidates_by_text, ["doc_id"]
    ).where("suspects IS NOT NULL")
    return map_text_slices(candidate_texts, extract_keys, _CANDIDATE_SCHEMA)


def _confirm_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the ``dropped`` line numbers per affected origin: lines whose key also appears in an earlier document."""
    key_stats = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.expr("any(doc_id IS NULL) AS lacks_id"),
    )
    shared_keys = key_stats.where("first_id < last_id OR lacks_id").select(
        "key", "first_id"
    )
    duplicates = lookup(candidates, {"key": shared_keys}, ["text_hash", "line_no"])
    duplicates = duplicates.where("first_id IS NOT NULL AND NOT doc_id <=> first_id")
    return duplicates.groupBy(*_ORIGIN_COLUMNS).agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped")
    )
