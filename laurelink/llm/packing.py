"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Uses best-fit decreasing bin packing, as in Ding et al., "Fewer truncations improve language
modeling" (ICML 2024). Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.tasks import (
    ColumnBatch,
    sizes_to_offsets,
    map_groups,
    map_text_slices,
    enumerate_runs,
)
from laurelink.llm.texts import select_id_and_valid_text
from laurelink.llm.tokenizing import load_encoder, pre_tokenize
from laurelink.operators.lookup import lookup
from laurelink.sources.scratch import stage

# Approximate size of each random packing group. A group fills thousands of sequences and leaves one partly filled.
PIECES_PER_GROUP = 32_768

_TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenBins:
    """Bins that are not yet full, indexed by a segment tree that counts them by free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        self._by_room.setdefault(free_space, []).append(bin_id)
        self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin in O(log capacity) and return its id and free space, or None if no bin fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._by_room[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node >>= 1


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to its best-fit bin. Return a (bin id, offset) pair for each."""
    bins = OpenBins(capacity)
    n_bins = 0
    placements = []
    for length in lengths:
        bin_id, free_space = bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        placements.append((bin_id, capacity - free_space))
        if free_space > length:
            bins.add(bin_id, free_space - length)
    return placements


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids``. A null or empty text yields one piece containing only ``eos_id``.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored,
    and empty input returns no rows.
    """
    get_encoder = load_encoder(tokenizer_file)

    def tokenize_and_split(batch: pa.RecordBatch) -> ColumnBatch:
        words, word_offsets = pre_tokenize(batch["text"])
        ids, token_offsets = get_encoder().encode(words)
        doc_offsets = token_offsets[word_offsets]
        ids = np.insert(ids, doc_offsets[1:], eos_id).astype(_TOKEN_ID_DTYPE)
        doc_lengths = np.diff(doc_offsets) + 1
        doc_indices, piece_indices = enumerate_runs(-(-doc_lengths // capacity))
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }

    return map_text_slices(
        select_id_and_valid_text(documents),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Existing ``sequence_id`` and ``offset`` columns are overwritten, so pieces can be repacked.
    Other columns pass through; the packing tasks receive only ids and lengths. Ties on length are
    broken by ``doc_id`` and ``piece``. Any number of rows may share an id or have a null id.
    Empty input returns no rows. Raises ``ValueError`` if a length is null or outside 1..capacity.
    """
    rows = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    piece_lengths = rows.select("row_id", "row.doc_id", "row.piece", "row.length")
    total_count, valid_count = piece_lengths.select(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have a length outside 1..{capacity}"
        )

    def pack_group(group: pa.Table) -> ColumnBatch:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "row_id")]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        bin_ids, offsets = np.array(
            pack_best_fit(group["length"].to_pylist(), capacity)
        ).T
        return {
            "row_id": group["row_id"],
            "sequence_id": group["group"].to_numpy() << 32 | bin_ids,
            "offset": offsets,
        }

    grouped = _assign_groups(
        piece_lengths,
        max(1, ceil(total_count / pieces_per_group)),
        2 * pieces_per_group,
    )
    placements = map_groups(
        grouped, ["group"], pack_group, "row_id long, sequence_id long, offset long"
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return rows.join(placements, "row_id").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def _assign_groups(piece_lengths: DataFrame, n_groups: int, max_size: int) -> DataFrame:
    """Add a ``group`` by hashing each piece's key. Groups skewed by duplicate ids are salted into subsequent groups."""
    grouped = piece_lengths.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups))
    )
    skewed_groups = stage(
        grouped.groupBy("group")
        .agg(F.ceil(F.count("*") / max_size).alias("parts"))
        .where("parts > 1")
    )
    if skewed_groups.isEmpty():
        return grouped
    salt = F.pmod(F.xxhash64("row_id"), F.coalesce("parts", F.lit(1)))
    return lookup(grouped, {"group": skewed_groups}, ["row_id"]).withColumn(
        "group", (F.col("group") + salt) % n_groups
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masking.

    Other columns are ignored, and empty input returns no rows.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
