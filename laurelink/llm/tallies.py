"""Compute corpus-wide counts for the keys in each block of a corpus.

There are about as many keys as tokens, so they are shuffled as compressed arrays instead of rows.
Each block splits its sorted keys into *cells* by bit prefix. Cells that share a prefix are
aggregated, and each gets back the totals for its keys in their original order. If the block count
exceeds the fan-in limit, partial aggregates act as the blocks of the next level of a tree
aggregation. As the corpus grows, groups do not grow, regardless of key skew, and cells do not shrink.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.llm.tasks import ColumnBatch, map_batches, map_cogroups, map_groups
from laurelink.operators.sizing import get_shuffle_partitions
from laurelink.sources.scratch import stage

BLOCKS_PER_SUM = 4096
BLOCKS_PER_TASK = 16

_CELL_SCHEMA = "prefix long, block long, keys binary, counts binary"
_TOTALS_SCHEMA = "prefix long, block long, totals binary"


def pack_numbers(numbers: np.ndarray, width: int = 8) -> bytes:
    """Byte-shuffle unsigned integers of ``width`` bytes and compress them with Zstandard."""
    return zstandard.compress(
        numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes(), 1
    )


def unpack_numbers(packed: bytes, width: int = 8) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(width, -1)
        .T.copy()
        .view(f"<u{width}")
        .ravel()
    )


def get_partition_count(spark: SparkSession, block_count: int) -> int:
    """Return a partition count that bounds the blocks per task, even if the session's shuffle setting is low."""
    return max(get_shuffle_partitions(spark), ceil(block_count / BLOCKS_PER_TASK))


def compute_corpus_totals(
    blocks_df: DataFrame,
    block_count: int,
    count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    blocks_per_sum: int = BLOCKS_PER_SUM,
) -> DataFrame:
    """Return the packed corpus-wide key totals for each ``block``, to be decoded with ``read_totals``.

    ``count_keys`` takes a block's row and returns its distinct keys, as sorted and uniformly
    distributed unsigned 64-bit integers, and their counts in that block.
    """
    prefix_bits = _required_bits(
        min(
            max(block_count, get_shuffle_partitions(blocks_df.sparkSession)),
            blocks_per_sum,
        )
    )

    def emit_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield _cells(
                    block_id, *count_keys(batch[row_index : row_index + 1]), prefix_bits
                )

    num_partitions = get_partition_count(blocks_df.sparkSession, block_count)
    return _compute_cell_totals(
        map_batches(blocks_df, emit_cells, _CELL_SCHEMA),
        block_count,
        prefix_bits,
        blocks_per_sum,
        num_partitions,
    )


def read_totals(cell_totals: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            unpack_numbers(totals)
            for totals in cell_totals.sort_by("prefix")["totals"].to_pylist()
        ]
    )


def _compute_cell_totals(
    cells_df: DataFrame,
    block_count: int,
    prefix_bits: int,
    blocks_per_sum: int,
    num_partitions: int,
) -> DataFrame:
    if block_count <= blocks_per_sum:
        return map_groups(
            cells_df.repartition(num_partitions, "prefix"),
            ["prefix"],
            lambda group: _KeyCounts(group).answers(),
            _TOTALS_SCHEMA,
        )

    parent_count = ceil(block_count / blocks_per_sum)
    extra_bits = _required_bits(min(parent_count, blocks_per_sum))
    cells_df = stage(
        cells_df.withColumns(
            {
                "sum": F.pmod(F.xxhash64("block"), F.lit(parent_count)),
                "range": F.col("prefix"),
            }
        )
    )

    def aggregate_partial_counts(group: pa.Table) -> ColumnBatch:
        key_counts = _KeyCounts(group)
        return _cells(
            group["sum"][0].as_py(),
            key_counts.keys,
            key_counts.totals,
            prefix_bits + extra_bits,
        )

    def propagate_totals(group: pa.Table, parent_totals: pa.Table) -> ColumnBatch:
        return _KeyCounts(group).answers(read_totals(parent_totals))

    group_keys = ["range", "sum"]
    cells_df = cells_df.repartition(num_partitions, *group_keys)
    parent_df = _compute_cell_totals(
        map_groups(cells_df, group_keys, aggregate_partial_counts, _CELL_SCHEMA),
        parent_count,
        prefix_bits + extra_bits,
        blocks_per_sum,
        num_partitions,
    )
    parent_df = parent_df.withColumns(
        {"sum": F.col("block"), "range": F.shiftright("prefix", extra_bits)}
    )
    return map_cogroups(
        cells_df,
        parent_df.repartition(num_partitions, *group_keys),
        group_keys,
        propagate_totals,
        _TOTALS_SCHEMA,
    )


def _required_bits(cell_count: int) -> int:
    return max(cell_count - 1, 1).bit_length()


def _cells(
    block_id: int, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> ColumnBatch:
    prefixes = (keys >> (64 - prefix_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
    return {
        "prefix": prefixes[starts],
        "block": np.full(len(starts), block_id),
        "keys": [
            pack_numbers(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(keys, starts[1:])
        ],
        "counts": [pack_numbers(part) for part in np.split(counts, starts[1:])],
    }


class _KeyCounts:
    """The distinct keys in a group of cells, with their summed counts."""

    def __init__(self, cells: pa.Table):
        cell_keys = [
            np.cumsum(unpack_numbers(deltas)) for deltas in cells["keys"].to_pylist()
        ]
        self._cells = cells
        self._ends = np.cumsum([len(keys) for keys in cell_keys])
        self.keys, self._places = np.unique(
            np.concatenate(cell_keys), return_inverse=True
        )
        self.totals = np.zeros(len(self.keys), np.uint64)
        np.add.at(
            self.totals,
            self._places,
            np.concatenate(list(map(unpack_numbers, cells["counts"].to_pylist()))),
        )

    def answers(self, totals: np.ndarray | None = None) -> ColumnBatch:
        """Return each cell's packed totals, using the parent level's ``totals`` if given and this group's otherwise."""
        cell_totals = (self.totals if totals is None else totals)[self._places]
        packed = [pack_numbers(part) for part in np.split(cell_totals, self._ends[:-1])]
        return {
            "prefix": self._cells["prefix"],
            "block": self._cells["block"],
            "totals": packed,
        }
