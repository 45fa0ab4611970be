"""Detect candidate duplicates in a large collection of hashes using a pair of Bloom filters.

Each hash is inserted into the *once* filter, or into the *twice* filter if the first already contains it. All
its bits fall in one 64-bit word (Putze, Sanders and Singler, WEA 2007), so both filters can be sharded
by word. The once filter is local to its task, and the twice filter is stored as a DataFrame of words.
It has no false negatives and a false positive rate of about 0.1%.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.llm.tasks import prepare_workers
from laurelink.llm.texts import splitmix64
from laurelink.operators.lookup import lookup
from laurelink.operators.sizing import get_shuffle_partitions
from laurelink.sources.scratch import stage

HASHES_PER_WORD = 2
BITS_PER_HASH = 6
# Maximum number of words per filter in a single task (8 MB).
SHARD_WORDS = 1 << 20
# The twice filter is folded until a word has up to this many bits set on average.
_FOLDED_BITS = 16


def compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each hash sets in its word."""
    bit_positions = (
        splitmix64(hashes.view(np.uint64))
        >> np.arange(0, 6 * BITS_PER_HASH, 6, dtype=np.uint64)[:, None]
        & 63
    )
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions).view(np.int64)


def holds(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether the filter might contain each hash. The number of words must be a power of two."""
    return compute_bit_masks(hashes) & ~words[hashes & len(words) - 1] == 0


def _insert_hashes(words: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(words, hashes & len(words) - 1, compute_bit_masks(hashes))


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


@dataclass(frozen=True)
class RepeatFilter:
    """Bloom filter of duplicate hashes with ``width`` words, stored as one (``word``, ``bits``) row per non-zero word."""

    twice: DataFrame
    width: int

    @classmethod
    def of(cls, hashes: DataFrame) -> "RepeatFilter":
        """Build the filter by streaming the ``hash`` column through both Bloom filters, sized from the row count."""
        prepare_workers(hashes.sparkSession)
        hashes = stage(hashes)
        width = _next_power_of_two(hashes.count() // HASHES_PER_WORD)
        shard_words = min(
            SHARD_WORDS,
            _next_power_of_two(width // get_shuffle_partitions(hashes.sparkSession)),
        )

        def build_shard(
            shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            once_filter, twice_filter = np.zeros((2, shard_words), np.int64)
            for batch in batches:
                distinct_hashes, counts = np.unique(
                    batch["hash"].to_numpy(), return_counts=True
                )
                _insert_hashes(
                    twice_filter,
                    distinct_hashes[holds(once_filter, distinct_hashes) | (counts > 1)],
                )
                _insert_hashes(once_filter, distinct_hashes)
            word_indices = np.flatnonzero(twice_filter)
            yield pa.record_batch(
                {
                    "word": shard_key[0].as_py() * shard_words + word_indices,
                    "bits": twice_filter[word_indices],
                }
            )

        shards = hashes.withColumn(
            "shard", F.expr(f"(hash & {width - 1}L) DIV {shard_words}")
        ).groupBy("shard")
        return cls(
            stage(shards.applyInArrow(build_shard, "word long, bits long")), width
        )

    def folded(self, max_bytes: int) -> np.ndarray | None:
        """Fold the filter into an array for ``holds``, sized by its set bit count. Return None if it exceeds ``max_bytes``."""
        set_bits = self.twice.selectExpr("nvl(sum(bit_count(bits)), 0)").first()[0]
        width = min(_next_power_of_two(set_bits // _FOLDED_BITS), self.width)
        if 8 * width > max_bytes:
            return None
        nonzero_words = (
            self.twice.groupBy(F.col("word") % width).agg(F.bit_or("bits")).toArrow()
        )
        words = np.zeros(width, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return words

    def suspects(self, probe_df: DataFrame) -> DataFrame:
        """Return rows whose ``hash`` and ``mask`` (from ``compute_bit_masks``) match the filter. Works at any filter size."""
        keyed_df = probe_df.withColumn("word", F.col("hash").bitwiseAND(self.width - 1))
        joined_df = lookup(
            keyed_df, {"word": self.twice}, probe_df.columns, costly_rows=True
        )
        return joined_df.where("(bits & mask) = mask").select(probe_df.columns)
