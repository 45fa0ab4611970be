"""Many-to-one joins with a low match rate that avoid shuffling most unmatched rows.

A table that is too large to broadcast still has a small Bloom filter. Rows that the filter rejects
are padded with nulls without a shuffle, and only the rest are shuffled for the exact join. All bits
of a key are in one 64-bit word (Putze, Sanders and Singler, WEA 2007), so the filter is built with a
regular aggregation and probed with a broadcast join.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.operators.lookup import JoinKey, lookup
from laurelink.operators.sizing import fits_broadcast, is_materialized
from laurelink.sources.scratch import stage

# Caps the Bloom filter's bit array at 64 MB.
MAX_FILTER_WORDS = 1 << 23
# Gives a false positive rate of 1 in 200; false positives are shuffled unnecessarily.
KEYS_PER_WORD = 4
# Gives a false positive rate of 1 in 6. Beyond that, the filter does not justify scanning the rows twice.
MAX_KEYS_PER_WORD = 16

_BITS_PER_KEY = 4
_WORDS_PER_ROW = 16


def sparse_lookup(
    df: DataFrame, join_key: JoinKey, lookup_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Return the same result as ``lookup``, optimized for wide, mostly unmatched rows that are cheap to scan.

    Each join key column must be an integer on both sides or a string on both sides; null keys never match.
    The Bloom filter is skipped if the lookup table is within the broadcast threshold. It is also skipped
    above 134 million keys, which would saturate it; in that case all rows are shuffled.
    """
    lookup_df = lookup_df if is_materialized(lookup_df) else stage(lookup_df)
    if (
        fits_broadcast(lookup_df)
        or (num_keys := lookup_df.count()) > MAX_KEYS_PER_WORD * MAX_FILTER_WORDS
    ):
        return lookup(df, {join_key: lookup_df}, spread_by)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df,
        lookup_df.select(*join_key),
        min(num_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS),
    )
    return lookup(candidates_df, {join_key: lookup_df}, spread_by).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, using a ``num_words``-word filter of ``keys_df``."""
    num_blocks = ceil(num_words / _WORDS_PER_ROW)
    hash_expr = "xxhash64({})".format(
        ", ".join(f"string(`{name}`)" for name in keys_df.columns)
    )
    mask = " | ".join(
        f"shiftleft(1L, int((hash >> {6 * bit}) & 63))" for bit in range(_BITS_PER_KEY)
    )
    word_index = f"pmod(hash >> {6 * _BITS_PER_KEY}, {num_blocks * _WORDS_PER_ROW})"
    position_exprs = (
        f"{word_index} DIV {_WORDS_PER_ROW} AS block",
        f"int({word_index} % {_WORDS_PER_ROW}) AS slot",
        f"{mask} AS mask",
    )

    word_aggs = ", ".join(
        f"bit_or(if(slot = {slot}, mask, 0L))" for slot in range(_WORDS_PER_ROW)
    )
    positions_df = keys_df.selectExpr(f"{hash_expr} AS hash").selectExpr(
        *position_exprs
    )
    bloom_df = stage(
        positions_df.groupBy("block").agg(F.expr(f"array({word_aggs}) AS words"))
    )

    probe_df = df.selectExpr("struct(*) AS row", f"{hash_expr} AS hash").selectExpr(
        "row", *position_exprs
    )
    joined_df = probe_df.join(F.broadcast(bloom_df), "block", "left")
    may_match = F.expr("(words[slot] & mask) <=> mask")
    return joined_df.where(may_match).select("row.*"), joined_df.where(
        ~may_match
    ).select("row.*")
