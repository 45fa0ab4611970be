"""Split off rows that a grouping or merge would leave unchanged, without shuffling them.

Only key hashes are shuffled. Hashing can produce false positives but never false negatives, so
running the exact operation on just the candidates gives an exact result. Nulls compare as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.operators.sizing import fits_broadcast
from laurelink.operators.sparse_lookup import (
    KEYS_PER_WORD,
    MAX_FILTER_WORDS,
    split_by_bloom_filter,
)
from laurelink.sources.scratch import stage

# With a billion distinct keys, about one in a thousand has a hash collision at this width.
HASH_BITS = 40


def key_hash(key_cols: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - HASH_BITS).alias("key_hash")


def split_by_hashes(
    df: DataFrame, key_cols: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``key_hash`` may be in ``hashes`` and the rest. Rows with the same key stay together."""
    if not (num_hashes := hashes.count()):
        return df.limit(0), df
    num_words = min(num_hashes // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    candidates, unmatched = split_by_bloom_filter(
        df.select("*", key_hash(key_cols)), hashes, num_words
    )
    return candidates.drop("key_hash"), unmatched.drop("key_hash")


def split_shared_key_candidates(
    df: DataFrame, key_cols: Sequence[str], other_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key may be in ``other_df`` and the rest. If ``df`` is small, all rows are candidates."""
    if fits_broadcast(df):
        return df, df.limit(0)
    return split_by_hashes(df, key_cols, other_df.select(key_hash(key_cols)))


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into possible duplicates and rows with a unique key. If ``df`` is small, all rows are candidates."""
    if fits_broadcast(df):
        return df, df.limit(0)
    duplicate_hashes = df.groupBy(key_hash(key_cols)).count().where("count > 1")
    return split_by_hashes(df, key_cols, stage(duplicate_hashes.select("key_hash")))
