"""Similarity scoring for match keys, regardless of word order."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_words(key: Column) -> Column:
    """Sort the words of a match key by code point so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.split(key, " ")), " ")


def common_subsequence_length(left: Column, right: Column) -> Column:
    """Compute the length of the longest common subsequence (LCS), for which Spark has no built-in function.

    Bit-parallel (Crochemore et al., 2001): one integer holds a whole row of the dynamic programming table, so
    even very long strings are cheap. The functions are nested so that they are serialised by value to executors.
    """

    def lcs_length(first: str, second: str) -> int:
        char_masks: dict[str, int] = {}
        for index, char in enumerate(first):
            char_masks[char] = char_masks.get(char, 0) | 1 << index
        row = full_mask = (1 << len(first)) - 1
        for char in second:
            matches = row & char_masks.get(char, 0)
            row = (row + matches) | (row - matches)
        return len(first) - (row & full_mask).bit_count()

    @F.arrow_udf("int")
    def lcs_length_udf(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        return pa.array(
            map(lcs_length, left_values.to_pylist(), right_values.to_pylist()),
            pa.int32(),
        )

    return lcs_length_udf(left, right)


def similarity(left: Column, right: Column) -> Column:
    """Return a score from 0 to 100: the percentage of both strings covered by their longest common subsequence."""
    return (
        200.0
        * common_subsequence_length(left, right)
        / (F.length(left) + F.length(right))
    )
