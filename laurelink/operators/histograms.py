"""Exact order statistics computed from value counts, which are much smaller than the source data.

Both functions expect a histogram with running totals of ``weight_col``, as added by
``ordering.with_running_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per group for the range join: a rank is only compared with the values in its bucket.
RANK_SLICES = 1024


def exact_quantile(value_col: str, quantile: float, weight_col: str) -> Column:
    """Aggregate a group to its exact quantile, interpolating between ranks; null if the group is empty."""
    rank = f"({weight_col}_overall - 1) * {quantile}D"
    lower, upper = (
        f"double(max({value_col}) FILTER (WHERE {weight_col} > 0 AND {weight_col}_before <= {round_func}({rank})))"
        for round_func in ("floor", "ceil")
    )
    fraction = f"max({rank} % 1)"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )


def lookup_values_at_ranks(
    ranks: DataFrame,
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
) -> DataFrame:
    """Join each row of ``ranks`` to the value at its zero-based ``rank`` within its group of ``size`` values."""

    def build_bucket_expr(rank: str, size: str) -> str:
        return f"({rank}) * {RANK_SLICES} DIV {size}"

    ranges = histogram.where(f"{weight_col} > 0").selectExpr(
        *keys,
        value_col,
        f"{weight_col}_before AS low",
        f"{weight_col}_before + {weight_col} - 1 AS high",
        f"{weight_col}_overall AS n",
    )
    bucketed = ranges.selectExpr(
        "*",
        f"explode(sequence({build_bucket_expr('low', 'n')}, {build_bucket_expr('high', 'n')})) AS slice",
    )
    return (
        ranks.withColumn("slice", F.expr(build_bucket_expr("rank", "size")))
        .join(bucketed, [*keys, "slice"])
        .where("rank BETWEEN low AND high")
        .select(*ranks.columns, value_col)
    )
