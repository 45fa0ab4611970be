"""Select the top rows per group and combine small aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    descending: bool = False,
    columns: Sequence[str] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``columns`` of each group's first row in sort order, along with the ``totals`` aggregates.

    Implemented as an aggregation, so each task pre-aggregates to one row per group before the
    shuffle. Nulls sort lowest, and ``order_by`` must be unique within a group.
    """
    totals = totals or {}
    value_cols = columns or [
        name for name in df.columns if name not in keys and name not in totals
    ]
    agg_func = F.max_by if descending else F.min_by
    first_row = agg_func(
        F.struct(*value_cols), F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return (
        df.groupBy(*keys)
        .agg(
            first_row.alias("first_row"),
            *[value.alias(name) for name, value in totals.items()],
        )
        .selectExpr(*keys, "first_row.*", *totals)
    )


def nulls_last(*values: Column) -> list[Column]:
    """Build sort expressions for ``first_per_group`` that order nulls after all other values."""
    return [expr for value in values for expr in (value.isNull(), value)]


def parse_sort_order(names: Iterable[str]) -> list[Column]:
    """Convert column names to nulls-last sort expressions; a leading '-' means descending."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so the final ranking sees at
    most ``n`` rows per task and group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= n)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows overall, with their row number in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_by_dense_rank(
    df: DataFrame, score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with the ``n`` highest scores, including ties, with their dense rank in ``rank_col``.

    Only the top distinct scores are ranked, which avoids sorting the full DataFrame.
    """
    top_scores = top_n_rows(
        df.select(score_col).distinct(), [F.desc(score_col)], n, rank_col
    )
    return df.join(F.broadcast(top_scores), score_col).selectExpr(*df.columns, rank_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*totals: DataFrame) -> DataFrame:
    """Merge one-row aggregates with different columns into a single row."""
    combined = union_all(totals)
    return combined.selectExpr(*[f"max({name}) AS {name}" for name in combined.columns])


def grand_total(col_name: str) -> Column:
    """Sum a column over all rows, for computing shares of the total. Intended for small reports only."""
    return F.sum(col_name).over(Window.partitionBy())
