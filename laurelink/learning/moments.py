"""Sufficient statistics for linear models: group means and the within-group scatter matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_or_null_sql(col_name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinity with null."""
    return f"if(abs(double({col_name})) < double('inf'), double({col_name}), NULL)"


@dataclass(frozen=True)
class Moments:
    """The row count and mean vector of each group, and the pooled within-group ``scatter`` matrix."""

    groups: list[str]
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def within(cls, df: DataFrame, group_col: str, columns: Sequence[str]) -> "Moments":
        """Compute the moments of non-null numeric ``columns`` in one pass.

        Collects one row per group, since the model has parameters for each group.
        """
        num_cols = len(columns)
        upper_idx = np.triu_indices(num_cols)
        means_sql = ", ".join(f"avg({name})" for name in columns)
        covariances_sql = ", ".join(
            f"covar_pop({columns[i]}, {columns[j]})"
            for i, j in zip(*upper_idx, strict=True)
        )
        stats_df = df.groupBy(group_col).agg(
            F.count("*"),
            F.expr(f"array({means_sql})"),
            F.expr(f"array({covariances_sql})"),
        )
        stats = sorted(stats_df.collect())

        sizes = np.array([row[1] for row in stats], dtype=np.int64)
        scatter = np.zeros((num_cols, num_cols))
        scatter[upper_idx] = scatter.T[upper_idx] = sizes @ np.reshape(
            [row[3] for row in stats], (len(stats), len(upper_idx[0]))
        )
        return cls(
            [row[0] for row in stats],
            sizes,
            np.reshape([row[2] for row in stats], (len(stats), num_cols)),
            scatter,
        )
