"""Estimate the popularity gap of recognized artists, controlling for genre family and audio features."""

import numpy as np
from pyspark.sql import DataFrame

from laurelink.analytics.mart import Mart
from laurelink.learning.moments import Moments, finite_or_null_sql
from laurelink.session import create_literal_df
from laurelink.sources.tables import AUDIO_FEATURES

REGRESSORS = ("is_recognized", *AUDIO_FEATURES)

# Regressors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def solve_ols_slopes(scatter: np.ndarray) -> list[float | None]:
    """Return the OLS slopes of the last variable on the others, or all None if there is no unique solution."""
    xtx, xty = scatter[:-1, :-1], scatter[:-1, -1]
    scale = np.sqrt(np.diag(xtx))
    if scale.all() and np.isfinite(scatter).all():
        correlation = xtx / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > _SINGULARITY_TOLERANCE:
            return (np.linalg.solve(correlation, xty / scale) / scale).tolist()
    return [None] * len(xty)


def recognition_effect(mart: Mart) -> DataFrame:
    """Regress popularity on recognition and audio features, using primary tracks with nonzero popularity.

    Demeaning within each genre family is equivalent to fitting one intercept per family (fixed effects).
    """
    variables = (*REGRESSORS, "popularity")
    tracks_df = mart.primary_tracks(
        "genre_family", "is_zero_popularity", *variables
    ).where("is_zero_popularity = 0")
    valid_df = tracks_df.selectExpr(
        "genre_family", *[f"{finite_or_null_sql(name)} AS {name}" for name in variables]
    ).dropna()
    moments = Moments.within(valid_df, "genre_family", variables)
    rows = [
        (term, slope, int(moments.sizes.sum()))
        for term, slope in zip(
            REGRESSORS, solve_ols_slopes(moments.scatter), strict=True
        )
    ]
    return create_literal_df(
        valid_df.sparkSession, rows, "term string, coefficient double, n_rows bigint"
    )
