"""Predict a listing's genre family from its audio features using linear discriminant analysis."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.learning.moments import Moments, finite_or_null_sql
from laurelink.sources.tables import AUDIO_FEATURES

FEATURES = (*AUDIO_FEATURES, "liveness", "instrumentalness", "loudness", "tempo")

# Shrinks the correlation matrix towards the identity, so constant or duplicated features cannot make it singular.
SHRINKAGE = 0.01

# Feature scaling is nearly linear well below this value and logarithmic above it, so sums cannot overflow.
_SCALE = 10_000

# Parameters are rounded to this precision so that results do not depend on Spark's summation order.
_LITERAL_PRECISION = 9


def _double_literal(value: float) -> str:
    return f"{value:.{_LITERAL_PRECISION}e}D"


def _log_scale_sql(col_name: str) -> str:
    return f"sign({col_name}) * log1p(abs({finite_or_null_sql(col_name)}) / {_SCALE})"


def _imputed_features_sql(fill_values: list[float]) -> list[str]:
    return [
        f"nvl({_log_scale_sql(name)}, {_double_literal(fill)})"
        for name, fill in zip(FEATURES, fill_values, strict=True)
    ]


@dataclass(frozen=True)
class FamilyModel:
    """Linear classifier with one score per family. Null and non-finite features are imputed with the training mean."""

    families: list[str]
    fill_values: list[float]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> "FamilyModel":
        """Fit in two passes: one for the fill values, one for the moments of each family."""
        fill_values = list(
            train_df.selectExpr(
                *[f"nvl(avg({_log_scale_sql(name)}), 0)" for name in FEATURES]
            ).first()
        )
        imputed_df = train_df.selectExpr(
            label_col, *_imputed_features_sql(fill_values)
        ).toDF(label_col, *FEATURES)
        moments = Moments.within(imputed_df, label_col, FEATURES)

        num_rows = max(moments.sizes.sum(), 1)
        centered_means = moments.means - fill_values
        within_cov = moments.scatter / num_rows
        variance = np.diag(within_cov) + moments.sizes @ centered_means**2 / num_rows
        ridge = SHRINKAGE * np.where(
            variance > 10.0 ** (-2 * _LITERAL_PRECISION) * np.square(fill_values),
            variance,
            1.0,
        )
        weights = np.linalg.solve(within_cov + np.diag(ridge), centered_means.T).T
        intercepts = np.log(moments.sizes / num_rows) - np.sum(
            weights * (centered_means / 2 + fill_values), axis=1
        )
        return cls(moments.groups, fill_values, weights, intercepts)

    def predict(self, listings_df: DataFrame, prediction_col: str) -> DataFrame:
        """Replace the feature columns with the highest-scoring family, or null if the model has no classes."""
        imputed_df = listings_df.withColumns(
            dict(
                zip(
                    FEATURES,
                    map(F.expr, _imputed_features_sql(self.fill_values)),
                    strict=True,
                )
            )
        )
        return imputed_df.withColumn(prediction_col, self._best_family()).drop(
            *FEATURES
        )

    def _best_family(self) -> Column:
        if not self.families:
            return F.lit(None).cast("string")
        family_scores = []
        for family, weights, intercept in zip(
            self.families, self.weights, self.intercepts, strict=True
        ):
            terms = [
                f"{_double_literal(weight)} * {name}"
                for weight, name in zip(weights, FEATURES, strict=True)
            ]
            score = F.expr(" + ".join([_double_literal(intercept), *terms]))
            family_scores.append(
                F.struct(score.alias("score"), F.lit(family).alias("family"))
            )
        return F.array_max(F.array(*family_scores))["family"]
