"""Nonparametric two-sample statistics per group, computed from the samples' joint histogram."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.operators.histograms import exact_quantile, lookup_values_at_ranks
from laurelink.operators.ordering import with_running_totals

SAMPLES = ("first", "second")
MIN_P_VALUE = 1e-300


def build_joint_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, is_first: Column
) -> DataFrame:
    """Compute counts and running totals per value for the ``first`` and ``second`` samples. Nulls are not counted."""
    is_not_null = F.col(value_col).isNotNull()
    counts_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count_if(is_not_null & is_first).alias("first"),
        F.count_if(is_not_null & ~is_first).alias("second"),
    )
    return with_running_totals(counts_df, keys, "value", *SAMPLES)


def _two_sided_p_value(z: Column) -> Column:
    # Spark SQL has no error function, but it ships Commons Math.
    erfc = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), z / 2**0.5
    )
    return F.least(erfc.cast("double"), F.lit(1.0))


def mann_whitney_u_test(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sample sizes, medians, Mann-Whitney U, Cliff's delta and the two-sided p-value for each group.

    The p-value uses the normal approximation with tie and continuity corrections. An empty sample
    has median 0 and gives an effect size of 0 and p = 1.
    """
    stats_df = histogram.groupBy(*keys).agg(
        F.sum("first").alias("n_first"),
        F.sum("second").alias("n_second"),
        F.coalesce(exact_quantile("value", 0.5, "first"), F.lit(0.0)).alias(
            "median_first"
        ),
        F.coalesce(exact_quantile("value", 0.5, "second"), F.lit(0.0)).alias(
            "median_second"
        ),
        F.expr("sum(first * (second_before + second / 2)) AS u_statistic"),
        F.expr("sum(pow(first + second, 3) - (first + second)) AS ties"),
        F.count("value").alias("distinct_values"),
    )
    u = F.col("u_statistic")
    n_pairs = F.expr("double(n_first) * n_second")
    n_total = F.expr("double(n_first + n_second)")
    variance = n_pairs / 12 * (n_total + 1 - F.col("ties") / (n_total * (n_total - 1)))
    z = (F.abs(u - n_pairs / 2) - 0.5) / F.sqrt(variance)
    result_df = stats_df.withColumn(
        "p_value",
        F.when(
            (n_pairs > 0) & (F.col("distinct_values") > 1), _two_sided_p_value(z)
        ).otherwise(1.0),
    )
    return result_df.select(
        *keys,
        "n_first",
        "n_second",
        "median_first",
        "median_second",
        F.expr("median_first - median_second AS median_gap"),
        u,
        F.when(n_pairs > 0, 2 * u / n_pairs - 1).otherwise(0.0).alias("cliffs_delta"),
        F.when(F.col("p_value") < MIN_P_VALUE, 0.0)
        .otherwise(F.col("p_value"))
        .alias("p_value"),
    )


def _sample_median_ranks(sample_size: Column, seed: Column, resamples: int) -> Column:
    """Return the zero-based ranks, in the original sample, of each bootstrap resample's two middle values.

    The k-th smallest of n uniform draws follows Beta(k, n - k + 1). Sampling it directly gives
    exactly the same distribution as resampling all n values, at a cost that does not grow with n.
    """

    def draw_ranks(n: int, sample_seed: int) -> list[list[int]]:
        rng = np.random.default_rng(abs(sample_seed))
        median_rank = (n + 1) // 2
        lower = rng.beta(median_rank, n - median_rank + 1, resamples)
        upper = (
            lower
            if n % 2
            else lower + (1 - lower) * rng.beta(1, n - median_rank, resamples)
        )
        return (
            np.minimum(np.column_stack([lower, upper]) * n, n - 1)
            .astype(np.int64)
            .tolist()
        )

    @F.arrow_udf("array<array<bigint>>")
    def draw_ranks_udf(sizes: pa.Array, seeds: pa.Array) -> pa.Array:
        samples = zip(sizes.to_pylist(), seeds.to_pylist(), strict=True)
        return pa.array(
            [draw_ranks(n, sample_seed) if n else [] for n, sample_seed in samples],
            pa.list_(pa.list_(pa.int64())),
        )

    return draw_ranks_udf(sample_size, seed)


def bootstrap_median_diff_interval(
    histogram: DataFrame,
    keys: Sequence[str],
    resamples: int = 2000,
    seed: int = 42,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the percentile bootstrap interval of the difference in medians for groups that have both samples."""
    stack_args = ", ".join(
        f"'{sample}', {sample}, {sample}_before, {sample}_overall" for sample in SAMPLES
    )
    samples_df = histogram.selectExpr(
        *keys,
        "value",
        f"stack(2, {stack_args}) AS (sample, held, held_before, held_overall)",
    )
    sample_keys = [*keys, "sample"]
    median_ranks = _sample_median_ranks(
        F.col("size"), F.xxhash64(F.lit(seed), *sample_keys), resamples
    )
    ranks_df = (
        samples_df.groupBy(*sample_keys)
        .agg(F.sum("held").alias("size"))
        .select("*", F.posexplode(median_ranks).alias("resample", "ranks"))
        .select(*sample_keys, "size", "resample", F.explode("ranks").alias("rank"))
    )
    first_median, second_median = (
        F.avg(F.when(F.col("sample") == sample, F.col("value"))) for sample in SAMPLES
    )
    middle_values_df = lookup_values_at_ranks(
        ranks_df, samples_df, sample_keys, "value", "held"
    )
    diffs_df = middle_values_df.groupBy(*keys, "resample").agg(
        (first_median - second_median).alias("gap")
    )
    quantiles = {"ci_lower": (1 - confidence) / 2, "ci_upper": (1 + confidence) / 2}
    bounds = [
        F.percentile("gap", quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return diffs_df.dropna(subset="gap").groupBy(*keys).agg(*bounds)
