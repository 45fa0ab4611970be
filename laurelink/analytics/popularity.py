"""Compare the catalogue popularity of recognized and other artists.

Comparisons use four cohorts, one per combination of recognition and basis. Recognition is 'core'
(tiers A and B) or 'strict' (tier A). Basis is 'all' or 'excl_zero', which excludes zero-popularity songs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.analytics.mart import Mart
from laurelink.functions.numbers import round_mean, rounded_ratio
from laurelink.operators import two_samples
from laurelink.operators.groups import grand_total
from laurelink.operators.histograms import exact_quantile
from laurelink.operators.ordering import with_running_totals
from laurelink.sources.tables import AUDIO_FEATURES

COHORT_KEYS = ("recognition", "basis")
GROUP_KEYS = (*COHORT_KEYS, "is_recognized")
MIN_RECOGNIZED_ARTISTS = 30

_RECOGNITION_FLAGS = ("is_recognized", "is_recognized_strict")
_EXPLODE_BASIS_SQL = "explode(if(is_zero_popularity = 0, array('all', 'excl_zero'), array('all'))) AS basis"


def _explode_by_recognition(df: DataFrame) -> DataFrame:
    """Give each row once per definition of recognition, with ``is_recognized`` as it defines it."""
    passthrough_cols = [name for name in df.columns if name not in _RECOGNITION_FLAGS]
    return df.selectExpr(
        "stack(2, 'core', is_recognized, 'strict', is_recognized_strict) AS (recognition, flag)",
        *passthrough_cols,
    ).withColumnRenamed("flag", "is_recognized")


def _explode_by_cohort(df: DataFrame) -> DataFrame:
    return _explode_by_recognition(df.selectExpr("*", _EXPLODE_BASIS_SQL))


def _mean_popularity(sum_sql: str, count_sql: str) -> Column:
    return rounded_ratio(F.expr(sum_sql), F.expr(count_sql), 2).alias("mean_popularity")


def _song_histogram(mart: Mart) -> DataFrame:
    """Aggregate primary songs by cohort, recognition group and popularity.

    Each group's ``artists`` count is stored on its null-popularity row. Songs are aggregated by
    popularity and by artist in a single pass, and the cohorts are derived from those aggregates.
    """
    primary_df = mart.primary_tracks(
        *_RECOGNITION_FLAGS, "is_zero_popularity", "popularity", *AUDIO_FEATURES
    )
    agg_exprs = {
        "songs": "count_if(artists = 0)",
        "scored": "count(popularity)",
        "points": "sum(popularity)",
    }
    for feature in AUDIO_FEATURES:
        agg_exprs |= {
            f"{feature}_sum": f"sum({feature})",
            f"{feature}_count": f"count({feature})",
        }
    # Per-artist rows dominate the shuffle, so null out their measures to reduce its size.
    grouping_sets = primary_df.selectExpr(
        "*", "explode(array(0, 1)) AS artists"
    ).selectExpr(
        *_RECOGNITION_FLAGS,
        "is_zero_popularity",
        "artists",
        "if(artists = 1, artist_id, NULL) AS artist_id",
        *[
            f"if(artists = 0, {name}, NULL) AS {name}"
            for name in ("popularity", *AUDIO_FEATURES)
        ],
    )
    partial_aggs = grouping_sets.groupBy(
        *_RECOGNITION_FLAGS, "artists", "popularity", "artist_id"
    ).agg(
        F.min("is_zero_popularity").alias("is_zero_popularity"),
        *[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()],
    )
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in (*agg_exprs, "artists")
    ]
    return (
        _explode_by_cohort(partial_aggs)
        .groupBy(*GROUP_KEYS, "popularity")
        .agg(*sum_exprs)
    )


def by_recognition(mart: Mart) -> DataFrame:
    """Summarize the popularity and audio features of primary songs per cohort and recognition group."""
    histogram = with_running_totals(
        _song_histogram(mart), GROUP_KEYS, "popularity", "scored", "points"
    )
    sum_of_squares = (
        "sum(scored * pow(popularity - try_divide(points_overall, scored_overall), 2))"
    )
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    return histogram.groupBy(*GROUP_KEYS).agg(
        F.sum("songs").alias("n_tracks"),
        F.sum("artists").alias("n_artists"),
        _mean_popularity("sum(points)", "sum(scored)"),
        *[
            exact_quantile("popularity", q, "scored").alias(f"{name}_popularity")
            for name, q in quartiles.items()
        ],
        round_mean(
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(scored) - 1))"), 2
        ).alias("stddev_popularity"),
        *[
            round_mean(
                F.expr(f"try_divide(sum({feature}_sum), sum({feature}_count))"), 4
            ).alias(f"mean_{feature}")
            for feature in AUDIO_FEATURES
        ],
    )


def artist_means(mart: Mart, attributes: DataFrame | None = None) -> DataFrame:
    """Compute ``mean_popularity`` and the ``primary_tracks`` count per ``artist_id`` and cohort.

    If ``attributes`` is given, keep only the artists in that table and include its columns. The join
    runs before the rows are exploded into cohorts, while there is still one row per artist.
    """
    artist_totals = (
        mart.primary_tracks(*_RECOGNITION_FLAGS, "is_zero_popularity", "popularity")
        .groupBy("artist_id", *_RECOGNITION_FLAGS)
        .agg(
            F.count("*").alias("songs"),
            F.count("popularity").alias("scored"),
            F.sum("popularity").alias("popularity_sum"),
            F.sum("is_zero_popularity").alias("zeros"),
        )
    )
    passthrough_cols = ["artist_id"]
    if attributes is not None:
        artist_totals = artist_totals.join(attributes, "artist_id")
        passthrough_cols = attributes.columns
    per_basis = artist_totals.selectExpr(
        "*", "stack(2, 'all', 0L, 'excl_zero', zeros) AS (basis, left_out)"
    )
    means = per_basis.where("songs > left_out").select(
        "basis",
        *passthrough_cols,
        *_RECOGNITION_FLAGS,
        _mean_popularity("popularity_sum", "scored - left_out"),
        F.expr("songs - left_out AS primary_tracks"),
    )
    return _explode_by_recognition(means)


def by_artist(mart: Mart) -> DataFrame:
    """Return ``artist_means`` with each artist's key and display name."""
    return artist_means(mart, mart.artists).select(
        *COHORT_KEYS,
        "artist_key",
        "display_name",
        "is_recognized",
        "mean_popularity",
        "primary_tracks",
    )


def within_genre_gap(
    mart: Mart, min_recognized: int = MIN_RECOGNIZED_ARTISTS
) -> DataFrame:
    """Compute the popularity gap per genre family with at least ``min_recognized`` recognized artists.

    ``weighted_gap`` is the mean of those gaps, weighted by the number of recognized artists.
    """
    exact_matches = mart.award_artists.where("match_method = 'exact'").selectExpr(
        "artist_id", "true AS is_exact"
    )
    artist_genre_means = (
        mart.primary_tracks("genre_family", "is_recognized", "popularity")
        .groupBy("artist_id", "genre_family", "is_recognized")
        .agg(F.avg("popularity").alias("mean"))
        .join(exact_matches.distinct(), "artist_id", "left")
    )
    mean_recognized, mean_other, mean_exact = (
        F.expr(f"avg(mean) FILTER (WHERE {predicate})")
        for predicate in ("is_recognized = 1", "is_recognized = 0", "is_exact")
    )
    family_stats = artist_genre_means.groupBy("genre_family").agg(
        F.expr("count_if(is_recognized = 1) AS n_recognized"),
        F.expr("count_if(is_recognized = 0) AS n_other"),
        round_mean(mean_recognized, 2).alias("mean_recognized"),
        round_mean(mean_other, 2).alias("mean_other"),
        round_mean(mean_recognized - mean_other, 2).alias("gap"),
        round_mean(mean_exact, 2).alias("mean_exact"),
        round_mean(mean_exact - mean_other, 2).alias("gap_exact"),
    )
    return (
        family_stats.where(F.col("n_recognized") >= min_recognized)
        .withColumn("hundredths", F.expr("bigint(round(gap * 100)) * n_recognized"))
        .withColumn(
            "weighted_gap",
            rounded_ratio(
                grand_total("hundredths"), grand_total("n_recognized") * 100, 2
            ),
        )
        .drop("hundredths")
    )


def dedupe_impact(mart: Mart) -> DataFrame:
    """Compute mean popularity per recognition group, with and without deduplicating listings by song."""
    columns = ("is_recognized", "popularity")
    deduped_df = mart.primary_tracks(*columns).selectExpr(
        "'with_dedupe' AS dedupe_status", *columns
    )
    return (
        deduped_df.union(mart.tracks.selectExpr("'without_dedupe'", *columns))
        .groupBy("dedupe_status", "is_recognized")
        .agg(
            F.count("*").alias("n_tracks"),
            _mean_popularity("sum(popularity)", "count(popularity)"),
        )
    )


def _artist_histogram(mart: Mart) -> DataFrame:
    """Count recognized and other artists per cohort and mean popularity value."""
    return two_samples.build_joint_histogram(
        artist_means(mart), COHORT_KEYS, "mean_popularity", F.col("is_recognized") == 1
    )


def rank_test(mart: Mart) -> DataFrame:
    """Compute medians, the Mann-Whitney U test and Cliff's delta for artist mean popularity in each cohort."""
    return _run_rank_test(_artist_histogram(mart))


def _run_rank_test(histogram: DataFrame) -> DataFrame:
    column_mapping = {
        f"{measure}_{sample}": f"{measure}_{group}"
        for measure in ("n", "median")
        for sample, group in (("first", "recognized"), ("second", "other"))
    }
    return two_samples.mann_whitney_u_test(histogram, COHORT_KEYS).withColumnsRenamed(
        column_mapping
    )


def recognition_stats(mart: Mart, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """Return the ``rank_test`` results with a 95% bootstrap confidence interval for the median gap."""
    histogram = _artist_histogram(mart)
    intervals = two_samples.bootstrap_median_diff_interval(
        histogram, COHORT_KEYS, resamples, seed
    )
    ci_bounds = {
        bound: round_mean(F.coalesce(bound, "median_gap"), 2)
        for bound in ("ci_lower", "ci_upper")
    }
    return (
        _run_rank_test(histogram)
        .join(intervals, list(COHORT_KEYS), "left")
        .withColumns(ci_bounds)
    )


def estimate_quartiles(mart: Mart, rank_error: float = 0.001) -> DataFrame:
    """Estimate box plot statistics for artist mean popularity using mergeable quantile sketches."""
    approx_quartiles = F.approx_percentile(
        "mean_popularity", [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    return (
        artist_means(mart)
        .dropna(subset="mean_popularity")
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("n_artists"),
            F.min("mean_popularity").alias("min_popularity"),
            approx_quartiles.alias("q"),
            F.max("mean_popularity").alias("max_popularity"),
        )
        .selectExpr(
            *GROUP_KEYS,
            "n_artists",
            "min_popularity",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
            "max_popularity",
        )
    )
