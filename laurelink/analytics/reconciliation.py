"""Reconciliation checks on the star schema, and against the genre dictionary, batch log and published KPIs."""

from collections import Counter
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.analytics.export import KPIS
from laurelink.analytics.mart import StarMart
from laurelink.functions import names
from laurelink.functions.numbers import rounded_ratio
from laurelink.operators.repeats import split_duplicate_candidates
from laurelink.session import run_concurrently
from laurelink.sources.store import Snapshot
from laurelink.warehouse import batch_log
from laurelink.warehouse.star import Star

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
FINDING_SCHEMA = "check_id string, value double, expected double, status string"

# Monitored ratios: (lower bound, upper bound, status when out of range).
TOLERANCE_RANGES = {
    "other_categories": (0, 0.10, FAIL),
    "zero_popularity": (0.13, 0.16, WARN),
    "genre_ties": (0, 0.15, WARN),
}

_EXPECTED_ZERO_METRICS = (
    "unbridged",
    "repeated_primaries",
    "blocked_artists",
    "tier_conflicts",
    "count_drift",
)


class Finding(NamedTuple):
    check_id: str
    value: float | None
    expected: float | None
    status: str


def _check_equal(check_id: str, value: float | None, expected: float | None) -> Finding:
    return Finding(check_id, value, expected, PASS if value == expected else FAIL)


def _fraction_sql(numerator_filter: str, denominator_filter: str = "true") -> str:
    return f"nvl(try_divide(count_if({numerator_filter}), count_if({denominator_filter})), 0)"


def _count_duplicate_primaries(star: Star) -> DataFrame:
    key_cols = ["song_key", "artist_sk"]
    candidates, _ = split_duplicate_candidates(
        star.fact_track_artist.where("is_primary_song = 1").select(key_cols), key_cols
    )
    return (
        candidates.groupBy(key_cols)
        .count()
        .selectExpr("count_if(count > 1) AS repeated_primaries")
    )


def _count_blocked_artists(star: Star) -> DataFrame:
    recognized = star.fact_track_artist.where("is_recognized = 1").select("artist_sk")
    awarded_or_recognized = (
        star.bridge_award_artist.select("artist_sk").union(recognized).distinct()
    )
    match_keys = star.dim_artist.join(
        awarded_or_recognized, "artist_sk", "left_semi"
    ).select(names.match_key(F.col("artist_key")).alias("key"))
    return match_keys.agg(
        F.count_if(names.is_blocked(F.col("key"))).alias("blocked_artists")
    )


def _count_award_count_mismatches(star: Star) -> DataFrame:
    recomputed_counts = (
        star.bridge_award_artist.join(
            star.fact_award.select("award_sk", "year_sk", "category_sk"), "award_sk"
        )
        .groupBy("artist_sk")
        .agg(F.count_distinct("year_sk", "category_sk").alias("recount"))
    )
    artists = star.dim_artist.join(recomputed_counts, "artist_sk", "left")
    return artists.selectExpr("count_if(award_count <> nvl(recount, 0)) AS count_drift")


def measure(star: Star, genre_families: DataFrame) -> dict[str, Any]:
    """Compute all reconciliation metrics, keyed by name."""
    tracks = star.fact_track_artist
    awards = star.fact_award
    links_per_award = star.bridge_award_artist.groupBy("award_sk").agg(
        F.count("*").alias("links")
    )
    recognized_popularity = F.expr(
        "if(is_primary_song = 1 AND is_recognized = 1, popularity, NULL)"
    )
    metric_dfs = [
        links_per_award.selectExpr(
            "count(*) AS bridged_awards", "nvl(sum(links), 0) AS bridge_award_artist"
        ),
        awards.join(links_per_award, "award_sk", "left").selectExpr(
            "count(*) AS fact_award",
            "count_if(is_matched = 1) AS matched_awards",
            "count_if(is_matched = 1 AND links IS NULL) AS unbridged",
            "count_if(is_matched = 0 AND recognition_tier <> 'none') AS tier_conflicts",
        ),
        awards.groupBy("category_sk")
        .count()
        .join(star.dim_award_category, "category_sk", "left")
        .selectExpr(
            "nvl(sum(if(category_family = 'Other', count, 0)) / sum(count), 0) AS other_categories"
        ),
        tracks.agg(
            F.count("*").alias("fact_track_artist"),
            F.expr(f"{_fraction_sql('is_zero_popularity = 1')} AS zero_popularity"),
            rounded_ratio(
                F.sum(recognized_popularity), F.count(recognized_popularity), 2
            ).alias("recognized_mean"),
        ),
        _count_duplicate_primaries(star),
        _count_blocked_artists(star),
        _count_award_count_mismatches(star),
        star.dim_artist.selectExpr(
            f"{_fraction_sql('genre_tie', 'n_genres > 0')} AS genre_ties"
        ),
        star.dim_genre.selectExpr("count_if(genre_family <> 'Other') AS mapped_genres"),
        genre_families.selectExpr("count(*) AS dictionary_genres"),
    ]
    rows = run_concurrently(tracks.sparkSession, *[df.first for df in metric_dfs])
    return {name: value for row in rows for name, value in row.asDict().items()}


def run_standard_checks(metrics: Mapping[str, Any], log: DataFrame) -> list[Finding]:
    """Run the standard checks. A row count missing from the last committed batch's log entry is a warning."""
    findings = [
        _check_equal(
            "bridged_awards", metrics["bridged_awards"], metrics["matched_awards"]
        ),
        *[_check_equal(name, metrics[name], 0) for name in _EXPECTED_ZERO_METRICS],
        _check_equal(
            "mapped_genres", metrics["mapped_genres"], metrics["dictionary_genres"]
        ),
    ]
    log_entry = batch_log.with_row_counts(batch_log.last_committed(log)).first()
    for column, table in batch_log.ROW_COUNT_TABLES.items():
        if log_entry is None or log_entry[column] is None:
            findings.append(Finding(table, metrics[table], None, WARN))
        else:
            findings.append(_check_equal(table, metrics[table], log_entry[column]))
    for name, (low, high, severity) in TOLERANCE_RANGES.items():
        findings.append(
            Finding(
                name,
                metrics[name],
                None,
                PASS if low <= metrics[name] <= high else severity,
            )
        )
    return findings


def get_published_mean(star: Star, exports: Snapshot) -> float | None:
    """Return the mean popularity of recognized artists' songs from the exported KPI, computing it if missing."""
    name = "kpi_popularity_by_recognition"
    popularity_kpi = (
        exports.read(name)
        if name in exports.tables
        else KPIS[name].compute(StarMart(star))
    )
    cohort = popularity_kpi.where(
        "recognition = 'core' AND basis = 'all' AND is_recognized = 1"
    )
    return cohort.agg(F.max("mean_popularity")).first()[0]


def run_extended_checks(
    metrics: Mapping[str, Any], kpi_mean: float | None, golden_counts: Mapping[str, int]
) -> list[Finding]:
    """Compare the KPI with its recomputed value, and metrics such as ``matched_awards`` with a known-good run."""
    if unknown := set(golden_counts) - set(metrics):
        raise ValueError(
            f"no such figures: {', '.join(sorted(unknown))}; choose from {', '.join(sorted(metrics))}"
        )
    golden_findings = [
        _check_equal(f"golden_{name}", metrics[name], count)
        for name, count in golden_counts.items()
    ]
    return [
        _check_equal("kpi_mean_popularity", kpi_mean, metrics["recognized_mean"]),
        *golden_findings,
    ]


def report(
    findings: list[Finding], exports: Snapshot, match_precision: Any
) -> dict[str, Any]:
    """Build a report of findings and status totals. The summary statistics and match audit are informational."""
    totals = Counter(finding.status for finding in findings)
    summary_tables = [
        name
        for name in ("recognition_stats", "kpi_dedupe_impact")
        if name in exports.tables
    ]
    return {
        "failed": totals[FAIL] > 0,
        "totals": {status: totals[status] for status in (PASS, WARN, FAIL)},
        "checks": [finding._asdict() for finding in findings],
        "match_precision": match_precision or "AUDIT PENDING",
        **{
            name: [row.asDict() for row in exports.read(name).collect()]
            for name in summary_tables
        },
    }
