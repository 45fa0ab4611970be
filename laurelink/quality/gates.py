"""Data quality gates: run checks on a table, blocking on critical failures but not on warnings."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from laurelink.errors import QualityGateError
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.prepared import PreparedTables
from laurelink.integration.tracks import LISTING_ID, PERFORMER_ID
from laurelink.quality import rules
from laurelink.quality.checks import (
    CRITICAL,
    RESULT_SCHEMA,
    SEVERITIES,
    WARNING,
    Check,
    evaluate_checks,
    sample_unexpected_rows,
    with_dictionary_flag,
)
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.buckets import Bucketed
from laurelink.sources.extracts import (
    award_extract,
    with_duration_minutes,
    with_winner_text,
)
from laurelink.sources.files import Folder
from laurelink.sources.tables import Sources, missing_as_null

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """The outcome of a quality gate, with one result row per check."""

    stage: str
    results: Sequence[Row]

    def failed(self, severity: str) -> list[Row]:
        failures = (
            result
            for result in self.results
            if not result.success and result.severity == severity
        )
        return sorted(failures, key=lambda result: result.check_id)

    def failed_ids(self, severity: str) -> list[str]:
        return [result.check_id for result in self.failed(severity)]

    @property
    def max_severity(self) -> str | None:
        return next(
            (severity for severity in SEVERITIES if self.failed(severity)), None
        )

    @property
    def blocked(self) -> bool:
        return self.max_severity == CRITICAL

    def table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self.results, RESULT_SCHEMA)


@dataclass(frozen=True)
class QualityGate:
    """The rows and quality checks for one pipeline stage.

    ``row_id`` lists the columns that identify failing rows in the report. ``bucketed`` is the
    bucketed form of ``rows``, if there is one.
    """

    stage: str
    rows: DataFrame
    checks: Sequence[Check]
    row_id: Sequence[str]
    bucketed: Bucketed | None = None

    def run(self, report_folder: Folder, **run_ids: str | None) -> GateResult:
        """Evaluate all checks and write a report tagged with ``run_ids``.

        Failed checks do not raise here; pass the result to ``enforce_gate_results``.
        """
        results = {
            result.check_id: result
            for result in evaluate_checks(
                self.rows, self.checks, self.bucketed
            ).collect()
        }
        gate_result = GateResult(
            self.stage, [results[check.check_id] for check in self.checks]
        )
        samples = self._samples(
            [check for check in self.checks if results[check.check_id].unexpected_count]
        )
        check_reports = [
            {
                **result.asDict(),
                "dimension": check.dimension,
                "rule": check.rule,
                "applies_where": check.where,
                "required_pct": check.required_pct,
                "affects": check.affects,
                "unexpected_sample": samples[check.check_id],
            }
            for check, result in zip(self.checks, gate_result.results, strict=True)
        ]
        report = {
            "stage": self.stage,
            **run_ids,
            "evaluated_at": datetime.now(UTC),
            "max_severity": gate_result.max_severity,
            "blocked": gate_result.blocked,
            "checks": check_reports,
        }
        report_folder.add_report(self.stage, report)
        return gate_result

    def _samples(self, violated_checks: Sequence[Check]) -> dict[str, list[dict]]:
        samples = defaultdict(list)
        if violated_checks:
            for check_id, _, sample in sorted(
                sample_unexpected_rows(
                    self.rows, violated_checks, self.row_id
                ).collect()
            ):
                samples[check_id].append(json.loads(sample))
        return samples


def run_gates(
    gates: Iterable[QualityGate], report_folder: Folder, **run_ids: str | None
) -> list[GateResult]:
    """Run all gates concurrently. A failure in one does not stop the others."""
    return run_concurrently(
        report_folder.spark,
        *[partial(gate.run, report_folder, **run_ids) for gate in gates],
    )


def enforce_gate_results(gate_results: Iterable[GateResult]) -> None:
    """Log warnings from all gates, then raise ``QualityGateError`` if any critical check failed."""
    critical_failures = []
    for gate_result in gate_results:
        if warnings := gate_result.failed_ids(WARNING):
            logger.warning(
                "gate %s warns of %s", gate_result.stage, ", ".join(warnings)
            )
        if gate_result.blocked:
            critical_failures.append(
                f"{gate_result.stage} ({', '.join(gate_result.failed_ids(CRITICAL))})"
            )
    if critical_failures:
        raise QualityGateError(
            f"critical checks failed at {'; '.join(critical_failures)}"
        )


def summarize_gate_results(
    spark: SparkSession, gate_results: Iterable[GateResult]
) -> DataFrame:
    """Return one row per gate with its check counts, failed check IDs and blocking status."""
    rows = [
        (
            gate_result.stage,
            len(gate_result.results),
            sum(result.success for result in gate_result.results),
            gate_result.failed_ids(CRITICAL),
            gate_result.failed_ids(WARNING),
            gate_result.max_severity,
            gate_result.blocked,
        )
        for gate_result in gate_results
    ]
    schema = (
        "stage string, checks bigint, passed bigint, failed_critical array<string>, "
        "failed_warning array<string>, max_severity string, blocked boolean"
    )
    return create_literal_df(spark, rows, schema)


def raw_catalogue(listings: DataFrame) -> QualityGate:
    return QualityGate(
        "raw_catalogue",
        missing_as_null(with_duration_minutes(listings)),
        rules.raw_catalogue(),
        [LISTING_ID],
    )


def raw_awards(award_records: DataFrame) -> QualityGate:
    return QualityGate(
        "raw_awards",
        with_winner_text(award_extract(award_records, AWARD_ID)),
        rules.raw_awards(),
        [AWARD_ID],
    )


def prepared_tracks(tracks: DataFrame, genre_families: DataFrame) -> QualityGate:
    flagged_tracks = with_dictionary_flag(
        tracks, "genre_family", genre_families.select("family"), PERFORMER_ID
    )
    return QualityGate(
        "prepared_tracks", flagged_tracks, rules.prepared_tracks(), PERFORMER_ID
    )


def prepared_awards(awards: DataFrame, category_rules: DataFrame) -> QualityGate:
    flagged_awards = with_dictionary_flag(
        missing_as_null(awards),
        "category_family",
        category_rules.select("family"),
        [AWARD_ID],
    )
    return QualityGate(
        "prepared_awards", flagged_awards, rules.prepared_awards(), [AWARD_ID]
    )


def prepared_bridge(bridge: DataFrame) -> QualityGate:
    return QualityGate(
        "prepared_bridge",
        bridge,
        rules.prepared_bridge(),
        [AWARD_ID, "artist_position"],
    )


def integration_metrics(
    metrics: DataFrame,
    track_row_range: rules.RowCountRange = rules.FULL_CATALOGUE_ROW_RANGE,
) -> QualityGate:
    return QualityGate(
        "integration_metrics",
        metrics,
        rules.integration_metrics(track_row_range),
        ["track_rows"],
    )


def build_prepared_gates(
    sources: Sources,
    prepared: PreparedTables,
    metrics: DataFrame,
    track_row_range: rules.RowCountRange,
) -> list[QualityGate]:
    """Build the four gates that run after integration and before the load."""
    return [
        replace(
            prepared_tracks(prepared.tracks, sources.genre_families),
            bucketed=prepared.tracks_by_artist,
        ),
        prepared_awards(prepared.awards, sources.category_rules),
        prepared_bridge(prepared.bridge),
        integration_metrics(metrics, track_row_range),
    ]
