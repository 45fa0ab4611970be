"""Jobs that validate data quality and match quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laurelink.integration import metrics
from laurelink.integration.awards import award_artists
from laurelink.integration.matching import match_awards
from laurelink.integration.prepared import (
    BRIDGE_COLUMNS,
    ARTIST_INPUT_COLUMNS,
    SONG_INPUT_COLUMNS,
    AUDIO_INPUT_COLUMNS,
    Integration,
    build_catalogue_index,
    link_awards,
)
from laurelink.integration.tracks import LISTING_ID
from laurelink.quality import audit, gates, regression, rules
from laurelink.quality.checks import find_unexpected_rows
from laurelink.quality.deliveries import compute_file_verdicts
from laurelink.quality.gates import QualityGate
from laurelink.session import create_literal_df
from laurelink.sources.catalogue_files import file_contracts, parse_typed_records
from laurelink.sources.csv_files import read_csv_text
from laurelink.sources.deliveries import load_delivered_lines
from laurelink.sources.files import write_json_report
from laurelink.sources.scratch import output_folder, stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import TIER_LOOKUPS, Sources, missing_as_null, read_table
from laurelink.warehouse.load import read_current_log
from laurelink.warehouse.star import DEFAULT_BATCH_ID

STAGES = (
    "raw_catalogue",
    "raw_awards",
    "prepared_tracks",
    "prepared_awards",
    "prepared_bridge",
    "integration_metrics",
)


def _run_quality_gate(gate: QualityGate, output_dir: str | None) -> DataFrame:
    spark = gate.rows.sparkSession
    return gate.run(output_folder(spark, output_dir) / "evidence").table(spark)


def gate_raw_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality checks on the raw catalogue."""
    return _run_quality_gate(
        gates.raw_catalogue(read_table(spark, data_dir, "track_listings")), output_dir
    )


def gate_raw_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality checks on the raw award extract."""
    return _run_quality_gate(
        gates.raw_awards(read_table(spark, data_dir, "award_records")), output_dir
    )


def gate_prepared_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality checks on the prepared tracks."""
    sources = Sources.read(spark, data_dir)
    tracks_df = stage(Integration(sources, AUDIO_INPUT_COLUMNS).tracks)
    return _run_quality_gate(
        gates.prepared_tracks(tracks_df, sources.genre_families), output_dir
    )


def gate_prepared_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality checks on the prepared awards."""
    sources = Sources.read(spark, data_dir, TIER_LOOKUPS)
    return _run_quality_gate(
        gates.prepared_awards(stage(link_awards(sources)), sources.category_rules),
        output_dir,
    )


def gate_prepared_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that the bridge table is unique at its grain and contains no placeholder artists."""
    bridge_df = award_artists(
        link_awards(Sources.read(spark, data_dir, TIER_LOOKUPS))
    ).select(*BRIDGE_COLUMNS)
    return _run_quality_gate(gates.prepared_bridge(stage(bridge_df)), output_dir)


def gate_integration_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    track_rows: rules.RowCountRange = rules.NON_EMPTY_ROW_RANGE,
) -> DataFrame:
    """Validate the integration metrics against their thresholds."""
    metrics_df = metrics.integration_metrics(
        Integration(Sources.read(spark, data_dir), SONG_INPUT_COLUMNS)
    )
    metrics_row = metrics_df.first()
    gate = gates.integration_metrics(
        create_literal_df(spark, [metrics_row], metrics_df.schema), track_rows
    )
    gate_result = gate.run(output_folder(spark, output_dir) / "evidence")
    rows = [
        (check.check_id, check.severity, metrics_row[check.column], result.success)
        for check, result in zip(gate.checks, gate_result.results, strict=True)
    ]
    return create_literal_df(
        spark,
        rows,
        "check_id string, severity string, observed double, success boolean",
    )


def gate_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    enforce: bool = False,
    track_rows: rules.RowCountRange = rules.NON_EMPTY_ROW_RANGE,
) -> DataFrame:
    """Run the quality gates for the given stages and summarize each result.

    With ``enforce``, raise on a blocking failure, but only after all validation reports are written.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stage {', '.join(sorted(unknown_stages))}; choose from {', '.join(STAGES)}"
        )
    sources = Sources.read(spark, data_dir)
    available_gates = [
        gates.raw_catalogue(sources.listings),
        gates.raw_awards(sources.awards),
    ]
    if set(stages) - {gate.stage for gate in available_gates}:
        prepared = Integration(sources, AUDIO_INPUT_COLUMNS).prepare()
        available_gates += gates.build_prepared_gates(
            sources, prepared, stage(metrics.integration_metrics(prepared)), track_rows
        )
    selected_gates = [gate for gate in available_gates if gate.stage in stages]
    gate_results = gates.run_gates(
        selected_gates, output_folder(spark, output_dir) / "evidence"
    )
    if enforce:
        gates.enforce_gate_results(gate_results)
    return gates.summarize_gate_results(spark, gate_results)


def gate_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failing rows for each raw catalogue check, to trace a failure to its source."""
    listings_df = missing_as_null(read_table(spark, data_dir, "track_listings"))
    return find_unexpected_rows(
        listings_df, rules.LISTING_CHECKS, [LISTING_ID]
    ).selectExpr(
        "check_id", "sample_no", LISTING_ID, "track_id", "double(value) AS value"
    )


def gate_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Validate each delivered catalogue file independently and write a report with one JSON line per file."""
    lines_df = load_delivered_lines(spark, data_dir, "catalogue_csv", files_dir)
    contracts_df = stage(file_contracts(lines_df))
    verdicts_df = compute_file_verdicts(
        contracts_df,
        parse_typed_records(lines_df, contracts_df).where("problem IS NULL"),
    )
    store = TableStore(output_folder(spark, output_dir) / "evidence" / "deliveries")
    return store.publish("verdicts", verdicts_df, "json").drop(
        "missing_columns", "checks"
    )


def match_rate_regression(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Flag low match rates and sharp drops for every committed batch and for the current data.

    When ``warehouse_dir`` is set, only the warehouse's batch log is checked.
    """
    batch_log = read_current_log(spark, data_dir, warehouse_dir)
    if warehouse_dir:
        return regression.check_logged_regressions(batch_log)
    index_df = build_catalogue_index(read_table(spark, data_dir, "track_listings"))
    match_rate_df = match_awards(
        read_table(spark, data_dir, "award_records"), index_df
    ).agg(metrics.match_rate_pct())
    return regression.check_logged_regressions(batch_log).union(
        regression.check_current_regression(match_rate_df, batch_log, batch_id)
    )


def sample_match_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 40,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible sample of matches per method and write it to a CSV audit sheet for manual review."""
    integration = Integration(
        Sources.read(spark, data_dir, TIER_LOOKUPS), ARTIST_INPUT_COLUMNS
    )
    sample_df = stage(audit.sample_matches(integration.award_artists, size, seed))
    audit_sheet_df = audit.build_audit_sheet(sample_df, integration.performers)
    TableStore(output_folder(spark, output_dir) / "audit").publish(
        "sheet", audit_sheet_df, "csv"
    )
    return sample_df


def score_match_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Estimate the precision of each match method from the stored audits, or from a completed ``sheet_csv``."""
    audits_df = (
        read_csv_text(spark, sheet_csv)
        if sheet_csv
        else read_table(spark, data_dir, "match_audits")
    )
    return write_json_report(
        audit.match_precision(audits_df),
        output_folder(spark, output_dir),
        "match_precision",
    )
