"""End-to-end batch tests: persisted outputs, failure handling and idempotent reruns."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laurelink.analytics import export, reconciliation
from laurelink.analytics.export import KPIS
from laurelink.batch import Batch, BatchInputs, BatchOptions
from laurelink.errors import ConstraintError, ReconciliationError
from laurelink.plans import batch, extracts, kpis, quality, warehouse
from laurelink.plans.batch import run_batch
from laurelink.sources.extracts import REQUIRED_LISTING_COLUMNS
from laurelink.sources.files import Folder
from laurelink.sources.store import TableStore
from laurelink.sources.tables import Sources, read_table
from laurelink.warehouse.constraints import star_violations
from laurelink.warehouse.load import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.tables import award, csv_record, make_delivered_lines, listing, write_tables

DATASET = "sf0.001"
LISTINGS = [
    listing("a", "Ash;Elm"),
    listing("b", "Marguerite Vandersloot", track_genre="horn"),
]
AWARDS = [award("Ash & Elm"), award("Margueritte Vandersloot")]


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    """Run one successful batch and return its output folder."""
    folder = Folder(spark, str(tmp_path_factory.mktemp("batch")))
    assert {
        row.state for row in run_batch(spark, data_dir(DATASET), folder.path).collect()
    } == {"success"}
    return folder


@pytest.fixture
def loaded(finished):
    return Warehouse(finished / "warehouse")


def _collect_states(result_df):
    return [row.state for row in result_df.collect()]


@pytest.mark.parametrize("name", [name for name in KPIS if name.startswith("kpi_")])
def test_kpi_exports_match_reference_model(finished, model, name):
    exports = TableStore(finished / "kpis").snapshot()
    expected = getattr(model(DATASET), name)
    assert_same_rows(collect_rows(exports.read(name)), expected)

    entry = exports.report("summary.json")[name]
    assert (entry["row_count"], len(entry["preview"])) == (
        len(expected),
        min(len(expected), 5),
    )
    header = ",".join(exports.read(name).columns)
    assert {
        file.read_text().splitlines()[0]
        for file in Path(entry["location"]).glob("*.csv")
    } == {header}


@pytest.mark.parametrize(
    "name", ["dim_artist", "fact_track_artist", "fact_award", "bridge_award_artist"]
)
def test_warehouse_tables_match_reference_model(loaded, model, name):
    assert_same_rows(collect_rows(loaded.tables()[name]), getattr(model(DATASET), name))


@pytest.mark.parametrize(
    "job", [kpis.awards_breakdown, kpis.dashboard_measures, kpis.dashboard_chart_query]
)
def test_reports_read_from_loaded_warehouse(spark, loaded, model, job):
    assert_same_rows(
        collect_rows(job(spark, "unused", loaded.root.path)),
        getattr(model(DATASET), job.__name__),
    )


@pytest.mark.parametrize("job", [warehouse.view_award, warehouse.view_track_artist])
def test_views_are_available_to_sql(spark, loaded, model, job):
    job(spark, "unused", loaded.root.path)
    assert_same_rows(
        collect_rows(spark.sql(f"SELECT * FROM {job.__name__}")),
        getattr(model(DATASET), job.__name__),
    )


def test_multi_file_export_preserves_order_and_previews_first_rows(
    wide_spark, loaded, output, monkeypatch
):
    name = "kpi_artist_popularity"
    monkeypatch.setattr(export, "KPIS", {name: KPIS[name]})
    kpis.export_kpis(wide_spark, "unused", output.path, loaded.root.path)
    entry = TableStore(output / "kpis").snapshot().report("summary.json")[name]
    files = sorted(Path(entry["location"]).glob("*.csv"))
    keys = [
        row[:3] for file in files for row in list(csv.reader(file.open(newline="")))[1:]
    ]
    assert len(files) > 5 and keys == sorted(keys)
    assert [[*row.values()][:3] for row in entry["preview"]] == keys[:5]


def test_transform_persists_metrics_and_decisions(finished, model):
    snapshot = TableStore(finished / "prepared").snapshot()
    reference = model(DATASET)
    metrics = snapshot.report("integration_metrics.json")
    summary = snapshot.report("summary.json")
    assert_same_rows(
        [{name: metrics[name] for name in snapshot.read("metrics").columns}],
        reference.integration_metrics,
    )
    assert_same_rows(metrics["match_distribution"], reference.match_distribution)
    assert_same_rows([metrics["song_awards"]], reference.song_confirmation)
    assert sum(entry["award_rows"] for entry in metrics["match_rate_by_decade"]) == len(
        reference.awards
    )
    assert_same_rows([summary["row_balance"]], reference.transform_and_integrate)
    assert [
        entry["rows"] == summary["row_balance"][entry["measure"]]
        for entry in summary["decisions"]
    ] == [True] * 8


def test_batch_log_records_load(spark, loaded, model):
    entry = loaded.log().where("batch_id = 'manual'").first()
    counts = {
        row.table_name: row.row_count
        for row in warehouse.warehouse_inventory(
            spark, "unused", loaded.root.path
        ).collect()
    }
    assert counts == {row[0]: row[3] for row in model(DATASET).load_star_schema}
    assert (
        json.loads(entry.target_rows_after) | {"batch_log": counts["batch_log"]}
        == counts
    )
    assert set(json.loads(entry.target_rows_before).values()) == {0}
    assert (
        json.loads(entry.notes)["match_rate_pct"]
        == model(DATASET).integration_metrics[0]["match_rate_pct"]
    )


def test_fresh_load_reconciles_and_wrong_golden_value_fails(
    spark, data_dir, finished, loaded, model
):
    golden = {"fact_award": len(model(DATASET).awards), "matched_awards": 1}
    with pytest.raises(ReconciliationError):
        warehouse.reconcile_warehouse(
            spark,
            data_dir(DATASET),
            finished.path,
            loaded.root.path,
            golden,
            enforce=True,
        )
    report = finished.latest_report("reconciliation")
    statuses = {check["check_id"]: check["status"] for check in report["checks"]}
    passing_ids = (
        "fact_track_artist",
        "fact_award",
        "bridge_award_artist",
        "kpi_mean_popularity",
        "golden_fact_award",
    )
    assert [
        statuses[check_id] for check_id in (*passing_ids, "golden_matched_awards")
    ] == ["PASS"] * 5 + ["FAIL"]
    assert report["failed"] and sum(report["totals"].values()) == len(statuses)
    assert len(report["recognition_stats"]) == 4


def test_constraint_violations_are_detected_and_block_load(spark, data_dir, loaded):
    star = loaded.star()
    bridge_row = star.bridge_award_artist.orderBy("award_sk", "artist_position").first()
    invalid_star = replace(
        star,
        dim_artist=star.dim_artist.where(
            f"artist_sk <> {bridge_row.artist_sk}"
        ).withColumn("artist_key", F.lit("cast")),
        fact_track_artist=star.fact_track_artist.withColumns(
            {"is_primary_song": F.lit(1), "is_zero_popularity": F.lit(2)}
        ),
        fact_award=star.fact_award.withColumns(
            {"recognition_tier": F.lit("A"), "winner_flag": F.lit(None).cast("int")}
        ),
        bridge_award_artist=star.bridge_award_artist.withColumns(
            {"award_sk": F.lit(-1), "artist_sk": F.lit(bridge_row.artist_sk + 1)}
        ),
    )
    assert {
        row.constraint_name
        for row in star_violations(invalid_star).collect()
        if row.violations
    } == {
        "artist_key_unique",
        "track_artist_reference",
        "track_flags",
        "award_artist_reference",
        "award_flags",
        "bridge_pair_unique",
        "bridge_references",
    }
    metrics = reconciliation.measure(
        invalid_star, read_table(spark, data_dir(DATASET), "genre_families")
    )
    assert {
        result.status
        for result in reconciliation.run_standard_checks(metrics, loaded.log())[:6]
    } == {"FAIL"}

    entries_before = (loaded.root / "data").names(), (loaded.root / "versions").names()
    with pytest.raises(ConstraintError, match="artist_key_unique"):
        loaded.load(invalid_star, "damaged", {})
    assert (
        (loaded.root / "data").names(),
        (loaded.root / "versions").names(),
    ) == entries_before


def test_load_is_atomic_and_retry_is_idempotent(loaded, output):
    star, target = loaded.star(), Warehouse(output)
    target.load(star, "first", {})
    counts_before = target.row_counts()

    smaller_star = replace(star, fact_track_artist=star.fact_track_artist.limit(1))
    failing_df = star.bridge_award_artist.withColumn(
        "batch_id", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        target.load(replace(smaller_star, bridge_award_artist=failing_df), "second", {})
    assert Warehouse(output).row_counts() == counts_before

    for _ in range(2):
        Warehouse(output).load(smaller_star, "second", {})
        assert Warehouse(output).row_counts() == counts_before | {
            "fact_track_artist": 1,
            "batch_log": 2,
        }


def test_critical_failure_stops_batch_at_raw_gate_and_writes_report(
    spark, tmp_path, output
):
    folder = write_tables(
        tmp_path,
        track_listings=[*LISTINGS, listing("c", "Oak", popularity=150)],
        award_records=AWARDS,
    )
    assert (
        _collect_states(run_batch(spark, folder, output.path))
        == ["success", "failed", "success", "success"] + ["upstream_failed"] * 4
    )

    report = (output / "evidence").latest_report("raw_catalogue")
    (failure,) = [check for check in report["checks"] if not check["success"]]
    assert failure["unexpected_sample"] == [{"source_row_index": 7, "value": "150"}]
    assert (failure["dimension"], failure["rule"]) == (
        "validity",
        "popularity BETWEEN 0 AND 100",
    )
    assert "prepared" not in output.names()
    assert set(Warehouse(output / "warehouse").row_counts().values()) == {0}


def test_missing_column_fails_read_task(spark, tmp_path, output):
    sources = Sources.read(
        spark, write_tables(tmp_path, track_listings=LISTINGS, award_records=AWARDS)
    )
    inputs = BatchInputs.of(replace(sources, awards=sources.awards.drop("winner")))
    outcomes = Batch(inputs, Warehouse(output), output, BatchOptions()).run()
    assert [outcome.state for outcome in outcomes] == [
        "success",
        "success",
        "failed",
    ] + ["upstream_failed"] * 5
    assert "winner" in outcomes[2].error


def test_all_prepared_gates_write_reports_before_batch_fails(spark, tmp_path, output):
    folder = write_tables(tmp_path, track_listings=LISTINGS, award_records=AWARDS)
    assert (
        _collect_states(run_batch(spark, folder, output.path, track_rows=(100, None)))[
            4:
        ]
        == ["success", "failed"] + ["upstream_failed"] * 2
    )
    assert {
        "prepared_tracks",
        "prepared_awards",
        "prepared_bridge",
        "integration_metrics",
    } < set((output / "evidence").names())


def test_batch_applies_options_and_reruns_without_duplicates(spark, tmp_path, output):
    folder = write_tables(tmp_path / "tables", award_records=AWARDS)
    csv_rows = [
        REQUIRED_LISTING_COLUMNS,
        *[[row[name] for name in REQUIRED_LISTING_COLUMNS] for row in LISTINGS],
    ]
    (tmp_path / "catalogue.csv").write_text("\n".join(map(csv_record, csv_rows)))
    target = Warehouse(output / "warehouse")

    def run(**options):
        return _collect_states(
            run_batch(
                spark,
                folder,
                output.path,
                catalogue_csv=str(tmp_path / "catalogue.csv"),
                **options,
            )
        )

    assert run(skip_load=True) == ["success"] * 6 + ["skipped"] * 2
    assert set(target.row_counts().values()) == {0}
    assert run(skip_kpis=True) == ["success"] * 7 + ["skipped"]
    initial_counts = target.row_counts()
    run(skip_kpis=True, fuzzy=True)
    assert (initial_counts["fact_track_artist"], initial_counts["batch_log"]) == (3, 1)
    assert target.row_counts() == initial_counts | {
        "bridge_award_artist": 3,
        "dim_artist": 3,
    }


def test_batches_from_imported_sources_are_audited_by_run_id(spark, tmp_path, output):
    # Row indexes start at 0 in both files, but their listings must remain distinct.
    files = [
        make_delivered_lines(f"{n}.csv", REQUIRED_LISTING_COLUMNS, [row])
        for n, row in enumerate(LISTINGS)
    ]
    award_file = make_delivered_lines(
        "awards.csv",
        ("year", "title", "category", "nominee", "artist", "winner"),
        AWARDS,
    )
    folder = write_tables(
        tmp_path, catalogue_csv=files[0] + files[1], award_csv=award_file
    )
    extracts.import_award_source(spark, folder, output.path)
    extracts.extract_catalogue(spark, folder, output.path)
    stores = {
        "awards_store": (output / "award_source").path,
        "catalogue_store": (output / "delivered_catalogue").path,
    }
    for run_id, fuzzy in (("monday", True), ("tuesday", False)):
        run_batch(
            spark,
            folder,
            output.path,
            dag_id="daily",
            run_id=run_id,
            fuzzy=fuzzy,
            skip_kpis=True,
            **stores,
        )

    warehouse_dir = (output / "warehouse").path
    assert warehouse.recent_batches(spark, "unused", warehouse_dir).drop(
        "status", "started_at"
    ).collect() == [
        (1, "daily__tuesday", "daily", "tuesday", 3, 2, 2),
        (2, "daily__monday", "daily", "monday", 3, 2, 3),
    ]
    trend = (
        quality.match_rate_regression(spark, "unused", warehouse_dir)
        .select("batch_id", "rate", "severity")
        .collect()
    )
    assert sorted(trend) == [
        ("daily__monday", 1, "pass"),
        ("daily__tuesday", 0.5, "warning"),
    ]
    checks = warehouse.check_warehouse_constraints(
        spark, "unused", warehouse_dir
    ).collect()
    assert {row.violations for row in checks} == {0} and min(
        row.rows_checked for row in checks
    ) == 2
    assert (output / "evidence").latest_report("raw_awards")["run_id"] == "tuesday"
    assert warehouse.diff_warehouse_states(spark, folder, warehouse_dir).isEmpty()


def test_jdbc_options_are_passed_to_reader(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        batch,
        "read_award_database",
        lambda _, *options: calls.append(options) or spark.range(0),
    )
    options = {
        "awards_jdbc_url": "jdbc:example",
        "awards_jdbc_table": "won",
        "awards_jdbc_properties": {"ssl": "true"},
    }
    run_batch(spark, write_tables(tmp_path), **options)
    assert calls == [tuple(options.values())]


def test_quarantined_rows_include_reason_and_rerun_is_idempotent(
    spark, tmp_path, output
):
    invalid_rows = [
        listing("c", "Oak", popularity=None),
        listing("d", "Oak", track_genre="Riff"),
    ]
    award_file = make_delivered_lines(
        "awards.csv",
        ("year", "title", "category", "artist", "winner"),
        AWARDS + AWARDS[:1],
    )
    catalogue_files = make_delivered_lines(
        "good.csv", REQUIRED_LISTING_COLUMNS, invalid_rows
    ) + make_delivered_lines("bad.csv", ["track_id"], invalid_rows)
    folder = write_tables(
        tmp_path,
        track_listings=LISTINGS,
        catalogue_csv=catalogue_files,
        award_csv=award_file,
    )
    first_run, second_run = (
        batch.deliveries_to_warehouse(spark, folder, output.path).collect()
        for _ in range(2)
    )
    assert first_run == second_run and {row.state for row in first_run} == {"success"}

    quarantine_snapshots = [
        TableStore(output / "quarantine" / name).snapshot()
        for name in ("awards", "catalogue")
    ]
    reasons = sorted(
        row.reason
        for snapshot in quarantine_snapshots
        for row in snapshot.read("quarantined").collect()
    )
    assert reasons == [
        "genre not in the dictionary",
        "no popularity",
        "repeats award 1",
    ]
    verdicts = (
        TableStore(output / "merged_catalogue").snapshot().read("verdicts").collect()
    )
    assert {row.file_name: row.verdict for row in verdicts} == {
        "good.csv": "passed",
        "bad.csv": "rejected",
    }
