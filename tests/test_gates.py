"""Tests for data quality thresholds, the severity policy and the CLI."""

import pytest

from laurelink import cli
from laurelink.errors import QualityGateError
from laurelink.plans.quality import gate_verdicts
from laurelink.quality import gates, rules
from laurelink.quality.checks import Between, InSet, NotNull, Unique, evaluate_checks
from laurelink.sources.tables import read_table
from tests.tables import award, listing, write_tables


def test_all_checks_are_defined_with_unique_ids_and_metadata():
    checks = [
        *rules.raw_catalogue(),
        *rules.raw_awards(),
        *rules.prepared_tracks(),
        *rules.prepared_awards(),
        *rules.prepared_bridge(),
        *rules.integration_metrics(),
    ]
    assert len({check.check_id for check in checks}) == len(checks) == 45
    assert all(check.affects and check.rule for check in checks)


def test_check_passes_at_exact_threshold(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS one_null",
        "if(id < 2, NULL, id) AS two_nulls",
        "id % 999 AS key",
    )
    checks = [
        NotNull("at", "one_null", required_pct=99.9),
        NotNull("under", "two_nulls", required_pct=99.9),
        Between("nulls_skipped", "two_nulls", 2, None),
        InSet("no_rows", "key", [], where="key < 0"),
        Unique("both_copies", ["key"]),
    ]
    assert {
        row.check_id: row[2:5] + row[6:]
        for row in evaluate_checks(df, checks).collect()
    } == {
        "at": (1000, 0, 1, True),
        "under": (1000, 0, 2, False),
        "nulls_skipped": (1000, 2, 0, True),
        "no_rows": (0, 0, 0, True),
        "both_copies": (1000, 0, 2, False),
    }


def test_gate_allows_warnings_and_blocks_on_extra_column(spark, tmp_path, output):
    listings_df = read_table(
        spark,
        write_tables(
            tmp_path, track_listings=[listing("a", "Ash", duration_ms=900_000)]
        ),
        "track_listings",
    )
    warning_result = gates.raw_catalogue(listings_df).run(output)
    assert (warning_result.max_severity, warning_result.blocked) == ("warning", False)
    gates.enforce_gate_results([warning_result])
    with pytest.raises(QualityGateError, match="S7"):
        gates.enforce_gate_results(
            [
                warning_result,
                gates.raw_catalogue(listings_df.selectExpr("*", "1 AS surplus")).run(
                    output
                ),
            ]
        )


def test_gate_report_includes_duplicate_keys(spark, output):
    bridge_df = spark.range(3).selectExpr(
        "id AS source_row_number",
        "1 AS artist_position",
        "'k' AS award_bk",
        "'ash' AS artist_key",
    )
    gates.prepared_bridge(bridge_df).run(output)
    sample = output.latest_report("prepared_bridge")["checks"][0]["unexpected_sample"]
    assert sample == [{"award_bk": "k", "artist_key": "ash", "count": 3}]


def test_unknown_stage_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown stage polishing"):
        gate_verdicts(spark, "unused", stages=["polishing"])


@pytest.mark.usefixtures("spark")
def test_cli_enforces_selected_gate(tmp_path, output, capsys):
    folder = write_tables(tmp_path / "tables", award_records=[award("Ash", year=1900)])
    command = [
        "gate_verdicts",
        "--data-dir",
        folder,
        "--output-dir",
        output.path,
        "--stages",
        '["raw_awards"]',
    ]
    assert cli.main(command) == 0
    assert "G1_range" in capsys.readouterr().out
    assert cli.main([*command, "--enforce"]) == 1
    assert (output / "evidence").names() == ["raw_awards"]
    assert len((output / "evidence" / "raw_awards").names()) == 2
    assert cli.main(["run_batch", "--data-dir", folder]) == 1


def test_cli_saves_result_as_parquet(spark, data_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "recent_batches",
                "--data-dir",
                data_dir("awkward"),
                "--size",
                "2",
                "--save",
                result_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(result_path).count() == 2
