"""Tests for retrying tasks and resuming runs. The outages are simulated and the password is a dummy value."""

from pathlib import Path

import pytest

from laurelink import batch as batch_module
from laurelink.analytics import export
from laurelink.journal import Journal, RetryPolicy
from laurelink.plans import batch
from laurelink.sources.store import TableStore
from laurelink.warehouse.load import Warehouse
from tests.tables import award, listing, write_tables
from tests.test_jobs import DOCUMENTED_COLUMNS

BATCH_ID = "daily/2027-01-08T00:00"


class SimulatedKill(BaseException):
    """Simulate a process kill, which prevents the failure from being recorded."""


def _make_failing_stub(error):
    def fail(*_, **__):
        raise error

    return fail


def _tries(spark, output, batch_id="manual"):
    attempts_df = batch.list_batch_tries(spark, output.path, batch_id)
    assert attempts_df.dtypes == DOCUMENTED_COLUMNS["list_batch_tries"]
    return attempts_df.collect()


def test_retry_backoff_doubles_from_one_minute_and_caps_at_ten():
    assert [RetryPolicy().waits(task) for task in ("load", "kpis", "transform")] == [
        [0, 60, 120],
        [0, 60],
        [0],
    ]
    assert RetryPolicy({"load": 7}).waits("load") == [0, 60, 120, 240, 480, 600, 600]


def test_unknown_run_error_includes_batch_id(spark, output):
    with pytest.raises(FileNotFoundError, match="nightly"):
        batch.resume_batch(spark, output.path, "nightly")


def test_two_applications_cannot_start_same_attempt(output):
    first_journal = Journal.start(output, "manual", {})
    second_journal = Journal.latest(output, "manual")
    first_journal.begin("load")
    with pytest.raises(FileExistsError):
        second_journal.begin("load")


def test_read_retries_with_backoff_without_persisting_credentials(
    spark, tmp_path, output, monkeypatch
):
    delays = []
    jdbc_url = "jdbc:example;password=made-up"
    monkeypatch.setattr(batch_module, "sleep", delays.append)
    monkeypatch.setattr(
        batch, "read_award_database", _make_failing_stub(OSError("connection refused"))
    )
    input_dir = write_tables(
        tmp_path / "tables", track_listings=[listing("a", "Ash", popularity=150)]
    )
    with pytest.raises(OSError, match="connection refused"):
        batch.run_batch(
            spark, input_dir, output.path, awards_jdbc_url=jdbc_url, retry=True
        )
    assert [delay for delay in delays if delay] == [60, 120]
    assert sorted(row[:3] for row in _tries(spark, output)) == [
        *[("read_awards", attempt, "failed") for attempt in (1, 2, 3)],
        ("read_catalogue", 1, "success"),
        ("validate_catalogue", 1, "failed"),
    ]
    assert not any(
        "made-up" in file.read_text() for file in Path(output.path).rglob("*.json")
    )
    with pytest.raises(ValueError, match="give its address again"):
        batch.resume_batch(spark, output.path, tries={"read_awards": 1})


def test_resumed_run_reuses_its_outputs_and_loads_at_most_once(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(
        export, "KPIS", {"kpi_awards_per_year": export.KPIS["kpi_awards_per_year"]}
    )
    input_dir = write_tables(
        tmp_path / "tables",
        track_listings=[listing("a", "Ash;Elm")],
        award_records=[award("Ash")],
    )
    warehouse_store = Warehouse(output / "warehouse")
    original_commit = Warehouse.commit

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "commit", _make_failing_stub(OSError("disk full")))
        batch.run_batch(spark, input_dir, output.path, BATCH_ID, keep_loads=1)
    assert set(warehouse_store.row_counts().values()) == {0}

    # Change the source and prepared tables before resuming the run.
    write_tables(tmp_path / "tables")
    prepared_store = TableStore(output / "prepared")
    prepared_store.publish("tracks", prepared_store.snapshot().read("tracks").limit(0))

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise SimulatedKill

    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(Warehouse, "commit", commit_then_crash)
        batch.resume_batch(spark, output.path, BATCH_ID)
    loaded_version = warehouse_store.version()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="quota"):
        patch.setattr(
            batch_module, "export_kpis", _make_failing_stub(OSError("quota exceeded"))
        )
        batch.resume_batch(spark, output.path, BATCH_ID, first_wait=0)
    for _ in range(2):
        result_df = batch.resume_batch(spark, output.path, BATCH_ID)
        assert {row.state for row in result_df.collect()} == {"success"}
    assert result_df.dtypes == DOCUMENTED_COLUMNS["resume_batch"]

    counts = warehouse_store.row_counts()
    assert (
        warehouse_store.version(),
        counts["fact_track_artist"],
        counts["batch_log"],
    ) == (loaded_version, 2, 1)
    assert len((warehouse_store.root / "data").names()) == 1
    attempts = _tries(spark, output, BATCH_ID)
    assert [row.state for row in attempts[:6]] == ["success"] * 6
    assert [(row.task, row.number, row.state, row.error) for row in attempts[6:]] == [
        ("load", 1, "failed", "disk full"),
        ("load", 2, "unfinished", None),
        ("load", 3, "success", None),
        ("kpis", 1, "failed", "quota exceeded"),
        ("kpis", 2, "failed", "quota exceeded"),
        ("kpis", 3, "success", None),
    ]
