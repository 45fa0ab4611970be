"""Tests for retention cleanup: which data is deleted, retained or only reported."""

import shutil
from pathlib import Path

import pytest

from laurelink.plans import warehouse
from laurelink.sources.files import Folder
from laurelink.sources.retention import RetentionPolicy
from laurelink.sources.store import ChangeFolder, TableStore
from laurelink.warehouse.load import Warehouse
from tests.tables import award, batch, listing, write_tables
from tests.test_jobs import DOCUMENTED_COLUMNS


def _folder_states(store, policy):
    return [
        (Path(entry.folder).name.split("-")[-1], entry.state)
        for entry in policy.holdings(store)
    ]


def test_cleanup_deletes_only_replaced_and_abandoned_data(spark, output):
    store = TableStore(output)
    policy = RetentionPolicy(2)
    initial_txn = store.begin()
    initial_txn.replace_all({"a": spark.range(1), "b": spark.range(5)})
    initial_txn.commit()
    store.begin().replace("a", spark.range(9))
    store.publish("a", spark.range(2))
    store.publish("a", spark.range(3))
    open_txn = store.begin()
    open_txn.replace("a", spark.range(4))
    (output / "data" / "notes").write_bytes("read me", b"put here by someone else")

    retained = [
        ("b", "kept"),
        ("a", "kept"),
        ("a", "kept"),
        ("3", "running"),
        ("notes", "foreign"),
    ]
    assert sorted(_folder_states(store, policy)) == sorted(
        [("a", "replaced"), ("1", "abandoned"), *retained]
    )
    for _ in range(2):
        policy.free(TableStore(output))
        assert _folder_states(store, policy) == retained
    open_txn.commit()
    counts = [
        [store.snapshot(version).read(name).count() for name in "ab"]
        for version in (2, 3, 4)
    ]
    assert counts == [[2, 5], [3, 5], [4, 5]]


def test_interrupted_cleanup_preserves_current_data_and_can_be_retried(
    spark, output, monkeypatch
):
    store = TableStore(output)
    original_remove = ChangeFolder.remove
    for row_count in (1, 2, 3):
        store.publish("a", spark.range(row_count))

    def remove_then_fail(folder):
        original_remove(folder)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ChangeFolder, "remove", remove_then_fail)
        RetentionPolicy(1).free(store)
    assert (len((output / "data").names()), store.snapshot().read("a").count()) == (
        2,
        3,
    )
    RetentionPolicy(1).free(store)
    assert (len((output / "data").names()), store.snapshot().read("a").count()) == (
        1,
        3,
    )


def test_data_from_another_application_is_reported_but_not_deleted(
    spark, output, tmp_path
):
    for row_count in (1, 2):
        TableStore(output).publish("a", spark.range(row_count))
    copied_store = TableStore(
        Folder(spark, shutil.copytree(output.path, tmp_path / "inherited"))
    )
    RetentionPolicy(1).free(copied_store)
    assert _folder_states(copied_store, RetentionPolicy(1)) == [
        ("a", "replaced"),
        ("a", "kept"),
    ]
    assert copied_store.snapshot(1).read("a").count() == 1


def test_cleanup_rejects_retaining_zero_loads(spark, tmp_path):
    with pytest.raises(ValueError, match="at least"):
        warehouse.clean_warehouse(spark, str(tmp_path), keep_loads=0)


def test_warehouse_retention_counts_loads_and_preserves_batch_log(
    spark, tmp_path, output
):
    tables = {"track_listings": [listing("a", "Ash")], "award_records": [award("Ash")]}
    input_dir = write_tables(
        tmp_path / "tables", **tables, load_attempts=[batch("reported", 1)]
    )
    warehouse_store = warehouse.open_warehouse(spark, input_dir, output)
    star = warehouse.scratch_star(spark, input_dir)
    for batch_id in ("first", "second", "third"):
        warehouse_store.load(star, batch_id, {})
    warehouse.upsert_batch_log(spark, input_dir, output.path)
    pending_load = warehouse_store.write(star, "fourth")

    report_df = warehouse.clean_warehouse(
        spark, warehouse_store.root.path, keep_loads=2
    )
    assert report_df.dtypes == DOCUMENTED_COLUMNS["clean_warehouse"]
    filtered_df = report_df.where(
        "endswith(folder, 'fact_award') OR state = 'running'"
    ).where("size_bytes > 0")
    actual = filtered_df.select("state", "freed").collect()
    assert actual == [
        ("replaced", True),
        ("kept", False),
        ("kept", False),
        ("running", False),
    ]

    warehouse_store.commit(pending_load, {})
    warehouse.load_star_schema(spark, input_dir, output.path, "fifth", keep_loads=1)
    assert len((warehouse_store.root / "data").names()) == 1
    counts = Warehouse(warehouse_store.root).row_counts()
    assert (counts["fact_award"], counts["batch_log"]) == (1, 6)
