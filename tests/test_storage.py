"""Tests for the table store, scratch storage, and the file and database readers."""

import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from laurelink.errors import SourceContractError
from laurelink.plans import catalogue, extracts, warehouse
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.catalogue_files import read_catalogue_csv
from laurelink.sources.extracts import (
    REQUIRED_LISTING_COLUMNS,
    award_extract,
    read_award_database,
)
from laurelink.sources.retention import RetentionPolicy
from laurelink.sources.scratch import scratch_scope, shared_checkpoint_folder, stage
from laurelink.sources.store import ConcurrentCommitError, TableStore
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.model.basics import nulls_last_key
from tests.tables import csv_record, listing


def _local_path(uri):
    return Path(uri.removeprefix("file:"))


def _unretained_folders(store):
    return [
        entry[:2]
        for entry in RetentionPolicy(1).holdings(store)
        if entry.state != "kept"
    ]


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, output):
    store = TableStore(output)
    store.publish("kept", spark.range(1))
    store.publish("a", spark.range(2))
    old_snapshot = store.snapshot()
    transaction = store.begin()
    transaction.replace_all({"a": spark.range(3), "b": spark.range(4)})
    assert store.snapshot().tables == old_snapshot.tables

    transaction.commit()
    assert {
        name: store.snapshot().read(name).count() for name in ("kept", "a", "b")
    } == {"kept": 1, "a": 3, "b": 4}
    assert old_snapshot.read("a").count() == 2
    assert _unretained_folders(store) == [
        ((output / old_snapshot.properties["change"] / "a").path, "replaced")
    ]


def test_rejects_conflicting_concurrent_commit(spark, output):
    store = TableStore(output)
    stale_transaction = store.begin()
    stale_transaction.replace("a", spark.range(9))
    store.publish("a", spark.range(2))
    with pytest.raises(ConcurrentCommitError):
        stale_transaction.commit()
    assert store.snapshot().read("a").count() == 2
    assert _unretained_folders(store) == [(stale_transaction.folder.path, "abandoned")]


def test_scratch_scope_removes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, lambda: stage(spark.range(3)))[
            0
        ].inputFiles()
    assert not any(_local_path(file).exists() for file in scoped_files)
    assert unscoped_df.count() == 3
    assert _local_path(unscoped_df.inputFiles()[0]).is_relative_to(
        _local_path(shared_checkpoint_folder(spark).path)
    )


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_checkpoint_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert shared_checkpoint_folder(cluster_session).path == "hdfs:///shared/laurelink"


def test_csv_round_trip_preserves_special_characters(spark, output):
    rng, tokens = random.Random(1), [*'",\n\r\\ a#\t\x00\ufeff', "\r\n", "null"]
    rows = [
        (
            n,
            *[
                "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None
                for _ in range(2)
            ],
        )
        for n in range(5000)
    ]
    stored_df = TableStore(output).publish(
        "texts", create_literal_df(spark, rows, "n int, a string, b string"), "csv"
    )
    assert sorted(stored_df.collect()) == rows


@pytest.mark.parametrize("index", ["", "Unnamed: 0", "source_row_index", None])
def test_catalogue_csv_preserves_values_and_row_order(spark, tmp_path, index):
    rows = [
        listing("a", "N/A", track_name=' say "x",\ny\\'),
        listing("b", None, popularity=150),
        listing("c", "NULL"),
    ]
    header = [
        *([] if index is None else [index]),
        "label.code",
        *reversed(REQUIRED_LISTING_COLUMNS),
    ]
    lines = [
        header,
        *[
            [(row | {index: 10 * i}).get(name) for name in header]
            for i, row in enumerate(rows)
        ],
    ]
    (tmp_path / "catalogue.csv").write_text(
        "".join(csv_record(line) + "\n" for line in lines)
    )

    expected = [
        row | {"source_row_index": i * (1 if index is None else 10)}
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_rows(read_catalogue_csv(spark, str(tmp_path / "catalogue.csv"))),
        expected,
    )


def test_award_import_from_files_matches_import_from_table(
    spark, data_dir, model, tmp_path
):
    for line in sorted(
        model("sf0.001").table("award_csv"), key=lambda line: line["line_no"]
    ):
        with open(tmp_path / line["file_name"], "ab") as file:
            file.write(line["line_text"].encode() + b"\n")
    imported_df = extracts.import_award_source(
        spark, data_dir("empty"), files_dir=str(tmp_path)
    )
    assert_same_rows(collect_rows(imported_df), model("sf0.001").import_award_source)


def test_contract_error_lists_all_missing_columns(spark, data_dir, tmp_path):
    with pytest.raises(SourceContractError, match="nominee, year"):
        award_extract(
            read_table(spark, data_dir("awkward"), "award_records").drop(
                "year", "nominee", "img"
            )
        )
    (tmp_path / "short.csv").write_text(",".join(REQUIRED_LISTING_COLUMNS[2:]) + "\n")
    with pytest.raises(SourceContractError, match="artists, track_id"):
        read_catalogue_csv(spark, str(tmp_path / "short.csv"))


def test_rejects_catalogue_with_malformed_record(spark, tmp_path):
    (tmp_path / "catalogue.csv").write_text(
        ",".join(REQUIRED_LISTING_COLUMNS) + "\ntoo,short\n"
    )
    with pytest.raises(SourceContractError, match="line 1 .* wrong field count"):
        read_catalogue_csv(spark, str(tmp_path / "catalogue.csv"))


def test_award_extract_enforces_contract_types(spark, data_dir):
    awards_df = read_table(spark, data_dir("awkward"), "award_records")
    assert award_extract(
        awards_df.withColumn("year", awards_df.year.cast("smallint"))
    ).dtypes[0] == ("year", "int")
    with pytest.raises(SourceContractError, match="wrong type.*year"):
        award_extract(awards_df.withColumn("year", awards_df.title))


def test_jdbc_read_is_partitioned_by_key_range():
    session = MagicMock()
    session.read.jdbc.return_value.first.return_value = (5, 900)
    read_award_database(session, "jdbc:example", connections=4)
    session.read.jdbc.assert_called_with(
        "jdbc:example", "award_records", "source_row_number", 5, 901, 4, properties={}
    )


def test_award_extract_is_sorted_across_files(shuffling_spark, data_dir, output):
    extract_df = extracts.extract_awards(
        shuffling_spark, data_dir("awkward"), output.path
    )
    indexed_df = extract_df.selectExpr(
        "_metadata.file_name",
        "monotonically_increasing_id()",
        "year",
        "category",
        "nominee",
    )
    sort_keys = [nulls_last_key(*row[2:]) for row in sorted(indexed_df.collect())]
    assert len(extract_df.inputFiles()) > 1
    assert sort_keys == sorted(sort_keys)


def test_repeated_import_overwrites_table_and_reconciles(spark, data_dir, output):
    for _ in range(2):
        extracts.import_award_source(spark, data_dir("awkward"), output.path)
    snapshot = TableStore(output / "award_source").snapshot()
    assert snapshot.read("awards").count() == 12
    report = snapshot.report("reconciliation.json")
    assert (
        report["rows_stored"],
        report["records_accepted"],
        report["files_rejected"],
    ) == (12, 12, 10)
    assert (report["first_year"], report["last_year"], report["winner_values"]) == (
        1958,
        2100,
        [False, True],
    )


def test_catalogue_extract_accounts_for_every_record(spark, data_dir, model, output):
    valid_count = extracts.extract_catalogue(
        spark, data_dir("awkward"), output.path
    ).count()
    snapshot = TableStore(output / "delivered_catalogue").snapshot()
    rejected_files = {
        row.file_name: row for row in snapshot.read("refused_files").collect()
    }
    rejected_count = snapshot.read("unreadable_records").count() + sum(
        row.records for row in rejected_files.values()
    )
    assert valid_count + rejected_count == sum(
        row[-1] for row in model("awkward").check_file_contracts
    )
    assert rejected_files["short.csv"].missing_columns == ["artists", "track_id"]


def test_deduplication_reports_dropped_row_counts(spark, data_dir, output):
    catalogue.dedupe_listings(spark, data_dir("awkward"), output.path)
    report = output.latest_report("dropped_listings")
    assert (report["dropped_missing_artist"], report["dropped_duplicate_grain"]) == (
        2,
        61,
    )


def test_batch_log_upsert_is_idempotent(spark, data_dir, output):
    first, second = (
        collect_rows(
            warehouse.upsert_batch_log(spark, data_dir("awkward"), output.path).drop(
                "outcome"
            )
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)
