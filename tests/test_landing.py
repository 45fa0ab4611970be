"""Tests for ingesting raw catalogue files from a nested landing directory. All file defects are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from laurelink.errors import SourceContractError
from laurelink.plans import extracts, streams
from laurelink.sources.catalogue_files import read_catalogue_csv
from laurelink.sources.extracts import (
    CATALOGUE_EXTRACT_COLUMNS,
    REQUIRED_LISTING_COLUMNS,
)
from laurelink.sources.store import TableStore
from laurelink.sources.tables import read_table
from laurelink.streaming.landing import IngestCatalogueFiles, MergeCatalogueFiles
from tests.compare import assert_same_rows, collect_rows
from tests.model.basics import groups
from tests.tables import csv_record, listing
from tests.test_streaming import inject_crash

ALL_MISSING_COLUMNS = sorted(REQUIRED_LISTING_COLUMNS)
SWAPPED_HEADER = [
    {"energy": "valence", "valence": "energy"}.get(name, name)
    for name in REQUIRED_LISTING_COLUMNS
]


def make_catalogue_csv(rows, header=REQUIRED_LISTING_COLUMNS, line_ending="\n"):
    records = [
        row if isinstance(row, str) else csv_record([row[name] for name in header])
        for row in rows
    ]
    return "".join(record + line_ending for record in [csv_record(header), *records])


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(folder, name, text, mtime=None):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())
    if mtime is not None:
        os.utime(folder / name, (mtime, mtime))


@pytest.mark.parametrize("pattern", ["", "/f*/tracks.csv"])
def test_files_with_same_basename_keep_separate_headers_and_line_numbers(
    spark, landing, pattern
):
    write_landing_file(
        landing,
        "f1/tracks.csv",
        make_catalogue_csv([listing("a", "Ash", energy=0.1, valence=0.9)]),
    )
    write_landing_file(
        landing,
        "f2/tracks.csv",
        make_catalogue_csv(
            [listing("b", "Elm", energy=0.2, valence=0.8)], SWAPPED_HEADER
        ),
    )
    extract_df = extracts.extract_catalogue(
        spark, "unused", files_dir=f"{landing}{pattern}"
    )
    assert sorted(
        extract_df.select(
            "file_name", "line_no", "source_row_index", "energy", "valence"
        ).collect()
    ) == [
        ("f1/tracks.csv", 1, 0, 0.1, 0.9),
        ("f2/tracks.csv", 1, 0, 0.2, 0.8),
    ]


def test_empty_file_is_rejected_and_reported_by_name(spark, landing):
    for name, text in {
        "day 1/empty.csv": "",
        "blank.csv": "\n\r\n",
        "good.csv": make_catalogue_csv([]),
    }.items():
        write_landing_file(landing, name, text)
    contracts_df = extracts.check_file_contracts(spark, "unused", str(landing))
    assert sorted(
        contracts_df.select(
            "file_name", "accepted", "missing_columns", "records"
        ).collect()
    ) == [
        ("blank.csv", False, ALL_MISSING_COLUMNS, 0),
        ("day 1/empty.csv", False, ALL_MISSING_COLUMNS, 0),
        ("good.csv", True, [], 0),
    ]
    verdicts = extracts.check_award_files(
        spark, "unused", str(landing / "day 1")
    ).collect()
    assert verdicts == [("empty.csv", 0, "no readable header")]
    with pytest.raises(
        SourceContractError,
        match=f"empty.csv lacks the required columns {', '.join(ALL_MISSING_COLUMNS)}",
    ):
        read_catalogue_csv(spark, str(landing / "day 1" / "empty.csv"))


def test_missing_directory_error_includes_path(spark, landing):
    with pytest.raises(SourceContractError, match="nowhere"):
        streams.ingest_catalogue_files(spark, str(landing / "nowhere"))
    with pytest.raises(SourceContractError, match="nowhere"):
        extracts.cut_csv_files(spark, f"{landing}/nowhere*/tracks.csv")


def test_files_are_ingested_exactly_once_across_crashes(spark, landing, output):
    store = TableStore(output)
    special_char_name = "day=2/a+b %41 [é]{1}.csv"
    files = {
        "day=1/tracks.csv": make_catalogue_csv(
            [listing("a", "Ash", track_name="two\nlines"), "", listing("a", "Ash")]
        ),
        "day=2/tracks.csv": make_catalogue_csv(
            [listing("b", "Elm", energy=0.2)], SWAPPED_HEADER, "\r\n"
        ),
        special_char_name: make_catalogue_csv(
            [listing("c", "Oak", popularity=150), 'x,12" Mix']
        ),
        "day=2/empty.csv": "",
        "day=2/_uploading.csv": "half a hea",
        "day=3/empty.csv": "",
    }

    def read_verdicts():
        return sorted(row[:2] for row in store.snapshot().read("verdicts").collect())

    def write_day_files(day, mtime=None):
        for name in files:
            if name.startswith(f"day={day}"):
                write_landing_file(landing, name, files[name], mtime)

    write_day_files(1)
    IngestCatalogueFiles(store).drain(str(landing))
    # These files are years older than the first one, but must not be skipped as late data.
    write_day_files(2, mtime=1_000_000_000)
    for after_commit, expected_verdict_count in ((False, 1), (True, 4)):
        with pytest.raises(StreamingQueryException, match="connection lost"):
            inject_crash(IngestCatalogueFiles(store), after_commit).drain(str(landing))
        assert len(read_verdicts()) == expected_verdict_count
    write_day_files(3)
    result_df = IngestCatalogueFiles(store).drain(str(landing))

    actual_df = result_df.select(
        "file_name",
        "line_no",
        "verdict",
        "bad_records",
        "source_row_index",
        "track_name",
        "energy",
    )
    assert sorted(actual_df.collect()) == [
        ("day=1/tracks.csv", 1, "warned", 1, 0, "two\nlines", 0.5),
        ("day=1/tracks.csv", 3, "warned", 1, 2, "Song a", 0.5),
        (special_char_name, 0, "blocked", 1, None, None, None),
        ("day=2/empty.csv", 0, "rejected", None, None, None, None),
        ("day=2/tracks.csv", 1, "passed", 0, 0, "Song b", 0.2),
        ("day=3/empty.csv", 0, "rejected", None, None, None, None),
    ]
    snapshot = store.snapshot()
    assert snapshot.read("catalogue").columns == [
        "file_name",
        "line_no",
        *CATALOGUE_EXTRACT_COLUMNS,
    ]
    assert sorted(snapshot.read("unreadable_records").collect()) == [
        ("day=1/tracks.csv", 2, "wrong field count", ""),
        (special_char_name, 2, "broken quoting", 'x,12" Mix'),
    ]
    assert {name: (landing / name).read_bytes().decode() for name in files} == files
    with pytest.raises(ValueError, match="paths below"):
        IngestCatalogueFiles(store).drain(str(landing / "day=1"))


def test_out_of_order_file_merge_matches_reference_after_crash(
    spark, data_dir, model, landing, output
):
    input_dir = data_dir("sf0.001")
    reference = model("sf0.001")
    files = groups(
        sorted(reference.table("catalogue_csv"), key=lambda line: line["line_no"]),
        "file_name",
    )
    newest_first = sorted(
        files, key=lambda name: files[name][0]["received_at"], reverse=True
    )

    def write_files(names):
        for name in names:
            text = "".join(line["line_text"] + "\n" for line in files[name])
            write_landing_file(
                landing, name, text, files[name][0]["received_at"].timestamp()
            )

    write_files(newest_first[::2])
    store = TableStore(output / "streams" / "catalogue")
    with pytest.raises(StreamingQueryException, match="connection lost"):
        inject_crash(
            MergeCatalogueFiles(store, read_table(spark, input_dir, "track_listings")),
            True,
        ).drain(str(landing))
    write_files(newest_first[1::2])
    merged_df = streams.stream_merge_deliveries(
        spark, input_dir, output.path, files_dir=str(landing), keep_versions=1
    )
    assert_same_rows(collect_rows(merged_df), reference.stream_merge_deliveries)
    verdicts_df = store.snapshot().read("verdicts").drop("missing_columns", "checks")
    assert_same_rows(collect_rows(verdicts_df), reference.gate_deliveries)
    on_disk_df = spark.read.parquet(
        f"{store.root.path}/data/*/catalogue", recursiveFileLookup=True
    )
    assert on_disk_df.count() == len(reference.stream_merge_deliveries)
