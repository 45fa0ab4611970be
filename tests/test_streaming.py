"""Tests that streaming jobs produce the same tables regardless of batch boundaries, restarts and replays."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from laurelink.plans import streams
from laurelink.sources.extracts import REQUIRED_LISTING_COLUMNS
from laurelink.sources.files import Folder
from laurelink.sources.store import TableStore
from laurelink.sources.tables import read_table
from laurelink.streaming import runner
from laurelink.streaming.awards import DailyCoverage, MatchAwards
from laurelink.streaming.listings import DedupeListings, MergeDeliveries, RawQualityGate
from tests.tables import arrow_table, award, make_delivered_lines, listing, write_tables


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes rows to a new Parquet file in the landing folder and returns the folder path."""
    folder = tmp_path / "landing"
    folder.mkdir()

    def write_landing_file(rows, first_id, table="track_listings"):
        pq.write_table(arrow_table(table, rows, first_id), tmp_path / "draft")
        (tmp_path / "draft").rename(folder / f"{first_id}.parquet")
        return str(folder)

    return write_landing_file


def inject_crash(job, after_commit):
    original_commit = job.commit_batch

    def crash(batch_df, batch_id):
        if after_commit:
            original_commit(batch_df, batch_id)
        else:
            job.apply(batch_df, job.store.begin())
        raise OSError("connection lost")

    job.commit_batch = crash
    return job


def _make_stream_case(spark, folder, job_class):
    """Return a job's static inputs, source table, row factory and a SQL expression that counts processed rows."""
    listings_df, rules_df = (
        read_table(spark, folder, name) for name in ("track_listings", "category_rules")
    )

    def make_delivery(size):
        return make_delivered_lines(
            f"{size}.csv",
            REQUIRED_LISTING_COLUMNS,
            [listing(f"{size} {n}", "Ash") for n in range(size)],
        )

    listing_source = ("track_listings", lambda size: [listing("a", "Ash")] * size)
    award_source = ("award_records", lambda size: [award("Ash")] * size)
    return {
        DedupeListings: ((), *listing_source, "if(count(*) = 1, max(copies), NULL)"),
        RawQualityGate: ((), *listing_source, "max(element_count)"),
        MatchAwards: ((listings_df, rules_df), *award_source, "count(*)"),
        DailyCoverage: (
            (listings_df,),
            *award_source,
            "if(count(*) = 1, max(matched_rows), NULL)",
        ),
        MergeDeliveries: (
            (listings_df,),
            "catalogue_csv",
            make_delivery,
            "count(*) - 1",
        ),
    }[job_class]


@pytest.mark.parametrize(
    "kind",
    [DedupeListings, RawQualityGate, MatchAwards, DailyCoverage, MergeDeliveries],
)
def test_writes_rows_exactly_once_across_crashes(spark, tmp_path, output, land, kind):
    folder = write_tables(tmp_path / "tables", track_listings=[listing("a", "Ash")])
    store = TableStore(output)
    static_inputs, source_table, make_rows, count_expr = _make_stream_case(
        spark, folder, kind
    )

    def read_stored_count():
        return store.snapshot().read(kind.table).selectExpr(count_expr).first()[0]

    kind(store, *static_inputs).drain(land(make_rows(1), 100, source_table))
    for after_commit, expected in ((False, 1), (True, 3)):
        with pytest.raises(StreamingQueryException, match="connection lost"):
            inject_crash(kind(store, *static_inputs), after_commit).drain(
                land(make_rows(2), 200, source_table)
            )
        assert read_stored_count() == expected
    kind(store, *static_inputs).drain(land(make_rows(4), 300, source_table))
    assert read_stored_count() == 7
    assert kind is not MergeDeliveries or store.snapshot().read("verdicts").count() == 3


def test_upsert_rewrites_only_affected_buckets(output, land, monkeypatch):
    job = DedupeListings(TableStore(output))

    def ingest_and_get_buckets(rows, first_id):
        job.drain(land(rows, first_id))
        return set(job.store.snapshot().tables["listings"].folders)

    before = ingest_and_get_buckets([listing(str(n), "Ash") for n in range(100)], 1000)
    after = ingest_and_get_buckets([listing("7", "Earlier")], 50)
    assert len(before) == len(after) == len(before & after) + 1 == runner.MIN_BUCKETS

    monkeypatch.setattr(runner, "BUCKET_BYTES", 2000)
    assert len(ingest_and_get_buckets([listing("7", "Earliest")], 1)) > len(before)
    rows_by_id = {
        row.track_id: row for row in job.store.snapshot().read("listings").collect()
    }
    assert len(rows_by_id) == job.result().count() == 100
    assert (
        rows_by_id["7"].source_row_index,
        rows_by_id["7"].artists,
        rows_by_id["7"].copies,
    ) == (1, "Earliest", 3)


def test_upsert_merges_only_incoming_keys(shuffling_spark, tmp_path):
    store = TableStore(Folder(shuffling_spark, str(tmp_path)))
    merged_row_counts = []
    counts_df = shuffling_spark.range(1000).selectExpr(
        "nullif(id, 0) AS id", "1L AS seen"
    )
    store.publish("counts", counts_df)

    def merge_counts(existing_df, incoming_df):
        merged_row_counts.append(existing_df.count())
        return (
            existing_df.union(incoming_df).groupBy("id").sum("seen").toDF("id", "seen")
        )

    for _ in range(2):
        transaction = store.begin()
        runner.upsert(
            transaction,
            "counts",
            counts_df.where("id IS NULL OR id < 20"),
            ["id"],
            merge_counts,
        )
        transaction.commit()
    expected = [(n or None, 3 if n < 20 else 1) for n in range(1000)]
    assert store.snapshot().read("counts").orderBy("id").collect() == expected
    assert max(merged_row_counts) < 100


def test_backfill_is_idempotent_and_new_files_load_incrementally(
    spark, tmp_path, output, land
):
    folder = write_tables(tmp_path / "tables", track_listings=[listing("a", "Ash")] * 9)
    for _ in range(2):
        assert (
            streams.stream_dedupe_listings(spark, folder, output.path).first().copies
            == 9
        )
    landing_dir = land([listing("a", "Ash")], 100)
    assert (
        streams.stream_dedupe_listings(spark, folder, output.path, landing_dir)
        .first()
        .copies
        == 10
    )


def test_running_stream_picks_up_new_files(output, land):
    job = DedupeListings(TableStore(output))
    query = job.start(land([listing("a", "Ash")], 1), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        land([listing("b", "Elm")], 2)
        deadline = time.monotonic() + 120
        while job.result().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2


def test_quality_tolerance_is_evaluated_cumulatively(spark, output, land):
    def run_duration_check(landing_dir):
        return (
            streams.stream_raw_gate(spark, "unused", output.path, landing_dir)
            .where("check_id = 'S4'")
            .first()
            .success
        )

    assert not run_duration_check(land([listing("a", "Ash", duration_ms=0)], 1))
    assert run_duration_check(land([listing("b", "Ash")] * 99, 10))


def test_records_validation_result_for_every_delivered_file(
    spark, data_dir, model, output
):
    streams.stream_merge_deliveries(spark, data_dir("awkward"), output.path)
    snapshot = TableStore(output / "streams" / "catalogue").snapshot()
    assert snapshot.properties["stream_batch"] > 0
    validation_results = sorted(row[:2] for row in snapshot.read("verdicts").collect())
    assert validation_results == sorted(
        row[:2] for row in model("awkward").gate_deliveries
    )
