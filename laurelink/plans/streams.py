"""Streaming jobs that process all available input and then stop.

A job incrementally ingests the Parquet files in ``landing_dir``, or the raw CSV files in ``files_dir``,
that have arrived since its last run with the same ``output_dir``. If neither is set, it backfills
from the stored table. Setting ``keep_versions`` cleans up table versions superseded by its micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from laurelink.integration.matching import AWARD_ID
from laurelink.integration.tracks import LISTING_GRAIN, LISTING_ID
from laurelink.sources.scratch import output_folder
from laurelink.sources.store import TableStore
from laurelink.sources.tables import read_table
from laurelink.streaming.awards import DailyCoverage, MatchAwards
from laurelink.streaming.landing import IngestCatalogueFiles, MergeCatalogueFiles
from laurelink.streaming.listings import DedupeListings, MergeDeliveries, RawQualityGate
from laurelink.streaming.runner import StreamJob


def _store(spark: SparkSession, output_dir: str | None, stream_name: str) -> TableStore:
    return TableStore(output_folder(spark, output_dir) / "streams" / stream_name)


def _run_stream_job(
    job: StreamJob,
    landing_dir: str | None,
    data_dir: str,
    table_name: str,
    split_column: str,
) -> DataFrame:
    return (
        job.drain(landing_dir)
        if landing_dir
        else job.backfill(read_table(job.spark, data_dir, table_name), split_column)
    )


def stream_dedupe_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Incrementally deduplicate raw listings, which may arrive out of order."""
    job = DedupeListings(_store(spark, output_dir, "listings")).keeping(keep_versions)
    return _run_stream_job(
        job, landing_dir, data_dir, "track_listings", LISTING_ID
    ).select(
        LISTING_ID, *LISTING_GRAIN, "artists", "track_name", "popularity", "copies"
    )


def stream_raw_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update the raw catalogue quality check results over all listings ingested so far."""
    return _run_stream_job(
        RawQualityGate(_store(spark, output_dir, "raw_gate")),
        landing_dir,
        data_dir,
        "track_listings",
        LISTING_ID,
    )


def stream_match_awards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Match incoming awards against the static catalogue and append them to a table."""
    static_dfs = [
        read_table(spark, data_dir, name)
        for name in ("track_listings", "category_rules")
    ]
    job = MatchAwards(_store(spark, output_dir, "matched_awards"), *static_dfs)
    return _run_stream_job(job, landing_dir, data_dir, "award_records", AWARD_ID)


def stream_daily_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Aggregate award volume and match rate by update date, assigning late-arriving records by event time."""
    job = DailyCoverage(
        _store(spark, output_dir, "daily_coverage"),
        read_table(spark, data_dir, "track_listings"),
    )
    return _run_stream_job(
        job.keeping(keep_versions), landing_dir, data_dir, "award_records", AWARD_ID
    )


def stream_merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_dir: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Validate incoming catalogue files and upsert those that pass into the existing catalogue."""
    if landing_dir and files_dir:
        raise ValueError("name either a folder of Parquet files or one of CSV files")
    job_class = MergeCatalogueFiles if files_dir else MergeDeliveries
    job = job_class(
        _store(spark, output_dir, "catalogue"),
        read_table(spark, data_dir, "track_listings"),
    )
    return _run_stream_job(
        job.keeping(keep_versions),
        files_dir or landing_dir,
        data_dir,
        "catalogue_csv",
        "file_name",
    ).select(
        *LISTING_GRAIN,
        "artists",
        "album_name",
        "track_name",
        "popularity",
        "duration_ms",
        "file_name",
        "outcome",
    )


def ingest_catalogue_files(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively ingest new catalogue files from ``files_dir`` into the raw extract, each exactly once.

    A validation result is stored by path for every file, including empty ones. Returns all records ingested
    so far with their file's validation result, plus one row for each file that produced no records.
    """
    job = IngestCatalogueFiles(_store(spark, output_dir, "raw_catalogue"))
    return job.drain(files_dir, files_per_batch).selectExpr(
        *(
            "file_name AS path",
            "line_no",
            "verdict",
            "missing_columns",
            "bad_records",
            LISTING_ID,
            "track_id",
        ),
        *(
            "artists",
            "album_name",
            "track_name",
            "track_genre",
            "popularity",
            "energy",
            "valence",
        ),
    )
