"""Tests that pipeline steps, from sources to reports, shuffle and write only the rows and columns they need."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from laurelink.analytics import popularity, reconciliation, winners
from laurelink.analytics.mart import StarMart
from laurelink.batch import Batch, BatchInputs, BatchOptions
from laurelink.integration.prepared import AUDIO_INPUT_COLUMNS, Integration
from laurelink.operators.lookup import lookup_by_id
from laurelink.plans import linking, warehouse
from laurelink.quality import checks
from laurelink.session import create_literal_df
from laurelink.sources.files import Folder
from laurelink.sources.tables import Sources, read_table
from laurelink.warehouse.constraints import star_violations
from laurelink.warehouse.load import Warehouse
from laurelink.warehouse.star import StarBuilder
from tests.shuffles import collect_with_shuffle_count, written_tables
from tests.tables import award, listing, write_tables

BANDS, WINNERS = 3000, 40


@pytest.fixture(scope="module")
def session(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    # High enough to broadcast the single-row genre table, but not the artist table.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    return session


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables with one song per band and an award for each of the first `WINNERS` songs."""
    return write_tables(
        tmp_path_factory.mktemp("bands"),
        track_listings=[listing(str(n), f"Band {n:04d}") for n in range(BANDS)],
        award_records=[
            award(f"Band {n:04d}", nominee=f"Song {n}") for n in range(WINNERS)
        ],
    )


@pytest.fixture(scope="module")
def integration(shuffling_spark, folder):
    return Integration(Sources.read(shuffling_spark, folder), AUDIO_INPUT_COLUMNS)


@pytest.fixture(scope="module")
def prepared(integration):
    return integration.prepare()


@pytest.fixture(scope="module")
def star(prepared):
    return StarBuilder(prepared).star().staged()


def test_catalogue_enrichment_does_not_shuffle_awards(integration):
    with written_tables() as written_dfs:
        rows, shuffled_rows = collect_with_shuffle_count(integration.awards, "workers")
    assert [(row.track_count, row.is_song_confirmed) for row in rows] == [
        (1, 1)
    ] * WINNERS
    assert shuffled_rows == 0
    assert all(df.count() < BANDS / 10 for df in written_dfs)


@pytest.mark.parametrize("ids", [(1, 2, 3, 4), (1, 1, 2, 2), (None, 1, 2, 3)])
def test_lookup_by_id_handles_unique_duplicate_and_null_ids(shuffling_spark, ids):
    keys = ("ash", "elm", "oak", None)
    input_df = create_literal_df(
        shuffling_spark, zip(ids, keys, strict=True), "id bigint, name string"
    )
    lookup_df = create_literal_df(
        shuffling_spark,
        [("ash", 1, None), ("elm", 2, 3)],
        "name string, low int, high int",
    )
    actual = (
        lookup_by_id(input_df, {"name": lookup_df}, "id")
        .select("id", "name", "low", "high")
        .collect()
    )
    assert Counter(actual) == Counter(
        zip(ids, keys, (1, 2, None, None), (None, 3, None, None), strict=True)
    )


def test_surrogate_key_lookup_does_not_shuffle_award_facts(prepared):
    rows, shuffled_rows = collect_with_shuffle_count(
        StarBuilder(prepared).fact_award, "workers"
    )
    keys = sorted((row.artist_sk, row.category_sk, row.nominee) for row in rows)
    assert keys == [(n + 1, 1, f"Song {n}") for n in range(WINNERS)]
    assert shuffled_rows == 0


def test_batch_reads_bucketed_awards_without_shuffle(shuffling_spark, folder, tmp_path):
    output = Folder(shuffling_spark, str(tmp_path))
    inputs = BatchInputs.of(Sources.read(shuffling_spark, folder))
    batch = Batch(
        inputs, Warehouse(output / "warehouse"), output, BatchOptions(skip_load=True)
    )
    batch.run()
    rows, shuffled_rows = collect_with_shuffle_count(batch.star().fact_award, "workers")
    assert sorted((row.artist_sk, row.nominee) for row in rows) == [
        (n + 1, f"Song {n}") for n in range(WINNERS)
    ]
    assert shuffled_rows == 0


def test_foreign_key_checks_do_not_shuffle_awards(star):
    invalid_artist_sk = F.expr(
        "CASE artist_sk WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE artist_sk END"
    )
    invalid_star = replace(
        star,
        fact_award=star.fact_award.withColumn("artist_sk", invalid_artist_sk),
        dim_award_category=star.dim_award_category.withColumn("category", F.lit("")),
    )
    rows, shuffled_rows = collect_with_shuffle_count(
        star_violations(invalid_star), "winner_flag"
    )
    expected_violations = [
        ("award_artist_reference", WINNERS, 1),
        ("award_category_filled", WINNERS, WINNERS),
    ]
    assert sorted(row for row in rows if row.violations) == expected_violations
    assert (len(rows), shuffled_rows) == (14, 0)


def test_match_index_is_pruned_to_credited_names(shuffling_spark, folder):
    with written_tables() as written_dfs:
        linked_df = Integration(
            Sources.read(shuffling_spark, folder), AUDIO_INPUT_COLUMNS
        ).linked_awards
    assert sorted(row.matched_keys for row in linked_df.collect()) == [
        [f"band {n:04d}"] for n in range(WINNERS)
    ]
    (index_df,) = [
        df for df in written_dfs if df.columns == ["match_key", "artist_key"]
    ]
    assert index_df.count() < BANDS / 10


def test_artist_names_are_joined_before_cohort_expansion(star):
    rows, shuffled_rows = collect_with_shuffle_count(
        popularity.by_artist(StarMart(star)), "basis"
    )
    assert sorted(row.display_name for row in rows) == [
        f"Band {n // 4:04d}" for n in range(4 * BANDS)
    ]
    assert sum(row.is_recognized for row in rows) == 4 * WINNERS
    assert shuffled_rows == 0


def test_reconciliation_shuffles_only_candidate_duplicate_songs(
    star, folder, monkeypatch
):
    tracks_df = star.fact_track_artist
    invalid_star = replace(
        star,
        fact_track_artist=tracks_df.union(tracks_df.where("track_id IN ('7', '8')")),
    )
    shuffled_row_counts = []

    def spy_first(df):
        rows, shuffled_rows = collect_with_shuffle_count(df, "song_key")
        shuffled_row_counts.append(shuffled_rows)
        return rows[0]

    monkeypatch.setattr(type(tracks_df), "first", spy_first)
    metrics = reconciliation.measure(
        invalid_star, read_table(tracks_df.sparkSession, folder, "genre_families")
    )
    assert metrics["repeated_primaries"] == 2
    assert 0 < sum(shuffled_row_counts) < BANDS / 10


def test_artist_dimension_is_built_without_shuffling_track_aggregates(
    shuffling_spark, tmp_path
):
    listings = [
        listing(str(n), f"Band {n:04d}" if n < 600 else "Yew") for n in range(900)
    ]
    folder = write_tables(
        tmp_path,
        track_listings=listings,
        award_records=[award("Yew"), award("Zelkova")],
    )
    builder = StarBuilder(
        Integration(Sources.read(shuffling_spark, folder), AUDIO_INPUT_COLUMNS)
    )
    rows, shuffled_rows = collect_with_shuffle_count(
        builder.dim_artist, "dominant_genre"
    )
    actual = [
        (row.display_name, row.award_count, row.track_count, row.dominant_genre)
        for row in sorted(rows)
    ]
    expected_bands = [(f"Band {n:04d}", 0, 1, "riff") for n in range(600)]
    assert actual == [*expected_bands, ("Yew", 1, 300, "riff"), ("Zelkova", 0, 0, None)]
    assert shuffled_rows == 0


def test_decade_profile_aggregates_only_awarded_artists(star):
    rows, shuffled_rows = collect_with_shuffle_count(
        winners.decade_profile(StarMart(star).for_many_readers()), "artist_id"
    )
    assert [(row.decade, row.mean_energy) for row in rows] == [(1990, 0.5)]
    assert shuffled_rows < BANDS / 5


def test_load_writes_tracks_once_parsed_and_once_as_facts(session, folder):
    with written_tables() as written_dfs:
        row_counts = {
            row.table_name: row.rows_after
            for row in warehouse.load_star_schema(session, folder).collect()
        }
    assert (row_counts["fact_track_artist"], row_counts["fact_award"]) == (
        BANDS,
        WINNERS,
    )
    assert sum("danceability" in df.columns for df in written_dfs) == 2


def test_track_view_joins_artists_without_shuffling_tracks(session, folder):
    with written_tables() as written_dfs:
        rows, shuffled_rows = collect_with_shuffle_count(
            warehouse.view_track_artist(session, folder), "danceability"
        )
    actual = sorted(
        (row.artist_sk, row.track_id, row.display_name, row.genre_family)
        for row in rows
    )
    assert actual == [(n + 1, str(n), f"Band {n:04d}", "Guitar") for n in range(BANDS)]
    assert shuffled_rows == 0
    assert sum("danceability" in df.columns for df in written_dfs) == 1


def test_counting_unresolved_artists_shuffles_few_rows(integration):
    builder = StarBuilder(integration)
    builder.artist_keys = builder.artist_keys.where("artist_sk > 2")
    report_df = builder.unresolved_keys(
        integration.performers_by_artist, "artist_key", "track_genre"
    )
    rows, shuffled_rows = collect_with_shuffle_count(report_df, "count")
    assert sorted(rows) == [
        ("artist_key", 0, 2, 2, "band 0000"),
        ("track_genre", 0, 0, 0, None),
    ]
    assert shuffled_rows < BANDS / 10


@pytest.mark.parametrize(
    ("column", "repeated"), [("artist_key", 0), ("popularity", BANDS)]
)
def test_uniqueness_check_avoids_shuffle_only_if_key_includes_bucket_column(
    prepared, column, repeated
):
    unique_check = checks.Unique(
        "grain", ["track_genre", column], where="is_primary_song = 1"
    )
    results_df = checks.evaluate_checks(
        prepared.tracks, [unique_check], prepared.tracks_by_artist
    )
    (result,), shuffled_rows = collect_with_shuffle_count(results_df, "track_genre")
    assert (result.element_count, result.unexpected_count) == (BANDS, repeated)
    assert (shuffled_rows == 0) == (column == "artist_key")


def test_only_candidate_name_conflicts_are_shuffled(shuffling_spark, tmp_path):
    names = [*[f"Band {n}" for n in range(BANDS)], "BAND 1", "YEW", *["Yew"] * 500]
    folder = write_tables(
        tmp_path,
        track_listings=[listing(str(n), name) for n, name in enumerate(names)],
        award_records=[award(name) for name in ("BAND 2", "Band 3", "Oak", "OAK")],
    )
    rows, shuffled_rows = collect_with_shuffle_count(
        linking.display_name_conflicts(shuffling_spark, folder), "artist_key"
    )
    assert sorted(rows) == [
        (name.lower(), 2, name.upper(), name)
        for name in ("Band 1", "Band 2", "Oak", "Yew")
    ]
    assert shuffled_rows < BANDS / 10
