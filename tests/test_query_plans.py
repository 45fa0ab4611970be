"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laurelink.plans import catalogue, kpis, linking, quality, warehouse
from tests.shuffles import collect_with_shuffle_count
from tests.tables import award, listing, write_tables


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_job(job, session=spark):
        job(session, data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain_job


def _parse_operators(plan_text):
    return re.findall(r"^[ :+-]*(\w+)", plan_text, re.MULTILINE)


def shuffled_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    plan_text = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_matching_avoids_python_udfs_and_nested_loop_joins(plan):
    assert not re.search("Python|Cartesian|NestedLoop", plan(linking.match_awards))


def test_matching_prunes_unused_columns(plan):
    scans = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(
            r"FileScan parquet \[(.*?)\]", plan(kpis.kpi_coverage_by_decade)
        )
    ]
    assert {"source_row_index", "track_id", "track_genre", "artists"} in scans
    assert not {"title", "img", "track_name", "popularity"} & set().union(*scans)


def test_duplicate_listings_are_partially_aggregated_before_single_shuffle(plan):
    operators = _parse_operators(plan(catalogue.explode_track_artists))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") + 1].endswith("Aggregate")


def test_invalid_rows_are_limited_before_shuffle(plan):
    operators = _parse_operators(plan(quality.gate_unexpected_values))
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_lookup_table_is_broadcast_only_within_threshold(plan, shuffling_spark):
    assert "Exchange" not in _parse_operators(plan(catalogue.flag_listings))
    shuffle_plan = plan(catalogue.flag_listings, shuffling_spark)
    assert "Broadcast" not in shuffle_plan and "salt" in shuffle_plan


def test_full_track_rows_are_shuffled_once_with_broadcast_disabled(
    shuffling_spark, data_dir
):
    tracks_df = catalogue.prepare_tracks(shuffling_spark, data_dir("sf0.001"))
    assert (
        sum("danceability" in columns for columns in shuffled_columns(tracks_df)) == 1
    )


def test_artist_key_lookup_does_not_shuffle_track_facts(shuffling_spark, tmp_path):
    session = shuffling_spark.newSession()
    # The threshold is high enough to broadcast the single genre, but not the artists.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    input_dir = write_tables(
        tmp_path, track_listings=[listing(str(n), f"Band {n:04d}") for n in range(3000)]
    )
    rows, shuffle_count = collect_with_shuffle_count(
        warehouse.fact_track_artist(session, input_dir), "danceability"
    )
    assert sorted((row.artist_sk, row.track_id) for row in rows) == [
        (n + 1, str(n)) for n in range(3000)
    ]
    assert shuffle_count == 0


@pytest.mark.parametrize(
    "job", [catalogue.prepare_tracks, warehouse.fact_track_artist, warehouse.fact_award]
)
def test_hot_song_key_does_not_skew_partitions(wide_spark, tmp_path, job):
    row_count = 2400
    artists = ["Ash" if n % 2 else f"Band {n}" for n in range(row_count)]
    input_dir = write_tables(
        tmp_path,
        track_listings=[
            listing(str(n), artist, track_name="Tune")
            for n, artist in enumerate(artists)
        ],
        award_records=[award(artist, nominee="Tune") for artist in artists],
    )
    rows = (
        job(wide_spark, input_dir).withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(rows) == row_count
    assert max(Counter(row.task for row in rows).values()) < row_count / 4
