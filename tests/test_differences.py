"""Tests that diffing large warehouse snapshots runs column-level comparisons only where they differ."""

from dataclasses import replace

from pyspark.sql import functions as F

from laurelink.plans.warehouse import scratch_star
from laurelink.warehouse import differences
from tests.tables import award, listing, write_tables


def test_column_level_diff_skips_unchanged_tracks(
    shuffling_spark, tmp_path, monkeypatch
):
    listings = [listing(str(n), f"Band {n}", energy=None) for n in range(600)]
    folder = write_tables(
        tmp_path, track_listings=listings, award_records=[award("Band 1")]
    )
    old_star = scratch_star(shuffling_spark, folder)
    swap_exprs = {
        "energy": "if(track_id = '7', valence, energy)",
        "valence": "if(track_id = '7', energy, valence)",
    }
    tracks_df = old_star.fact_track_artist.withColumns(
        {name: F.expr(expr) for name, expr in swap_exprs.items()}
    )
    new_star = replace(
        old_star, fact_track_artist=tracks_df.union(tracks_df.where("track_id = '9'"))
    )

    original_diff = differences.table_differences
    compared_counts = {}

    def spy_table_differences(old_df, new_df, key):
        compared_counts[key] = old_df.count()
        return original_diff(old_df, new_df, key)

    monkeypatch.setattr(differences, "table_differences", spy_table_differences)
    diff_df = differences.star_differences(old_star, new_star).select(
        "track_id", "old_rows", "new_rows", "changed_columns"
    )
    assert sorted(diff_df.collect()) == [
        ("7", 1, 1, ["energy", "valence"]),
        ("9", 1, 2, []),
    ]
    assert compared_counts[differences.BUSINESS_KEYS["fact_track_artist"]] < 30
