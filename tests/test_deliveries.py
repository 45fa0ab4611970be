"""Tests that upserts and renumbering do not shuffle or rewrite listings unaffected by a delivery."""

import pytest

from laurelink.integration.deliveries import renumber_listings, upsert_catalogue
from laurelink.operators.ordering import add_row_numbers_by_id
from laurelink.quality.deliveries import gate_files
from laurelink.session import create_literal_df
from laurelink.sources.extracts import REQUIRED_LISTING_COLUMNS
from laurelink.sources.scratch import stage
from laurelink.sources.tables import read_table
from tests.shuffles import collect_with_shuffle_count
from tests.tables import make_delivered_lines, listing, write_tables


def test_small_upsert_shuffles_few_listings(shuffling_spark, tmp_path):
    folder = write_tables(
        tmp_path,
        track_listings=[listing(str(n), "Ash") for n in range(1000)],
        catalogue_csv=make_delivered_lines(
            "a.csv",
            REQUIRED_LISTING_COLUMNS,
            [listing("new", "Oak"), listing("7", "Elm")],
        ),
    )
    _, accepted_df = gate_files(read_table(shuffling_spark, folder, "catalogue_csv"))
    merged_df = upsert_catalogue(
        read_table(shuffling_spark, folder, "track_listings"), accepted_df
    )
    rows, shuffled_rows = collect_with_shuffle_count(merged_df, "artists")
    assert {row.track_id: row.outcome for row in rows if row.outcome != "kept"} == {
        "new": "inserted",
        "7": "updated",
    }
    assert shuffled_rows < 50

    staged_df = stage(merged_df)
    renumbered_df = renumber_listings(staged_df)
    expected_order = [*[str(n) for n in range(1000) if n != 7], "new", "7"]
    assert sorted(
        renumbered_df.select("source_row_index", "track_id").collect()
    ) == list(enumerate(expected_order))
    assert set(staged_df.inputFiles()) <= set(renumbered_df.inputFiles())


@pytest.mark.parametrize(
    "ids",
    [[-(2**63), -65, -64, -1, 0, 62, 63, 64, 2**63 - 1], [None, 1, 2], [1, 1, 2], []],
)
def test_row_numbers_are_consecutive_for_any_ids(shuffling_spark, ids):
    numbered_df = add_row_numbers_by_id(
        create_literal_df(shuffling_spark, zip(ids[::-1]), "id bigint"), "id", "place"
    )
    assert sorted(numbered_df.select("place", "id").collect()) == list(
        enumerate(ids, start=1)
    )
