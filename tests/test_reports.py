"""Tests for reports written alongside job results, and for large lookup tables."""

from laurelink.integration.prepared import Integration
from laurelink.plans import linking, profiles, quality, warehouse
from laurelink.session import create_literal_df
from laurelink.sources.tables import Sources
from laurelink.warehouse.star import StarBuilder
from tests.compare import assert_same_rows
from tests.tables import award, listing, write_tables


def test_fact_jobs_report_unresolved_keys(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        track_listings=[listing("a", "Ash"), listing("b", "Ash;Elm", track_genre=None)],
        award_records=[award("Ash"), award(None)],
    )
    warehouse.fact_track_artist(spark, input_dir, output.path)
    warehouse.fact_award(spark, input_dir, output.path)
    track_report, award_report = (
        output.latest_report(f"unresolved_{name}_keys") for name in ("track", "award")
    )
    assert_same_rows(
        track_report, [("artist_key", 0, 0, 0, None), ("track_genre", 2, 0, 0, None)]
    )
    assert_same_rows(
        award_report, [("artist_key", 1, 0, 0, None), ("category", 0, 0, 0, None)]
    )

    artist_keys_df = create_literal_df(
        spark, zip(["ash", "yew", "oak", "oak"]), "artist_key string"
    )
    report_df = StarBuilder(
        Integration(Sources.read(spark, input_dir))
    ).unresolved_keys(artist_keys_df, "artist_key")
    assert report_df.collect() == [("artist_key", 0, 3, 2, "oak")]


def test_source_profile_report_is_written(spark, data_dir, model, output):
    profiles.profile_sources(spark, data_dir("awkward"), output.path)
    (report_name,) = output.names()
    assert_same_rows(
        output.latest_report(report_name), model("awkward").profile_sources
    )


def test_large_rule_set_is_applied_in_order(spark, tmp_path):
    rules = [
        {"rule_no": n, "pass_no": 1, "family": f"Family {n}", "pattern": f"kind {n}$"}
        for n in range(2001)
    ]
    rules.append({"rule_no": -1, "pass_no": 2, "family": "Fallback", "pattern": "kind"})
    expected = {f"Kind {n}": f"Family {n}" for n in (0, 255, 256, 2000)} | {
        "Kind 2001": "Fallback",
        "(None)": "Other",
    }
    awards = [award("Ash", category=category) for category in expected]
    input_dir = write_tables(tmp_path, category_rules=rules, award_records=awards)
    classified = linking.classify_award_categories(spark, input_dir).collect()
    assert {row.category: row.category_family for row in classified} == expected
    assert (
        quality.gate_prepared_awards(spark, input_dir)
        .where("check_id = 'G9_set'")
        .first()
        .unexpected_count
        == 1
    )
