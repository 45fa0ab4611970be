"""Tests for jobs with non-exact results: estimate error bounds, models on holdout data, samples and reports."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from laurelink.learning.genre_family import FEATURES
from laurelink.learning.recognition_effect import REGRESSORS
from laurelink.plans import extracts, kpis, models, profiles, quality
from laurelink.sources.store import TableStore
from tests.compare import assert_same_rows, collect_rows
from tests.model import basics as b
from tests.tables import award, listing, write_tables


def test_cardinality_estimates_are_within_tolerance(spark, data_dir, model, dataset):
    exact_counts = {
        (source, name): (non_null, distinct)
        for source, name, _, non_null, _, _, distinct, *_ in model(
            dataset
        ).profile_sources
    }
    actual = profiles.approx_source_profile(spark, data_dir(dataset)).collect()
    assert len(actual) == len(exact_counts)
    for source, name, non_null, estimate in actual:
        assert estimate <= non_null == exact_counts[source, name][0]
        assert estimate == pytest.approx(exact_counts[source, name][1], rel=0.03)


def test_quartile_estimates_are_within_one_percent_rank_error(
    spark, data_dir, model, dataset
):
    samples = model(dataset).samples
    actual = kpis.approx_cohort_quartiles(spark, data_dir(dataset)).collect()
    assert len(actual) == sum(
        len(cohort) > 0 for cohorts in samples.values() for cohort in cohorts
    )
    for row in actual:
        values = sorted(samples[row.recognition, row.basis][1 - row.is_recognized])
        size = len(values)
        assert (row.n_artists, row.min_popularity, row.max_popularity) == (
            size,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert values[max(math.floor((quantile - 0.01) * size) - 1, 0)] <= estimate
            assert (
                estimate <= values[min(math.ceil((quantile + 0.01) * size), size - 1)]
            )


def test_bootstrap_interval_matches_naive_resampling(spark, data_dir, model, dataset):
    samples = model(dataset).samples
    rng = np.random.default_rng(0)
    actual = kpis.bootstrap_median_gap(spark, data_dir(dataset)).collect()
    assert len(actual) == len(samples)
    for row in actual:
        cohorts = samples[row.recognition, row.basis]
        assert [row.n_recognized, row.n_other] == [len(cohort) for cohort in cohorts]
        recognized_medians, other_medians = (
            np.median(rng.choice(cohort, (10_000, len(cohort))), axis=1)
            for cohort in cohorts
        )
        bounds = np.percentile(
            recognized_medians - other_medians, [1, 4.5, 95.5, 99]
        ) + [-0.01, 0.01, -0.01, 0.01]
        assert bounds[0] <= row.ci_lower <= bounds[1]
        assert bounds[2] <= row.ci_upper <= bounds[3]


def test_interval_collapses_to_median_gap_without_recognized_artists(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, track_listings=[listing("a", "Ash", popularity=7)]
    )
    assert {
        row[2:] for row in kpis.bootstrap_median_gap(spark, input_dir).collect()
    } == {(0, 1, -7, -7, -7)}


def test_recognition_effect_equals_least_squares(spark, data_dir, model, dataset):
    valid_rows = [
        row
        for row in model(dataset).primaries
        if row["popularity"] and None not in map(row.get, REGRESSORS)
    ]
    families = sorted(b.groups(valid_rows, "genre_family"))
    design_matrix = [
        [
            *map(row.get, REGRESSORS),
            *(row["genre_family"] == family for family in families),
        ]
        for row in valid_rows
    ]
    slopes = (
        np.linalg.lstsq(design_matrix, b.column(valid_rows, "popularity"))[0].tolist()
        if valid_rows
        else [None] * 6
    )
    expected = [
        (term, slope, len(valid_rows))
        for term, slope in zip(REGRESSORS, slopes, strict=False)
    ]
    assert_same_rows(
        collect_rows(models.learn_recognition_effect(spark, data_dir(dataset))),
        expected,
    )


def test_collinear_features_yield_null_coefficients(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        listing(
            str(n),
            f"Band {n}",
            popularity=n + 1,
            **{name: rng.random() for name in REGRESSORS[1:]},
        )
        for n in range(40)
    ]
    rows = [row | {"valence": (row["energy"] + row["speechiness"]) / 3} for row in rows]
    input_dir = write_tables(
        tmp_path,
        track_listings=rows,
        award_records=[award(f"Band {n}") for n in range(9)],
    )
    assert {
        row[1:] for row in models.learn_recognition_effect(spark, input_dir).collect()
    } == {(None, 40)}


def _is_held_out(listing_row):
    return (listing_row["track_id"] or " ")[0] in "0123456789"


def test_non_training_listings_get_a_family_seen_in_training(
    spark, data_dir, model, dataset
):
    known_families = {
        row["source_row_index"]: model(dataset).families.get(row["track_genre"])
        for row in model(dataset).listings
    }
    train_ids = {
        row["source_row_index"]
        for row in model(dataset).listings
        if not _is_held_out(row)
    }
    train_ids = {index for index in train_ids if known_families[index]}
    predictions = models.learn_genre_family(spark, data_dir(dataset)).collect()
    assert {row[0]: row[1] for row in predictions} == {
        index: known_families[index] for index in known_families.keys() - train_ids
    }
    assert {row.predicted_family for row in predictions} <= {
        known_families[index] for index in train_ids
    }


def test_genre_model_meets_nearest_centroid_baseline(
    spark, shuffling_spark, data_dir, model
):
    reference = model("sf0.01")
    rows = [
        row for row in reference.listings if row["track_genre"] in reference.families
    ]
    labels = np.array([reference.families[row["track_genre"]] for row in rows])
    is_holdout = np.array(list(map(_is_held_out, rows)))
    features = np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)
    features = np.nan_to_num(
        (features - np.nanmean(features[~is_holdout], axis=0))
        / np.nanstd(features[~is_holdout], axis=0)
    )
    families = np.unique(labels)
    centroids = np.array(
        [features[~is_holdout & (labels == family)].mean(axis=0) for family in families]
    )
    baseline_predictions = families[
        np.linalg.norm(features[is_holdout, None] - centroids, axis=2).argmin(axis=1)
    ]

    predictions = sorted(models.learn_genre_family(spark, data_dir("sf0.01")).collect())
    accuracy = np.mean(
        [
            row.predicted_family == row.known_family
            for row in predictions
            if row.known_family
        ]
    )
    assert accuracy >= np.mean(baseline_predictions == labels[is_holdout]) - 0.01
    assert predictions == sorted(
        models.learn_genre_family(shuffling_spark, data_dir("sf0.01")).collect()
    )


def test_genre_model_handles_extreme_feature_values(spark, tmp_path):
    tempos = {"riff": 120.0, "horn": 1e300}
    rows = [
        listing(f"{prefix}{n}", "Ash", track_genre=genre, tempo=tempo * (1 + n / 10))
        for genre, tempo in tempos.items()
        for prefix in ("x", "1")
        for n in range(5)
    ]
    predictions = models.learn_genre_family(
        spark, write_tables(tmp_path, track_listings=rows)
    ).collect()
    assert len(predictions) == 10 and all(
        row.predicted_family == row.known_family for row in predictions
    )


def test_verdict_model_brier_score_meets_group_mean_baseline(spark, data_dir, model):
    audit_rows = [
        row
        | {
            "label": {"y": 1, "n": 0}.get((row["label"] or "").strip().lower()),
            "spaced": " " in (row["matched_artist"] or ""),
        }
        for row in model("sf0.01").table("match_audits")
    ]
    train_rows = [
        row for row in audit_rows if row["label"] is not None and row["year"] % 4
    ]
    holdout_rows = [
        row for row in audit_rows if row["label"] is not None and not row["year"] % 4
    ]
    groups = b.groups(train_rows, "match_method", "spaced")
    baseline = [
        np.mean(
            b.column(
                groups.get((row["match_method"], row["spaced"]), train_rows), "label"
            )
        )
        for row in holdout_rows
    ]

    predictions = {
        row.sheet_row: row
        for row in models.learn_match_verdict(spark, data_dir("sf0.01")).collect()
    }
    assert Counter(row.role for row in predictions.values()) == {
        "withheld": len(holdout_rows),
        "unlabelled": len(audit_rows) - len(b.column(audit_rows, "label")),
    }
    labels = np.array(b.column(holdout_rows, "label"))
    scores = [predictions[row["sheet_row"]].p_correct for row in holdout_rows]
    assert np.mean((labels - scores) ** 2) <= np.mean((labels - baseline) ** 2) + 0.01


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        match_audits=[{"year": 2000, "label": "y"}, {"label": "?"}],
        track_listings=[listing("1", "Ash")],
    )
    assert [
        row[1:]
        for row in sorted(models.learn_match_verdict(spark, input_dir).collect())
    ] == [
        ("withheld", True, 0.5),
        ("unlabelled", None, 0.5),
    ]
    assert models.learn_genre_family(spark, input_dir).first()[1:] == ("Guitar", None)


def test_audit_sample_is_reproducible_subset_of_bridge(
    spark, shuffling_spark, data_dir, model, output
):
    reference = model("awkward")
    bridge = {
        (row["source_row_number"], row["artist_key"]): row
        for row in reference.prepare_bridge
    }
    sample = collect_rows(
        quality.sample_match_audit(spark, data_dir("awkward"), output.path)
    )

    for method, rows in b.groups(reference.prepare_bridge, "match_method").items():
        sample_numbers = sorted(
            row["sample_no"] for row in sample if row["match_method"] == method
        )
        assert sample_numbers == list(range(1, min(len(rows), 40) + 1))
    for row in sample:
        match = bridge.pop((row["source_row_number"], row["artist_key"]))
        expected = match | {
            "artist_credit": match["artist"],
            "sample_no": row["sample_no"],
            "label": "",
        }
        assert row == {
            name: "" if expected[name] is None else expected[name] for name in row
        }
    assert_same_rows(
        collect_rows(quality.sample_match_audit(shuffling_spark, data_dir("awkward"))),
        sample,
    )

    sheet_rows = TableStore(output / "audit").snapshot().read("sheet").collect()
    assert sorted(row.matched_artist for row in sheet_rows) == sorted(
        reference.shown_names[row["artist_key"]] for row in sample
    )


def test_labelled_audit_sheet_is_scored(spark, tmp_path, output):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "match_method,workers,label\n"
        + 'exact,"a\nb",y\nexact,,N\nsplit,,Y\nsplit,,y\nsplit,,\n' * 20
    )
    scores = {
        row[0]: row[1:6]
        for row in quality.score_match_audit(
            spark, "unused", output.path, str(sheet_path)
        ).collect()
    }
    assert scores["exact"] == (40, 20, 0.5, 0.352, 0.648)
    assert scores["split"] == (40, 40, 1, 0.9124, 1)
    assert scores["nominee"] == (0, 0, 0, 0, 0)
    assert len(output.latest_report("match_precision")) == 5


def test_unreadable_records_report_parse_error(spark, data_dir, model):
    bad_records = extracts.list_unreadable_records(spark, data_dir("awkward")).collect()
    assert Counter(row.file_name for row in bad_records) == {
        row[0]: row[3] for row in model("awkward").gate_deliveries if row[3]
    }
    assert Counter(
        row.problem for row in bad_records if row.file_name == "plain.csv"
    ) == {
        "unreadable popularity": 4,
        "unreadable energy": 1,
        "unreadable tempo": 1,
        "unreadable explicit": 1,
        "wrong field count": 2,
        "broken quoting": 3,
    }


def test_rejected_award_files_report_first_error(spark, data_dir):
    reasons = {
        row.file_name: row.reason
        for row in extracts.check_award_files(spark, data_dir("awkward")).collect()
    }
    assert {name for name, reason in reasons.items() if reason is None} == {
        "b.csv",
        "B.csv",
        "é.csv",
        "empty.csv",
    }
    assert reasons["headless.csv"] == "no readable header"
    assert reasons["quote.csv"] == "line 4: broken quoting"
    assert reasons["no year.csv"] == "line 1: year not within 1958..2100"
    assert reasons["bad5.csv"] == "line 4: no winner"
