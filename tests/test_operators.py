"""Compare the generic operators with brute-force results, exercising the code paths used for large tables."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurelink.operators import two_samples
from laurelink.operators.graph import GroupGraph, connected_components
from laurelink.operators.groups import top_n_by_dense_rank
from laurelink.operators.histograms import exact_quantile
from laurelink.operators.lookup import lookup
from laurelink.operators.ordering import (
    add_row_numbers,
    with_running_totals,
    with_previous_value,
)
from laurelink.session import create_literal_df


def test_lookup_balances_skewed_and_null_keys_without_dropping_rows(wide_spark):
    skewed_df = wide_spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END AS key"
    )
    lookup_df = wide_spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined = (
        lookup(skewed_df, {"key": lookup_df}, ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert sorted(row.id for row in joined) == list(range(30_000))
    assert all(
        row.value == (-row.key if row.key is not None and row.key < 20_000 else None)
        for row in joined
    )
    assert np.bincount([row.task for row in joined]).max() < 30_000 / 6


def test_row_numbers_are_consecutive_across_range_partitions(wide_spark):
    words = [
        f"{prefix}{n}"
        for prefix in ("a", "Z", "é", "", "\U00020000")
        for n in range(200)
    ]
    df = create_literal_df(wide_spark, zip(words), "word string").repartition(5)
    assert dict(add_row_numbers(df, ["word"], "number").collect()) == {
        w: n for n, w in enumerate(sorted(words), 1)
    }
    previous_by_word = dict(
        with_previous_value(df, ["word"], "word", "earlier").collect()
    )
    assert previous_by_word == {
        word: previous for previous, word in pairwise([None, *sorted(words)])
    }


def test_running_totals_give_exact_quantiles(wide_spark):
    rng = random.Random(3)
    counts = {
        key: {rng.random(): rng.randint(1, 9) for _ in range(size)}
        for key, size in (("big", 900), ("one", 1))
    }
    rows = [
        (key, value, count)
        for key, histogram in counts.items()
        for value, count in histogram.items()
    ]
    totals_df = with_running_totals(
        create_literal_df(wide_spark, rows, "key string, value double, n bigint"),
        ["key"],
        "value",
        "n",
    )

    preceding_counts = [
        row.n_before
        for row in totals_df.where("key = 'big'").orderBy("value").collect()
    ]
    assert (
        preceding_counts
        == [0, *accumulate(count for _, count in sorted(counts["big"].items()))][:-1]
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    for key, *actual in (
        totals_df.groupBy("key")
        .agg(*[exact_quantile("value", p, "n") for p in probabilities])
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(
                np.repeat(list(counts[key]), list(counts[key].values())), probabilities
            )
        )


def test_top_n_by_dense_rank_keeps_ties_without_gaps(spark):
    df = create_literal_df(
        spark, zip("abcde", [9, 9, 4, 4, 1], strict=True), "name string, score int"
    )
    assert {
        row.name: row.rank
        for row in top_n_by_dense_rank(df, "score", 2, "rank").collect()
    } == dict(a=1, b=1, c=2, d=2)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    edges_df = create_literal_df(
        spark, [*pairwise(chain), *star_edges, (1, 2), (2, 1), (3, 3)], "a int, b int"
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys([999, *range(500, 700)], 500)
        | {1: 1, 2: 1}
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def _reference_nearest_sources(neighbours, sources):
    nearest = {}
    for source in sources:
        visited, frontier, distance = set(), {source}, 0
        while frontier:
            for member in frontier:
                nearest[member] = min(
                    nearest.get(member, (distance, source)), (distance, source)
                )
            visited |= frontier
            frontier, distance = (
                set().union(*(neighbours.get(member, ()) for member in frontier))
                - visited,
                distance + 1,
            )
    return nearest


@pytest.mark.parametrize("tail", [3, 70])
def test_group_graph_matches_all_pairs_reference(spark, tail):
    rng = random.Random(9)
    members = [f"p{n}" for n in range(150)]
    groups = [
        rng.sample(members, size) for size in [1, 2, 2, 3] * 15 + [5, 9, 12, 20, 20]
    ]
    groups += [
        list(pair) for pair in pairwise(["p1", *[f"t{n}" for n in range(tail)], "p2"])
    ]
    neighbours = {
        m: set().union(*(group for group in groups if m in group)) - {m}
        for group in groups
        for m in group
    }
    sources = ["p1", "p2", "p77", "alone"]

    graph = GroupGraph(
        create_literal_df(
            spark, enumerate(groups), "group_id bigint, members array<string>"
        ),
        small_group=3,
    )
    assert dict(graph.neighbour_counts().collect()) == {
        m: len(adjacent) for m, adjacent in neighbours.items() if adjacent
    }
    actual = graph.distances(
        create_literal_df(spark, zip(sources), "member string")
    ).collect()
    assert {
        row.member: (row.distance, row.source) for row in actual
    } == _reference_nearest_sources(neighbours, sources)


def test_neighbour_counts_avoid_pair_explosion_for_large_groups(
    wide_spark, monkeypatch
):
    size = 1500
    original_members_of = GroupGraph._members_of
    captured_dfs = []

    def spy_members_of(graph, requested_df):
        captured_dfs.append(original_members_of(graph, requested_df))
        return captured_dfs[-1]

    monkeypatch.setattr(GroupGraph, "_members_of", spy_members_of)
    members = [f"p{n}" for n in range(size)]
    groups = [
        members,
        [*members[2:], "guest"],
        *[[member, *[f"{member}-{n}" for n in range(8)]] for member in members],
    ]
    graph = GroupGraph(
        create_literal_df(
            wide_spark, enumerate(groups), "group_id bigint, members array<string>"
        )
    )
    counts = dict(graph.neighbour_counts().collect())

    assert [counts[name] for name in ("p0", "p2", "guest", "p2-0")] == [
        size + 7,
        size + 8,
        size - 2,
        8,
    ]
    partition_sizes = [
        row[1]
        for df in captured_dfs
        for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) < 11 * size and max(partition_sizes) < 2 * size


def _histogram(spark, samples):
    rows = [
        (key, index == 0, v)
        for key, pair in samples.items()
        for index, values in enumerate(pair)
        for v in values
    ]
    df = create_literal_df(spark, rows, "key string, is_first boolean, score double")
    return two_samples.build_joint_histogram(df, ["key"], "score", F.col("is_first"))


def test_mann_whitney_u_edge_cases(spark):
    samples = {
        "textbook": ([19, 22, 16, 29, 24], [20, 11, 17, 12]),
        "all equal": ([5, 5], [5]),
        "one empty": ([], [1, 2]),
        "only null": ([None], [None]),
        "far apart": (range(5000, 8000), range(3000)),
    }
    actual = {
        row.key: row
        for row in two_samples.mann_whitney_u_test(
            _histogram(spark, samples), ["key"]
        ).collect()
    }
    stats = {
        key: (row.median_gap, row.u_statistic, row.cliffs_delta, row.p_value)
        for key, row in actual.items()
    }
    assert stats.pop("textbook") == pytest.approx((7.5, 17, 0.7, 0.11134688653314041))
    assert stats == {
        "all equal": (0, 1, 0, 1),
        "one empty": (-1.5, 0, 0, 1),
        "only null": (0, 0, 0, 1),
        "far apart": (5000, 9_000_000, 1, 0),
    }


def test_bootstrap_matches_naive_resampling_and_is_deterministic(
    spark, shuffling_spark
):
    rng = np.random.default_rng(1)
    samples = {
        "odd and even": (
            rng.normal(60, 9, 41).round(2),
            rng.normal(35, 9, 200).round(2),
        ),
        "tiny": (np.array([1.0, 9.0]), np.array([0.0, 1.0, 2.0, 30.0])),
        "tied": (rng.integers(0, 5, 30) * 1.0, rng.integers(0, 3, 31) * 1.0),
    }
    intervals = two_samples.bootstrap_median_diff_interval(
        _histogram(spark, samples), ["key"]
    ).collect()
    assert sorted(intervals) == sorted(
        two_samples.bootstrap_median_diff_interval(
            _histogram(shuffling_spark, samples), ["key"]
        ).collect()
    )
    for key, lower, upper in intervals:
        first_medians, second_medians = (
            np.median(rng.choice(sample, (40_000, len(sample))), axis=1)
            for sample in samples[key]
        )
        bounds = np.percentile(first_medians - second_medians, [1, 4.5, 95.5, 99])
        assert bounds[0] <= lower <= bounds[1]
        assert bounds[2] <= upper <= bounds[3]
