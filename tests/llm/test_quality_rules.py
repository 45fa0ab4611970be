import math
import random
import unicodedata
from collections import Counter
from dataclasses import astuple
from itertools import pairwise

from laurelink.llm import jobs
from laurelink.llm.decision_lists import Condition, first_matching_rule, learn_rules
from laurelink.llm.quality_rules import (
    BASE_RULES,
    filter_by_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from laurelink.session import create_literal_df
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    generate_corrupted_text,
    labels,
    edge_case_rows,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_capitals": sum(unicodedata.category(char) == "Lu" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def examples(spark, is_bad, count=1500, noise=0.0):
    rng = random.Random(count)
    points = [
        (rng.random(), rng.uniform(-100, 100), rng.random()) for _ in range(count)
    ]
    rows = [(*point, is_bad(*point) == (rng.random() < noise)) for point in points]
    return create_literal_df(spark, rows, "x double, y double, z double, good boolean")


def test_statistics_match_reference_counts(spark):
    rng = random.Random(3)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(["a", "B", " ", " ", "\n"], k=n))) for n in range(100)
    ]
    stats_df = compute_text_statistics(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "n_capitals", "n_lines"
    )
    assert_same_rows(
        collect_rows(stats_df), [reference_statistics(*row) for row in rows]
    )


def test_recovers_known_conjunctions_from_noisy_labels(spark):
    def is_bad(x, y, z):
        return x > 0.85 or (y < -20 and z > 0.5)

    rules = learn_rules(examples(spark, is_bad, noise=0.01), ["x", "y", "z"])
    test_df = examples(spark, is_bad, count=1000)
    assert (
        test_df.where(first_matching_rule(rules).isNull() != test_df["good"]).count()
        < 25
    )
    assert any(
        {("y", False), ("z", True)}
        <= {(condition.statistic, condition.above) for condition in rule}
        for rule in rules
    )
    assert sum(map(len, rules)) <= 9


def reference_covered_rows(rule, rows):
    return [
        row
        for row in rows
        if all(
            row[name] > threshold if above else row[name] < threshold
            for name, above, threshold in rule
        )
    ]


def reference_grow_rule(rows, statistics):
    """Grow a rule greedily by FOIL gain, trying every midpoint between adjacent values of each statistic."""
    rule = []
    while any(row.good for row in rows):
        candidates = []
        bad_rate = sum(not row.good for row in rows) / len(rows)
        for name in statistics:
            for low, high in pairwise(sorted({row[name] for row in rows})):
                for condition in (
                    (name, above, (low + high) / 2) for above in (True, False)
                ):
                    covered = reference_covered_rows([condition], rows)
                    if num_bad := sum(not row.good for row in covered):
                        gain = num_bad * math.log2(num_bad / len(covered) / bad_rate)
                        candidates.append(
                            (gain, (high - low) / (high + low), condition, covered)
                        )
        gain, _, condition, rows = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None, [])
        )
        if gain <= 0:
            break
        rule.append(condition)
    return rule


def reference_sequential_covering(rows, statistics):
    rules = []
    while rule := reference_grow_rule([row for row in rows if row.growing], statistics):
        candidates = []
        for size in range(1, len(rule) + 1):
            covered = reference_covered_rows(rule[:size], rows)
            holdout_is_bad = [not row.good for row in covered if not row.growing]
            num_bad = sum(not row.good for row in covered)
            if (
                holdout_is_bad
                and num_bad >= 3
                and min(
                    sum(holdout_is_bad) / len(holdout_is_bad), num_bad / len(covered)
                )
                >= 0.9
            ):
                candidates.append((-sum(holdout_is_bad) / len(holdout_is_bad), size))
        if not candidates:
            break
        rules.append(rule[: min(candidates)[1]])
        rows = [row for row in rows if not reference_covered_rows(rules[-1], [row])]
    return rules


def test_learned_rules_match_reference_learner(spark):
    rng, rows = random.Random(5), []
    for _ in range(2500):
        x, y, z = (rng.randint(1, 9) for _ in range(3))
        is_bad = x > 8 or (y < 3 and z > 5) or (x < 4 and 4 < y < 8 and z < 5)
        rows.append((x, y, z, is_bad == (rng.random() < 0.02)))
    train_df = create_literal_df(spark, rows, "x int, y int, z int, good boolean")
    rows_with_fold = train_df.selectExpr(
        "*", "pmod(xxhash64(x, y, z), 3) > 0 AS growing"
    ).collect()

    def summarize_coverage(rules):
        """Describe conditions by cumulative growing-fold coverage, since a threshold may lie anywhere between two values."""
        growing_rows = [row for row in rows_with_fold if row.growing]
        return [
            [
                (*rule[n][:2], len(reference_covered_rows(rule[: n + 1], growing_rows)))
                for n in range(len(rule))
            ]
            for rule in rules
        ]

    actual = [
        [astuple(condition) for condition in rule]
        for rule in learn_rules(train_df, ["x", "y", "z"])
    ]
    assert len(actual) >= 3 and summarize_coverage(actual) == summarize_coverage(
        reference_sequential_covering(rows_with_fold, "xyz")
    )


def test_long_decision_lists_and_rules_are_not_truncated(spark):
    feature_names = [f"sign_{n}" for n in range(40)]
    feature_exprs = [
        f"if(id % 80 = {n}, 1 + id / 1e6, 0) AS {name}"
        for n, name in enumerate(feature_names)
    ]
    train_df = spark.range(2400, numPartitions=1).selectExpr(
        *feature_exprs, "id % 80 >= 40 AS good"
    )
    assert set(learn_rules(train_df, feature_names)) == {
        (Condition(name, True, 0.5),) for name in feature_names
    }

    hypercube_rows = [
        (*[(n >> bit & 1) + n / 1e12 for bit in range(6)], n % 64 < 63)
        for n in range(64 * 24)
    ]
    train_df = create_literal_df(
        spark,
        hypercube_rows,
        "".join(f"{name} double, " for name in "abcdef") + "good boolean",
    )
    assert [len(rule) for rule in learn_rules(train_df.coalesce(1), "abcdef")] == [6]


def test_learns_no_rules_from_noise_or_without_bad_examples(spark):
    assert (
        learn_rules(examples(spark, lambda x, y, z: False, noise=0.2), ["x", "y", "z"])
        == []
    )
    assert learn_rules(examples(spark, lambda x, y, z: False), ["x", "y", "z"]) == []
    assert learn_quality_rules(
        compute_text_statistics(documents(spark, [])), labels(spark, [])
    ) == list(BASE_RULES)


def test_null_and_non_finite_values_match_no_condition(spark):
    invalid_rows = [(None, False), (math.nan, False), (math.inf, True), (9.0, None)]
    df = create_literal_df(
        spark,
        [(n / 10, n < 50) for n in range(100)] * 2 + invalid_rows,
        "x double, good boolean",
    )
    rules = learn_rules(df, ["x"])
    assert [
        [(condition.statistic, condition.above) for condition in rule] for rule in rules
    ] == [[("x", True)]]
    assert {
        math.isfinite(row.x)
        for row in df.where(first_matching_rule(rules).isNotNull()).collect()
    } == {True}


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 0.5), Condition("id", False, 2)),
        (Condition("id", True, 0),),
    ]
    matches = spark.range(3).select(first_matching_rule(rules)).collect()
    assert [row[0] for row in matches] == [None, "id > 0.5 AND id < 2", "id > 0"]


def test_learned_rules_drop_unseen_corrupted_text_without_udfs(spark):
    rows = [
        (
            n,
            (
                generate_corrupted_text(n // 3, 100)
                if n % 3 == 0
                else generate_prose(n, 100)
            ),
        )
        for n in range(600)
    ]
    labels_df = labels(
        spark,
        [(n, int(n % 3 > 0)) for n in range(400)] + [(None, 0), (1, None), (1, 1)],
    )
    rules = learn_quality_rules(
        compute_text_statistics(documents(spark, rows)), labels_df
    )
    test_df = documents(
        spark,
        [*rows[400:], (600, None), (603, ""), (606, generate_prose(0, 49)), rows[401]],
    )
    filtered_df = filter_by_quality_rules(test_df, rules)
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(test_df.where("doc_id % 3 > 0"))
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("sort_array") == 1
    )
    assert filter_by_quality_rules(documents(spark, []), rules).count() == 0


def test_job_matches_reference_counts_and_labels(spark, data_dir):
    input_dir = data_dir("sf0.01")
    result_df = jobs.apply_quality_rules(spark, input_dir)
    expected = [
        reference_statistics(row["doc_id"], row["text"])
        for row in collect_rows(read_table(spark, input_dir, "documents"))
    ]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")),
        expected,
    )
    labelled_rows = collect_rows(
        result_df.join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    assert (
        sum(
            row["kept"] != (row["quality"] == 1 and not row["base_failed"])
            for row in labelled_rows
        )
        <= 2
    )
