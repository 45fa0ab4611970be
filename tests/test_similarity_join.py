"""Tests that the similarity join matches a brute-force comparison while evaluating far fewer pairs."""

import random

import pytest

from laurelink.operators.similarity_join import SimilarityJoin
from laurelink.session import create_literal_df
from tests.model.basics import similarity, sorted_words

LETTERS = "abcdefghiklmnoprstuvz 가\U00020000"


def _generate_text_variants(lengths, seed):
    """Generate random texts, each with variants that differ by a few insertions and deletions."""
    rng, texts = random.Random(seed), set()
    for length in lengths:
        letters = rng.choices(LETTERS, k=length)
        for _ in range(4):
            texts.add("".join(letters))
            for _ in range(rng.randint(1, 1 + length // 8)):
                position = rng.randrange(len(letters))
                letters[position : position + 1] = rng.choice(
                    [
                        [letters[position], rng.choice(LETTERS)],
                        letters[:1] * (len(letters) == 1),
                    ]
                )
    return sorted(texts)


def _make_text_df(spark, texts):
    return create_literal_df(spark, zip(texts), "text string")


def _brute_force_pairs(left, right, threshold):
    return sorted(
        (a, b, score)
        for a in left
        for b in right
        if (score := similarity(a, b, threshold)) >= threshold
    )


@pytest.mark.parametrize("threshold", [80, 90, 95, 100])
def test_matches_brute_force_across_text_lengths(spark, threshold):
    texts = _generate_text_variants(
        [*range(1, 45), *range(45, 140, 9), 200, 265, 290], threshold
    )
    left = texts[::2] + texts[1::6]
    right = texts[1::2]
    matches = (
        SimilarityJoin(threshold)
        .between(_make_text_df(spark, left * 2), _make_text_df(spark, right))
        .collect()
    )
    assert sorted(matches) == _brute_force_pairs(left, right, threshold) != []


def test_threshold_is_inclusive(spark):
    texts = [
        "abcdefghijklmnopqrst",
        "abcdefghijXlmnopqrst",
        "bcdefghijklmnopqrst",
        "bcdefghijYlmnopqrst",
    ]
    matches = SimilarityJoin(95).within(_make_text_df(spark, texts)).collect()
    assert sorted(row.similarity for row in matches) == [95, 200 * 19 / 39]


def test_splits_skewed_buckets_without_losing_pairs(shuffling_spark):
    texts = [
        f"radio orchestra number {n:03d}" for n in range(120)
    ] + _generate_text_variants([300], 1)
    matches = (
        SimilarityJoin(95, pairs_per_entry=0.5, block_side=3)
        .within(_make_text_df(shuffling_spark, texts))
        .collect()
    )
    assert sorted(matches) == [
        pair for pair in _brute_force_pairs(texts, texts, 95) if pair[0] < pair[1]
    ]


def test_common_prefix_does_not_cause_candidate_explosion(spark):
    rng = random.Random(2)
    texts_df = _make_text_df(
        spark,
        {
            "choir festival " + "".join(rng.choices(LETTERS[:21], k=9))
            for _ in range(6000)
        },
    )
    input_df = texts_df.selectExpr("text", "true AS is_left", "true AS is_right")
    candidates_df = SimilarityJoin(95, pairs_per_entry=4).candidates(input_df)
    assert candidates_df.where("left_text < right_text").count() < 0.01 * 6000**2 / 2


@pytest.mark.parametrize("threshold", [90, 95])
def test_unrelated_long_credits_produce_few_candidates(spark, model, threshold):
    rng = random.Random(3)
    names = sorted(model("sf0.01").index)
    credits = [
        sorted_words(" ".join(rng.sample(names, rng.randint(10, 30))) + " orchestra")
        for _ in range(400)
    ]
    input_df = _make_text_df(spark, credits).selectExpr(
        "text", "true AS is_left", "true AS is_right"
    )
    assert SimilarityJoin(threshold).candidates(input_df).where(
        "left_text < right_text"
    ).distinct().count() < len(credits)


def test_prunes_entries_without_left_side_match(shuffling_spark, monkeypatch):
    texts = _generate_text_variants([20] * 100, 4)
    entry_counts = []
    original_method = SimilarityJoin._crowded_buckets

    def record_entry_count(join, entries, may_split):
        entry_counts.append(entries.count())
        return original_method(join, entries, may_split)

    monkeypatch.setattr(SimilarityJoin, "_crowded_buckets", record_entry_count)
    left = texts[::100]
    matches = (
        SimilarityJoin(90)
        .between(
            _make_text_df(shuffling_spark, left), _make_text_df(shuffling_spark, texts)
        )
        .collect()
    )
    assert sorted(matches) == _brute_force_pairs(left, texts, 90)
    assert entry_counts[0] < 2 * len(texts)


def test_rejects_low_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityJoin(50)
