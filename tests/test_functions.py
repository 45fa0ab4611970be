"""Tests for column expressions: explicit examples and randomized checks against brute-force reference functions."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from laurelink.functions import categories, credits, names, numbers
from laurelink.functions.csv_fields import split_record
from laurelink.functions.similarity import common_subsequence_length
from laurelink.functions.text import has_text, trim_space
from laurelink.session import create_literal_df
from tests.model import basics

# Fragments used to generate synthetic malformed names and credits.
NAME_PARTS = [
    *"aEß .'\"`&_-1İΣé\t 　́ा¨ﬁＺ＆½𝐁가",
    "the",
    "The ",
    "various artists",
    "́ ",
]
CREDIT_PARTS = [
    *"a .,;/&()x\n ́_s",
    *[
        " x ",
        "and",
        " AND ",
        "feat",
        "feat.",
        "featuring",
        "with",
        "(A)",
        "(Elm)",
        " (live)",
    ],
    *["artist", "Writer", "songwriter", "remixers", ", producer", "mixer", "song"],
]


def apply_column_function(spark, function, values, data_type="string"):
    df = create_literal_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def random_texts(parts, count=6000, max_parts=8):
    rng = random.Random(11)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            names.display_name,
            {'  "Zoë   Marl." ': "Zoë Marl", "' a '": " a ", "...": None, None: None},
        ),
        (
            names.artist_key,
            {
                "ＺOË Marl": "zoe marl",
                "(Various  Artists) II": "various artists",
                "कीमा": "कीमा",
            },
        ),
        (
            names.match_key,
            {
                "The Owls & the Ash!": "owls and ash",
                "Them": "them",
                "the": None,
                "a_b": "a b",
            },
        ),
        (
            credits.split_credit,
            {
                "Ash feat. Elm (piano), composers": ["Ash", "Elm"],
                "Sandy": ["Sandy"],
                " ": [],
            },
        ),
        (
            credits.final_bracket,
            {"Oak, mixer (Ash, artist) (A)": "Ash", "(Ash) Oak": None, "((Ash))": None},
        ),
        (
            categories.clean_category,
            {
                "Best Song (Single Or Track),": "Best Song",
                "Best Album, non classical": "Best Album, Non-Classical",
                "Classical Producer of the Year": "Producer Of The Year, Classical",
                "Producer of the Year (Classical)": "Producer Of The Year, Non-Classical",
                "(Special)": None,
            },
        ),
    ],
)
def test_examples_return_expected_values(spark, function, examples):
    assert apply_column_function(spark, function, examples) == list(examples.values())


@pytest.mark.parametrize(
    ("function", "rule", "parts"),
    [
        (names.display_name, basics.display_name, NAME_PARTS),
        (names.artist_key, basics.artist_key, NAME_PARTS),
        (names.match_key, basics.match_key, NAME_PARTS),
        (trim_space, str.strip, NAME_PARTS),
        (has_text, lambda text: not basics.blank(text), NAME_PARTS),
        (credits.split_credit, basics.pieces, CREDIT_PARTS),
        (credits.clean_piece, basics.clean_piece, CREDIT_PARTS),
        (credits.final_bracket, basics.bracket, CREDIT_PARTS),
        (split_record, basics.csv_fields, [*'a,,"\\\n 𝐁', '""', '"a,b"']),
    ],
)
def test_random_strings_match_reference_model(spark, function, rule, parts):
    texts = random_texts(parts)
    actual = zip(texts, apply_column_function(spark, function, texts), strict=True)
    assert [
        (text, result, rule(text)) for text, result in actual if result != rule(text)
    ] == []


def test_very_long_strings_are_processed_without_truncation(spark):
    repeats = 30_000
    assert apply_column_function(
        spark, credits.clean_piece, ["Ash" + ", producer" * repeats]
    ) == ["Ash"]
    assert (
        apply_column_function(
            spark, credits.split_credit, ["Ash" + " " * repeats + "Oak & Elm"]
        )[0][1]
        == "Elm"
    )
    assert apply_column_function(
        spark, credits.final_bracket, ["(" * repeats + "Elm)"]
    ) == ["Elm"]
    assert apply_column_function(
        spark, names.match_key, ["the " * repeats + "End"]
    ) == ["end"]
    assert apply_column_function(
        spark, split_record, ['"a""b",' * repeats + '"' + '""' * repeats + '"']
    ) == [['a"b'] * repeats + ['"' * repeats]]


def test_lcs_length_matches_reference_model(spark):
    texts = random_texts("abc 가\U00020000", 4000, 12)
    pairs = list(zip(texts[::2], texts[1::2], strict=True))
    actual = apply_column_function(
        spark,
        lambda pair: common_subsequence_length(pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert actual == [basics.lcs_length(*pair) for pair in pairs]


def test_percentages_round_exact_ties_correctly(spark):
    pairs = [
        (part, total)
        for total in (0, 3, 160, 3200, 4000, 16_000, 8 * 10**14)
        for part in range(0, 300)
    ]
    for function, reference_fn in (
        (numbers.report_pct, basics.report_pct),
        (numbers.metric_pct, basics.metric_pct),
    ):
        actual = apply_column_function(
            spark, lambda pair, f=function: f(pair[0], pair[1]), pairs, "array<bigint>"
        )
        assert actual == [reference_fn(*pair) for pair in pairs]


def test_mean_rounding_tolerates_floating_point_error(spark):
    near_ties = [0.12345, 0.12344999999999999, -0.12344999999999999]
    expected = basics.round_half_up(Fraction("0.12345"), 4)
    assert apply_column_function(
        spark, lambda value: numbers.round_mean(value, 4), near_ties, "double"
    ) == [expected, expected, -expected]
