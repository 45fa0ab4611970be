"""Column expressions for cleaning and classifying award category labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelink.functions.evaluation import evaluate_once
from laurelink.functions.text import (
    IGNORE_CASE,
    WHITESPACE,
    collapse_whitespace,
    contains_any,
    whole_word_pattern,
)

OTHER_FAMILY = "Other"
CRAFT_FAMILY = "Production & Technical"

# Phrases that identify categories awarded for craft work rather than a performance.
CRAFT_PHRASES = (
    "notes",
    "liner",
    "historical",
    "engineer",
    "package",
    "mastering",
    "arrang",
    "producer of the year",
    "art direction",
)

# Keywords that identify categories whose nominee is a person rather than a work.
PERSON_WORDS = (
    "artist",
    "producer",
    "songwriter",
    "composer",
    "arranger",
    "engineer",
    "conductor",
)

_SONG_CATEGORY_PATTERN = rf"{IGNORE_CASE}{whole_word_pattern('song', 'single', 'track')}|^record of the year\z"
_NON_CLASSICAL_PATTERN = IGNORE_CASE + whole_word_pattern(
    f"non{WHITESPACE}*+-?{WHITESPACE}*+classical"
)
_CLASSICAL_PATTERN = IGNORE_CASE + whole_word_pattern("classical")


def _canonicalize_label(label: Column) -> Column:
    is_classical = label.rlike(_CLASSICAL_PATTERN) & ~label.contains("Non-Classical")
    producer_label = F.when(is_classical, "Producer Of The Year, Classical").otherwise(
        "Producer Of The Year, Non-Classical"
    )
    return F.when(contains_any(label, ["producer of the year"]), producer_label).when(
        label != "", label
    )


def clean_category(category: Column) -> Column:
    """Strip parenthesised remarks and normalise wording variants; return null if the result is empty."""
    normalized = F.regexp_replace(
        F.regexp_replace(category, r"\([^)]*+\)", " "),
        _NON_CLASSICAL_PATTERN,
        "Non-Classical",
    )
    return evaluate_once(
        F.trim(F.btrim(collapse_whitespace(normalized), F.lit(",;"))),
        _canonicalize_label,
    )


def first_matching_family(label: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the family of the first ``(family, pattern)`` rule that matches case-insensitively, or null."""
    matches = [
        F.when(label.rlike(f"(?iU){pattern}"), family) for family, pattern in rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def is_craft_category(category: Column, family: Column) -> Column:
    return (family == CRAFT_FAMILY) | contains_any(category, CRAFT_PHRASES)


def is_person_category(category: Column) -> Column:
    return contains_any(category, PERSON_WORDS)


def is_song_category(label: Column) -> Column:
    """Check whether a cleaned label is a single-song category, whose nominee is a song title."""
    return label.rlike(_SONG_CATEGORY_PATTERN)
