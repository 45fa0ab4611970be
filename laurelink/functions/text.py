"""Unicode-aware text expressions."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\p{IsWhite_Space}"
IGNORE_CASE = "(?iu)"

# A word consists of letters, numbers and underscores. Java's own \b also counts combining marks.
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"


def whole_word_pattern(*words: str) -> str:
    """Build a regex that matches any of the given words as a whole word."""
    return f"{WORD_START}(?:{'|'.join(words)}){WORD_END}"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case."""
    return text.rlike(IGNORE_CASE + "|".join(phrases))


def has_text(text: Column) -> Column:
    """Check whether the value contains a non-whitespace character; false for null."""
    return text.isNotNull() & text.rlike(f"[^{WHITESPACE}]")


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"^{WHITESPACE}++|{WHITESPACE}(?<!{WHITESPACE}{WHITESPACE}){WHITESPACE}*+\z",
        "",
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space, then trim."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE}+", " "))


@cache
def _combining_mark_pattern() -> str:
    """Build a regex for characters with a non-zero combining class; unlike ``\\p{M}``, it excludes vowel signs."""
    code_points = [
        cp for cp in range(sys.maxunicode + 1) if unicodedata.combining(chr(cp))
    ]
    runs = [
        [cp for _, cp in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ]
    ranges = "|".join(rf"[\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}]" for run in runs)
    return rf"(?![\p{{ASCII}}\p{{L}}])(?:{ranges})"


def fold_text(text: Column) -> Column:
    """Normalise accents, width and case: decompose to NFKD, drop combining marks and lower-case.

    Spark SQL has no normalisation function, but it bundles ICU, which ``java_method`` can call
    without a Python UDF. Pure ASCII input skips that step.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    unaccented = F.regexp_replace(decomposed, _combining_mark_pattern(), "")
    return F.lower(
        F.when(F.octet_length(text) != F.length(text), unaccented).otherwise(text)
    )
