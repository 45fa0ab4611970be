"""Artist name normalisation: display name, storage key and match key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelink.functions.evaluation import evaluate_once
from laurelink.functions.text import collapse_whitespace, fold_text

VARIOUS_ARTISTS = "various artists"

# Match keys of placeholder credits, which do not identify an artist and must never be linked.
BLOCKED_NAMES = (
    VARIOUS_ARTISTS,
    "original cast",
    "original broadway cast",
    "soundtrack",
    "various",
    "cast",
    "unknown",
    "traditional",
    "anonymous",
)

# Quotes and periods that are stripped from both ends of a name.
_TRIM_CHARS = "\"'`."

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"

# Fast path: most values are ASCII words separated by single spaces and skip every step except lower-casing.
_PLAIN_WORD_PATTERN = "(?![Tt][Hh][Ee](?![^ ]))[A-Za-z0-9]++"
_PLAIN_TEXT_PATTERN = rf"^{_PLAIN_WORD_PATTERN}(?: {_PLAIN_WORD_PATTERN})*+\z"


def _clean_name(name: Column) -> Column:
    return F.btrim(collapse_whitespace(name), F.lit(_TRIM_CHARS))


def _empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def display_name(name: Column) -> Column:
    """Format a name for display: collapse whitespace and strip surrounding quotes, preserving the spelling."""
    return F.when(name.rlike(_PLAIN_TEXT_PATTERN), name).otherwise(
        evaluate_once(_clean_name(name), _empty_to_null)
    )


def artist_key(name: Column) -> Column:
    """Build an artist's storage key: the display name, lower-cased and with accents removed."""
    return evaluate_once(
        F.when(name.rlike(_PLAIN_TEXT_PATTERN), F.lower(name)).otherwise(
            _clean_name(fold_text(name))
        ),
        lambda key: F.when(key.contains(VARIOUS_ARTISTS), VARIOUS_ARTISTS).when(
            key != "", key
        ),
    )


def match_key(text: Column) -> Column:
    """Build the key for matching names and titles: normalised words, with '&' replaced by 'and' and 'the' removed."""
    space = F.lit(" ")
    padded = F.concat(
        space, F.replace(fold_text(text), F.lit("&"), F.lit(" and ")), space
    )
    words = F.trim(
        F.regexp_replace(
            padded, f"{_WORD_SEPARATOR_PATTERN}(?:the{_WORD_SEPARATOR_PATTERN})*+", " "
        )
    )
    return F.when(text.rlike(_PLAIN_TEXT_PATTERN), F.lower(text)).otherwise(
        evaluate_once(words, _empty_to_null)
    )


def is_blocked(key: Column) -> Column:
    """Check whether a match key is a placeholder; false for null."""
    return F.coalesce(key.isin(*BLOCKED_NAMES), F.lit(False))


def is_matchable(key: Column) -> Column:
    """Check whether a match key is neither null nor a placeholder."""
    return key.isNotNull() & ~key.isin(*BLOCKED_NAMES)
