"""Column expressions for parsing award credits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelink.functions.names import BLOCKED_NAMES
from laurelink.functions.text import (
    IGNORE_CASE,
    WHITESPACE,
    WORD_START,
    null_if_empty,
    trim_space,
    whole_word_pattern,
)

# Roles that may follow a name in a credit, each with an optional plural s.
ROLE_WORDS = (
    "songwriter",
    "composer",
    "producer",
    "arranger",
    "engineer",
    "conductor",
    "musician",
    "performer",
    "vocalist",
    "artist",
    "writer",
    "lyricist",
    "remixer",
    "mixer",
)

# Match keys of parenthesised remarks that do not identify a performer.
GENERIC_REMARKS = ("orchestra", "ensemble", "none", "n a", "na", "tbd")

# Delimiters between the names in a joint credit.
_SEPARATOR_PATTERN = rf"{IGNORE_CASE}(?:[&,/]|{whole_word_pattern('and', 'featuring', 'with')}|{WORD_START}feat\.?| x ){WHITESPACE}*"

# Trailing parentheses, optionally followed by a one-character marker such as (A).
_TRAILING_PARENS_PATTERN = (
    rf"\(([^()]++)\){WHITESPACE}*+(?:\([\p{{L}}\p{{N}}_]\){WHITESPACE}*+)?\z"
)


def _reversed_suffix_pattern() -> str:
    """Build a regex for trailing roles, a parenthesised remark and the roles before it, in a reversed string.

    Anchoring at the start of the reversed string takes one linear pass; searching forwards
    for a suffix would try every role at every position.
    """
    reversed_roles = "|".join(
        word[::-1] for word in sorted(ROLE_WORDS, key=len, reverse=True)
    )
    roles_pattern = (
        f"{WHITESPACE}*+(?:s?(?:{reversed_roles}){WHITESPACE}*+,?{WHITESPACE}*+)*+"
    )
    return rf"{IGNORE_CASE}(?s)^{roles_pattern}(?:\).*\({roles_pattern})?"


def clean_piece(piece: Column) -> Column:
    """Strip trailing roles and remarks, so 'Name (piano), composers' becomes 'Name'; the result may be empty."""
    reversed_piece = F.reverse(trim_space(piece))
    return F.btrim(
        F.reverse(F.regexp_replace(reversed_piece, _reversed_suffix_pattern(), "")),
        F.lit(" ,;."),
    )


def split_credit(credit: Column) -> Column:
    """Split a joint credit into cleaned, non-empty names, preserving their order."""
    return F.array_remove(
        F.transform(F.split(trim_space(credit), _SEPARATOR_PATTERN), clean_piece), ""
    )


def final_bracket(workers: Column) -> Column:
    """Extract the cleaned content of the trailing parentheses in a contributors string, or null."""
    return null_if_empty(
        clean_piece(F.regexp_extract(workers, _TRAILING_PARENS_PATTERN, 1))
    )


def is_generic_remark(key: Column) -> Column:
    """Check whether the match key of parenthesised text is a single letter, a generic remark or a placeholder."""
    return F.coalesce(
        key.isin(*GENERIC_REMARKS, *BLOCKED_NAMES) | key.rlike(r"^[a-z]\z"),
        F.lit(False),
    )


def award_business_key() -> Column:
    """Build a pipe-delimited key from year, category, nominee and artist, treating nulls as empty strings."""
    key_cols = ("year", "category", "nominee", "artist")
    return F.concat_ws(
        "|",
        *[F.coalesce(F.col(column).cast("string"), F.lit("")) for column in key_cols],
    )
