"""Plain Python reference implementations of the text normalization, numeric and CSV parsing rules."""

import math
import re
import statistics
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache

# These word lists are intentionally duplicated so that tests catch changes to the library's lists.
ROLE_WORDS = (
    "songwriter composer producer arranger engineer conductor musician performer vocalist artist writer lyricist "
    "remixer mixer"
).split()
BLOCKED_NAMES = (
    "various artists,original cast,original broadway cast,soundtrack,various,cast,unknown,traditional,anonymous"
).split(",")
GENERIC_REMARKS = "orchestra,ensemble,none,n a,na,tbd".split(",")
CRAFT_PHRASES = "notes,liner,historical,engineer,package,mastering,arrang,producer of the year,art direction".split(
    ","
)
PERSON_WORDS = "artist producer songwriter composer arranger engineer conductor".split()

ROLES = sorted(
    [*ROLE_WORDS, *(word + "s" for word in ROLE_WORDS)], key=len, reverse=True
)
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def blank(text):
    return not (text or "").strip()


def missing_as_none(value):
    """Convert empty strings and NaN to None, leaving other values unchanged."""
    return None if value == "" or value != value else value


def fold_case_and_accents(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", text or "")
        if unicodedata.combining(c) == 0
    ).lower()


def display_name(text):
    return " ".join(text.split()).strip("\"'`.") or None


@cache
def artist_key(text):
    key = display_name(fold_case_and_accents(text))
    return "various artists" if key and "various artists" in key else key


@cache
def match_key(text):
    normalized = "".join(
        c if unicodedata.category(c)[0] in "LN" else " "
        for c in fold_case_and_accents(text).replace("&", " and ")
    )
    return " ".join(word for word in normalized.split() if word != "the") or None


def blocked(text):
    return match_key(text) in BLOCKED_NAMES


def _is_word_char(text, pos):
    return 0 <= pos < len(text) and (
        unicodedata.category(text[pos])[0] in "LN" or text[pos] == "_"
    )


def words(text):
    return (
        "".join(c if _is_word_char(text, i) else " " for i, c in enumerate(text))
        .lower()
        .split()
    )


def _separator_length(text, pos):
    lookahead = text[pos : pos + 9].lower()
    if lookahead[0] in "&,/":
        return 1
    if lookahead.startswith(" x "):
        return 3
    if _is_word_char(text, pos - 1):
        return 0
    for word in ("and", "featuring", "with"):
        if lookahead.startswith(word) and not _is_word_char(text, pos + len(word)):
            return len(word)
    return (
        5 if lookahead.startswith("feat.") else 4 if lookahead.startswith("feat") else 0
    )


def clean_piece(piece):
    stripped = piece = piece.strip()
    if role := next(
        (role for role in ROLES if piece[-len(role) :].lower() == role), None
    ):
        stripped = piece[: -len(role)].strip().removesuffix(",").strip()
    if stripped.endswith(")"):
        stripped = stripped.partition("(")[0]
    return piece.strip(" ,;.") if stripped == piece else clean_piece(stripped)


def pieces(credit):
    text, parts, pos = (credit or "").strip(), [""], 0
    while pos < len(text):
        if length := _separator_length(text, pos):
            parts.append("")
            pos = len(text) - len(text[pos + length :].lstrip())
        else:
            parts[-1] += text[pos]
            pos += 1
    return list(filter(None, map(clean_piece, parts)))


def _split_trailing_parenthetical(text):
    prefix, open_paren, content = text.rstrip().rpartition("(")
    is_closed = open_paren and content.endswith(")") and content.count(")") == 1
    return (prefix, content[:-1]) if is_closed else ("", "")


def bracket(workers):
    prefix, content = _split_trailing_parenthetical(workers or "")
    if len(content) == 1 and _is_word_char(content, 0):
        content = _split_trailing_parenthetical(prefix)[1] or content
    return clean_piece(content) or None


def sorted_words(key):
    return " ".join(sorted(key.split()))


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    return row[-1]


def similarity(left, right, min_score=0):
    """Return the LCS similarity (0-100), or 0 if length or character counts rule out reaching ``min_score``."""
    total_length = len(left) + len(right)
    if 200 * min(len(left), len(right)) < min_score * total_length:
        return 0
    if 200 * len(_letters(left) & _letters(right)) < min_score * total_length:
        return 0
    return 200 * lcs_length(left, right) / total_length


@cache
def _letters(text):
    return frozenset((c, n) for c in set(text) for n in range(text.count(c)))


def csv_fields(record):
    """Parse an RFC 4180 record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for c in record:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if c == '"' else (state, fields[-1] + c)
            )
        elif c == ",":
            state, fields = "start", [*fields, ""]
        elif c == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (c if state == "closed" else "")
        elif c in '"\r\n' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + c
    return None if state == "quoted" else fields


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def groups(rows, *keys):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(rows_by_key)


def column(rows, name):
    """Return the column's values, excluding nulls and NaN."""
    return [
        row[name] for row in rows if row[name] is not None and row[name] == row[name]
    ]


def distinct(rows, *columns):
    return len(groups(rows, *columns))


def mean(values):
    """Return the exact mean of the non-null values, converting floats via their decimal ``repr``."""
    exact_values = [
        Fraction(repr(v)) if isinstance(v, float) else Fraction(v)
        for v in values
        if v is not None
    ]
    return statistics.mean(exact_values) if exact_values else None


def round_half_up(value, decimals):
    if value is None:
        return None
    scaled = math.floor(abs(Fraction(value)) * 10**decimals + Fraction(1, 2))
    return math.copysign(scaled / 10**decimals, value)


def report_pct(part, whole):
    return round_half_up(Fraction(100 * part, whole), 2) if whole else None


def metric_pct(part, whole, over_nothing=None):
    return float(round(Fraction(100 * part, whole), 4)) if whole else over_nothing


def nulls_last_key(*values):
    return tuple((True, 0) if value is None else (False, value) for value in values)
