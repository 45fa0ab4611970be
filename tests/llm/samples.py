"""Synthetic documents and simple reference helpers for the corpus tests."""

import random
import re
import string
from pathlib import Path

import duckdb
from hypothesis import strategies as st

from laurelink.llm.sql import get_sql_statement
from laurelink.session import create_literal_df

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "ion",
    "ble",
    "ou",
    "st",
    "é",
    "ü",
    "ña",
    "ly",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "salt",
    "listed",
    "hit",
    "digest",
    "score",
    "words",
    "counts",
    "n_words",
    "piece",
    "a.b",
)

# Tokenizer edge cases: whitespace variants, contractions, digits, combining marks and special tokens.
EDGE_CASE_FRAGMENTS = (
    *" " * 4,
    *"\n\r\t\x0b\x1c\x85\xa0\u2003\u3000\u0301aAsΣé語🙂.,;'1<|",
    "the",
    "'s",
    "<|endoftext|>",
)
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=20)


def generate_prose(seed, num_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def edge_case_rows():
    """Return (id, text) pairs covering null, empty, blank, short, very long, duplicate and ordinary texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "two words",
        "É é \u00a0 no\u00a0break\u3000wide\x85next \x1c \x00nul",
        "It's 12.5%, or  so...\r\n\r\n   indented;\r\n\tx = {a|b} <tag> 🙂🙂 漢字 e\u0301 \u0301 ΟΔΟΣ. İ",
        "a b c a b c a b c\nsame line\nsame line\n \n \nsame line\r",
        "<|endoftext|> <s> trailing   ",
        "x" * 20_000,
        generate_prose("long", 60_000),
        *[generate_prose(seed, 30 + 20 * seed) for seed in range(8)],
    ]
    rows = list(enumerate(texts, -3))
    return [*rows, rows[-1], (None, "no id here"), (None, None), (2**62, texts[-2])]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text) pairs, with extra columns to expose column name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr(
        "*",
        *[
            f"if(doc_id % 2 = 0, '{name}', NULL) AS `{name}`"
            for name in CONFLICTING_COLUMNS
        ],
    )


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def split_words(text, lower=False):
    text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_corrupted_text(seed, num_words):
    """Generate text with one of four kinds of corruption. Line breaks are kept so they don't leak the label."""
    rng = random.Random(seed)
    words = generate_prose(seed, num_words).split(" ")
    return (
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[: num_words // 20] for _ in range(20)),
    )[seed % 4]


def run_reference_sql(query_name, folder):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(get_sql_statement(query_name)).fetchall()
