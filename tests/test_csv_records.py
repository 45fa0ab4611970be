"""Cutting files into records, however they are split. The broken quoting in them is made up for the tests."""

import random

import pytest

from laurelink.plans import extracts, quality
from laurelink.sources.csv_records import split_csv_records
from laurelink.sources.deliveries import read_delivered_files
from laurelink.sources.extracts import REQUIRED_LISTING_COLUMNS
from laurelink.sources.file_tree import FileTree
from tests.tables import csv_record, listing


def _session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def _end_of_quoted_field(text, start):
    """Return the offset just past the quoted field at `start`, or None if no properly closed field starts there."""
    if text[start] != '"':
        return None
    pos = text.find('"', start + 1)
    while pos > 0 and text[pos + 1] == '"':
        pos = text.find('"', pos + 2)
    return (
        pos + 1 if pos > 0 and text.startswith((",", "\n", "\r\n"), pos + 1) else None
    )


def reference_records(text):
    """Parse `text` field by field into (record, has_stray_quote) pairs. The text must end with a line feed."""
    records = []
    start = 0
    pos = 0
    has_stray_quote = False
    while pos < len(text):
        pos = _end_of_quoted_field(text, pos) or pos
        while text[pos] not in ",\n":
            has_stray_quote = has_stray_quote or text[pos] == '"'
            pos = pos + 1
        if text[pos] == "\n":
            records.append((text[start:pos], has_stray_quote))
            start, has_stray_quote = pos + 1, False
        pos += 1
    return records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_parsed_across_input_splits(spark, tmp_path, line_end):
    notes = ["plain", 'say "x"', "two\nlines", 'a\r\n\n"b"\r', "", "é\U00020000"]
    files = {
        "big file.csv": [
            csv_record([n, notes[n % 6], notes[n % 5]]) for n in range(200)
        ],
        "stray quote.csv": ["a,b", '1,2"', "3,4", "5,6"],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes((line_end.join(records) + line_end * 2).encode())

    lines = read_delivered_files(
        _session_with_split_size(spark, 100), str(tmp_path)
    ).collect()
    assert len({line.line_id for line in lines}) == len(lines)
    expected = [
        (name, index + "".join(records[:index]).count("\n"), text)
        for name, records in files.items()
        for index, text in enumerate(records)
    ]
    assert (
        sorted((line.file_name, line.line_no, line.line_text) for line in lines)
        == expected
    )


def test_random_quoting_matches_sequential_reference_parser(spark, tmp_path):
    rng, expected = random.Random(6), []
    for filler_level, name in enumerate("abcdefgh"):
        parts = [
            '"',
            '"',
            '""',
            ",",
            "\n",
            "\n",
            "\r",
            '",x,"',
            ',"',
            '"\n',
            *["x", "x\n"] * filler_level**2,
        ]
        text = "".join(rng.choices(parts, k=400)) + "\n"
        (tmp_path / name).write_bytes(text.encode())
        first_line = 1
        for record_no, (record, has_stray_quote) in enumerate(reference_records(text)):
            expected.append((name, record_no, first_line, record, has_stray_quote))
            first_line += record.count("\n") + 1
    assert (
        sorted(
            extracts.cut_csv_files(
                _session_with_split_size(spark, 70), str(tmp_path)
            ).collect()
        )
        == expected
    )


def test_quote_opens_field_only_if_properly_closed(spark, tmp_path):
    records = {
        "1,a\rb": False,
        '2,"closed by no later line': True,
        "3,plain": False,
        '4,"two\nlines","and ""three""\n\nmore"': False,
        '5,"closed" too early,"x\ny"': True,
        '6,"never closed': True,
        "7,last": False,
    }
    (tmp_path / "file.csv").write_bytes("\n".join(records).encode())
    actual = sorted(extracts.cut_csv_files(spark, str(tmp_path)).collect())
    assert [(row.line_text, row.broken_quoting) for row in actual] == list(
        records.items()
    )


def test_stray_quote_invalidates_only_its_own_record(spark, tmp_path):
    malformed_title = '12" Mix'
    files = {
        "two-line titles": (
            1000,
            {5: malformed_title} | dict.fromkeys(range(90, 1000, 100), '"two\nlines"'),
        ),
        "near strays": (12_000, {500: malformed_title, 9500: malformed_title}),
        "far strays": (12_000, {500: malformed_title, 11_500: malformed_title}),
        "long field": (3, {1: '"' + "a line of some length\n" * 10_001 + '"'}),
    }
    row = listing("id", "Ash", track_name="{}")
    record_template = csv_record([row[name] for name in REQUIRED_LISTING_COLUMNS])
    for name, (record_count, titles) in files.items():
        records = [
            record_template.format(titles.get(index, "Song"))
            for index in range(record_count)
        ]
        (tmp_path / name).write_text(
            "\n".join([csv_record(REQUIRED_LISTING_COLUMNS), *records])
        )

    verdicts = quality.gate_deliveries(
        _session_with_split_size(spark, 50_000), "unused", files_dir=str(tmp_path)
    ).collect()
    counts = {row.file_name: (row.good_records, row.bad_records) for row in verdicts}
    assert [counts[name] for name in files] == [
        (999, 1),
        (11_998, 2),
        (11_998, 2),
        (3, 0),
    ]


def test_multiline_records_are_reassembled_without_broadcast(shuffling_spark, tmp_path):
    records = [
        csv_record([n, "three\n\nlines" if n % 10 == 3 else "one line"])
        for n in range(300)
    ]
    (tmp_path / "notes.csv").write_text("\n".join(records) + "\n")
    tree = FileTree(shuffling_spark, str(tmp_path))
    parsed_df = split_csv_records(tree.lines(), tree.file_name()).select(
        "line_no", "line_text"
    )
    assert sorted(parsed_df.collect()) == [
        (n + "".join(records[:n]).count("\n"), text) for n, text in enumerate(records)
    ]
