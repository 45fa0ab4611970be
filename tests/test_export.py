"""Tests that export previews read only the first part files."""

import pytest

from laurelink.analytics.export import read_first_rows
from laurelink.sources.csv_files import write_csv


@pytest.mark.parametrize("size", [0, 3, 12])
def test_preview_reads_across_small_files_in_order(spark, output, size):
    df = spark.range(0, size, 1, 6).selectExpr(
        "id", r"concat('two\nlines, ', id) AS label"
    )
    write_csv(df, output.path)
    assert read_first_rows(output, df.schema) == [
        {"id": n, "label": f"two\nlines, {n}"} for n in range(min(size, 5))
    ]


def test_preview_does_not_open_later_files(spark, output):
    df = spark.range(0, 12, 1, 2)
    write_csv(df, output.path)
    # Add a deliberately malformed last part file that would fail to parse if read.
    output.write_bytes("part-99999.csv", b"id\nnot a number\n")
    assert read_first_rows(output, df.schema) == [{"id": n} for n in range(5)]
