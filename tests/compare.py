"""Helpers for comparing result tables regardless of row order."""

from fractions import Fraction

import pytest


def collect_rows(df):
    return df.toArrow().to_pylist()


def _is_number(value):
    return isinstance(value, int | float | Fraction) and not isinstance(value, bool)


def _ordered(rows):
    return sorted(
        rows,
        key=lambda row: [
            f"{float(v) + 0:.9e}" if _is_number(v) else str(v) for v in row
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats approximately.

    ``expected`` holds tuples in the column order of ``actual``, or dicts from which those columns are selected.
    """
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    for actual_row, row in zip(
        _ordered(tuple(row.values()) for row in actual),
        _ordered(expected_rows),
        strict=True,
    ):
        if actual_row != row:
            approx_row = [
                (
                    pytest.approx(float(v), rel=1e-9, abs=0)
                    if isinstance(v, float | Fraction)
                    else v
                )
                for v in row
            ]
            assert dict(zip(columns, actual_row, strict=True)) == dict(
                zip(columns, approx_row, strict=True)
            )
