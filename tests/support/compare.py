"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from pathlib import Path


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def read_report(folder: Path) -> list[dict]:
    """Read the rows of a CSV export in part-file order."""
    rows = []
    for part in sorted(folder.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that two lists contain the same rows, ignoring order."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :],
        expected[len(actual) :],
    )


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return _sort_key([value[name] for name in sorted(value)])
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if value is None or isinstance(value, float):
        return 0, 0
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (1, value) if isinstance(value, int) else (2, str(value))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name], tolerance) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
