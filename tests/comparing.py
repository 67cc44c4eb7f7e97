"""Helpers for comparing query results regardless of row order."""

import datetime
import math


def rows_of(frame):
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of time zone settings."""
    return frame.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, dict):
        return str([_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list):
        return str(list(map(_sort_key, value)))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return str(value.astimezone(datetime.UTC))
    return "" if isinstance(value, float) else repr(value)


def _values_match(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9)
    return _sort_key(left) == _sort_key(right)


def assert_same_rows(actual, expected, ignore=()):
    """Assert rows are equal as multisets, within float tolerance and excluding `ignore` columns."""
    actual, expected = (
        sorted(
            ({k: v for k, v in row.items() if k not in ignore} for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if not _values_match(actual_row, expected_row):
            mismatched_cols = [
                k
                for k in {*actual_row, *expected_row}
                if not _values_match(actual_row.get(k, ...), expected_row.get(k, ...))
            ]
            diff = {
                k: (repr(actual_row.get(k))[:300], repr(expected_row.get(k))[:300])
                for k in mismatched_cols
            }
            raise AssertionError(f"rows differ (actual, expected): {diff}")
