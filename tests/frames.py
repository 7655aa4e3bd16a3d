"""Comparing result tables as unordered sets of rows, with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(x):
    if x is None or x is pd.NA:
        return None
    if isinstance(x, bool | np.bool_):
        return bool(x)
    if isinstance(x, float | np.floating | int | np.integer):
        if math.isnan(x):
            return None
        return round(float(x), 7) + 0.0
    if isinstance(x, list | tuple | np.ndarray):
        return tuple(_cell(v) for v in x)
    if isinstance(x, pd.Timestamp):
        return x.tz_convert("UTC").value if x.tzinfo else x.tz_localize("UTC").value
    if x is pd.NaT:
        return None
    return x


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(actual.columns)
    a, b = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b, strict=True):
        assert x == y, f"{x} != {y}"
