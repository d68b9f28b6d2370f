"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = rows_of(actual, columns), rows_of(expected, columns)
    for a, e in zip(a_rows, e_rows):
        for col, x, y in zip(columns, a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, a, e)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (col, a, e)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    assert str(x)[:10] == str(y)[:10] if type(x) is not type(y) else x == y, (col, a, e)
                else:
                    assert x == y, (col, a, e)
