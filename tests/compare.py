"""Frame comparison with a float tolerance, independent of row order."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(left: pd.DataFrame, right: pd.DataFrame, key: list[str], tol: float = 1e-7) -> None:
    """Same rows (matched on ``key``) and, per column, the same values within ``tol``."""
    cols = list(left.columns)
    assert list(right.columns) == cols, (list(right.columns), cols)
    assert len(left) == len(right), (len(left), len(right))
    if key:
        value_cols = [c for c in cols if c not in key]
        lmap = {tuple(_norm(v) for v in r[: len(key)]): r[len(key):] for r in left[key + value_cols].itertuples(index=False, name=None)}
        rmap = {tuple(_norm(v) for v in r[: len(key)]): r[len(key):] for r in right[key + value_cols].itertuples(index=False, name=None)}
        assert len(lmap) == len(left), "key not unique in result"
        missing = set(lmap) ^ set(rmap)
        assert not missing, f"keys differ, e.g. {sorted(missing, key=str)[:5]}"
        for k, lv in lmap.items():
            for c, a, b in zip(value_cols, lv, rmap[k]):
                assert close(_norm(a), _norm(b), tol), f"{c} at {k}: {a!r} != {b!r}"
    else:
        la, ra = rows_of(left, cols), rows_of(right, cols)
        for x, y in zip(la, ra):
            assert all(close(p, q, tol) for p, q in zip(x, y)), f"{x} != {y}"
