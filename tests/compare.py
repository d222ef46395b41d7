"""Compare a Spark result with an expected pandas frame as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for name in out.columns:
        col = out[name]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[name] = col.astype("datetime64[us]").astype("int64").where(col.notna(), None)
        elif col.dtype == object:
            out[name] = col.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    return (1, str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in r)
            for r in df.itertuples(index=False, name=None)]
    rows = [tuple(None if v is None or (not isinstance(v, (list, tuple, bytes, str)) and pd.isna(v)) else v
                  for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (int,)) and isinstance(b, (int,)):
        return int(a) == int(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _rows(_normalize(actual))
    e = _rows(_normalize(expected))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for x, y, name in zip(ra, re, actual.columns):
            assert _close(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\n{ra}\n{re}"
