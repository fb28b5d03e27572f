"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _clean(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return list(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(x, y, rel, abs_tol):
    if isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
        if x is None or y is None or len(x) != len(y):
            return False
        return all(_close(*(float(v) if isinstance(v, (int, float)) else v for v in pair), rel, abs_tol)
                   for pair in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def frame_rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_clean(x) for x in rec) for rec in pdf[list(cols)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, duck_rel, cols=None, rel=1e-9, abs_tol=1e-9):
    """Equal multisets of rows on ``cols`` (all Spark columns by default)."""
    cols = list(cols or spark_df.columns)
    a = sorted((tuple(_clean(x) for x in r) for r in spark_df.select(*cols).collect()), key=_sort_key)
    b = sorted((tuple(_clean(x) for x in r) for r in duck_rel.select(*[f'"{c}"' for c in cols]).fetchall()),
               key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b)
           if len(x) != len(y) or not all(_close(p, r, rel, abs_tol) for p, r in zip(x, y))]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:2]}"
