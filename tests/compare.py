"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

COLLECTIONS = ("shop_orders", "products", "warehouses", "plants", "facilities", "offers", "offer_events",
               "movies", "prompts", "order_changes", "accounts", "transfer_approvals")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLLECTIONS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 9):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False), places)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (pd.api.extensions.ExtensionArray,)):
        return tuple(norm(x, places) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _split(row):
    """Top-level floats apart from the rest, which serves as the match key."""
    key = tuple("<float>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return key, floats


def _rows(values, places):
    out = []
    for row in values:
        out.append(tuple(float(x) if isinstance(x, (float, np.floating)) and not math.isnan(x)
                         else norm(x, places) for x in row))
    return out


def assert_same(df, con, sql: str, places: int = 9, rel_tol: float = 1e-9) -> None:
    """Same multiset of rows; top-level floats compare within ``rel_tol``."""
    rel = con.sql(sql)
    assert list(rel.columns) == list(df.columns), f"columns differ: {rel.columns} vs {df.columns}"
    got = _rows([tuple(r) for r in df.collect()], places)
    want = _rows(rel.fetchall(), places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups_got, groups_want = {}, {}
    for rows, groups in ((got, groups_got), (want, groups_want)):
        for row in rows:
            key, floats = _split(row)
            groups.setdefault(key, []).append(floats)
    missing = [k for k in groups_want if k not in groups_got]
    extra = [k for k in groups_got if k not in groups_want]
    assert not missing and not extra, f"e.g. missing {missing[:2]} extra {extra[:2]}"
    for key, want_f in groups_want.items():
        got_f = sorted(groups_got[key])
        want_f = sorted(want_f)
        assert len(got_f) == len(want_f), f"{key}: {len(got_f)} rows, expected {len(want_f)}"
        for a, b in zip(got_f, want_f):
            for x, y in zip(a, b):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12), f"{key}: {a} vs {b}"
