"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0)) for x in r)


def rows_of(frame: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict)) and pd.isna(x)) else x, digits) for x in rec))
    return sorted(out, key=_sort_key)


def _same(a, b, digits) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=10.0 ** -digits)
    return a == b


def _open_rows(frame: pd.DataFrame, keys, open_cols, group=None) -> pd.DataFrame:
    """Blank the open columns of rows whose key repeats (their values depend on row order).

    With ``group``, every row of a group holding a repeated key is open.
    """
    frame = frame.copy()
    dup = frame.duplicated(subset=list(keys), keep=False)
    if group:
        bad = set(map(tuple, frame.loc[dup, list(group)].itertuples(index=False)))
        dup = frame[list(group)].apply(tuple, axis=1).isin(bad)
    for c in open_cols:
        frame[c] = frame[c].astype(object)
        frame.loc[dup, c] = None
    return frame


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 6, columns=None, open_keys=None, open_cols=(),
                open_group=None):
    got = spark_df.toPandas()
    want = duckdb_frame(source_dir, sql)
    if open_keys:
        got = _open_rows(got, open_keys, open_cols, open_group)
        want = _open_rows(want, open_keys, open_cols, open_group)
    cols = list(columns or got.columns)
    assert list(got.columns)[: len(cols)] == cols or set(cols) <= set(got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = rows_of(got, cols, digits), rows_of(want, cols, digits)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b) and all(_same(x, y, digits) for x, y in zip(a, b)), f"row {i}: spark {a} != duckdb {b}"
