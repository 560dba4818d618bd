"""Comparison helpers shared by the tests."""

import datetime
import numbers
import os

import duckdb
import numpy as np
import pandas as pd


def cell(x):
    if x is None:
        return None
    if isinstance(x, (list, tuple, np.ndarray)):
        return repr([cell(y) for y in x])
    if isinstance(x, (pd.Timestamp, datetime.datetime)):
        if pd.isna(x):
            return None
        d = x.to_pydatetime() if isinstance(x, pd.Timestamp) else x
        return repr(str(d.date())) if d.time() == datetime.time(0) else repr(str(d))
    if isinstance(x, datetime.date):
        return repr(str(x))
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (bool, np.bool_)):
        return repr(bool(x))
    if isinstance(x, numbers.Number):
        return round(float(x), 6)
    return repr(x)


def rows(df: pd.DataFrame):
    """Order-insensitive, rounded rows of a pandas frame."""
    return sorted((tuple(cell(v) for v in r) for r in df.astype(object).itertuples(index=False)),
                  key=repr)


def assert_same(a: pd.DataFrame, b: pd.DataFrame):
    assert list(a.columns) == list(b.columns)
    ra, rb = rows(a), rows(b)
    if ra != rb:
        only_a = [r for r in ra if r not in set(rb)][:5]
        only_b = [r for r in rb if r not in set(ra)][:5]
        raise AssertionError(f"{len(ra)} vs {len(rb)} rows; only left {only_a}; only right {only_b}")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()
