"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["sightings", "log_lines", "sensor_locations", "cell_lines", "stay_lines",
          "json_docs", "route_lists"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (3, v)


def _key(row):
    return tuple(_norm(v) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """The Spark result and the DuckDB result hold the same multiset of rows
    (same columns by name; doubles compared with a relative tolerance)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    assert sorted(cols) == sorted(names), (cols, names)
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in cur.fetchall()]
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference SQL"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
