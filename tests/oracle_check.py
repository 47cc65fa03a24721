"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["series_docs", "samples", "packet_lines", "scored_packets", "signatures",
          "verdict_feed", "cv_folds", "boost_rounds", "holdout_preds"]


def duck_result(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    """Assert equal multisets of rows, column names and order included."""
    d_cols, d_rows = duck_result(tables_dir, sql)
    assert spark_df.columns == d_cols, (spark_df.columns, d_cols)
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
    return len(s_sorted)
