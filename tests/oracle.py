"""Comparison of a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["car_listings", "score_requests", "model_runs", "model_terms", "price_predictions"]


def duck_tables(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """Views over tables that are folders of parquet files."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet/*.parquet')")
    return con


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4g}") if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql, rel=1e-6):
    cols = spark_df.columns
    got = [tuple(_canon(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    dcols = rel_.columns
    idx = [dcols.index(c) for c in cols]
    exp = [tuple(_canon(r[i]) for i in idx) for r in rel_.fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
