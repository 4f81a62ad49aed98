"""Helpers that compare a Spark result with an SQL statement run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["marks", "book_assets", "instruments", "curve_rates", "return_files", "books", "policy_meetings"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def frame_rows(df: pd.DataFrame, key: list[str]) -> dict:
    out = {}
    for rec in df.to_dict("records"):
        k = tuple(_norm(rec[c]) for c in key)
        out[k] = {c: _norm(v) for c, v in rec.items() if c not in key}
    return out


def same_value(a, b, rel: float = 1e-7, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= abs_ + rel * max(abs(float(a)), abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, con, sql: str, key: list[str], rel: float = 1e-7, limit: int = 10) -> list[str]:
    """Differences between the Spark rows and the SQL rows, matched on ``key``."""
    left = frame_rows(spark_df.toPandas(), key)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    right = frame_rows(pd.DataFrame([dict(zip(cols, r)) for r in cur.fetchall()], columns=cols), key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for k in list(left.keys() - right.keys())[:limit]:
        problems.append(f"extra key {k}")
    for k in list(right.keys() - left.keys())[:limit]:
        problems.append(f"missing key {k}")
    bad = 0
    for k in left.keys() & right.keys():
        for c, v in right[k].items():
            if c in left[k] and not same_value(left[k][c], v, rel):
                bad += 1
                if bad <= limit:
                    problems.append(f"{k} {c}: spark={left[k][c]} sql={v}")
    if bad:
        problems.append(f"{bad} differing values")
    return problems
