"""Helpers to compare a Spark result with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_ROOT = Path(__file__).resolve().parent.parent / "paddock"
SOURCE_TABLES = ["jvd_ra", "jvd_se", "jvd_se_feed", "jvd_um", "jvd_hr"]


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(SQL_ROOT.glob("*/*.sql"))}


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {len(list((expected - got).elements()))}: {missing}\nextra {len(list((got - expected).elements()))}: {extra}"
