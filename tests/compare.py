"""Helpers that compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ("arenas", "raw_fixtures", "match_results", "schedule_pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def normalise(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, ordered: bool = False, digits: int = 6):
    g, w = normalise(got, digits), normalise(want, digits)
    if ordered:
        assert len(g) == len(w), (len(g), len(w))
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(g, w)) if a != b]
        assert not bad, bad[:5]
    else:
        cg, cw = Counter(g), Counter(w)
        missing, extra = cw - cg, cg - cw
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
