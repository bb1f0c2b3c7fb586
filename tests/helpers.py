"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from dealerlens.sources.schemas import TABLE_NAMES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the five tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple(x if (x is None or x[0] != "f") else ("f",) for x in row)


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-12):
    """Multiset equality; doubles compared with a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    ka = Counter(_key(r) for r in a)
    ke = Counter(_key(r) for r in e)
    if ka != ke:
        missing = list((ke - ka).elements())[:5]
        extra = list((ka - ke).elements())[:5]
        raise AssertionError(f"rows differ; missing={missing} extra={extra}")
    def floats(r):
        return [x[1] for x in r if x is not None and x[0] == "f"]
    sa = sorted(a, key=lambda r: (repr(_key(r)), [f if not math.isnan(f) else 0 for f in floats(r)]))
    se = sorted(e, key=lambda r: (repr(_key(r)), [f if not math.isnan(f) else 0 for f in floats(r)]))
    for ra, re_ in zip(sa, se):
        for fa, fe in zip(floats(ra), floats(re_)):
            assert math.isclose(fa, fe, rel_tol=rel_tol, abs_tol=abs_tol), (ra, re_)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()
