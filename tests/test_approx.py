"""Approximate summaries and sampling against brute-force exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from dealerlens import jobs
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_parts_within_error(spark, tables_dir):
    got = {(r.dealernumber, r.month_start): (r.distinct_parts, r.lines)
           for r in jobs.approx_distinct_parts(spark, tables_dir).collect()}
    exact = duck(tables_dir).execute("""
        SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE),
               COUNT(DISTINCT part_number), COUNT(*)
        FROM dealer_sales GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    ok = 0
    rel = []
    for d, m, distinct, lines in exact:
        est, n = got[(d, m)]
        assert n == lines
        ok += abs(est - distinct) <= 0.1 * distinct + 1
        if distinct >= 100:
            rel.append(abs(est - distinct) / distinct)
    assert ok >= 0.99 * len(exact)
    assert not rel or sum(rel) / len(rel) <= 0.05


def test_approx_sales_quantiles_rank_error(spark, tables_dir):
    rows = jobs.approx_sales_quantiles(spark, tables_dir).collect()
    con = duck(tables_dir)
    values = {}
    for region, m, v in con.execute("""
            SELECT e.region, CAST(date_trunc('month', s.calendardate) AS DATE), s.value
            FROM dealer_sales s JOIN dealer_master e ON s.dealernumber = e.dealernumber
            WHERE s.value IS NOT NULL""").fetchall():
        values.setdefault((region, m), []).append(v)
    assert len(rows) == len(values)
    for r in rows:
        obs = sorted(values[(r.region, r.month_start)])
        n = len(obs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = obs.index(est) + 1
            hi = n - obs[::-1].index(est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or min(abs(lo - target), abs(hi - target)) <= 0.01 * n


def test_approx_top_parts_are_the_heavy_hitters(spark, tables_dir):
    got = {(r.month_start, r.part_number): (r.est_lines, r.n)
           for r in jobs.approx_top_parts(spark, tables_dir).collect()}
    con = duck(tables_dir)
    counts = con.execute("""
        WITH l AS (SELECT CAST(date_trunc('month', calendardate) AS DATE) AS m, part_number
                   FROM dealer_sales WHERE part_number IS NOT NULL)
        SELECT l.m, part_number, COUNT(*), (SELECT COUNT(*) FROM l x WHERE x.m = l.m)
        FROM l GROUP BY 1, 2""").fetchall()
    for m, part, c, n in counts:
        if c >= 0.01 * n:
            assert (m, part) in got
        if c < 0.009 * n:
            assert (m, part) not in got
        if (m, part) in got:
            est, nn = got[(m, part)]
            assert nn == n and abs(est - c) <= 0.001 * n and est <= n


def test_sampled_sales_audit_is_stratified_and_repeatable(spark, tables_dir):
    sample = jobs.sampled_sales_audit(spark, tables_dir)
    rows = [tuple(r) for r in sample.collect()]
    again = [tuple(r) for r in jobs.sampled_sales_audit(spark, tables_dir).collect()]
    assert Counter(rows) == Counter(again)
    con = duck(tables_dir)
    source = Counter(tuple(r) for r in con.execute(
        "SELECT sale_id, dealernumber, part_number, calendardate, value, units, "
        "loaded_at AT TIME ZONE 'UTC' FROM dealer_sales").fetchall())
    picked = Counter((r[0], r[1], r[2], r[3], r[4], r[5], r[6].replace(tzinfo=None)) for r in rows)
    for row, c in picked.items():
        assert source[row] >= c
    sizes = Counter((r[1], r[3].replace(day=1)) for r in source.elements())
    chosen = Counter((r[1], r[3].replace(day=1)) for r in picked.elements())
    for stratum, n in sizes.items():
        k = chosen.get(stratum, 0)
        assert k >= 1
        assert abs(k - max(1, 0.01 * n)) <= 3 * math.sqrt(0.01 * n) + 1
    other_seed = [tuple(r) for r in jobs.sampled_sales_audit(spark, tables_dir, seed=7).collect()]
    assert Counter(other_seed) != Counter(rows)
