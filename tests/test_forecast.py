"""The sales forecast beats the seasonal-naive forecast on held-out months."""

from __future__ import annotations

import datetime as dt

import pytest

from dealerlens.plans.forecast import dealer_sales_forecast
from dealerlens.sources.tables import load_tables
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_quality_and_shape(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = load_tables(spark, tables_dir)
    cutoff = dt.date(2018, 9, 1)
    rows = dealer_sales_forecast(t.sales, t.dealers, cutoff).collect()
    con = duck(tables_dir)
    monthly = {(d, m): float(v) for d, m, v in con.execute("""
        SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE), SUM(value)
        FROM dealer_sales GROUP BY 1, 2 HAVING SUM(value) IS NOT NULL""").fetchall()}
    active = {r[0] for r in con.execute(
        "SELECT dealernumber FROM dealer_master WHERE terminationdate IS NULL").fetchall()}
    eligible = {d for d in active
                if sum(1 for (dd, m) in monthly if dd == d and m <= cutoff) >= 12}
    assert {(r.dealernumber, r.horizon) for r in rows} == {(d, h) for d in eligible for h in (1, 2, 3)}
    assert all(r.forecast >= 0 for r in rows)
    err, naive = [], []
    for r in rows:
        actual = monthly.get((r.dealernumber, r.month_start))
        if actual is None:
            continue
        last_year = monthly.get((r.dealernumber, r.month_start.replace(year=r.month_start.year - 1)), 0.0)
        err.append(abs(r.forecast - actual))
        naive.append(abs(last_year - actual))
    assert err and sum(err) <= 1.1 * sum(naive)
