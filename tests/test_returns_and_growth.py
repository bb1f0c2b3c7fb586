"""The trace of returned sales and the growth drivers against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from dealerlens.operators.versions import latest_versions
from dealerlens.plans.growth_drivers import region_growth_drivers
from dealerlens.plans.returns import returned_sales_trace
from dealerlens.sources.schemas import DEALER_MASTER, DEALER_SALES
from dealerlens.sources.tables import load_tables
from tests.helpers import assert_same_rows, spark_rows

LOADED = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def plain_trace(lines):
    """Takes the oldest open units one line after the other; ``lines`` are latest versions."""
    found, queues = [], defaultdict(list)
    kept = [r for r in lines if r.part_number is not None and r.units]
    for r in sorted(kept, key=lambda r: (r.calendardate, r.units < 0, r.sale_id)):
        queue = queues[r.dealernumber, r.part_number]
        if r.units > 0:
            queue.append([r, r.units])
            continue
        left, month = -r.units, r.calendardate.replace(day=1)
        while left and queue:
            sale, open_units = queue[0]
            taken = min(left, open_units)
            value = None if sale.value is None else float(sale.value) * taken / sale.units
            found.append((r.sale_id, sale.sale_id, r.dealernumber, r.part_number, month,
                          sale.calendardate.replace(day=1), taken, value))
            left, queue[0][1] = left - taken, open_units - taken
            if not queue[0][1]:
                queue.pop(0)
        if left:
            found.append((r.sale_id, None, r.dealernumber, r.part_number, month, None, left, None))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_trace_equals_a_queue(spark, folder, request):
    sales = load_tables(spark, request.getfixturevalue(folder)).sales
    expected = plain_trace(latest_versions(sales).collect())
    assert expected
    assert_same_rows(spark_rows(returned_sales_trace(sales)), expected)


def test_trace_of_many_returns_of_few_parts(spark):
    # Made up for the test: two parts with as many returns as sales, ties of dates and NULLs.
    rows = [(i, "1", "ab"[i % 2], dt.date(2018, 1 + i * 7 % 11, 1 + i % 2), None if i % 9 == 0 else Decimal(i * 3),
             None if i % 23 == 0 else (i * 5 % 9) - 4, LOADED) for i in range(300)]
    sales = spark.createDataFrame(rows, DEALER_SALES)
    expected = plain_trace(latest_versions(sales).collect())
    assert Counter(r[1] is None for r in expected)[True] > 1
    assert_same_rows(spark_rows(returned_sales_trace(sales)), expected)
    assert returned_sales_trace(sales.limit(0)).collect() == []


def test_trace_looks_at_each_line_of_a_part_once(spark):
    plan = returned_sales_trace(spark.createDataFrame([], DEALER_SALES))._jdf.queryExecution().executedPlan().toString()
    # A window up to the last row would go through all later lines again for every line.
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan


def plain_drivers(sales, dealers):
    regions = defaultdict(list)
    for d in dealers:
        if d.terminationdate is None and d.region is not None:
            regions[d.dealernumber].append(d.region)
    months = defaultdict(lambda: defaultdict(lambda: [Decimal(0), 0]))
    for r in sales:
        for region in regions[r.dealernumber]:
            sums = months[region, r.calendardate.replace(day=1)][r.part_number]
            sums[0] += r.value or 0
            sums[1] += r.units or 0
    found = []
    for (region, month), now in list(months.items()):
        before = months.get((region, month.replace(year=month.year - 1)))
        if before is None:
            continue
        volume = price = 0.0
        new = dropped = other = Decimal(0)
        for part in now.keys() | before.keys():
            if part not in before:
                new += now[part][0]
            elif part not in now:
                dropped -= before[part][0]
            else:
                (v1, u1), (v0, u0) = now[part], before[part]
                if u1 > 0 and u0 > 0:
                    volume += (u1 - u0) * float(v0) / u0
                    price += float(v1) - u1 * float(v0) / u0
                else:
                    other += v1 - v0
        found.append((region, month, sum(v for v, _ in now.values()), sum(v for v, _ in before.values()),
                      volume, price, new, dropped, other))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_drivers_equal_a_plain_version_and_add_up(spark, folder, request):
    t = load_tables(spark, request.getfixturevalue(folder))
    found = region_growth_drivers(t.sales, t.dealers).collect()
    assert_same_rows([tuple(r) for r in found], plain_drivers(t.sales.collect(), t.dealers.collect()),
                     rel_tol=1e-6, abs_tol=1e-6)
    for r in found:
        effects = r.volume + r.price + float(r.new_parts + r.dropped_parts + r.other)
        assert effects == pytest.approx(float(r.current_sales - r.prior_sales), abs=1e-4)


def test_drivers_by_hand(spark):
    def line(year, part, value, units):
        return (1, "1", part, dt.date(year, 2, 5), Decimal(value), units, LOADED)

    # Twice the units of "a" at half as much again, "b" gone, "c" new, and "d" only returned.
    sales = spark.createDataFrame([line(2017, "a", 10, 1), line(2018, "a", 30, 2), line(2017, "b", 7, 1),
                                   line(2018, "c", 5, 1), line(2017, "d", 4, 1), line(2018, "d", -4, -1)], DEALER_SALES)
    dealers = spark.createDataFrame([("1", "One", "West", None), ("1", "One", "East", dt.date(2018, 1, 1))], DEALER_MASTER)
    assert [tuple(r) for r in region_growth_drivers(sales, dealers).collect()] == [
        ("West", dt.date(2018, 2, 1), 31, 21, 10.0, 10.0, 5, -7, -8)]
