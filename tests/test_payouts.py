"""Payout adjustments, the error bridge and assortment gaps against plain versions and by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlens import jobs
from dealerlens.operators.versions import latest_versions
from dealerlens.plans.assortment import dealer_assortment_gaps
from dealerlens.plans.payouts import payout_adjustments, payout_error_bridge
from dealerlens.plans.reports import total_incentive_report
from dealerlens.sources.schemas import DEALER_MASTER, DEALER_SALES
from dealerlens.sources.tables import load_tables
from tests.helpers import assert_same_rows, spark_rows
from tests.test_worked_examples import tables

UTC = dt.timezone.utc


def sale(number, dealer, value, loaded, part="brake", units=1):
    return (number, dealer, part, dt.date(2018, 3, 10), Decimal(value), units, loaded)


def test_a_late_line_shifts_another_dealers_bonus(spark):
    # Six dealers of one region with a tire and a part line each: five get the bonus.
    soon, late = dt.datetime(2018, 3, 11, tzinfo=UTC), dt.datetime(2018, 4, 6, tzinfo=UTC)
    names = [str(i) for i in range(1, 7)]
    sales = [sale(i, d, 1000 - 100 * i, soon) for i, d in enumerate(names, 1)]
    sales += [sale(10 + i, d, 1, soon, "tire", 0) for i, d in enumerate(names, 1)]
    own = tables(spark, sales=sales, parts=[("brake", "Brakes"), ("tire", "Tires")],
                 dealers=[(d, d, "West", None) for d in names],
                 objectives=[(d, "201803", "99999", "5", "6", "7") for d in names],
                 penetration=[(d, "3 2018", "0.5") for d in names])
    assert payout_adjustments(own).collect() == []
    # Loaded at the very close, made up for the test: dealer 6 overtakes dealer 5.
    more = spark.createDataFrame([sale(30, "6", 150, late), sale(30, "6", 150, late)], DEALER_SALES)
    found = sorted(tuple(r) for r in payout_adjustments(replace(own, sales=own.sales.union(more))).collect())
    month = dt.date(2018, 3, 1)
    assert found == [("5", month, 300, 0, -300), ("6", month, 0, 300, 300)]
    bridge = payout_error_bridge(own).orderBy("step").collect()
    assert [(r.step, r.payout, r.change) for r in bridge] == [(0, 1500, None), (1, 1500, 0), (2, 1500, 0), (3, 1500, 0)]


def monthly(report):
    return {(r[0], r[1]): r[2] for r in report.where("total_incentive IS NOT NULL").groupBy(
        "dealer_number", "from_period").agg(F.sum("total_incentive")).collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_adjustments_equal_separate_payouts(spark, folder, request):
    own = load_tables(spark, request.getfixturevalue(folder))
    due = monthly(total_incentive_report(replace(own, sales=latest_versions(own.sales))))
    found = payout_adjustments(own).collect()
    assert found
    for month in sorted({r.month_start for r in found})[:3]:
        close = dt.datetime.combine((month + dt.timedelta(32)).replace(day=1) + dt.timedelta(5),
                                    dt.time(), UTC)
        known = latest_versions(own.sales.where(F.col("loaded_at") < F.lit(close)))
        paid = monthly(total_incentive_report(replace(own, sales=known)))
        expected = {d: (paid.get((d, m), 0), due.get((d, m), 0)) for d, m in paid.keys() | due.keys() if m == month}
        assert {r.dealer_number: (r.paid, r.due) for r in found if r.month_start == month} == {
            d: x for d, x in expected.items() if x[0] != x[1]}
    assert all(r.adjustment == r.due - r.paid for r in found)


def test_bridge_equals_separate_payouts(spark, odd_dir):
    own = load_tables(spark, odd_dir)
    latest = replace(own, sales=latest_versions(own.sales))
    tire = F.when(F.col("part_category_2").ilike("%tires%"), "Tires").when(
        F.col("part_category_2").isNotNull(), "Other")
    classed = replace(latest, parts=own.parts.select("part_number", tire.alias("part_category_2")).distinct())
    clean = replace(classed, dealers=own.dealers.distinct(), objectives=own.objectives.distinct(),
                    penetration=own.penetration.distinct())
    expected = defaultdict(lambda: [Decimal(0)] * 4)
    for step, view in enumerate((own, latest, classed, clean)):
        for r in total_incentive_report(view).groupBy("from_period").agg(F.sum("total_incentive")).collect():
            expected[r[0]][step] = r[1] or Decimal(0)
    found = {(r.month_start, r.step): (r.payout, r.change) for r in payout_error_bridge(own).collect()}
    assert found == {(m, s): (x[s], x[s] - x[s - 1] if s else None) for m, x in expected.items() for s in range(4)}
    assert any(change for _, change in found.values())


def plain_gaps(sales, dealers, k):
    active = {(d, region) for d, _, region, left in dealers if left is None}
    sold = defaultdict(dict)
    for _, dealer, part, _, value, units, _ in sales:
        if part is not None and (units or 0) > 0:
            old = sold[dealer].get(part)
            sold[dealer][part] = old if value is None else value + (old or 0)
    out = []
    for dealer, region in active:
        sellers = defaultdict(list)
        for other, place in active:
            if place == region:
                for part, value in sold[other].items():
                    sellers[part].append(value)
        lacking = sorted((-len(v), p.encode()) for p, v in sellers.items() if p not in sold[dealer])[:k]
        for position, (n, part) in enumerate(lacking, 1):
            values = [v for v in sellers[part.decode()] if v is not None]
            out.append((dealer, region, position, part.decode(), -n, sum(values) if values else None))
    return out


@pytest.mark.parametrize("k", [1, 3, 20])
def test_gaps_equal_a_plain_search(spark, odd_dir, k):
    own = load_tables(spark, odd_dir)
    start, end = dt.date(2018, 1, 1), dt.date(2019, 1, 1)
    lines = latest_versions(own.sales).where((F.col("calendardate") >= start) & (F.col("calendardate") < end))
    found = dealer_assortment_gaps(own.sales, own.dealers, start, end, k)
    assert_same_rows(spark_rows(found), plain_gaps(spark_rows(lines), spark_rows(own.dealers), k))


def test_gaps_of_dealers_without_sales(spark):
    seen = dt.datetime(2018, 3, 11, tzinfo=UTC)
    sales = spark.createDataFrame([sale(1, "a", 5, seen, "p"), sale(2, "b", 7, seen, "p"), sale(3, "b", 1, seen, "q"),
                                   sale(4, "c", 1, seen, "r", -1)], DEALER_SALES)
    dealers = spark.createDataFrame([(d, d, None, None) for d in "abc"], DEALER_MASTER)
    found = dealer_assortment_gaps(sales, dealers, dt.date(2018, 1, 1), dt.date(2019, 1, 1), 5).collect()
    assert sorted(tuple(r) for r in found) == [("a", None, 1, "q", 1, 1), ("c", None, 1, "p", 2, 12),
                                               ("c", None, 2, "q", 1, 1)]


def test_jobs_run(spark, sf0001):
    assert jobs.dealer_assortment_gaps(spark, sf0001).count() > 0
