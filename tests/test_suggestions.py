"""Payout forecasts and part class suggestions against plain versions and by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dealerlens import jobs
from dealerlens.plans.part_suggestions import part_class_suggestions
from dealerlens.plans.payout_forecast import WEIGHTS, incentive_cost_forecast
from dealerlens.sources.schemas import DEALER_SALES, PART_CATALOG
from dealerlens.sources.tables import load_tables

PAYOUTS = "dealer_region STRING, month_start DATE, total_payout DECIMAL(38,18)"


def month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def plain_forecasts(history, first, last):
    """(region, cutoff, horizon) -> forecast, from ``history``: (region, month number) -> amount or None."""
    began = {r: min(m for q, m in history if q == r) for r, _ in history}

    def paid(region, at):
        return float(history.get((region, at)) or 0)

    def figures(region, cutoff, horizon):
        months = range(max(began[region], cutoff - 11), cutoff + 1)
        return paid(region, cutoff + horizon - 12), sum(paid(region, m) for m in months) / len(months)

    found = {}
    for cutoff in range(first, last + 1):
        errors = [0.0] * len(WEIGHTS)
        for region, start in began.items():
            for earlier in range(start, cutoff):
                for horizon in (1, 2, 3):
                    actual = history.get((region, earlier + horizon))
                    if earlier + horizon <= cutoff and actual is not None and earlier + horizon - 12 >= start:
                        year, mean = figures(region, earlier, horizon)
                        for i, w in enumerate(WEIGHTS):
                            errors[i] += abs(float(actual) - w * year - (1 - w) * mean)
        weight = WEIGHTS[errors.index(min(errors))] if any(errors) else 0.5
        for region, start in began.items():
            if start <= cutoff:
                for horizon in (1, 2, 3):
                    year, mean = figures(region, cutoff, horizon)
                    found[region, month(cutoff), horizon] = weight * year + (1 - weight) * mean
    return found


def test_forecasts_equal_a_plain_version(spark):
    # Made up for the test: a seasonal region, one with gaps and NULLs, and a late one without a name.
    start = 2016 * 12
    history = {("West", start + i): Decimal(100 + 90 * (i % 12 == 3) + i) for i in range(30)}
    history |= {("East", start + i): None if i % 7 == 0 else Decimal(i * 13 % 50) for i in range(0, 30, 2)}
    history |= {(None, start + i): Decimal(40) for i in (26, 29)}
    rows = [(region, month(m), paid) for (region, m), paid in history.items()]
    found = incentive_cost_forecast(spark.createDataFrame(rows, PAYOUTS), dt.date(2017, 6, 15)).collect()
    expected = plain_forecasts(history, 2017 * 12 + 5, start + 29)
    assert len(found) == len(expected)
    for r in found:
        assert r.forecast == pytest.approx(expected[r.dealer_region, r.cutoff, r.horizon])
        target = r.month_start.year * 12 + r.month_start.month - 1
        assert target == r.cutoff.year * 12 + r.cutoff.month - 1 + r.horizon
        assert r.actual == history.get((r.dealer_region, target))


def test_forecasts_ignore_later_months(spark):
    rows = [("West", month(2016 * 12 + i), Decimal(i * i % 37)) for i in range(30)]
    whole, cut = (incentive_cost_forecast(spark.createDataFrame(rows[:n], PAYOUTS)).collect() for n in (30, 26))
    early = {(r.cutoff, r.horizon): r.forecast for r in whole}
    assert cut and all(early[r.cutoff, r.horizon] == r.forecast for r in cut)


def test_forecasts_without_history_or_after_its_end(spark):
    assert incentive_cost_forecast(spark.createDataFrame([], PAYOUTS)).collect() == []
    old = spark.createDataFrame([("West", dt.date(2016, 1, 1), None)], PAYOUTS)
    assert incentive_cost_forecast(old).collect() == []
    first = incentive_cost_forecast(old, dt.date(2016, 1, 1)).collect()
    assert [(r.horizon, r.forecast, r.actual) for r in sorted(first)] == [(1, 0, None), (2, 0, None), (3, 0, None)]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_forecasts_beat_the_year_before(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    history = {(r.dealer_region, r.month_start): r.total_payout or 0
               for r in jobs.region_payout_summary(spark, tables_dir).collect()}
    known = [r for r in jobs.incentive_cost_forecast(spark, tables_dir).collect() if r.actual is not None]
    assert known
    own = sum(abs(float(r.actual) - r.forecast) for r in known)
    year_before = sum(abs(r.actual - history.get((r.dealer_region, r.month_start.replace(year=r.month_start.year - 1)), 0))
                      for r in known)
    assert own < float(year_before)


def likelier(rows):
    """Share of the pairs of a known tire and a known other part in which the tire scores higher."""
    tires = [r.tire_score for r in rows if r.known_class == "tire"]
    others = [r.tire_score for r in rows if r.known_class == "non-tire"]
    assert len(tires) >= 20 and len(others) >= 20
    return sum((t > o) + (t == o) / 2 for t in tires for o in others) / len(tires) / len(others)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_tires_score_higher(spark, folder, request):
    rows = jobs.part_class_suggestions(spark, request.getfixturevalue(folder)).collect()
    assert len({r.part_number for r in rows}) == len(rows)
    assert all(0 <= r.tire_score <= 1 for r in rows)
    assert likelier(rows) >= 0.9


def test_a_parts_own_listings_never_change_its_score(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    before = {r.part_number: r for r in part_class_suggestions(t.sales, t.parts).collect()}
    for wanted in ("tire", "non-tire", None):
        part = min(p for p, r in before.items() if r.known_class == wanted)
        for listing in ("Winter tires", "Brakes", None):
            own = spark.createDataFrame([(part, listing)], PART_CATALOG)
            parts = t.parts.where(t.parts.part_number != part).unionByName(own)
            after = part_class_suggestions(t.sales, parts).where(f"part_number = '{part}'").first()
            assert after.tire_score == pytest.approx(before[part].tire_score, rel=1e-12)


def test_known_classes_and_values_by_hand(spark):
    def line(part, value, units):
        return (1, "1", part, dt.date(2018, 1, 1), value, units, dt.datetime(2018, 1, 2))

    sales = spark.createDataFrame([line("a", Decimal(5), 4), line("a", Decimal(5), 4), line("b", None, None),
                                   line("c", Decimal(-2), 0), line("d ", Decimal(1), 1), line(None, Decimal(9), 1)],
                                  DEALER_SALES)
    parts = spark.createDataFrame([("a", "All-season TIRES"), ("a", None), ("b", "Tires"), ("b", "Brakes"),
                                   ("c", "Tire Valves"), ("d", "Tires"), ("unsold", "Tires")], PART_CATALOG)
    found = {r.part_number: (r.known_class, r.total_value) for r in part_class_suggestions(sales, parts).collect()}
    assert found == {"a": ("tire", 10), "b": (None, None), "c": ("non-tire", -2), "d ": (None, 1)}
    unknown = part_class_suggestions(sales, parts.limit(0)).collect()
    assert {r.tire_score for r in unknown} == {0.5}
    assert part_class_suggestions(sales.limit(0), parts).collect() == []
