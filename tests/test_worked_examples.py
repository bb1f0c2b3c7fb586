"""Reports on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from dealerlens.plans import analytics
from dealerlens.plans import reports as R
from dealerlens.sources import layout
from dealerlens.sources.schemas import SCHEMAS
from dealerlens.sources.tables import DealerTables, catalog_prefix, load_tables


def tables(spark, sales=(), parts=(), dealers=(), objectives=(), penetration=()):
    rows = {"dealer_sales": sales, "part_catalog": parts, "dealer_master": dealers,
            "dealer_objectives": objectives, "dealer_penetration": penetration}
    return DealerTables(*(spark.createDataFrame(list(rows[n]), SCHEMAS[n]) for n in (
        "dealer_sales", "part_catalog", "dealer_master", "dealer_objectives", "dealer_penetration")))


def line(dealer, month, value, number=1, part="brake", units=1, year=2018):
    loaded = dt.datetime(year, month, 15, tzinfo=dt.timezone.utc)
    return (number, dealer, part, dt.date(year, month, 10), Decimal(value), units, loaded)


def test_large_shares_keep_their_value(spark):
    own = tables(spark, dealers=[("1", "A", "West", None), ("2", "B", "West", None)],
                 penetration=[("1", "4 2018", "0.5"), ("2", "4 2018", "1234.5")])
    found = {r.dealer: r.eligibility for r in R.eligibility_report(own).collect()}
    assert found == {"1": "NOT ELIGIBLE", "2": "ELIGIBLE"}


def test_a_number_that_does_not_fit_is_an_error(spark):
    own = tables(spark, dealers=[("1", "A", "West", None)], penetration=[("1", "4 2018", "9" * 30)])
    with pytest.raises(PySparkException):
        R.eligibility_report(own).collect()


def test_equal_months_are_never_anomalies(spark):
    sales = [line("1", m, "0.10") for m in range(1, 8)] + [line("1", 8, "0.40")]
    sales += [line("2", m, "1.00" if m % 2 else "1.01") for m in range(1, 8)] + [line("2", 8, "1000000000")]
    sales += [line("3", m, "5" if m < 7 else "900") for m in range(1, 7)]
    found = analytics.sales_anomaly_flags(tables(spark, sales).sales).collect()
    assert [(r.dealernumber, r.month_start.month) for r in found] == [("2", 8)]
    # The other months are four times 1.00 and three times 1.01.
    assert found[0]["mean"] == pytest.approx(7.03 / 7)
    assert found[0].sd == pytest.approx((4 * 3 / 7 / 6) ** 0.5 / 100)


def paid(spark, sales):
    months = sorted({s[3].strftime("%Y%m") for s in sales} | {"201804", "201805"})
    return tables(spark, sales, parts=[("brake", "Brakes")], dealers=[("1", "A", "West", None)],
                  objectives=[("1", m, "100", "1", "2", "3") for m in months],
                  penetration=[("1", f"{int(m[4:])} {m[:4]}", "0.5") for m in months])


def test_each_bucket_is_one_sorted_file(spark, sf0001, scratch_dir):
    own = load_tables(spark, sf0001)
    many = DealerTables(own.sales.repartition(6), own.parts, own.dealers, own.objectives, own.penetration)
    layout.join_key_layout(many, scratch_dir, buckets=4, prefix="bucket_test_")
    files = spark.table("bucket_test_dealer_sales").inputFiles()
    assert len(files) <= 4
    keys = [tuple(r) for r in spark.read.parquet(files[0]).select("dealernumber", "calendardate").collect()]
    assert keys == sorted(keys)


def test_statistics_reach_the_planner(spark, sf0001):
    layout.table_statistics(spark, sf0001, prefix=catalog_prefix(sf0001))
    plan = load_tables(spark, sf0001).sales._jdf.queryExecution().optimizedPlan()
    assert plan.stats().rowCount().isDefined()


def march(spark):
    """Three eligible dealers with an objective of 1000; dealer c sells no tires."""
    sales = [line("a", 3, 1000, 1), line("a", 3, 9, 2, "tire", 8), line("b", 3, 500, 3),
             line("b", 3, 9, 4, "tire", 0), line("c", 3, 100, 5)]
    return tables(spark, sales=sales, parts=[("brake", "Brakes"), ("tire", "Tires")],
                  dealers=[(d, d, "West", None) for d in "abc"],
                  objectives=[(d, "201803", "1000", "5", "6", "7") for d in "abc"],
                  penetration=[(d, "3 2018", "0.5") for d in "abc"])


def test_payouts_of_a_region(spark):
    # a: 50 commission, 250 for tires, 300 as a top seller, 3 for each of 8 tires; b: 300; c: unknown.
    own, month = march(spark), dt.date(2018, 3, 1)
    assert [tuple(r) for r in analytics.region_payout_summary(own).collect()] == [("West", month, 3, 3, 1, 924)]
    found = analytics.payout_to_sales_ratio(own).collect()
    assert [tuple(r) for r in found] == [("West", month, 924, 1500, pytest.approx(0.616), 2)]


def test_a_capped_rollup_adds_up_only_its_rows(spark):
    own = march(spark)
    for limit, expected in ((1, {"a": (624, 624, 624)}), (2, {"a": (624, 924, 924), "b": (300, 924, 924)})):
        rows = R.incentive_rollup_report(own, limit=limit).collect()
        assert {r.dealer_number: tuple(r[-3:]) for r in rows} == expected


def test_the_five_highest_totals_win_a_bonus(spark):
    totals = {"a": 700, "b": 600, "c": 600, "d": 500, "e": 400, "f": 300, "g": 200}
    own = tables(spark, sales=[line(d, 3, v, i) for i, (d, v) in enumerate(totals.items())]
                 + [line("h", 3, 1, 90), line("a", 3, 999, 91, "tire")],
                 parts=[("brake", "Brakes"), ("tire", "Tires")],
                 dealers=[(d, d.upper(), "West", dt.date(2017, 1, 1) if d == "a" else None) for d in totals]
                 + [("h", "H", "East", None)])
    found = [(r.dealer_region, r.dealer_number, r.dealer_name, r.total_sales, r.additional_incentive)
             for r in R.top_dealer_bonus_report(own).collect()]
    assert found[0] == ("East", "h", "H", 1, 300)
    assert sorted(found[1:]) == [("West", d, d.upper(), totals[d], 300) for d in "abcdef"]
    assert [f[3] for f in found[1:]] == [700, 600, 600, 500, 400, 300]
