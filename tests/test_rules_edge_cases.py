"""Hand-made rows for every rule boundary and the odd cases of the reports.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_key, month_label, parse_month_key, parse_month_text
from dealerlens.functions.numbers import parse_objective
from dealerlens.functions.rules import attainment_tier, stacked_commission, threshold_award
from dealerlens.plans import reports as R
from dealerlens.sources.schemas import SCHEMAS
from dealerlens.sources.tables import DealerTables

D = Decimal


def tables(spark, sales=(), parts=(), dealers=(), objectives=(), penetration=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])
    return DealerTables(df("dealer_sales", sales), df("part_catalog", parts),
                        df("dealer_master", dealers), df("dealer_objectives", objectives),
                        df("dealer_penetration", penetration))


def line(sale_id, dealer, part, day, value, units=1, loaded=None):
    loaded = loaded or dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    return (sale_id, dealer, part, day, D(value) if value is not None else None, units, loaded)


@pytest.mark.parametrize("sales,objective,tier,commission", [
    ("899.99", "1000", "Tier 1", "0"),
    ("900.00", "1000", "Tier 2", "45"),
    ("999.99", "1000", "Tier 2", "49.9995"),
    ("1000.00", "1000", "Tier 3", "50"),
    ("1250.00", "1000", "Tier 3", "77.5"),
    ("1250.01", "1000", "Tier 4", "77.5018"),
    ("2000.00", "1000", "Tier 4", "212.5"),
    ("100.00", "0", "Tier 4", "18"),
    ("100.00", None, "Tier 4", None),
    ("1825779.77", "20499.3014503270388", "Tier 4", "325616.711636076761777"),
])
def test_tier_and_commission_boundaries(spark, sales, objective, tier, commission):
    df = spark.createDataFrame([(D(sales), objective)], "s decimal(26,2), o string")
    row = df.select(attainment_tier(F.col("s"), parse_objective("o")).alias("t"),
                    stacked_commission(F.col("s"), parse_objective("o")).alias("c")).first()
    assert row.t == tier
    assert (row.c is None and commission is None) or row.c == D(commission)
    assert str(df.select(stacked_commission(F.col("s"), parse_objective("o"))).schema[0].dataType) \
        == "DecimalType(38,18)"


def test_tire_award_thresholds(spark):
    df = spark.createDataFrame([(9,), (10,), (20,), (30,), (None,)], "u long")
    t = [F.lit(D(x)) for x in ("10", "20", "30")]
    got = [r.a for r in df.select(threshold_award(F.col("u"), *t).alias("a")).collect()]
    assert got == [0, 100, 150, 250, 0]


def test_objective_text_parsing(spark):
    # Made-up objective texts as the source delivers them.
    texts = [" 1390.50 ", "", "N/A", None, "45.0", "-5", "+.5", "1e3", "12,5", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_objective("t").alias("v")).collect()]
    assert got == [D("1390.5"), None, None, None, D("45"), D("-5"), D("0.5"), None, None, D("7")]


def test_month_helpers(spark):
    df = spark.createDataFrame([("4 2016", "201604"), ("04 2016", "201613"), ("13 2016", "2016-4"),
                                (" 4 2016", None)], "a string, b string")
    rows = df.select(parse_month_text("a").alias("a"), parse_month_key("b").alias("b")).collect()
    assert [r.a for r in rows] == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None]
    assert [r.b for r in rows] == [dt.date(2016, 4, 1), None, None, None]
    d = spark.createDataFrame([(dt.date(2017, 3, 9),)], "d date")
    r = d.select(month_label("d").alias("l"), month_key("d").alias("k")).first()
    assert (r.l, r.k) == ("2017 March", "201703")


def test_catalog_fan_out_counts_twice_in_bonus_but_not_in_dealer_totals(spark):
    day = dt.date(2017, 5, 3)
    t = tables(spark,
               sales=[line(1, "10001", "P1", day, "100")],
               parts=[("P1", "Brakes"), ("P1", "Brakes")],
               dealers=[("10001", "A", "East", None)])
    assert R.dealer_sales_report(t.sales).first().total_sales == D("100")
    assert R.top_dealer_bonus_report(t).first().total_sales == D("200")


def test_null_category_line_is_neither_tire_nor_non_tire(spark):
    day = dt.date(2017, 5, 3)
    t = tables(spark,
               sales=[line(1, "10001", "P9", day, "100")],
               parts=[("P9", None)],
               dealers=[("10001", "A", "East", None)],
               objectives=[("10001", "201705", "50", "1", "2", "3")])
    assert R.dealer_sales_report(t.sales).count() == 1
    for name in ("objective_tier_report", "parts_incentive_report", "top_dealer_bonus_report",
                 "tire_incentive_report", "top_tire_bonus_report"):
        assert R.build_report(name, t).count() == 0, name


def test_eligibility_is_strictly_above_the_peer_threshold(spark):
    dealers = [("10001", "A", "East", None), ("10002", "B", "East", None),
               ("10003", "C", "East", None), ("10004", "D", "East", dt.date(2015, 1, 1))]
    pen = [("10001", "05 2017", "0.45"), (" 10002 ", "05 2017", "0.55"),
           ("10003", "05 2017", None), ("10004", "05 2017", "0.99")]
    t = tables(spark, dealers=dealers, penetration=pen)
    got = {r.dealer: r.eligibility for r in R.eligibility_report(t).collect()}
    assert got == {"10001": "NOT ELIGIBLE", " 10002 ": "ELIGIBLE", "10003": "NOT ELIGIBLE"}
    # Exactly on the threshold: 0.45 is 0.9 times the peer mean of 0.5.
    on = tables(spark, dealers=dealers[:2],
                penetration=[("10001", "05 2017", "0.45"), ("10002", "05 2017", "0.55")])
    flags = {r.dealer: r.eligibility for r in R.eligibility_report(on).collect()}
    assert flags["10001"] == "NOT ELIGIBLE"


def test_dense_ties_all_win(spark):
    day = dt.date(2017, 5, 3)
    amounts = ["9", "9", "8", "7", "6", "5", "4"]
    t = tables(spark,
               sales=[line(i, f"1000{i}", "P1", day, a) for i, a in enumerate(amounts)],
               parts=[("P1", "Brakes")],
               dealers=[(f"1000{i}", f"D{i}", "East", None) for i in range(len(amounts))])
    assert R.top_dealer_bonus_report(t).count() == 6


def test_tie_at_the_top_ten_cut_goes_to_lowest_dealer_numbers(spark):
    day = dt.date(2017, 5, 3)
    t = tables(spark,
               sales=[line(i, f"{10000 + i}", "T1", day, "10", units=5) for i in range(11)],
               parts=[("T1", "Winter tires")])
    got = sorted(r.dealer for r in R.top_tire_bonus_report(t).collect())
    assert got == [f"{10000 + i}" for i in range(10)]


def test_no_tire_sales_ranks_first_and_nulls_the_total(spark):
    day = dt.date(2017, 5, 3)
    dealers = [("10001", "A", "East", None), ("10002", "B", "East", None)]
    t = tables(spark,
               sales=[line(1, "10001", "P1", day, "1000"), line(2, "10002", "P1", day, "500"),
                      line(3, "10002", "T1", day, "80", units=4)],
               parts=[("P1", "Brakes"), ("T1", "Tires")],
               dealers=dealers,
               objectives=[("10001", "201705", "900", "1", "2", "3"),
                           ("10002", "201705", "900", "1", "2", "3")],
               penetration=[("10001", "05 2017", "0.9"), ("10002", "05 2017", "0.9")])
    st = {r.dealer_number: r for r in R.incentive_statement(t).collect()}
    assert st["10001"].tire_units is None and st["10001"].tire_position == 1
    assert st["10001"].total_incentive is None
    assert st["10002"].total_incentive is not None
    rollup = R.incentive_rollup_report(t).collect()
    assert {r.total_incentive_for_nation for r in rollup} == {st["10002"].total_incentive}
    zero = {r.dealer_number: r.total_incentive
            for r in R.total_incentive_report(t, missing_as_zero=True).collect()}
    assert zero["10001"] is not None


def test_month_edge_sales_fall_in_their_own_month(spark):
    t = tables(spark, sales=[line(1, "10001", "P1", dt.date(2016, 2, 29), "1"),
                             line(2, "10001", "P1", dt.date(2016, 3, 1), "2")])
    rows = sorted((r.from_period, r.to_period, r.total_sales)
                  for r in R.dealer_sales_report(t.sales).collect())
    assert rows == [(dt.date(2016, 2, 1), dt.date(2016, 2, 29), D("1.00")),
                    (dt.date(2016, 3, 1), dt.date(2016, 3, 31), D("2.00"))]


def test_growth_needs_the_prior_year_and_guards_zero(spark):
    dealers = [("10001", "A", "East", None), ("10002", "B", "East", None)]
    sales = [line(1, "10001", "P1", dt.date(2016, 5, 1), "0"),
             line(2, "10001", "P1", dt.date(2017, 5, 1), "50"),
             line(3, "10002", "P1", dt.date(2017, 5, 1), "70"),
             line(4, "10002", "P1", dt.date(2016, 4, 1), "70")]
    t = tables(spark, sales=sales, dealers=dealers)
    rows = R.relative_growth_report(t).collect()
    assert [(r.dealer, r.dealer_yoy, r.region_yoy, r.rsd) for r in rows] == [("10001", 0.0, 0.0, 0.0)]
    left = {r.dealer for r in R.relative_growth_report(t, how="left").collect()}
    assert left == {"10001", "10002"}
