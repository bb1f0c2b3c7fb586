"""Physical plan shape of the reports: the properties that matter at scale."""

from __future__ import annotations

import pytest

from dealerlens.operators import approx as X
from dealerlens.plans import analytics as A
from dealerlens.plans import reports as R
from dealerlens.sources.tables import load_tables


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.mark.parametrize("name", R.REPORTS)
def test_no_cartesian_product_or_python(tables, name):
    plan = executed_plan(R.build_report(name, tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["top_tire_bonus_report", "top_dealer_bonus_report"])
def test_top_k_is_limited_before_the_shuffle(tables, name):
    plan = executed_plan(R.build_report(name, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_table_joins_a_broadcast_per_part_lookup(tables):
    plan = executed_plan(R.objective_tier_report(tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(tables):
    plan = executed_plan(R.dealer_sales_report(tables.sales))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "part_number" not in scan and "sale_id" not in scan


def test_payout_windows_share_one_exchange(tables):
    plan = executed_plan(R.total_incentive_report(tables))
    windows = plan.split("Window [row_number()")[1]
    assert windows.count("Exchange hashpartitioning(month_start") == 1


@pytest.mark.parametrize("build", [
    R.relative_growth_report, lambda t: A.dealer_units_growth(t.sales),
    lambda t: X.heavy_hitter_parts(t.sales)])
def test_sale_lines_are_scanned_once(tables, build):
    scans = [line for line in executed_plan(build(tables)).splitlines()
             if "FileScan parquet" in line and "calendardate" in line]
    assert len(scans) == 1
