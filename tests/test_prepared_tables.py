"""Prepared copies and statistics are used while they fit the tables, and not after."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealerlens import jobs
from dealerlens.operators.monthly import dealer_month_category_totals
from dealerlens.plans import reports as R
from dealerlens.sources.layout import part_key_layout
from dealerlens.sources.schemas import TABLE_NAMES
from dealerlens.sources.tables import load_tables, sales_by_month
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture()
def tables_dir(sf001, scratch_dir):
    """A copy of the tables that the test may add files to."""
    for name in TABLE_NAMES:
        folder = os.path.join(scratch_dir, "tables", f"{name}.parquet")
        os.makedirs(folder)
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, "first.parquet"))
    return os.path.join(scratch_dir, "tables")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def add_sale(spark, tables_dir, **values):
    """Adds one line, made up for the test, to the sale lines."""
    path = os.path.join(tables_dir, "dealer_sales.parquet")
    row = spark.read.parquet(path).limit(1).withColumns({k: F.lit(v) for k, v in values.items()})
    row.write.mode("append").parquet(path)


def test_range_reads_open_only_the_months_of_the_range(spark, tables_dir):
    dealer, start, end = "77979", dt.date(2017, 2, 10), dt.date(2017, 4, 1)
    before = Counter(spark_rows(jobs.dealer_period_sales(spark, tables_dir, dealer, start, end)))
    jobs.sales_clustered_layout(spark, tables_dir)
    found = jobs.dealer_period_sales(spark, tables_dir, dealer, start, end)
    assert before and Counter(spark_rows(found)) == before
    text = plan(found)
    assert "PartitionFilters: [isnotnull(sale_month" in text and "2017-02-01" in text
    assert len(found.inputFiles()) > 2
    months = found.select(F.col("_metadata.file_path")).distinct()
    assert {r[0].split("sale_month=")[1][:7] for r in months.collect()} == {"2017-02", "2017-03"}
    # A new line makes the copy out of date: the range is read from the table again.
    add_sale(spark, tables_dir, dealernumber=dealer, calendardate=dt.date(2017, 3, 3))
    assert jobs.dealer_period_sales(spark, tables_dir, dealer, start, end).count() == before.total() + 1
    assert "sale_month" not in sales_by_month(spark, tables_dir).columns


def test_reports_on_part_buckets_need_no_shuffle_of_lines(spark, tables_dir, scratch_dir):
    plain = load_tables(spark, tables_dir)
    expected = spark_rows(R.total_incentive_report(plain)), spark_rows(R.part_sales_report(plain.sales))
    stored = part_key_layout(spark, tables_dir, os.path.join(scratch_dir, "buckets"), buckets=8)
    keyed = load_tables(spark, tables_dir)
    assert_same_rows(spark_rows(R.total_incentive_report(keyed)), expected[0])
    assert_same_rows(spark_rows(R.part_sales_report(keyed.sales)), expected[1])
    assert "Exchange" not in plan(R.part_sales_report(keyed.sales))
    # A catalog too large to broadcast is joined bucket by bucket.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(dealer_month_category_totals(keyed.sales, keyed.parts, broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "Exchange hashpartitioning(part_number" not in text
    assert text.count("Exchange") == 1  # dealer-month totals only
    # The dealer with most lines is spread over the buckets.
    rows = stored.where("dealernumber = '77979'").groupBy(F.col("_metadata.file_path")).count()
    sizes = [r["count"] for r in rows.collect()]
    assert len(sizes) == 8 and max(sizes) < 0.4 * sum(sizes)


def test_statistics_count_until_the_files_change(spark, tables_dir):
    jobs.table_statistics(spark, tables_dir)
    rows = load_tables(spark, tables_dir).sales.count()

    def known_rows():
        stats = load_tables(spark, tables_dir).sales._jdf.queryExecution().optimizedPlan().stats()
        return stats.rowCount().get() if stats.rowCount().isDefined() else None

    assert int(str(known_rows())) == rows
    add_sale(spark, tables_dir, sale_id=-5)
    assert known_rows() is None
    assert load_tables(spark, tables_dir).sales.where("sale_id = -5").count() == 1
    found = {r.table_name: r.row_count for r in jobs.table_statistics(spark, tables_dir).collect()}
    assert found["dealer_sales"] == rows + 1 == int(str(known_rows()))
