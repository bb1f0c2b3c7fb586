"""Ingest, layout, export and run jobs: what they write reads back right."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealerlens import jobs
from dealerlens.sources import export as E
from dealerlens.sources import ingest as I
from dealerlens.sources import layout as L
from dealerlens.sources import store
from dealerlens.sources.schemas import SCHEMAS
from dealerlens.sources.tables import DealerTables, dealer_period_sales, load_tables
from tests.helpers import duck, spark_rows


def _files_sorted(folder, keys):
    for path in glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True):
        rows = pq.read_table(path, columns=keys).to_pylist()
        tuples = [tuple(r[k] for k in keys) for r in rows]
        assert tuples == sorted(tuples), path


def test_sales_ingest_and_quarantine_partition_the_sale_ids(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    curated = I.sales_ingest(t.sales, scratch_dir)
    quarantine = I.sales_quarantine(t.sales)
    a = {r.sale_id for r in curated.select("sale_id").collect()}
    b = {r.sale_id for r in quarantine.select("sale_id").collect()}
    every = {r.sale_id for r in t.sales.select("sale_id").distinct().collect()}
    assert not (a & b) and (a | b) == every
    month_dirs = os.listdir(store.current_path(spark, os.path.join(scratch_dir, "curated")))
    assert all(d.startswith("sale_month=") for d in month_dirs if not d.startswith(("_", ".")))
    assert store.current_path(spark, os.path.join(scratch_dir, "quarantine")) is not None


def test_sales_ingest_rerun_replaces_the_table(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    first = I.sales_ingest(t.sales, scratch_dir).count()
    again = I.sales_ingest(t.sales, scratch_dir)
    assert again.count() == first
    current = I.read_curated_sales(spark, store.current_path(spark, os.path.join(scratch_dir, "curated")))
    assert current.count() == first


def test_clustered_layout_keeps_rows_and_orders_files(spark, sf001, scratch_dir):
    t = load_tables(spark, sf001)
    out = L.sales_clustered_layout(t.sales, scratch_dir, partitions=4)
    assert out.count() == t.sales.count()
    s1 = out.agg(F.sum("value")).first()[0]
    s2 = t.sales.agg(F.sum("value")).first()[0]
    assert s1 == s2
    folder = store.current_path(spark, scratch_dir)
    months = [d for d in os.listdir(folder) if d.startswith("sale_month=")]
    assert len(months) == t.sales.select(F.trunc("calendardate", "month")).distinct().count()
    _files_sorted(folder, ["dealernumber", "calendardate"])


def test_covering_projection_orders_files(spark, sf001, scratch_dir):
    t = load_tables(spark, sf001)
    out = L.sales_covering_projection(t.sales, scratch_dir, partitions=4)
    assert Counter(spark_rows(out)) == Counter(spark_rows(t.sales.select(*L.COVERING_COLUMNS)))
    _files_sorted(store.current_path(spark, scratch_dir), ["dealernumber", "calendardate"])


def test_join_key_layout_registers_bucketed_tables(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    out = {r.table_name: r.rows_written
           for r in L.join_key_layout(t, scratch_dir, buckets=4, prefix="kt_").collect()}
    assert out["dealer_sales"] == t.sales.count()
    assert out["part_catalog"] == t.parts.count()
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED kt_dealer_sales").collect()}
    assert info.get("Num Buckets") == "4"
    # a join on the bucket key between two bucketed tables needs no exchange
    plan = (spark.table("kt_dealer_sales").join(spark.table("kt_dealer_master"), "dealernumber")
            ._jdf.queryExecution().executedPlan().toString())
    assert "Exchange hashpartitioning" not in plan
    # rerun replaces rather than appends
    again = {r.table_name: r.rows_written
             for r in L.join_key_layout(t, scratch_dir, buckets=4, prefix="kt_").collect()}
    assert again == out


def test_a_dealer_with_most_lines_is_written_by_several_tasks(spark, scratch_dir):
    # Made up for the test: one dealer holds nearly all lines.
    sales = spark.range(400_000).selectExpr(
        "id AS sale_id", "if(id % 50 = 0, string(id % 7), '77') AS dealernumber", "string(xxhash64(id)) AS part_number",
        "date_add(date'2018-01-01', int(id % 300)) AS calendardate", "CAST(id AS DECIMAL(16,2)) AS value",
        "1 AS units", "timestamp_seconds(id) AS loaded_at")
    none = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    t = DealerTables(sales, none["part_catalog"], none["dealer_master"], none["dealer_objectives"],
                     none["dealer_penetration"])
    L.join_key_layout(t, scratch_dir, buckets=4, prefix="hot_")
    files = glob.glob(os.path.join(scratch_dir, "dealer_sales", "*", "*.parquet"))
    assert max(pq.read_metadata(f).num_rows for f in files) < 200_000
    _files_sorted(os.path.join(scratch_dir, "dealer_sales"), ["dealernumber", "calendardate"])
    # Each dealer's lines are still in one bucket, which a file's name ends in.
    buckets = {(d, f.split("_")[-1].split(".")[0]) for f in files
               for d in set(pq.read_table(f, columns=["dealernumber"])["dealernumber"].to_pylist())}
    assert len(buckets) == len({d for d, _ in buckets}) == 8
    assert Counter(spark_rows(spark.table("hot_dealer_sales").groupBy("dealernumber").count())) == Counter(
        spark_rows(sales.groupBy("dealernumber").count()))


def test_table_statistics_exact_counts(spark, odd_dir):
    stats = {(r.table_name, r.column_name): r for r in jobs.table_statistics(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for table, column in [("dealer_sales", "part_number"), ("dealer_master", "region"),
                          ("dealer_objectives", "sales_obj"), ("dealer_sales", "value")]:
        n, nulls, distinct = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({column}), COUNT(DISTINCT {column}) FROM {table}").fetchone()
        r = stats[(table, column)]
        assert (r.row_count, r.null_count) == (n, nulls)
        assert abs(r.distinct_count - distinct) <= max(1, 0.1 * distinct)
    lo, hi = con.execute("SELECT MIN(calendardate), MAX(calendardate) FROM dealer_sales").fetchone()
    r = stats[("dealer_sales", "calendardate")]
    assert (r.min_value, r.max_value) == (lo.isoformat(), hi.isoformat())
    ts = stats[("dealer_sales", "loaded_at")]
    assert len(ts.max_value) == len("2019-01-01 00:00:00.000000")


def test_csv_export_round_trip_keeps_text(spark, scratch_dir):
    # Made-up rows for the test: awkward text, an empty string and a NULL.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "", None, " padded  ", "Neumáticos\nline", dt.date(2017, 3, 1), "0.00")],
        "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, d date, v string")
    df = df.withColumn("v", F.col("v").cast("decimal(38,18)"))
    back = E.report_csv_export(df, scratch_dir).collect()
    assert back == [("a,b", 'say "hi"', "", None, " padded  ", "Neumáticos\nline", "2017-03-01",
                     "0.000000000000000000")]
    again = E.report_csv_export(df, scratch_dir)
    assert again.count() == 1
    assert E.read_csv_text(spark, scratch_dir, df.columns).count() == 1


def test_dealer_period_sales_ranges_compose(spark, sf001):
    sales = load_tables(spark, sf001).sales
    d = "77979"
    whole = dealer_period_sales(sales, d, dt.date(2016, 1, 1), dt.date(2017, 1, 1))
    a = dealer_period_sales(sales, d, dt.date(2016, 1, 1), dt.date(2016, 7, 1))
    b = dealer_period_sales(sales, d, dt.date(2016, 7, 1), dt.date(2017, 1, 1))
    assert Counter(spark_rows(whole)) == Counter(spark_rows(a) + spark_rows(b))
    assert dealer_period_sales(sales, d, dt.date(2016, 5, 1), dt.date(2016, 5, 1)).count() == 0
    assert dealer_period_sales(sales, "00000", dt.date(2016, 1, 1), dt.date(2019, 1, 1)).count() == 0
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "dealernumber" in plan
