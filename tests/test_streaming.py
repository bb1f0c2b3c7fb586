"""Streaming jobs replayed over many small files, in shuffled order, with restarts."""

from __future__ import annotations

import glob
import os
import tempfile
import time
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dealerlens.plans.reports import total_incentive_report
from dealerlens.sources.schemas import PART_CATALOG
from dealerlens.sources.tables import load_tables
from dealerlens.sql import reference_sql
from dealerlens.streaming import queries as S
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


def _write_files(table, pieces, folder, start=0):
    for i, piece in enumerate(pieces[start:], start):
        pq.write_table(table.take(piece), os.path.join(folder, f"part-{i:04d}.parquet"))
        time.sleep(0.01)


def shuffled_pieces(path, n, seed=3):
    table = pq.read_table(path)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    return table, np.array_split(order, n)


def load_ordered_pieces(path, n):
    """Pieces in load order; lines of equal load time may fall into two pieces."""
    table = pq.read_table(path)
    order = np.argsort(pc.cast(table["loaded_at"], "int64").to_numpy(), kind="stable")
    return table, np.array_split(order, n)


@pytest.fixture()
def source_dir():
    return tempfile.mkdtemp(prefix="dealerlens-stream-src-")


def _expected(tables_dir, name):
    return duck_rows(duck(tables_dir), reference_sql(name))


def test_dealer_month_sales_any_order_with_restart(spark, odd_dir, source_dir, scratch_dir):
    table, pieces = shuffled_pieces(os.path.join(odd_dir, "dealer_sales.parquet"), 6)
    _write_files(table, pieces[:3], source_dir)
    S.streaming_dealer_month_sales(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    _write_files(table, pieces, source_dir, start=3)
    got = S.streaming_dealer_month_sales(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), _expected(odd_dir, "streaming_dealer_month_sales"))


def test_tire_leaderboard_any_order(spark, odd_dir, source_dir, scratch_dir):
    table, pieces = shuffled_pieces(os.path.join(odd_dir, "dealer_sales.parquet"), 4, seed=5)
    _write_files(table, pieces, source_dir)
    parts = load_tables(spark, odd_dir).parts
    got = S.streaming_tire_leaderboard(spark, source_dir, parts, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), _expected(odd_dir, "streaming_tire_leaderboard"))


def test_load_monitor_any_order_with_restart(spark, odd_dir, source_dir, scratch_dir):
    table, pieces = shuffled_pieces(os.path.join(odd_dir, "dealer_sales.parquet"), 5, seed=11)
    _write_files(table, pieces[:2], source_dir)
    S.streaming_load_monitor(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    _write_files(table, pieces, source_dir, start=2)
    got = S.streaming_load_monitor(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), _expected(odd_dir, "streaming_load_monitor"))


def _holds_state_by_line(out_dir, per_batch):
    """Each batch stored its own lines once, and Spark's checkpoint holds none."""
    assert not os.path.exists(os.path.join(out_dir, "checkpoint", "state"))
    folders = glob.glob(os.path.join(out_dir, "sink", per_batch))
    assert sorted(pq.read_table(f, columns=["sale_id"]).num_rows for f in folders) == [100, 100, 100]


def _three_batches(spark, folder):
    # Made up for the test: 100 lines, delivered again, then corrected.
    for day in (1, 1, 2):
        spark.range(100).selectExpr(
            "id AS sale_id", "'7' AS dealernumber", "'p' AS part_number", "date'2018-01-01' AS calendardate",
            f"CAST({day} AS DECIMAL(16,2)) AS value", f"{day} AS units",
            f"timestamp'2018-01-0{day} 12:00:00' AS loaded_at").coalesce(1).write.mode("append").parquet(folder)


def test_leaderboard_stores_only_a_batchs_own_lines(spark, source_dir, scratch_dir):
    _three_batches(spark, source_dir)
    parts = spark.createDataFrame([("p", "Winter tires")], PART_CATALOG)
    got = S.streaming_tire_leaderboard(spark, source_dir, parts, scratch_dir, max_files_per_trigger=1)
    assert [r[1:] for r in spark_rows(got)] == [(1, "7", 200)]
    _holds_state_by_line(scratch_dir, "ranges/version=*")


def test_dealer_month_sales_store_only_a_batchs_own_lines(spark, source_dir, scratch_dir):
    _three_batches(spark, source_dir)
    got = S.streaming_dealer_month_sales(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert [(r.total_sales, r.total_units, r.lines) for r in got.collect()] == [(200, 200, 100)]
    _holds_state_by_line(scratch_dir, "ranges/version=*")


def test_load_monitor_stores_only_a_batchs_own_loads(spark, source_dir, scratch_dir):
    _three_batches(spark, source_dir)
    got = S.streaming_load_monitor(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert sorted((str(r[0]), *r[1:]) for r in spark_rows(got)) == [
        ("2018-01-01", 200, 100, 0, 0, 1), ("2018-01-02", 100, 0, 100, 1, 1)]
    _holds_state_by_line(scratch_dir, "seen/*")


def test_load_monitor_sorts_loads_once_without_grouping_them(spark, source_dir, scratch_dir):
    _three_batches(spark, source_dir)
    changes = S._load_changes(scratch_dir)(spark.read.parquet(source_dir), [], "1")
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Aggregate")) == (1, 1, 0), plan


def test_load_monitor_when_the_first_load_turns_up_last(spark, source_dir, scratch_dir):
    # Made up for the test: one line, loaded twice on the 2nd, then again on the 2nd and on the 1st.
    for days in ((2, 2), (2, 1)):
        spark.createDataFrame([(d,) for d in days], "day int").selectExpr(
            "5L AS sale_id", "'7' AS dealernumber", "'p' AS part_number", "date'2018-01-01' AS calendardate",
            "CAST(1 AS DECIMAL(16,2)) AS value", "1 AS units",
            "timestamp_seconds(1514808000 + 86400 * (day - 1)) AS loaded_at"
        ).coalesce(1).write.mode("append").parquet(source_dir)
    got = S.streaming_load_monitor(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert sorted((str(r[0]), *r[1:]) for r in spark_rows(got)) == [
        ("2018-01-01", 1, 0, 0, 0, 1), ("2018-01-02", 3, 2, 3, 1, 1)]


def test_quarantine_routes_every_row_exactly_once(spark, odd_dir, source_dir, scratch_dir):
    table, pieces = shuffled_pieces(os.path.join(odd_dir, "dealer_sales.parquet"), 4, seed=2)
    _write_files(table, pieces[:2], source_dir)
    S.streaming_sales_quarantine(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    _write_files(table, pieces, source_dir, start=2)
    bad = S.streaming_sales_quarantine(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(spark_rows(bad), _expected(odd_dir, "streaming_sales_quarantine"))
    clean = S.clean_sink_rows(spark, scratch_dir)
    every = Counter(spark_rows(load_tables(spark, odd_dir).sales))
    routed = Counter(spark_rows(clean)) + Counter(r[:7] for r in spark_rows(bad))
    assert routed == every


def test_late_line_router_in_load_order(spark, odd_dir, source_dir, scratch_dir):
    table, pieces = load_ordered_pieces(os.path.join(odd_dir, "dealer_sales.parquet"), 4)
    _write_files(table, pieces[:2], source_dir)
    S.streaming_late_line_router(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    _write_files(table, pieces, source_dir, start=2)
    got = S.streaming_late_line_router(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), _expected(odd_dir, "streaming_late_line_router"))


def test_lines_of_equal_load_time_in_two_batches(spark, source_dir, scratch_dir):
    # Made up for the test: two lines loaded at once, and one loaded later.
    rows = [(1, "2018-03-20", 5), (2, "2018-03-01", 5), (3, "2018-03-01", 6)]
    sales = spark.createDataFrame(rows, "sale_id long, day string, second int").selectExpr(
        "sale_id", "'7' AS dealernumber", "'p' AS part_number", "date(day) AS calendardate",
        "CAST(1 AS DECIMAL(16,2)) AS value", "1 AS units",
        "timestamp_seconds(second) AS loaded_at")
    for i in (1, 2, 3):
        sales.where(f"sale_id = {i}").coalesce(1).write.mode("append").parquet(source_dir)
    got = S.streaming_late_line_router(spark, source_dir, scratch_dir, max_files_per_trigger=1)
    assert [(r.sale_id, str(r.watermark)) for r in got.collect()] == [(3, "2018-03-13")]


def test_a_folder_of_files_is_read_once(spark, sf0001, source_dir, scratch_dir):
    table, pieces = shuffled_pieces(os.path.join(sf0001, "dealer_sales.parquet"), 3)
    _write_files(table, pieces, source_dir)
    for i, source in enumerate([source_dir, os.path.join(sf0001, "dealer_sales.parquet")]):
        out = os.path.join(scratch_dir, str(i))
        bad = S.streaming_sales_quarantine(spark, source, out)
        assert bad.count() + S.clean_sink_rows(spark, out).count() == table.num_rows
