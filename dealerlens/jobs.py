"""Job entry points: one ``(spark, tables_dir)`` function per report or job.

Each reads the five tables from ``tables_dir`` (``<table>.parquet`` under it)
under their declared schemas and returns the result as a lazy DataFrame.
Jobs that write (ingest, layouts, exports, the monthly run) write into a
fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.

``python -m dealerlens <job> <tables_dir>`` runs one job and shows its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealerlens.operators import approx as X
from dealerlens.operators.catalog import part_classes as _part_classes
from dealerlens.operators.monthly import dealer_month_category_totals as _category_totals
from dealerlens.operators.envelope import DEFAULT_NATION
from dealerlens.operators.versions import sales_latest_version as _latest
from dealerlens.plans import analytics as A
from dealerlens.plans import assortment as AG
from dealerlens.plans import checks as C
from dealerlens.plans import forecast as FC
from dealerlens.plans import growth_drivers as GD
from dealerlens.plans import part_suggestions as PS
from dealerlens.plans import payout_forecast as PF
from dealerlens.plans import payouts as P
from dealerlens.plans import reports as R
from dealerlens.plans import returns as RT
from dealerlens.plans import runs as U
from dealerlens.plans import segments as SG
from dealerlens.session import fresh_output_dir
from dealerlens.sources import export as E
from dealerlens.sources import ingest as I
from dealerlens.sources import layout as L
from dealerlens.sources.tables import dealer_period_sales as _period_sales
from dealerlens.sources.tables import catalog_prefix, load_tables, sales_by_month, table_path
from dealerlens.streaming import queries as S


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


# --- the thirteen monthly reports -------------------------------------------

def _exported(report: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Publish the report as CSV (header, ISO dates) and return the written rows.

    ``out_dir`` is where users look for the files; without one they go to a new
    folder under the session's shared folder.
    """
    spark = report.sparkSession
    path = out_dir or fresh_output_dir(spark, name)
    E.export_csv(report, path)
    return E.typed(E.read_csv_text(spark, path, report.columns), report)


def part_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      nation: str = DEFAULT_NATION) -> DataFrame:
    return _exported(R.part_sales_report(_t(spark, tables_dir).sales, nation), out_dir,
                     "part_sales_report")


def part_units_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      nation: str = DEFAULT_NATION) -> DataFrame:
    return _exported(R.part_units_report(_t(spark, tables_dir).sales, nation), out_dir,
                     "part_units_report")


def dealer_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        nation: str = DEFAULT_NATION) -> DataFrame:
    return _exported(R.dealer_sales_report(_t(spark, tables_dir).sales, nation), out_dir,
                     "dealer_sales_report")


def dealer_units_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        nation: str = DEFAULT_NATION) -> DataFrame:
    return _exported(R.dealer_units_report(_t(spark, tables_dir).sales, nation), out_dir,
                     "dealer_units_report")


def objective_tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.objective_tier_report(_t(spark, tables_dir))


def parts_incentive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parts_incentive_report(_t(spark, tables_dir))


def top_dealer_bonus_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_dealer_bonus_report(_t(spark, tables_dir))


def tire_incentive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tire_incentive_report(_t(spark, tables_dir))


def top_tire_bonus_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_tire_bonus_report(_t(spark, tables_dir))


def eligibility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.eligibility_report(_t(spark, tables_dir))


def total_incentive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_incentive_report(_t(spark, tables_dir))


def incentive_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.incentive_rollup_report(_t(spark, tables_dir))


def relative_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.relative_growth_report(_t(spark, tables_dir))


# --- report variants ----------------------------------------------------------

def relative_growth_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.relative_growth_report(_t(spark, tables_dir), how="left")


def total_incentive_missing_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_incentive_report(_t(spark, tables_dir), missing_as_zero=True)


def parts_incentive_distinct_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parts_incentive_report(_t(spark, tables_dir), distinct_parts=True)


def incentive_rollup_capped(spark: SparkSession, tables_dir: str, limit: int = 1500) -> DataFrame:
    return R.incentive_rollup_report(_t(spark, tables_dir), limit=limit)


def dealer_incentive_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dealer_incentive_statement(_t(spark, tables_dir))


# --- shared building blocks ---------------------------------------------------

def dealer_month_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _category_totals(t.sales, t.parts).select(
        "dealernumber", "month_start", "non_tire_value", "non_tire_units", "tire_value",
        "tire_units", "non_tire_pairs", "tire_pairs")


def part_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part_classes(_t(spark, tables_dir).parts)


def sales_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(_t(spark, tables_dir).sales)


def dealer_period_sales(spark: SparkSession, tables_dir: str, dealer: str = "77979",
                        start: dt.date = dt.date(2017, 1, 1),
                        end: dt.date = dt.date(2017, 4, 1)) -> DataFrame:
    return _period_sales(sales_by_month(spark, tables_dir), dealer, start, end)


# --- data quality -------------------------------------------------------------

def unlisted_part_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.unlisted_part_sales(t.sales, t.parts, t.lookup_rows("part_catalog"))


def repeated_catalog_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repeated_catalog_parts(_t(spark, tables_dir).parts)


def missing_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.missing_objectives(t.sales, t.objectives,
                                t.lookup_rows("dealer_objectives"))


def penetration_key_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.penetration_key_issues(t.penetration, t.dealers,
                                    t.lookup_rows("dealer_master"))


def unknown_dealer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.unknown_dealer_sales(t.sales, t.dealers, t.lookup_rows("dealer_master"))


def sales_after_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.sales_after_termination(t.sales, t.dealers, t.lookup_rows("dealer_master"))


def conflicting_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conflicting_objectives(_t(spark, tables_dir).objectives)


def part_dealer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.part_dealer_reconciliation(_t(spark, tables_dir).sales)


def dealer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dealer_directory(_t(spark, tables_dir).dealers)


# --- analyses -----------------------------------------------------------------

def region_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.region_month_sales(t.sales, t.dealers, t.lookup_rows("dealer_master"))


def national_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.national_month_totals(_t(spark, tables_dir).sales)


def category_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.category_mix_by_month(t.sales, t.parts, t.lookup_rows("part_catalog"))


def top_parts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.top_parts_by_region(t.sales, t.dealers,
                                 dealers_rows=t.lookup_rows("dealer_master"))


def rolling_12_month_dealer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_12_month_dealer_sales(_t(spark, tables_dir).sales)


def dealer_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.dealer_month_calendar(t.sales, t.dealers)


def dealer_units_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dealer_units_growth(_t(spark, tables_dir).sales)


def dealer_sales_national_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dealer_sales_national_rank(_t(spark, tables_dir).sales)


def sales_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_anomaly_flags(_t(spark, tables_dir).sales)


def late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_arrival_impact(_t(spark, tables_dir).sales)


# Close of the last reporting month (December 2018): its last day plus six days.
DEFAULT_SNAPSHOT_CUTOFF = dt.datetime(2019, 1, 6, tzinfo=dt.timezone.utc)


def month_close_snapshot(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime = DEFAULT_SNAPSHOT_CUTOFF) -> DataFrame:
    return A.month_close_snapshot(_t(spark, tables_dir).sales, cutoff)


def restated_months_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.restated_months_log(_t(spark, tables_dir).sales)


def region_penetration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.region_penetration_stats(t.penetration, t.dealers,
                                      dealers_rows=t.lookup_rows("dealer_master"))


def eligibility_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.eligibility_streaks(_t(spark, tables_dir))


def objective_gap_to_next_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.objective_gap_to_next_tier(_t(spark, tables_dir))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tier_transitions(_t(spark, tables_dir))


def region_payout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.region_payout_summary(_t(spark, tables_dir))


def payout_to_sales_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.payout_to_sales_ratio(_t(spark, tables_dir))


def payout_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.payout_adjustments(_t(spark, tables_dir))


def payout_error_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.payout_error_bridge(_t(spark, tables_dir))


def incentive_cost_forecast(spark: SparkSession, tables_dir: str,
                            first_cutoff: dt.date = PF.FIRST_CUTOFF) -> DataFrame:
    return PF.incentive_cost_forecast(A.region_payout_summary(_t(spark, tables_dir)), first_cutoff)


def part_class_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return PS.part_class_suggestions(t.sales, t.parts, parts_rows=t.lookup_rows("part_catalog"))


def region_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return GD.region_growth_drivers(t.sales, t.dealers, t.lookup_rows("dealer_master"))


def returned_sales_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.returned_sales_trace(_t(spark, tables_dir).sales)


def dealer_assortment_gaps(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2018, 1, 1),
                           end: dt.date = dt.date(2019, 1, 1), k: int = 20) -> DataFrame:
    t = _t(spark, tables_dir)
    return AG.dealer_assortment_gaps(t.sales, t.dealers, start, end, k, t.lookup_rows("dealer_master"))


def commission_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.commission_scenarios(_t(spark, tables_dir))


# --- approximate summaries and sampling ----------------------------------------

def approx_distinct_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_parts(_t(spark, tables_dir).sales)


def approx_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return X.approx_sales_quantiles(t.sales, t.dealers,
                                    dealers_rows=t.lookup_rows("dealer_master"))


def approx_top_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.heavy_hitter_parts(_t(spark, tables_dir).sales)


def sampled_sales_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    return X.stratified_sample(_t(spark, tables_dir).sales, fraction, seed)


# --- ingest, layouts and exports (write into a fresh folder, return what was written)

def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.sales_ingest(_t(spark, tables_dir).sales, fresh_output_dir(spark, "sales_ingest"))


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.sales_quarantine(_t(spark, tables_dir).sales)


def objectives_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.objectives_ingest(_t(spark, tables_dir).objectives,
                               fresh_output_dir(spark, "objectives_ingest"))


def penetration_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.penetration_ingest(_t(spark, tables_dir).penetration,
                                fresh_output_dir(spark, "penetration_ingest"))


def sales_clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sales_clustered_layout(_t(spark, tables_dir).sales,
                                    fresh_output_dir(spark, "sales_clustered_layout"), tables_dir=tables_dir)


def part_key_layout(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    return L.part_key_layout(spark, tables_dir, fresh_output_dir(spark, "part_key_layout"), buckets)


def sales_covering_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sales_covering_projection(_t(spark, tables_dir).sales,
                                       fresh_output_dir(spark, "sales_covering_projection"))


def join_key_layout(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    out = fresh_output_dir(spark, "join_key_layout")
    return L.join_key_layout(_t(spark, tables_dir), out, buckets, prefix="keyed_")


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.table_statistics(spark, tables_dir, prefix=catalog_prefix(tables_dir))


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = R.dealer_sales_report(_t(spark, tables_dir).sales)
    return E.report_csv_export(report, fresh_output_dir(spark, "report_csv_export"))


# --- operational runs -----------------------------------------------------------

def monthly_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       nation: str = DEFAULT_NATION) -> DataFrame:
    """Given the same ``out_dir`` again, the run goes on where it stopped."""
    return U.monthly_report_run(_t(spark, tables_dir),
                                out_dir or fresh_output_dir(spark, "monthly_report_run"), nation)


def plain_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return U.plain_report_run(_t(spark, tables_dir),
                              out_dir or fresh_output_dir(spark, "plain_report_run"))


def incentive_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.incentive_history_table(_t(spark, tables_dir),
                                     fresh_output_dir(spark, "incentive_history_table"))


def sales_incremental_merge(spark: SparkSession, tables_dir: str,
                            window: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    return U.sales_incremental_merge(_t(spark, tables_dir).sales,
                                     fresh_output_dir(spark, "sales_incremental_merge"), window)


# --- streaming (the sale lines file or folder is the stream source) --------------------

def _sales_source(tables_dir: str) -> str:
    return table_path(tables_dir, "dealer_sales")


def streaming_dealer_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_dealer_month_sales(spark, _sales_source(tables_dir),
                                          fresh_output_dir(spark, "streaming_dealer_month_sales"))


def streaming_tire_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_tire_leaderboard(spark, _sales_source(tables_dir), _t(spark, tables_dir).parts,
                                        fresh_output_dir(spark, "streaming_tire_leaderboard"))


def streaming_sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_sales_quarantine(spark, _sales_source(tables_dir),
                                        fresh_output_dir(spark, "streaming_sales_quarantine"))


def streaming_late_line_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_late_line_router(spark, _sales_source(tables_dir),
                                        fresh_output_dir(spark, "streaming_late_line_router"))


def streaming_incentive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_incentive_refresh(spark, _sales_source(tables_dir), _t(spark, tables_dir),
                                         fresh_output_dir(spark, "streaming_incentive_refresh"))


def streaming_load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streaming_load_monitor(spark, _sales_source(tables_dir),
                                    fresh_output_dir(spark, "streaming_load_monitor"))


# --- forecasting ------------------------------------------------------------------------

def dealer_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FC.dealer_sales_forecast(t.sales, t.dealers,
                                    dealers_rows=t.lookup_rows("dealer_master"))


def dealer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SG.dealer_segments(_t(spark, tables_dir))
