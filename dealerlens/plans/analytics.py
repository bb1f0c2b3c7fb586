"""Monthly analyses built on the same tables and operators as the reports.

Most analyses first reduce the fact table to dealer-month (or dealer-month-
part) rows with a partial-then-final aggregate and only then join, rank or
window.  Windows are partitioned by a dealer or a month over those reduced
rows, never over raw sale lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import midnight, month_start, utc_wall_clock
from dealerlens.functions.numbers import trim_key
from dealerlens.functions.rules import (DEFAULT_PLAN, PAYOUT_TYPE, IncentivePlan,
                                        attainment_tier, dec, stacked_commission)
from dealerlens.operators.monthly import SUM_MONEY, with_prior_year
from dealerlens.operators.ranking import top_rows
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.operators.versions import latest_versions
from dealerlens.plans.reports import (dealer_monthly, eligibility_pairs, incentive_statement,
                                      non_tire_sales_vs_objective, total_incentive_report)
from dealerlens.session import session_time_zone
from dealerlens.sources.tables import DealerTables

DEFAULT_SCENARIOS = (
    (1, Decimal("0.05"), Decimal("0.06"), Decimal("0.07")),
    (2, Decimal("0.04"), Decimal("0.06"), Decimal("0.08")),
    (3, Decimal("0.05"), Decimal("0.05"), Decimal("0.05")),
)


def _month_index(c: str) -> F.Column:
    """Months since year 0, so that calendar windows can use range frames."""
    return F.year(c) * 12 + F.month(c)


# ---------------------------------------------------------------------------
# Network totals
# ---------------------------------------------------------------------------

def region_month_sales(sales: DataFrame, dealers: DataFrame,
                       dealers_rows: int | None = None) -> DataFrame:
    """Sales value, units, selling dealers and lines per region (as stored) and month.

    Sale lines pair with every master row of their dealer, so a dealer
    listed twice counts twice; unknown dealers drop out.
    """
    monthly = dealer_monthly(sales)
    master = broadcast_if_small(dealers.select("dealernumber", "region"), bound=dealers_rows)
    return (monthly.join(master, "dealernumber")
            .groupBy("region", "month_start")
            .agg(F.sum("total_sales").cast(SUM_MONEY).alias("total_sales"),
                 F.sum("total_units").cast("long").alias("total_units"),
                 F.countDistinct("dealernumber").alias("dealers"),
                 F.sum("lines").cast("long").alias("lines")))


def national_month_totals(sales: DataFrame) -> DataFrame:
    """Network-wide monthly value, units, lines, selling dealers and return lines."""
    return (sales.groupBy(month_start("calendardate").alias("month_start"))
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                 F.sum("units").cast("long").alias("total_units"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("dealernumber").alias("dealers"),
                 F.count(F.when(F.col("value") < 0, F.lit(1))).alias("return_lines")))


def category_mix_by_month(sales: DataFrame, parts: DataFrame,
                          parts_rows: int | None = None) -> DataFrame:
    """Monthly sales by normalised category, plus 'unlisted' and 'unclassified'.

    A part's categories are its distinct trimmed, lower-cased categories; a
    line counts once in each, however often the catalog repeats them.
    """
    categories = (parts.select(
        "part_number",
        F.coalesce(F.lower(trim_key("part_category_2")), F.lit("unclassified"))
        .alias("category")).distinct())
    categories = broadcast_if_small(categories, bound=parts_rows)
    lines = sales.select("part_number", "calendardate", "value", "units")
    tagged = lines.join(categories, "part_number", "left")
    return (tagged
            .groupBy(month_start("calendardate").alias("month_start"),
                     F.coalesce("category", F.lit("unlisted")).alias("category"))
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                 F.sum("units").cast("long").alias("total_units"),
                 F.count(F.lit(1)).alias("lines")))


def top_parts_by_region(sales: DataFrame, dealers: DataFrame, k: int = 10,
                        dealers_rows: int | None = None) -> DataFrame:
    """The k best-selling parts by value per region and month."""
    master = broadcast_if_small(dealers.select("dealernumber", "region"), bound=dealers_rows)
    per_part = (sales.where(F.col("part_number").isNotNull())
                .join(master, "dealernumber")
                .groupBy("region", month_start("calendardate").alias("month_start"),
                         "part_number")
                .agg(F.sum("value").alias("part_sales"))
                .where(F.col("part_sales").isNotNull()))
    top = top_rows(per_part, ["region", "month_start"],
                   [F.desc("part_sales"), F.asc("part_number")], k)
    return top.select("region", "month_start", F.col("position").cast("int").alias("position"),
                      "part_number", F.col("part_sales").cast(SUM_MONEY).alias("part_sales"))


# ---------------------------------------------------------------------------
# Dealer time series
# ---------------------------------------------------------------------------

def rolling_12_month_dealer_sales(sales: DataFrame) -> DataFrame:
    """Trailing twelve calendar months of sales per dealer, at each month it sold."""
    monthly = dealer_monthly(sales).withColumn("mi", _month_index("month_start"))
    window = Window.partitionBy("dealernumber").orderBy("mi").rangeBetween(-11, 0)
    return monthly.select(
        "dealernumber", "month_start",
        F.col("total_sales").alias("month_sales"),
        F.sum("total_sales").over(window).cast("decimal(36,2)").alias("trailing_sales"),
        F.count(F.lit(1)).over(window).cast("int").alias("months_with_sales"))


def dealer_month_calendar(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Dense dealer-by-month grid of sales with explicit zero months.

    The month range is two scalars read from one aggregate; each dealer row
    then generates its months locally, so no cartesian join is planned.
    """
    bounds = sales.agg(F.min("calendardate").alias("lo"), F.max("calendardate").alias("hi")).first()
    directory = dealers.groupBy("dealernumber").agg(
        F.max(F.col("terminationdate").isNull()).alias("active"))
    if bounds is None or bounds["lo"] is None:
        return directory.select("dealernumber", F.lit(None).cast("date").alias("month_start"),
                                F.lit(0).cast(SUM_MONEY).alias("total_sales"),
                                F.lit(0).cast("long").alias("lines"), "active").limit(0)
    lo = bounds["lo"].replace(day=1)
    hi = bounds["hi"].replace(day=1)
    grid = directory.select(
        "dealernumber", "active",
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
        .alias("month_start"))
    monthly = dealer_monthly(sales).select("dealernumber", "month_start", "total_sales", "lines")
    return (grid.join(monthly, ["dealernumber", "month_start"], "left")
            .select("dealernumber", "month_start",
                    F.coalesce("total_sales", F.lit(0).cast(SUM_MONEY)).alias("total_sales"),
                    F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
                    "active"))


def dealer_units_growth(sales: DataFrame) -> DataFrame:
    """Year-over-year growth in units per dealer and month."""
    monthly = with_prior_year(
        dealer_monthly(sales).select("dealernumber", "month_start", F.col("total_units").alias("units")),
        "units", "prior_units")
    growth = F.when(F.col("prior_units").isNotNull() & (F.col("prior_units") != 0),
                    (F.col("units") - F.col("prior_units")).cast("double")
                    / F.col("prior_units").cast("double"))
    return monthly.select("dealernumber", "month_start", "units", "prior_units",
                          growth.alias("growth"))


def dealer_sales_national_rank(sales: DataFrame) -> DataFrame:
    """Each dealer's national sales rank (gaps after ties) and percentile per month."""
    monthly = dealer_monthly(sales).where(F.col("total_sales").isNotNull())
    ordered = Window.partitionBy("month_start").orderBy(F.desc("total_sales"))
    whole = Window.partitionBy("month_start")
    ranked = (monthly
              .withColumn("sales_rank", F.rank().over(ordered).cast("int"))
              .withColumn("dealers", F.count(F.lit(1)).over(whole)))
    pct = F.when(F.col("dealers") == 1, F.lit(0.0)).otherwise(
        (F.col("sales_rank") - 1).cast("double") / (F.col("dealers") - 1).cast("double"))
    return ranked.select("dealernumber", "month_start", "total_sales", "sales_rank",
                         "dealers", pct.alias("percentile"))


def sales_anomaly_flags(sales: DataFrame, min_other_months: int = 6,
                        z_limit: float = 3.0) -> DataFrame:
    """Dealer-months far outside the dealer's other months (leave-one-out z-score).

    Sums and sums of squares of the dealer's cents are exact decimals, so the
    other months' deviation is right however far apart the amounts lie, and
    equal months have exactly none.
    """
    monthly = dealer_monthly(sales).where(F.col("total_sales").isNotNull())
    dealer = Window.partitionBy("dealernumber")
    exact = "decimal(18,0)"
    x = F.col("cents")
    stats = (monthly.withColumn("cents", (F.col("total_sales") * 100).cast(exact))
             .withColumn("others", (F.count(F.lit(1)).over(dealer) - 1).cast("decimal(9,0)"))
             .withColumn("rest", (F.sum(x).over(dealer) - x).cast(exact))
             .withColumn("squares", F.sum(x * x).over(dealer) - x * x)
             .where(F.col("others") >= min_other_months))
    n = F.col("others")
    spread = (n * F.col("squares") - F.col("rest") * F.col("rest")).cast("double")
    out = (stats.withColumn("mean", F.col("rest").cast("double") / n.cast("double") / 100)
           .withColumn("sd", F.sqrt(spread / (n * (n - 1)).cast("double")) / 100)
           .where("sd > 0")
           .withColumn("z", (n * x - F.col("rest")).cast("double") / n.cast("double") / 100
                       / F.col("sd")))
    return (out.where((F.col("sd") > 0) & (F.abs(F.col("z")) > z_limit))
            .select("dealernumber", "month_start", "total_sales", "mean", "sd", "z"))


# ---------------------------------------------------------------------------
# Load timing: late lines, snapshots and restatements
# ---------------------------------------------------------------------------

def month_close(month: F.Column, grace_days: int = 5) -> F.Column:
    """00:00 UTC of the month's last day plus ``grace_days + 1`` days, as a UTC wall clock."""
    return midnight(F.date_add(F.last_day(month), grace_days + 1))


def late_arrival_impact(sales: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per sale month: lines and value, and how much of it arrived after the close."""
    tz = session_time_zone(sales.sparkSession)
    m = month_start("calendardate")
    late = utc_wall_clock("loaded_at", tz) >= month_close(m, grace_days)
    agg = (sales.groupBy(m.alias("month_start"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                F.count(F.when(late, F.lit(1))).alias("late_lines"),
                F.coalesce(F.sum(F.when(late, F.col("value"))),
                           F.lit(0)).cast(SUM_MONEY).alias("late_sales")))
    return agg.withColumn("late_share",
                          F.col("late_lines").cast("double") / F.col("lines").cast("double"))


def month_close_snapshot(sales: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Dealer monthly sales as known at ``cutoff`` (a UTC instant)."""
    known = sales.where(F.col("loaded_at") <= F.lit(cutoff))
    current = latest_versions(known)
    return (current.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                 F.count(F.lit(1)).alias("lines")))


def restated_months_log(sales: DataFrame, grace_days: int = 5) -> DataFrame:
    """Dealer-months whose total changed after the month was closed.

    Each distinct version of a line is valid from its load until the next
    version's load.  The version known at a month's close is the one valid
    at that instant, so a version counts in the closed total of its own
    month exactly when it was loaded before the close and superseded at or
    after it.  One window per ``sale_id`` (a fine-grained key) gives every
    version's successor.
    """
    tz = session_time_zone(sales.sparkSession)
    versions = sales.repartition("sale_id").dropDuplicates(["sale_id", "loaded_at"])
    nxt = Window.partitionBy("sale_id").orderBy("loaded_at")
    versions = (versions
                .withColumn("next_loaded", F.lead("loaded_at").over(nxt))
                .withColumn("month_start", month_start("calendardate"))
                .withColumn("close", month_close(F.col("month_start"), grace_days)))
    loaded = utc_wall_clock("loaded_at", tz)
    superseded = utc_wall_clock("next_loaded", tz)
    known_at_close = (loaded < F.col("close")) & (
        F.col("next_loaded").isNull() | (superseded >= F.col("close")))
    is_final = F.col("next_loaded").isNull()
    agg = (versions.groupBy("dealernumber", "month_start")
           .agg(F.sum(F.when(known_at_close, F.col("value"))).cast(SUM_MONEY)
                .alias("closed_sales"),
                F.sum(F.when(is_final, F.col("value"))).cast(SUM_MONEY).alias("final_sales"),
                F.count(F.when(is_final & (loaded >= F.col("close")), F.lit(1)))
                .alias("late_lines")))
    return (agg.where(~F.col("closed_sales").eqNullSafe(F.col("final_sales")))
            .select("dealernumber", "month_start", "closed_sales", "final_sales", "late_lines"))


# ---------------------------------------------------------------------------
# Penetration
# ---------------------------------------------------------------------------

def region_penetration_stats(penetration: DataFrame, dealers: DataFrame,
                             plan: IncentivePlan = DEFAULT_PLAN,
                             dealers_rows: int | None = None) -> DataFrame:
    """Per region and parsed month: reporting dealers, mean share, threshold and passers.

    "Above" compares exactly: ``p * valid > ratio * sum(p)``.
    """
    pairs = eligibility_pairs(penetration, dealers, plan, dealers_rows)
    grp = Window.partitionBy("region", "month_start")
    pairs = (pairs
             .withColumn("g_n", F.count("p").over(grp))
             .withColumn("g_sum", F.sum("p").over(grp)))
    above = F.col("p") * F.col("g_n").cast("int") > dec(plan.eligibility_ratio) * F.col("g_sum")
    agg = (pairs.groupBy("region", "month_start")
           .agg(F.count(F.lit(1)).alias("pairs"),
                F.count("p").alias("valid"),
                F.sum("p").alias("p_sum"),
                F.count(F.when(above, F.lit(1))).alias("above")))
    mean = F.when(F.col("valid") > 0,
                  F.col("p_sum").cast("double") / F.col("valid").cast("double"))
    return agg.select("region", "month_start", "pairs", "valid", mean.alias("mean_p"),
                      (F.lit(float(plan.eligibility_ratio)) * mean).alias("threshold"),
                      "above")


def eligibility_streaks(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Maximal runs of consecutive eligible calendar months per trimmed dealer key."""
    pairs = eligibility_pairs(tables.penetration, tables.dealers, plan,
                              tables.lookup_rows("dealer_master"))
    months = (pairs.where(F.col("month_start").isNotNull())
              .groupBy(trim_key("dealer").alias("dealer"), "month_start")
              .agg(F.max("eligible").alias("eligible"))
              .where(F.col("eligible"))
              .withColumn("mi", _month_index("month_start")))
    order = Window.partitionBy("dealer").orderBy("mi")
    islands = months.withColumn("island", F.col("mi") - F.row_number().over(order))
    return (islands.groupBy("dealer", "island")
            .agg(F.min("month_start").alias("streak_start"),
                 F.max("month_start").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .drop("island"))


# ---------------------------------------------------------------------------
# Tiers and payouts
# ---------------------------------------------------------------------------

def tier_rows(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """The tier report's rows with S, O and the tier, keyed by dealer and month."""
    rows = non_tire_sales_vs_objective(tables, plan)
    return rows.select(F.col("dealernumber").alias("dealer"), "month_start", "sales",
                       "objective",
                       attainment_tier(F.col("sales"), F.col("objective"), plan)
                       .alias("tier_level"))


def objective_gap_to_next_tier(tables: DealerTables,
                               plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """How much more non-tire sales would reach the next tier boundary."""
    rows = tier_rows(tables, plan)
    s, o = F.col("sales"), F.col("objective")
    t1, t2, t3, _ = plan.tier_labels
    gap = (F.when(F.col("tier_level") == t1, dec(plan.tier_2_from) * o - s)
           .when(F.col("tier_level") == t2, o - s)
           .when(F.col("tier_level") == t3, dec(plan.tier_4_above) * o - s))
    gap = F.when(s.isNotNull() & o.isNotNull(), gap)
    return rows.select("dealer", "month_start", "sales", "objective", "tier_level",
                       gap.cast("decimal(38,13)").alias("gap"))


def tier_transitions(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Dealers moving from one tier in a month to a tier in the next calendar month."""
    rows = tier_rows(tables, plan)
    usable = (rows.groupBy("dealer", "month_start")
              .agg(F.min("tier_level").alias("tier"), F.max("tier_level").alias("tier_max"))
              .where(F.col("tier") == F.col("tier_max"))
              .select("dealer", "month_start", "tier"))
    nxt = usable.select(F.col("dealer").alias("n_dealer"),
                        F.add_months("month_start", -1).alias("n_prev"),
                        F.col("tier").alias("to_tier"))
    moves = usable.join(nxt, (usable["dealer"] == nxt["n_dealer"])
                        & (usable["month_start"] == nxt["n_prev"]))
    return (moves.groupBy(F.col("month_start").alias("from_month"),
                          F.col("tier").alias("from_tier"), "to_tier")
            .agg(F.count(F.lit(1)).alias("dealers")))


def region_payout_summary(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Monthly payout per region: rows, dealers, unknown totals and the sum."""
    payouts = total_incentive_report(tables, plan=plan)
    return (payouts.groupBy("dealer_region", F.col("from_period").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("payout_rows"),
                 F.countDistinct("dealer_number").alias("dealers"),
                 F.count(F.when(F.col("total_incentive").isNull(), F.lit(1)))
                 .alias("null_totals"),
                 F.sum("total_incentive").cast(PAYOUT_TYPE).alias("total_payout")))


def payout_to_sales_ratio(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Payout divided by the non-tire sales it rewards, per region and month."""
    st = (incentive_statement(tables, plan)
          .where(F.col("total_incentive").isNotNull() & F.col("non_tire_sales").isNotNull()))
    agg = (st.groupBy("dealer_region", "month_start")
           .agg(F.sum("total_incentive").cast(PAYOUT_TYPE).alias("payout"),
                F.sum("non_tire_sales").cast("decimal(36,2)").alias("sales"),
                F.count(F.lit(1)).alias("rows")))
    ratio = F.when(F.col("sales") != 0,
                   F.col("payout").cast("double") / F.col("sales").cast("double"))
    return agg.select("dealer_region", "month_start", "payout", "sales",
                      ratio.alias("ratio"), "rows")


def commission_scenarios(tables: DealerTables, scenarios=DEFAULT_SCENARIOS,
                         plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Total parts commission under alternative rate sets, in one pass over S and O.

    Every scenario's total is one aggregate column of the same global
    aggregation (partial per task, so no single task sees all rows); the
    one-row result is then unpivoted into one row per scenario.
    """
    rows = non_tire_sales_vs_objective(tables, plan)
    aggs = []
    for sid, r1, r2, r3 in scenarios:
        c = stacked_commission(F.col("sales"), F.col("objective"), rates=(r1, r2, r3), plan=plan)
        aggs.append(F.sum(c).cast(PAYOUT_TYPE).alias(f"total_{sid}"))
        aggs.append(F.count(F.when(c > 0, F.lit(1))).alias(f"paid_{sid}"))
    wide = rows.agg(*aggs)
    rate = "decimal(6,4)"
    parts = ", ".join(
        f"{int(sid)}, CAST({r1} AS {rate}), CAST({r2} AS {rate}), CAST({r3} AS {rate}), "
        f"total_{sid}, paid_{sid}" for sid, r1, r2, r3 in scenarios)
    return wide.selectExpr(
        f"stack({len(scenarios)}, {parts}) AS "
        "(scenario_id, r1, r2, r3, total_commission, paid_rows)")
