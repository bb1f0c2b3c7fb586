"""The thirteen monthly reports of the dealer incentive programme.

Each function takes DataFrames (and plan parameters) and returns the report
as a lazy DataFrame; nothing is collected.  Money is exact decimal.

Semantics worth knowing before reading the code:

* Sales pair with *every* catalog listing of their part, so a part listed
  twice counts twice in the category-based reports (tiers, commission, tire
  award, bonuses, payout).  The dealer-level totals never join the catalog.
* Repeated objective rows multiply the sales they pair with; distinct
  objective texts give separate report rows.
* A NULL sales total ranks first in the descending rankings and makes a
  payout total NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_key, month_start, parse_month_text
from dealerlens.functions.numbers import parse_objective, parse_penetration, trim_key
from dealerlens.functions.rules import (DEFAULT_PLAN, IncentivePlan, attainment_tier, dec,
                                        growth_rate, guarded_ratio, rank_bonus,
                                        stacked_commission, threshold_award, total_payout)
from dealerlens.operators.catalog import part_class_flags
from dealerlens.operators.envelope import DEFAULT_NATION, envelope, label
from dealerlens.operators.monthly import (SUM_MONEY, dealer_month_category_totals,
                                          join_objectives, objective_counts, scale_by,
                                          with_prior_year)
from dealerlens.operators.ranking import (attach_region_and_grand_totals, top_dense_rank,
                                          top_rows)
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.session import ensure_checkpoint_dir
from dealerlens.sources.tables import DealerTables

OBJECTIVE_TEXTS = ["sales_obj", "tires_tier_1_obj", "tires_tier_2_obj", "tires_tier_3_obj"]
TIRE_TEXTS = OBJECTIVE_TEXTS[1:]


# ---------------------------------------------------------------------------
# Dealer and part monthly totals (no catalog)
# ---------------------------------------------------------------------------

def part_monthly(sales: DataFrame) -> DataFrame:
    """Per dealer, part (both as stored) and month: total value and units."""
    return (sales.groupBy("dealernumber", "part_number",
                          month_start("calendardate").alias("month_start"))
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                 F.sum("units").cast("long").alias("total_units_sold")))


def part_sales_report(sales: DataFrame, nation: str = DEFAULT_NATION,
                      monthly: DataFrame | None = None) -> DataFrame:
    """Monthly sales value per dealer and part, as stored (no trimming)."""
    agg = monthly if monthly is not None else (
        sales.groupBy("dealernumber", "part_number",
                      month_start("calendardate").alias("month_start"))
        .agg(F.sum("value").alias("total_sales")))
    return agg.select(*envelope("month_start", nation),
                      F.col("dealernumber").alias("dealer"), "part_number",
                      F.col("total_sales").cast(SUM_MONEY).alias("total_sales"),
                      label("month_start", "month_of_sale"))


def part_units_report(sales: DataFrame, nation: str = DEFAULT_NATION,
                      monthly: DataFrame | None = None) -> DataFrame:
    """Monthly units per dealer and part; returns count negative."""
    agg = monthly if monthly is not None else (
        sales.groupBy("dealernumber", "part_number",
                      month_start("calendardate").alias("month_start"))
        .agg(F.sum("units").alias("total_units_sold")))
    return agg.select(*envelope("month_start", nation),
                      F.col("dealernumber").alias("dealer"), "part_number",
                      F.col("total_units_sold").cast("long").alias("total_units_sold"),
                      label("month_start", "month_of_sale"))


def dealer_monthly(sales: DataFrame) -> DataFrame:
    """Per dealer (as stored) and month: total value, units and line count."""
    return (sales.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_sales"),
                 F.sum("units").cast("long").alias("total_units"),
                 F.count(F.lit(1)).alias("lines")))


def dealer_sales_report(sales: DataFrame, nation: str = DEFAULT_NATION,
                        monthly: DataFrame | None = None) -> DataFrame:
    """Monthly sales value per dealer over all parts, listed or not."""
    agg = monthly if monthly is not None else (
        sales.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
        .agg(F.sum("value").alias("total_sales")))
    return agg.select(*envelope("month_start", nation),
                      F.col("dealernumber").alias("dealer"),
                      F.col("total_sales").cast(SUM_MONEY).alias("total_sales"),
                      label("month_start", "month_of_sale"))


def dealer_units_report(sales: DataFrame, nation: str = DEFAULT_NATION,
                        monthly: DataFrame | None = None) -> DataFrame:
    """Monthly units per dealer over all parts."""
    if monthly is not None:
        agg = monthly.withColumnRenamed("total_units", "total_units_sold")
    else:
        agg = (sales.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
               .agg(F.sum("units").alias("total_units_sold")))
    return agg.select(*envelope("month_start", nation),
                      F.col("dealernumber").alias("dealer"),
                      F.col("total_units_sold").cast("long").alias("total_units_sold"),
                      label("month_start", "month_of_sale"))


# ---------------------------------------------------------------------------
# Objective tiers, commission and tire awards
# ---------------------------------------------------------------------------

def non_tire_sales_vs_objective(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN,
                                distinct_parts: bool = False,
                                category_totals: DataFrame | None = None) -> DataFrame:
    """S and O per dealer, month and distinct sales_obj text.

    Only dealer-months with at least one non-tire pair and at least one
    objective row appear.  ``distinct_parts`` counts each sale once per part
    class instead of once per catalog listing.
    """
    classes = part_class_flags(tables.parts, plan) if distinct_parts else None
    cat = category_totals
    if cat is None:
        cat = dealer_month_category_totals(tables.sales, tables.parts, plan, classes=classes,
                                           lookup_bound=tables.lookup_rows("part_catalog"))
    cat = cat.where(F.col("non_tire_pairs") > 0).select(
        "dealernumber", "month_start", "non_tire_value")
    obj = broadcast_if_small(objective_counts(tables.objectives, ["sales_obj"]),
                             bound=tables.lookup_rows("dealer_objectives"))
    return (join_objectives(cat, obj)
            .select("dealernumber", "month_start", "sales_obj",
                    scale_by(F.col("non_tire_value"), F.col("objective_rows"), SUM_MONEY)
                    .alias("sales"),
                    parse_objective("sales_obj").alias("objective")))


def objective_tier_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                          plan: IncentivePlan = DEFAULT_PLAN,
                          category_totals: DataFrame | None = None) -> DataFrame:
    """Tier 1 to 4 per dealer-month from non-tire sales against the objective."""
    rows = non_tire_sales_vs_objective(tables, plan, category_totals=category_totals)
    return rows.select(*envelope("month_start", nation),
                       F.col("dealernumber").alias("dealer"),
                       label("month_start", "month_of_sale"),
                       attainment_tier(F.col("sales"), F.col("objective"), plan)
                       .alias("tier_level"))


def parts_incentive_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                           plan: IncentivePlan = DEFAULT_PLAN,
                           distinct_parts: bool = False,
                           category_totals: DataFrame | None = None) -> DataFrame:
    """Stacked 5/6/7% commission on non-tire sales, exact and unrounded."""
    rows = non_tire_sales_vs_objective(
        tables, plan, distinct_parts=distinct_parts,
        category_totals=None if distinct_parts else category_totals)
    return rows.select(*envelope("month_start", nation),
                       F.col("dealernumber").alias("dealer"),
                       label("month_start", "month_of_incentive"),
                       stacked_commission(F.col("sales"), F.col("objective"), plan=plan)
                       .alias("parts_incentive"))


def tire_units_vs_thresholds(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN,
                             category_totals: DataFrame | None = None) -> DataFrame:
    """U and the three thresholds per dealer, month and distinct threshold texts."""
    cat = category_totals
    if cat is None:
        cat = dealer_month_category_totals(tables.sales, tables.parts, plan,
                                           lookup_bound=tables.lookup_rows("part_catalog"))
    cat = cat.where(F.col("tire_pairs") > 0).select("dealernumber", "month_start", "tire_units")
    obj = broadcast_if_small(objective_counts(tables.objectives, TIRE_TEXTS),
                             bound=tables.lookup_rows("dealer_objectives"))
    return (join_objectives(cat, obj)
            .select("dealernumber", "month_start",
                    scale_by(F.col("tire_units"), F.col("objective_rows"), "long")
                    .alias("tire_units"),
                    *[parse_objective(c).alias(c) for c in TIRE_TEXTS]))


def tire_incentive_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                          plan: IncentivePlan = DEFAULT_PLAN,
                          category_totals: DataFrame | None = None) -> DataFrame:
    """Award of 0/100/150/250 from tire units against the three thresholds."""
    rows = tire_units_vs_thresholds(tables, plan, category_totals=category_totals)
    return rows.select(*envelope("month_start", nation),
                       F.col("dealernumber").alias("dealer"),
                       label("month_start", "month_of_incentive"),
                       threshold_award(F.col("tire_units"), *[F.col(c) for c in TIRE_TEXTS],
                                       plan=plan).alias("tires_incentive"))


# ---------------------------------------------------------------------------
# Ranked bonuses
# ---------------------------------------------------------------------------

def top_dealer_bonus_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                            plan: IncentivePlan = DEFAULT_PLAN,
                            category_totals: DataFrame | None = None) -> DataFrame:
    """Flat bonus for the top-n non-tire sales totals per region and month.

    Dense ranking: equal totals share a rank and all win.  Terminated dealers
    compete.  A dealer listed twice in the master under the same name and
    region counts its sales twice, as the pairing implies.
    """
    cat = (_category_totals(tables, plan, category_totals)
           .where(F.col("non_tire_pairs") > 0)
           .select("dealernumber", "month_start", "non_tire_value"))
    listings = broadcast_if_small(
        tables.dealers.groupBy("dealernumber", "region", "dealername")
        .agg(F.count(F.lit(1)).alias("listings")), bound=tables.lookup_rows("dealer_master"))
    grouped = (cat.join(listings, "dealernumber")
               .select("region", "dealernumber", "dealername", "month_start",
                       scale_by(F.col("non_tire_value"), F.col("listings"), SUM_MONEY)
                       .alias("total_sales")))
    top = top_dense_rank(grouped, ["region", "month_start"],
                         [F.desc_nulls_first("total_sales")], plan.top_n)
    return (top.select(*envelope("month_start", nation),
                       F.col("region").alias("dealer_region"),
                       F.col("dealernumber").alias("dealer_number"),
                       F.col("dealername").alias("dealer_name"),
                       label("month_start", "month_of_sales"),
                       "total_sales",
                       F.lit(plan.top_bonus).cast("int").alias("additional_incentive"))
            .orderBy(F.asc_nulls_last("dealer_region"), F.desc_nulls_first("total_sales")))


def top_tire_bonus_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                          plan: IncentivePlan = DEFAULT_PLAN,
                          category_totals: DataFrame | None = None) -> DataFrame:
    """Per-unit bonus for the k dealers with most tire units per month, nationwide.

    Ties at the cut are broken by dealer number, ascending; a NULL total
    ranks first and earns a NULL bonus.
    """
    cat = (_category_totals(tables, plan, category_totals)
           .where(F.col("tire_pairs") > 0)
           .select("dealernumber", "month_start", "tire_units"))
    top = top_rows(cat, ["month_start"],
                   [F.desc_nulls_first("tire_units"), F.asc("dealernumber")], plan.top_tire_k)
    out = top.select(*envelope("month_start", nation),
                     label("month_start", "month_of_sale"),
                     F.col("dealernumber").alias("dealer"),
                     F.col("tire_units").alias("total_units_sold"),
                     (F.col("tire_units") * F.lit(plan.per_tire_unit)).cast("long")
                     .alias("additional_top_10_incentive"))
    return out.orderBy(F.asc("month_of_sale"), F.desc_nulls_first("total_units_sold"))


# ---------------------------------------------------------------------------
# Eligibility
# ---------------------------------------------------------------------------

def eligibility_pairs(penetration: DataFrame, dealers: DataFrame,
                      plan: IncentivePlan = DEFAULT_PLAN,
                      dealers_bound: int | None = None) -> DataFrame:
    """Penetration rows paired with active master rows, with the eligibility flag.

    Pairs match the trimmed penetration key to the master key.  Peers are the
    pairs of the same region (NULL its own group) and the same raw month
    text.  A pair is eligible when its share is strictly above ``ratio`` times
    the peers' mean, itself included; the test is done by cross-multiplying
    (``p * n > ratio * sum``) so that it stays exact.
    """
    active = broadcast_if_small(
        dealers.where(F.col("terminationdate").isNull())
        .select(F.col("dealernumber").alias("master_dealer"), "region", "dealername"),
        bound=dealers_bound)
    pairs = penetration.join(active, trim_key(penetration["dealer"]) == active["master_dealer"])
    p = parse_penetration("penetration")
    peers = Window.partitionBy("region", "month")
    pairs = (pairs.withColumn("p", p)
             .withColumn("peer_n", F.count("p").over(peers))
             .withColumn("peer_sum", F.sum("p").over(peers).cast("decimal(36,18)")))
    eligible = (F.col("p") * F.col("peer_n").cast("int")
                > dec(plan.eligibility_ratio) * F.col("peer_sum"))
    return (pairs
            .withColumn("eligible", F.coalesce(eligible, F.lit(False)))
            .withColumn("month_start", parse_month_text("month")))


def eligibility_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                       plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """'ELIGIBLE' or 'NOT ELIGIBLE' per active dealer's penetration row."""
    pairs = eligibility_pairs(tables.penetration, tables.dealers, plan,
                              tables.lookup_rows("dealer_master"))
    return pairs.select(F.lit(nation).alias("nation"),
                        F.col("dealer"),
                        label("month_start", "month_of_penetration"),
                        F.col("month_start").alias("from_period"),
                        F.last_day("month_start").alias("to_period"),
                        F.lit(1).alias("compute_period"),
                        F.when(F.col("eligible"), F.lit("ELIGIBLE"))
                        .otherwise(F.lit("NOT ELIGIBLE")).alias("eligibility"))


# ---------------------------------------------------------------------------
# Total payout
# ---------------------------------------------------------------------------

def incentive_statement(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN,
                        missing_as_zero: bool = False,
                        category_totals: DataFrame | None = None) -> DataFrame:
    """Every component behind each total payout row.

    Rows: one per eligible penetration dealer-month that has listed sales and
    an objective row, one per objective row.  Each eligible pair contributes
    the dealer's sale lines of that month once, so two eligible pairs double
    the sums.  Ranks are taken over this (smaller) field only.

    Both ranking windows are planned on one shuffle: the tire position is
    partitioned by month and the sales rank by region and month, which a
    month partitioning already satisfies.
    """
    pairs = eligibility_pairs(tables.penetration, tables.dealers, plan,
                              tables.lookup_rows("dealer_master"))
    eligible = (pairs.where(F.col("eligible") & F.col("month_start").isNotNull())
                .groupBy(F.col("master_dealer").alias("dealernumber"), "month_start")
                .agg(F.count(F.lit(1)).alias("eligible_pairs"),
                     F.max("region").alias("region"),
                     F.max("dealername").alias("dealername")))
    cat = _category_totals(tables, plan, category_totals)
    monthly = (broadcast_if_small(eligible)
               .join(cat, ["dealernumber", "month_start"])
               .select("dealernumber", "month_start", "region", "dealername",
                       scale_by(F.col("non_tire_value"), F.col("eligible_pairs"), SUM_MONEY)
                       .alias("non_tire_sales"),
                       scale_by(F.col("tire_units"), F.col("eligible_pairs"), "long")
                       .alias("tire_units")))
    if missing_as_zero:
        monthly = (monthly
                   .withColumn("non_tire_sales",
                               F.coalesce("non_tire_sales", F.lit(0).cast(SUM_MONEY)))
                   .withColumn("tire_units", F.coalesce("tire_units", F.lit(0).cast("long"))))
    obj = broadcast_if_small(tables.objectives.select("dealer", "month", *OBJECTIVE_TEXTS),
                             bound=tables.lookup_rows("dealer_objectives"))
    rows = join_objectives(monthly, obj)
    rows = (rows
            .withColumn("o", parse_objective("sales_obj"))
            .withColumn("t1", parse_objective("tires_tier_1_obj"))
            .withColumn("t2", parse_objective("tires_tier_2_obj"))
            .withColumn("t3", parse_objective("tires_tier_3_obj")))
    by_month = Window.partitionBy("month_start").orderBy(
        F.desc_nulls_first("tire_units"), F.asc("dealernumber"),
        *[F.asc_nulls_last(c) for c in OBJECTIVE_TEXTS])
    by_region = Window.partitionBy("region", "month_start").orderBy(
        F.desc_nulls_first("non_tire_sales"))
    rows = (rows
            .withColumn("tire_position", F.row_number().over(by_month))
            .withColumn("sales_rank", F.dense_rank().over(by_region)))
    commission = stacked_commission(F.col("non_tire_sales"), F.col("o"), plan=plan)
    award = threshold_award(F.col("tire_units"), F.col("t1"), F.col("t2"), F.col("t3"), plan)
    top5 = rank_bonus(F.col("sales_rank"), plan.top_n, plan.top_bonus).cast("int")
    top10 = rank_bonus(F.col("tire_position"), plan.top_tire_k,
                       F.col("tire_units") * F.lit(plan.per_tire_unit)).cast("long")
    return rows.select(
        F.col("dealernumber").alias("dealer_number"),
        "month_start",
        F.col("region").alias("dealer_region"),
        F.col("dealername").alias("dealer_name"),
        "non_tire_sales", "tire_units",
        F.col("o").alias("sales_obj"),
        commission.alias("commission"),
        award.alias("tire_award"),
        F.col("sales_rank").cast("int").alias("sales_rank"),
        F.col("tire_position").cast("int").alias("tire_position"),
        top5.alias("top5_bonus"),
        top10.alias("top10_bonus"),
        total_payout(commission, award, top5, top10).alias("total_incentive"))


def dealer_incentive_statement(tables: DealerTables,
                               plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """The payout statement in its published column order."""
    st = incentive_statement(tables, plan)
    return st.select("dealer_number", "month_start", "dealer_region", "non_tire_sales",
                     "tire_units", "sales_obj", "commission", "tire_award", "sales_rank",
                     "tire_position", "top5_bonus", "top10_bonus", "total_incentive")


def _payout_envelope(st: DataFrame, nation: str) -> DataFrame:
    return st.select(F.lit(nation).alias("nation"),
                     "dealer_number", "dealer_name",
                     label("month_start", "month_of_eligibility"),
                     "dealer_region",
                     F.col("month_start").alias("from_period"),
                     F.last_day("month_start").alias("to_period"),
                     F.lit(1).alias("compute_period"),
                     "total_incentive")


def total_incentive_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                           plan: IncentivePlan = DEFAULT_PLAN,
                           missing_as_zero: bool = False,
                           category_totals: DataFrame | None = None) -> DataFrame:
    """Total monthly payout per eligible dealer with an objective."""
    return _payout_envelope(incentive_statement(tables, plan, missing_as_zero, category_totals),
                            nation)


def incentive_rollup(payouts: DataFrame, nation: str = DEFAULT_NATION) -> DataFrame:
    """Payout rows with their region's total over all months and the national total.

    The payout rows (one per dealer-month and objective row) are checkpointed
    once, so the totals and the detail rows read the same materialised rows
    instead of recomputing the whole payout plan for each use.
    """
    ensure_checkpoint_dir(payouts.sparkSession)
    payouts = payouts.checkpoint()
    rolled = attach_region_and_grand_totals(
        payouts, "dealer_region", "total_incentive",
        "total_incentive_region_wise", "total_incentive_for_nation")
    return rolled.select(F.lit(nation).alias("nation"), "dealer_number",
                         "month_of_eligibility", "dealer_region", "dealer_name",
                         "from_period", "to_period", "compute_period",
                         F.col("total_incentive").alias("total_incentive_for_dealers"),
                         "total_incentive_region_wise", "total_incentive_for_nation")


def incentive_rollup_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                            plan: IncentivePlan = DEFAULT_PLAN,
                            limit: int | None = None,
                            category_totals: DataFrame | None = None) -> DataFrame:
    """Each payout row with its region total and the national total.

    ``limit`` keeps only the first n payout rows in month, dealer and total
    order (NULL totals first) before the totals are taken.
    """
    payouts = total_incentive_report(tables, nation, plan, category_totals=category_totals)
    if limit is not None:
        payouts = payouts.orderBy(F.asc("from_period"), F.asc("dealer_number"),
                                  F.asc_nulls_first("total_incentive")).limit(limit)
    return incentive_rollup(payouts, nation)


# ---------------------------------------------------------------------------
# Year-over-year growth
# ---------------------------------------------------------------------------

def relative_growth_report(tables: DealerTables, nation: str = DEFAULT_NATION,
                           how: str = "inner") -> DataFrame:
    """Dealer and region year-over-year growth and their ratio ``rsd``.

    The prior year is looked up on dealer-month totals, before these meet the
    dealer's active listings, so the sale lines are read once.  A dealer with
    several listings pairs each of this year with each of the prior year.
    ``how="left"`` keeps dealer months without a prior year (growth 0).
    """
    monthly = with_prior_year(
        tables.sales.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
        .agg(F.sum("value").alias("total_sales")), "total_sales", "prior_sales")
    if how == "inner":
        monthly = monthly.where("has_prior")
    regions = (tables.dealers.where(F.col("terminationdate").isNull())
               .groupBy("dealernumber", "region").agg(F.count(F.lit(1)).alias("listings")))
    active = broadcast_if_small(
        regions.groupBy("dealernumber").agg(
            F.collect_list(F.struct("region", "listings")).alias("now"),
            F.collect_list("listings").alias("before")),
        bound=tables.lookup_rows("dealer_master"))
    pairs = (monthly.join(active, "dealernumber")
             .withColumn("before", F.explode(
                 F.when(F.col("has_prior"), F.col("before")).otherwise(F.array(F.lit(1)))))
             .withColumn("now", F.explode("now"))
             .where(F.col("now.region").isNotNull())
             .select("dealernumber", "month_start", "now.region",
                     scale_by(F.col("total_sales"), F.col("now.listings"), SUM_MONEY)
                     .alias("total_sales"),
                     scale_by(F.col("prior_sales"), F.col("before"), SUM_MONEY)
                     .alias("prior_sales")))
    region = Window.partitionBy("region", "month_start")
    pairs = (pairs
             .withColumn("dealer_yoy", growth_rate(F.col("total_sales"), F.col("prior_sales")))
             .withColumn("region_now", F.sum("total_sales").over(region))
             .withColumn("region_prior", F.sum("prior_sales").over(region)))
    pairs = pairs.withColumn("region_yoy",
                             growth_rate(F.col("region_now"), F.col("region_prior")))
    return pairs.select(*envelope("month_start", nation),
                        F.col("dealernumber").alias("dealer"),
                        F.col("region").alias("dealer_region"),
                        label("month_start", "month_of_sale"),
                        "dealer_yoy", "region_yoy",
                        guarded_ratio(F.col("dealer_yoy"), F.col("region_yoy")).alias("rsd"))


# The thirteen published reports, in their customary order.
REPORTS = (
    "part_sales_report", "part_units_report", "dealer_sales_report", "dealer_units_report",
    "objective_tier_report", "parts_incentive_report", "top_dealer_bonus_report",
    "tire_incentive_report", "top_tire_bonus_report", "eligibility_report",
    "total_incentive_report", "incentive_rollup_report", "relative_growth_report",
)


@dataclass(frozen=True)
class SharedAggregates:
    """Fact-table aggregates several reports start from, computed once.

    ``part_monthly`` feeds the two part-level reports, ``dealer_monthly`` the
    two dealer-level ones, and ``category_totals`` the tier, commission,
    tire, bonus and payout reports.  Without them every report scans and
    aggregates the fact table itself.
    """

    part_monthly: DataFrame | None = None
    dealer_monthly: DataFrame | None = None
    category_totals: DataFrame | None = None


def share_aggregates(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> SharedAggregates:
    """Compute the shared aggregates once and checkpoint them.

    The checkpoints go to the cluster's checkpoint folder, so the reports
    built on them read materialised files: the fact table is scanned three
    times for all thirteen reports, and a lost executor never replays a scan.
    """
    ensure_checkpoint_dir(tables.spark)
    return SharedAggregates(
        part_monthly=part_monthly(tables.sales).checkpoint(),
        dealer_monthly=dealer_monthly(tables.sales).checkpoint(),
        category_totals=_category_totals(tables, plan, None).checkpoint())


def _category_totals(tables: DealerTables, plan: IncentivePlan,
                     category_totals: DataFrame | None) -> DataFrame:
    if category_totals is not None:
        return category_totals
    return dealer_month_category_totals(tables.sales, tables.parts, plan,
                                        lookup_bound=tables.lookup_rows("part_catalog"))


def build_report(name: str, tables: DealerTables, nation: str = DEFAULT_NATION,
                 plan: IncentivePlan = DEFAULT_PLAN,
                 shared: SharedAggregates | None = None) -> DataFrame:
    """One of the thirteen reports by name, optionally from shared aggregates."""
    shared = shared or SharedAggregates()
    cat = shared.category_totals
    if name == "part_sales_report":
        return part_sales_report(tables.sales, nation, shared.part_monthly)
    if name == "part_units_report":
        return part_units_report(tables.sales, nation, shared.part_monthly)
    if name == "dealer_sales_report":
        return dealer_sales_report(tables.sales, nation, shared.dealer_monthly)
    if name == "dealer_units_report":
        return dealer_units_report(tables.sales, nation, shared.dealer_monthly)
    if name == "objective_tier_report":
        return objective_tier_report(tables, nation, plan, category_totals=cat)
    if name == "parts_incentive_report":
        return parts_incentive_report(tables, nation, plan, category_totals=cat)
    if name == "top_dealer_bonus_report":
        return top_dealer_bonus_report(tables, nation, plan, category_totals=cat)
    if name == "tire_incentive_report":
        return tire_incentive_report(tables, nation, plan, category_totals=cat)
    if name == "top_tire_bonus_report":
        return top_tire_bonus_report(tables, nation, plan, category_totals=cat)
    if name == "eligibility_report":
        return eligibility_report(tables, nation, plan)
    if name == "total_incentive_report":
        return total_incentive_report(tables, nation, plan, category_totals=cat)
    if name == "incentive_rollup_report":
        return incentive_rollup_report(tables, nation, plan, category_totals=cat)
    if name == "relative_growth_report":
        return relative_growth_report(tables, nation)
    raise KeyError(name)
