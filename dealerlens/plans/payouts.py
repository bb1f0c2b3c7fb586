"""What late, repeated and outdated rows do to the monthly payouts.

Ranks and bonuses compare dealers with each other, so a changed line can move
another dealer's payout.  Each view of the tables therefore gets its own full
payout.  The sale lines are read once: a line goes into every view that it
belongs to, and all views are summed to dealer-months in the same pass.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_start, utc_wall_clock
from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan
from dealerlens.operators.catalog import part_class_flags, part_classes
from dealerlens.operators.monthly import dealer_month_category_totals
from dealerlens.operators.versions import with_next_load
from dealerlens.plans.analytics import month_close
from dealerlens.plans.reports import total_incentive_report
from dealerlens.session import ensure_checkpoint_dir, session_time_zone
from dealerlens.sources.tables import DealerTables

#: One digit less than the payouts have, so that a difference of two is exact.
MONEY = "decimal(37,18)"


def _payouts(tables: DealerTables, plan: IncentivePlan, totals: DataFrame, view: int) -> DataFrame:
    """``dealer_number``, ``month_start`` and ``total_incentive`` from the totals of one view."""
    own = totals.where(F.col("view") == view).drop("view")
    return total_incentive_report(tables, plan=plan, category_totals=own).select(
        "dealer_number", F.col("from_period").alias("month_start"), "total_incentive")


def _known_sum(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def payout_adjustments(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN,
                       grace_days: int = 5) -> DataFrame:
    """What each dealer-month was paid at the month's close and is due by now, where they differ.

    The payout at the close rests on the versions of the month's sale lines
    that were loaded by then, the one due now on the latest versions.  The
    other tables are taken as they stand.  NULL payouts count as nothing.
    """
    ensure_checkpoint_dir(tables.spark)
    zone = session_time_zone(tables.spark)
    close = month_close(month_start("calendardate"), grace_days)
    last = F.col("next_loaded").isNull()
    at_close = (utc_wall_clock("loaded_at", zone) < close) & (
        last | (utc_wall_clock("next_loaded", zone) >= close))
    views = F.array_compact(F.array(F.when(at_close, F.lit(0)), F.when(last, F.lit(1))))
    lines = with_next_load(tables.sales).withColumn("view", F.explode(views))
    totals = dealer_month_category_totals(
        lines, tables.parts, plan, lookup_bound=tables.lookup_rows("part_catalog"), by=("view",)).checkpoint()

    paid, due = (_payouts(tables, plan, totals, view).withColumn("view", F.lit(view)) for view in (0, 1))
    return (paid.unionByName(due).groupBy("dealer_number", "month_start")
            .agg(*(_known_sum(F.when(F.col("view") == view, F.col("total_incentive"))).alias(name)
                   for view, name in enumerate(("paid", "due"))))
            .withColumn("adjustment", F.col("due") - F.col("paid")).where("adjustment != 0")
            .withColumns({name: F.col(name).cast("decimal(38,18)") for name in ("paid", "due", "adjustment")}))


def payout_error_bridge(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Each month's total payout as the tables are cleaned step by step, and what each step changes.

    Step 0 takes all rows as stored, step 1 only the latest version of each sale
    line, step 2 each part once for each class, and step 3 only distinct rows
    of the other tables.
    """
    ensure_checkpoint_dir(tables.spark)
    steps = F.when(F.col("next_loaded").isNull(), F.array(*map(F.lit, (0, 1, 2)))).otherwise(F.array(F.lit(0)))
    lines = with_next_load(tables.sales).withColumn("view", F.explode(steps))
    listed = part_classes(tables.parts, plan).select("part_number", "tire_listings", "non_tire_listings")
    classes = listed.withColumn("view", F.explode(F.array(F.lit(0), F.lit(1)))).unionByName(
        part_class_flags(tables.parts, plan).withColumn("view", F.lit(2)))
    totals = dealer_month_category_totals(
        lines, tables.parts, plan, classes=classes, lookup_bound=3 * tables.lookup_rows("part_catalog"),
        by=("view",)).checkpoint()

    distinct = replace(tables, **{name: getattr(tables, name).distinct()
                                  for name in ("dealers", "objectives", "penetration")})
    found = None
    for step, (own, view) in enumerate([(tables, 0), (tables, 1), (tables, 2), (distinct, 2)]):
        rows = _payouts(own, plan, totals, view).withColumn("step", F.lit(step))
        found = rows if found is None else found.unionByName(rows)
    # Every month gets all steps, with 0 where a step has no payout.
    monthly = found.groupBy("month_start").agg(*(
        _known_sum(F.when(F.col("step") == step, F.col("total_incentive"))).alias(str(step)) for step in range(4)))
    payout = F.posexplode(F.array(*(F.col(str(step)) for step in range(4)))).alias("step", "payout")
    before = F.lag("payout").over(Window.partitionBy("month_start").orderBy("step"))
    return monthly.select("month_start", payout).select(
        "month_start", "step", F.col("payout").cast("decimal(38,18)").alias("payout"),
        (F.col("payout") - before).cast("decimal(38,18)").alias("change"))
