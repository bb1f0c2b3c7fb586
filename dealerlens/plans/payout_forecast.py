"""Each region's total payout for the next months, to budget the incentive plan.

A forecast blends two figures of the region: what it was paid in the same month
a year before, and its mean over the last twelve months.  How much the first
counts is learned anew at every cutoff, from how well each weight would have
forecast the months up to that cutoff.  So past forecasts show how good the
next one is: none of them has seen a later month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.session import ensure_checkpoint_dir

FIRST_CUTOFF = dt.date(2017, 12, 1)

#: How much last year's month may count; the mean of the last year has the rest.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _months(start, stop):
    """One row per calendar month from ``start`` to ``stop``; none if it ends before it starts."""
    return F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))))


def incentive_cost_forecast(payouts: DataFrame, first_cutoff: dt.date = FIRST_CUTOFF,
                            horizons: int = 3) -> DataFrame:
    """Forecasts of ``total_payout`` from every month between ``first_cutoff`` and the last one known.

    ``payouts`` has one row per ``dealer_region`` and ``month_start``.  A NULL
    region is one of its own; a month without a row, or with a NULL total,
    counts as 0 in forecasts.  ``horizons`` is at most 12.  ``actual`` tells what
    was paid in the forecast month, as far as it is known.
    """
    if not 1 <= horizons <= 12:
        raise ValueError("horizons must lie between 1 and 12")
    ensure_checkpoint_dir(payouts.sparkSession)
    # Few rows that took a whole payout run to compute, and are read several times.
    history = payouts.select("dealer_region", "month_start", "total_payout").checkpoint()
    last = F.lit(history.agg(F.max("month_start")).first()[0]).cast("date")

    # Every region gets all months from its first one on, so that rows count as months.
    calendar = history.groupBy("dealer_region").agg(F.min("month_start").alias("first")).select(
        "dealer_region", _months(F.col("first"), last).alias("cutoff"))
    known = history.withColumnRenamed("dealer_region", "region")
    by_month = Window.partitionBy("dealer_region").orderBy("cutoff")
    paid = F.coalesce(F.col("total_payout").cast("double"), F.lit(0.0))
    ahead = F.array(*(F.struct(F.lit(h).alias("horizon"),
                               F.lag(paid, 12 - h).over(by_month).alias("last_year"),
                               F.lead("total_payout", h).over(by_month).alias("actual"))
                      for h in range(1, horizons + 1)))
    cases = (calendar
             .join(known, F.col("dealer_region").eqNullSafe(F.col("region"))
                   & (F.col("cutoff") == F.col("month_start")), "left")
             .select("dealer_region", "cutoff", F.avg(paid).over(by_month.rowsBetween(-11, 0)).alias("mean"),
                     ahead.alias("ahead"))
             .select("dealer_region", "cutoff", "mean", F.inline("ahead"))
             .withColumn("month_start", F.add_months("cutoff", F.col("horizon"))))

    def blend(weight):
        return weight * F.coalesce("last_year", F.lit(0.0)) + (1 - weight) * F.col("mean")

    # A month's errors count at its own cutoff and all later ones.
    errors = (cases.where(F.col("actual").isNotNull() & F.col("last_year").isNotNull())
              .groupBy("month_start")
              .agg(*(F.sum(F.abs(F.col("actual").cast("double") - blend(F.lit(w)))).alias(f"error_{i}")
                     for i, w in enumerate(WEIGHTS)))
              .withColumn("seen_from", _months(F.col("month_start"), last)))
    best = errors.groupBy("seen_from").agg(F.array_min(F.array(*(
        F.struct(F.sum(f"error_{i}"), F.lit(w).alias("weight")) for i, w in enumerate(WEIGHTS))))["weight"]
        .alias("weight"))
    return (cases.where(F.col("cutoff") >= F.trunc(F.lit(first_cutoff), "month"))
            .join(best, F.col("cutoff") == F.col("seen_from"), "left")
            .select("dealer_region", "cutoff", "horizon", "month_start",
                    blend(F.coalesce("weight", F.lit(0.5))).alias("forecast"), "actual"))
