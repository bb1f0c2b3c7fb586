"""Monthly aggregates over sale lines.

The central one is the dealer-month category aggregate: non-tire value, tire
units and pair counts per dealer and month, computed in a single pass over
the fact table.  The tier, commission, tire award, bonus and payout reports
all start from it, so the fact table is scanned and joined to the catalog
once per report and reduced to dealer-month rows before any dealer-level
join (objectives, master, penetration) happens.

Scale notes: the catalog side is one row per part and is broadcast when its
row count is proven small; otherwise the join shuffles on part number and
adaptive execution splits hot parts.  The aggregation is partial-then-final,
so a dealer holding a third of all lines costs one partial row per task, not
a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealerlens.functions.dates import month_key, month_start
from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan
from dealerlens.operators.catalog import part_classes
from dealerlens.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

SUM_MONEY = DecimalType(26, 2)


def _weighted(measure: str, weight: str, as_type) -> F.Column:
    w = F.col(weight)
    return F.sum(F.when(w > 0, F.col(measure).cast(as_type) * w.cast("int")))


def dealer_month_category_totals(sales: DataFrame, parts: DataFrame,
                                 plan: IncentivePlan = DEFAULT_PLAN,
                                 classes: DataFrame | None = None,
                                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                                 lookup_bound: int | None = None,
                                 by: tuple[str, ...] = ()) -> DataFrame:
    """Per dealer (as stored) and month: category sums over sale-catalog pairs.

    Each sale line pairs with every catalog listing of its exact part number.
    A pair is tire when the category contains the tire word (ignoring case),
    non-tire when the category is present and lacks it, and neither when it
    is NULL.  Sums are NULL when the class has no pair (or only NULL values).
    Only dealer-months with at least one pair appear.

    ``classes`` may replace the per-part listing counts, e.g. with
    :func:`part_class_flags` to count each line once per class.
    ``lookup_bound`` is a proven bound on the per-part rows (the catalog's
    row count) that spares the size check its own job.  ``by`` names further
    columns of ``sales`` to group by; where ``classes`` has them too, a line
    only pairs with counts of the same value.
    """
    counts = classes if classes is not None else part_classes(parts, plan)
    keys = ["part_number", *(c for c in by if c in counts.columns)]
    counts = broadcast_if_small(
        counts.select(*keys, "tire_listings", "non_tire_listings"), broadcast_rows,
        bound=lookup_bound)
    lines = sales.select("dealernumber", "part_number", "calendardate", "value", "units", *by)
    paired = lines.join(counts, keys)
    return (paired
            .groupBy("dealernumber", month_start("calendardate").alias("month_start"), *by)
            .agg(_weighted("value", "non_tire_listings", "decimal(16,2)")
                 .cast(SUM_MONEY).alias("non_tire_value"),
                 _weighted("units", "non_tire_listings", "long").alias("non_tire_units"),
                 _weighted("value", "tire_listings", "decimal(16,2)")
                 .cast(SUM_MONEY).alias("tire_value"),
                 _weighted("units", "tire_listings", "long").alias("tire_units"),
                 F.sum("non_tire_listings").cast("long").alias("non_tire_pairs"),
                 F.sum("tire_listings").cast("long").alias("tire_pairs")))


def with_prior_year(dealer_months: DataFrame, measure: str, prior: str) -> DataFrame:
    """Adds ``prior``, the dealer's ``measure`` twelve months before, and ``has_prior``.

    ``dealer_months`` has one row per dealer and month.  Months may be missing,
    so the window goes by the month's number and not by rows.
    """
    number = 12 * F.year("month_start") + F.month("month_start")
    year_before = Window.partitionBy("dealernumber").orderBy(number).rangeBetween(-12, -12)
    return dealer_months.withColumns({
        prior: F.max(measure).over(year_before),
        "has_prior": F.count(F.lit(1)).over(year_before) > 0})


def objective_counts(objectives: DataFrame, text_cols: list[str]) -> DataFrame:
    """Objective rows counted per dealer, month text and the given text columns.

    Identical objective rows multiply the sales they pair with; a count per
    distinct text combination reproduces that exactly while keeping the
    join many-to-one.  NULL texts form their own group.
    """
    return (objectives
            .groupBy("dealer", "month", *text_cols)
            .agg(F.count(F.lit(1)).alias("objective_rows")))


def join_objectives(dealer_months: DataFrame, objectives: DataFrame) -> DataFrame:
    """Pair dealer-month rows with objective rows of the same dealer and 'YYYYMM'."""
    keyed = dealer_months.withColumn("month_key", month_key("month_start"))
    return (keyed
            .join(objectives,
                  (keyed["dealernumber"] == objectives["dealer"])
                  & (keyed["month_key"] == objectives["month"]))
            .drop("month_key", "dealer", "month"))


def scale_by(measure: F.Column, count: F.Column, as_type=None) -> F.Column:
    """``measure * count`` keeping the measure's type (NULL stays NULL)."""
    out = measure * count.cast("int")
    return out.cast(as_type) if as_type is not None else out
