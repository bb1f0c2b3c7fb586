"""What is behind a region's sales change from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_start
from dealerlens.operators.monthly import SUM_MONEY
from dealerlens.operators.sizing import broadcast_if_small


def region_growth_drivers(sales: DataFrame, dealers: DataFrame, dealers_rows: int | None = None) -> DataFrame:
    """Per region and month: the change against a year before, split into five effects.

    Active dealers' sales count, once for each listing of the dealer.  Parts sold
    in both months give the effects of ``volume`` (more units at the old price) and
    ``price`` (the rest), unless their units don't give a price: these are
    ``other``.  Parts sold in one of the months only are ``new_parts`` or
    ``dropped_parts``.  NULL values and units count as 0, and lines without a part
    as one part.  Months without sales a year before have no row.
    """
    listed = broadcast_if_small(
        dealers.where(F.col("terminationdate").isNull() & F.col("region").isNotNull())
        .groupBy("dealernumber", "region").agg(F.count(F.lit(1)).cast("int").alias("listings")), bound=dealers_rows)
    month = month_start("calendardate")
    # A line counts in its own month and, as the year before, in the month a year later.
    seen = F.explode(F.array(F.struct(month.alias("month_start"), F.lit(True).alias("now")),
                             F.struct(F.add_months(month, 12).alias("month_start"), F.lit(False).alias("now"))))
    value = F.coalesce(F.col("value"), F.lit(0)).cast("decimal(16,2)") * F.col("listings")
    units = F.coalesce(F.col("units").cast("long"), F.lit(0)) * F.col("listings")
    lines = sales.join(listed, "dealernumber").select(
        "region", "part_number", value.alias("value"), units.alias("units"), seen.alias("seen"))

    def total(amount: str, now: bool, as_type) -> Column:
        return F.sum(F.when(F.col("seen.now") == now, F.col(amount)).otherwise(0)).cast(as_type)

    parts = lines.groupBy("region", "seen.month_start", "part_number").agg(
        total("value", True, SUM_MONEY).alias("v1"), total("value", False, SUM_MONEY).alias("v0"),
        total("units", True, "long").alias("u1"), total("units", False, "long").alias("u0"),
        F.max("seen.now").alias("sold_now"), F.max(~F.col("seen.now")).alias("sold_before"))

    both = F.col("sold_now") & F.col("sold_before")
    priced = both & (F.col("u1") > 0) & (F.col("u0") > 0)
    old_price = F.try_divide(F.col("v0").cast("double"), F.col("u0"))

    def effect(case: Column, amount: Column, as_type="double") -> Column:
        return F.sum(F.when(case, amount).otherwise(0)).cast(as_type)

    return (parts.groupBy("region", "month_start")
            .agg(F.sum("v1").cast(SUM_MONEY).alias("current_sales"), F.sum("v0").cast(SUM_MONEY).alias("prior_sales"),
                 effect(priced, (F.col("u1") - F.col("u0")) * old_price).alias("volume"),
                 effect(priced, F.col("v1").cast("double") - F.col("u1") * old_price).alias("price"),
                 effect(~F.col("sold_before"), F.col("v1"), SUM_MONEY).alias("new_parts"),
                 effect(~F.col("sold_now"), -F.col("v0"), SUM_MONEY).alias("dropped_parts"),
                 effect(both & ~priced, F.col("v1") - F.col("v0"), SUM_MONEY).alias("other"),
                 F.max("sold_now").alias("now"), F.max("sold_before").alias("before"))
            .where(F.col("now") & F.col("before")).drop("now", "before"))
