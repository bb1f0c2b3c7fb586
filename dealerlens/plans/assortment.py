"""Parts that a dealer's neighbours sell and the dealer doesn't."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.operators.monthly import SUM_MONEY
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.operators.versions import latest_versions
from dealerlens.session import ensure_checkpoint_dir


def dealer_assortment_gaps(sales: DataFrame, dealers: DataFrame, start: dt.date, end: dt.date, k: int = 20,
                           dealers_rows: int | None = None) -> DataFrame:
    """For each active dealer, the ``k`` parts that most others in its region sell and it doesn't.

    A dealer sells a part if the latest version of a sale line with
    ``start <= calendardate < end`` has units above 0.  Parts are ranked once
    for each region, by their number of active sellers and then by part number.
    The parts that a dealer lacks are the ranks between those that it sells, so
    only the first ``k`` of these are ever written out; no dealer is paired
    with all parts.  A dealer listed in two regions appears in both.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    active = broadcast_if_small(dealers.where(F.col("terminationdate").isNull())
                                .select("dealernumber", "region").distinct(), bound=dealers_rows)
    date = F.col("calendardate")
    sold = (latest_versions(sales)
            .where((date >= F.lit(start)) & (date < F.lit(end)) & (F.col("units") > 0)
                   & F.col("part_number").isNotNull())
            .groupBy("dealernumber", "part_number").agg(F.sum("value").cast(SUM_MONEY).alias("value"))
            .join(active, "dealernumber").checkpoint())
    ranked = (sold.groupBy("region", "part_number")
              .agg(F.count(F.lit(1)).alias("sellers"), F.sum("value").cast(SUM_MONEY).alias("sellers_value"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("region").orderBy(F.desc("sellers"), "part_number")))
              .checkpoint())

    def in_region(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        """The join on region, NULL being one as well, and the columns ``more``."""
        right = right.withColumnsRenamed({c: f"other_{c}" for c in ("region", *more)})
        same = F.col("region").eqNullSafe(F.col("other_region"))
        for c in more:
            same &= F.col(c) == F.col(f"other_{c}")
        return left.join(right, same).drop("other_region", *(f"other_{c}" for c in more))

    # Rank 0 stands before a dealer's parts, and for a dealer without any.
    own = (in_region(sold.select("dealernumber", "region", "part_number"),
                     ranked.select("region", "part_number", "rank"), "part_number")
           .select("dealernumber", "region", "rank")
           .unionByName(active.withColumn("rank", F.lit(0))))
    in_order = Window.partitionBy("dealernumber", "region").orderBy("rank")
    lacking_before = F.col("rank") - F.row_number().over(in_order) + 1
    # The last part sold is followed by the end of the region's list, which the join finds.
    first, last = F.col("rank") + 1, F.least(F.coalesce(F.col("next") - 1, F.lit(2**31 - 1)),
                                             F.col("rank") + k - F.col("lacking"))
    gaps = (own.withColumns({"lacking": lacking_before, "next": F.lead("rank").over(in_order)})
            .where((F.col("lacking") < k) & (last >= first))
            .select("dealernumber", "region", F.posexplode(F.sequence(first, last)).alias("at", "rank"),
                    (F.col("lacking") + 1).alias("from")))
    return in_region(gaps, ranked, "rank").select(
        "dealernumber", "region", (F.col("from") + F.col("at")).cast("int").alias("position"),
        "part_number", "sellers", "sellers_value")
