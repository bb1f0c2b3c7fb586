"""The parts catalog, reduced to one row per part.

The catalog lists many parts two or three times, and the reports pair each
sale line with *every* listing of its part.  Instead of joining the fact
table to the raw catalog (a many-to-many join that multiplies the largest
table), the catalog is first reduced to one row per part number with the
number of tire, non-tire and uncategorised listings.  A sale line then joins
at most one row, and its contribution is multiplied by the listing count:
the result is identical to the fan-out, but the join is many-to-one and the
lookup side is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan, is_tire_category


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def part_classes(parts: DataFrame, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """One row per distinct part number (as stored) with listing counts.

    Columns: part_number, listings, tire_listings, non_tire_listings,
    null_listings.  The three class counts add up to ``listings``.
    """
    tire = is_tire_category("part_category_2", plan)
    return (parts
            .groupBy("part_number")
            .agg(F.count(F.lit(1)).alias("listings"),
                 _count_if(tire).alias("tire_listings"),
                 _count_if(F.col("part_category_2").isNotNull() & ~tire)
                 .alias("non_tire_listings"),
                 _count_if(F.col("part_category_2").isNull()).alias("null_listings")))


def part_class_flags(parts: DataFrame, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """One row per part number with 0/1 flags for having any tire / non-tire
    listing: the catalog reduced to distinct (part, class) pairs."""
    return (part_classes(parts, plan)
            .select("part_number",
                    F.when(F.col("tire_listings") > 0, 1).otherwise(0)
                    .cast("long").alias("tire_listings"),
                    F.when(F.col("non_tire_listings") > 0, 1).otherwise(0)
                    .cast("long").alias("non_tire_listings")))


def repeated_catalog_parts(parts: DataFrame, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Parts listed more than once, with their fan-out and class conflicts."""
    cat = F.col("part_category_2")
    tire = is_tire_category(cat, plan)
    return (parts
            .groupBy("part_number")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct(cat).alias("distinct_categories"),
                 F.max(cat.isNull()).alias("has_null"),
                 F.max(F.coalesce(tire, F.lit(False))).alias("any_tire"),
                 F.max(F.coalesce(cat.isNotNull() & ~tire, F.lit(False))).alias("any_other"))
            .where(F.col("listings") > 1)
            .select("part_number", "listings",
                    F.col("distinct_categories").cast("long").alias("distinct_categories"),
                    "has_null",
                    (F.col("any_tire") & F.col("any_other")).alias("class_conflict")))
