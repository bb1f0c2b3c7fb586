"""Data-quality reports: what silently drops out of, or distorts, the reports.

Every check is a plain aggregate or anti-join over the raw tables.  Lookup
sides (catalog part numbers, master dealer numbers, objective keys) are
reduced to distinct keys first and broadcast only when proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_key, month_start
from dealerlens.functions.numbers import is_decimal_text, parse_penetration, trim_key
from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan
from dealerlens.operators.catalog import repeated_catalog_parts as _repeated_parts
from dealerlens.operators.monthly import SUM_MONEY
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.plans.reports import dealer_monthly

# Two-digit month, one blank, four-digit year: the well-formed month text.
FULL_MONTH_TEXT = r"^[0-9]{2} [0-9]{4}$"


def unlisted_part_sales(sales: DataFrame, parts: DataFrame,
                        parts_rows: int | None = None) -> DataFrame:
    """Sale lines whose exact part number has no catalog row (NULL included).

    ``parts_rows`` (the catalog's row count), when known, proves the size of
    the broadcast key set without a counting job; likewise below.
    """
    listed = broadcast_if_small(parts.select("part_number").distinct(), bound=parts_rows)
    unlisted = sales.join(listed, "part_number", "left_anti")
    return (unlisted
            .groupBy("dealernumber", month_start("calendardate").alias("month_start"),
                     "part_number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("value").cast(SUM_MONEY).alias("total_value"),
                 F.sum("units").cast("long").alias("total_units")))


def repeated_catalog_parts(parts: DataFrame, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Catalog parts listed more than once, their fan-out and class conflicts."""
    return _repeated_parts(parts, plan)


def missing_objectives(sales: DataFrame, objectives: DataFrame,
                       objectives_rows: int | None = None) -> DataFrame:
    """Dealer-months with sales but no objective row of that dealer and 'YYYYMM'."""
    monthly = dealer_monthly(sales).withColumn("month_key", month_key("month_start"))
    keys = broadcast_if_small(objectives.select(F.col("dealer").alias("dealernumber"),
                                                F.col("month").alias("month_key")).distinct(),
                              bound=objectives_rows)
    return (monthly.join(keys, ["dealernumber", "month_key"], "left_anti")
            .select("dealernumber", "month_start", "lines", "total_sales"))


def penetration_key_issues(penetration: DataFrame, dealers: DataFrame,
                           dealers_rows: int | None = None) -> DataFrame:
    """Penetration rows whose key or month needs repair or cannot be matched.

    Tests run in order and the first failure names the issue: 'null key',
    'unknown dealer', 'padded key', 'short month', 'bad value'.
    """
    known = broadcast_if_small(dealers.select(F.col("dealernumber").alias("known_dealer"))
                               .distinct(), bound=dealers_rows)
    trimmed = trim_key("dealer")
    rows = penetration.join(known, trimmed == known["known_dealer"], "left")
    p = parse_penetration("penetration")
    bad_value = (F.col("penetration").isNotNull()
                 & ~F.coalesce(is_decimal_text("penetration") & (p >= 0) & (p <= 1),
                               F.lit(False)))
    issue = (F.when(F.col("dealer").isNull() | (trimmed == ""), F.lit("null key"))
             .when(F.col("known_dealer").isNull(), F.lit("unknown dealer"))
             .when(F.col("dealer") != trimmed, F.lit("padded key"))
             .when(~F.coalesce(F.col("month").rlike(FULL_MONTH_TEXT), F.lit(False)),
                   F.lit("short month"))
             .when(bad_value, F.lit("bad value")))
    return (rows.select("dealer", "month", "penetration", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def unknown_dealer_sales(sales: DataFrame, dealers: DataFrame,
                         dealers_rows: int | None = None) -> DataFrame:
    """Sales under dealer numbers absent from the master (compared exactly)."""
    known = broadcast_if_small(dealers.select("dealernumber").distinct(), bound=dealers_rows)
    return (sales.join(known, "dealernumber", "left_anti")
            .groupBy("dealernumber")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("value").cast(SUM_MONEY).alias("total_value"),
                 F.min("calendardate").alias("first_date"),
                 F.max("calendardate").alias("last_date")))


def sales_after_termination(sales: DataFrame, dealers: DataFrame,
                            dealers_rows: int | None = None) -> DataFrame:
    """Sales dated after the latest termination of dealers terminated in every listing."""
    terminated = (dealers.groupBy("dealernumber")
                  .agg(F.max(F.col("terminationdate").isNull()).alias("any_active"),
                       F.max("terminationdate").alias("termination"))
                  .where(~F.col("any_active"))
                  .select("dealernumber", "termination"))
    terminated = broadcast_if_small(terminated, bound=dealers_rows)
    late = (sales.join(terminated, "dealernumber")
            .where(F.col("calendardate") > F.col("termination")))
    return (late.groupBy("dealernumber", "termination")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("value").cast(SUM_MONEY).alias("total_value"),
                 F.max("calendardate").alias("last_sale")))


def conflicting_objectives(objectives: DataFrame) -> DataFrame:
    """Dealer-months whose objective rows carry more than one distinct target tuple.

    Grouping (rather than COUNT DISTINCT) treats NULL texts as equal.
    """
    texts = ["sales_obj", "tires_tier_1_obj", "tires_tier_2_obj", "tires_tier_3_obj"]
    per_tuple = objectives.groupBy("dealer", "month", *texts).agg(F.count(F.lit(1)).alias("n"))
    return (per_tuple.groupBy("dealer", "month")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def part_dealer_reconciliation(sales: DataFrame) -> DataFrame:
    """Check that part-level monthly totals add up to dealer-level ones.

    The part level is aggregated first and then re-aggregated to the dealer
    month, independently of the direct dealer-month aggregate it is checked
    against.
    """
    part_level = (sales.groupBy("dealernumber", "part_number",
                                month_start("calendardate").alias("month_start"))
                  .agg(F.sum("value").cast(SUM_MONEY).alias("part_sales"),
                       F.sum("units").cast("long").alias("part_units"))
                  .groupBy("dealernumber", "month_start")
                  .agg(F.sum("part_sales").alias("part_total"),
                       F.sum("part_units").cast("long").alias("units_part_total")))
    dealer_level = dealer_monthly(sales).select(
        "dealernumber", "month_start", F.col("total_sales").alias("dealer_total"),
        F.col("total_units").alias("units_dealer_total"))
    joined = part_level.join(dealer_level, ["dealernumber", "month_start"], "full")
    return joined.select(
        "dealernumber", "month_start",
        F.col("part_total").cast("decimal(36,2)").alias("part_total"),
        "dealer_total", "units_part_total", "units_dealer_total",
        (F.col("part_total").eqNullSafe(F.col("dealer_total"))
         & F.col("units_part_total").eqNullSafe(F.col("units_dealer_total"))).alias("matches"))


def dealer_directory(dealers: DataFrame) -> DataFrame:
    """One record per dealer number: listings, activity and the names it traded under."""
    return (dealers.groupBy("dealernumber")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.max(F.col("terminationdate").isNull()).alias("active"),
                 F.max("terminationdate").alias("last_termination"),
                 F.array_sort(F.collect_set("dealername")).alias("names"),
                 F.array_sort(F.collect_set("region")).alias("regions")))

