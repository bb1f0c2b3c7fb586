"""Which sales a dealer's returned parts undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_start
from dealerlens.operators.versions import latest_versions


def returned_sales_trace(sales: DataFrame) -> DataFrame:
    """One row per return and sale that it takes units from, the oldest ones first.

    Only the latest version of a line counts, and only with a part and units.
    A dealer's lines of one part are taken by date, sales before returns on the
    same day.  Units returned without any left to take get a row without a sale.

    Number the units that a dealer sold of a part 1, 2, 3, ...  A sale then ends at
    one number, and so does what was returned up to a return.  Between two
    neighbouring ends lie the units of one sale and one return, so sorting the
    ends pairs them, and no line is joined to the others of its part.
    """
    key = ("dealernumber", "part_number")
    is_return = F.col("units") < 0
    in_time = Window.partitionBy(*key).orderBy("calendardate", "is_return", "sale_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    count = F.col("units").cast("long")
    lines = (latest_versions(sales)
             .where(F.col("part_number").isNotNull() & (F.col("units") != 0))
             .withColumn("is_return", is_return)
             .withColumns({"sold": F.sum(F.when(~is_return, count).otherwise(0)).over(so_far),
                           "returned": F.sum(F.when(is_return, -count).otherwise(0)).over(so_far)})
             # Returned units that found no sale, up to this line.
             .withColumn("missing", F.max(F.greatest(F.col("returned") - F.col("sold"), F.lit(0))).over(so_far))
             .withColumns({"end": F.when(is_return, F.col("returned") - F.col("missing")).otherwise(F.col("sold")),
                           "own_missing": F.col("missing") - F.lag("missing", 1, 0).over(in_time)}))

    # Latest end first: the next sale and return are then the last ones met, so each
    # line is looked at once however many lines its part has.
    from_last = Window.partitionBy(*key).orderBy(*(F.desc(c) for c in ("end", "is_return", "calendardate", "sale_id")))
    met = from_last.rowsBetween(Window.unboundedPreceding, 0)
    line = F.struct("sale_id", "calendardate", "value", count.alias("units"))
    pairs = lines.select(
        *key, "own_missing", line.alias("line"),
        (F.col("end") - F.lead("end", 1, 0).over(from_last)).alias("taken"),
        F.last(F.when(~F.col("is_return"), line), ignorenulls=True).over(met).alias("sale"),
        F.last(F.when(F.col("is_return"), line), ignorenulls=True).over(met).alias("back"))
    matched = F.when((F.col("taken") > 0) & F.col("back").isNotNull(), F.struct(
        F.col("back").alias("back"), F.col("sale").alias("sale"), F.col("taken").alias("units")))
    unmatched = F.when(F.col("own_missing") > 0, F.struct(
        F.col("line").alias("back"), F.lit(None).cast(pairs.schema["sale"].dataType).alias("sale"),
        F.col("own_missing").alias("units")))
    return (pairs.select(*key, F.inline(F.array_compact(F.array(matched, unmatched))))
            .select(F.col("back.sale_id").alias("return_id"), F.col("sale.sale_id").alias("sale_id"), *key,
                    month_start("back.calendardate").alias("return_month"),
                    month_start("sale.calendardate").alias("sale_month"), "units",
                    (F.col("sale.value").cast("double") * F.col("units") / F.col("sale.units")).alias("sale_value")))
