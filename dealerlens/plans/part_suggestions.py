"""Which parts without a clear catalog class are likely tires, by how they sell.

Tires cost more than most parts and are sold in sets.  Each part is described
by three figures of its sale lines, cut into bands.  How many classified parts
of each class lie in a band gives the odds that a part in it is a tire (naive
Bayes).  A classified part is left out of the counts that it is scored with, so
the scores of known parts show how far those of unknown ones can be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan
from dealerlens.operators.catalog import part_classes
from dealerlens.operators.monthly import SUM_MONEY
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.session import ensure_checkpoint_dir

#: Bands of a figure are numbered from 0 to this; parts without the figure have band -1.
LAST_BAND = 20


def _band(figure: Column) -> Column:
    return F.coalesce(F.least(F.greatest(F.floor(figure), F.lit(0)), F.lit(LAST_BAND)), F.lit(-1)).cast("int")


def selling_bands(sales: DataFrame, set_size: int = 4) -> DataFrame:
    """Per part sold: its total value and the bands of price, units a line and lines that sell whole sets."""
    units, value = F.abs(F.col("units").cast("long")), F.abs("value")
    priced = F.col("value").isNotNull() & (units > 0)
    price = F.try_divide(F.sum(F.when(priced, value)).cast("double"), F.sum(F.when(priced, units)))
    return (sales.where(F.col("part_number").isNotNull()).groupBy("part_number")
            .agg(F.sum("value").cast(SUM_MONEY).alias("total_value"),
                 _band(2 * F.log2(price + 1)).alias("price"),
                 _band(2 * F.avg(F.when(units > 0, units))).alias("units"),
                 _band(LAST_BAND * F.avg(F.when(units > 0, (units % set_size == 0).cast("int")))).alias("sets")))


FIGURES = ("price", "units", "sets")


def part_class_suggestions(sales: DataFrame, parts: DataFrame, plan: IncentivePlan = DEFAULT_PLAN,
                           parts_rows: int | None = None) -> DataFrame:
    """One row per part sold: its class, if the catalog is clear about it, and its score as a tire.

    ``known_class`` is NULL for parts whose listings disagree or that have none
    with a category.  ``tire_score`` is the estimated probability of a tire;
    without any classified part it is one half.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    tire, other = F.col("tire_listings") > 0, F.col("non_tire_listings") > 0
    classes = broadcast_if_small(part_classes(parts, plan).select(
        "part_number", F.when(tire & ~other, "tire").when(other & ~tire, "non-tire").alias("known_class")),
        bound=parts_rows)
    sold = selling_bands(sales).join(classes, "part_number", "left").checkpoint()

    def known(name: str) -> Column:
        return F.coalesce((F.col("known_class") == name).cast("int"), F.lit(0))

    # At most LAST_BAND + 2 bands for each figure, whatever the number of parts.
    per_figure = Window.partitionBy("figure")
    counts = (sold.select(known("tire").alias("tire"), known("non-tire").alias("other"),
                          F.explode(F.array(*(F.struct(F.lit(f).alias("figure"), F.col(f).alias("band"))
                                              for f in FIGURES))).alias("at"))
              .groupBy("at.figure", "at.band").agg(F.sum("tire").alias("tires"), F.sum("other").alias("others"))
              .withColumns({"all_tires": F.sum("tires").over(per_figure),
                            "all_others": F.sum("others").over(per_figure)})
              .checkpoint())

    def odds(tires: str, others: str, smoothing: float) -> Column:
        """Logarithm of tires against others, the part itself left out."""
        return (F.log(F.col(tires) - known("tire") + smoothing)
                - F.log(F.col(others) - known("non-tire") + smoothing))

    scored = sold.withColumn("odds", F.lit(0.0))
    for i, figure in enumerate(FIGURES):
        bands = F.broadcast(counts.where(F.col("figure") == figure).drop("figure")
                            .withColumnRenamed("band", figure))
        everywhere = odds("all_tires", "all_others", 1.0)
        in_band = odds("tires", "others", 1.0)
        # The odds of all parts count once, and each band adds how far it departs from them.
        scored = (scored.join(bands, figure)
                  .withColumn("odds", F.col("odds") + in_band - (everywhere if i else F.lit(0.0)))
                  .drop("tires", "others", "all_tires", "all_others"))
    return scored.select("part_number", "known_class", "total_value",
                         (1 / (1 + F.exp(-F.col("odds")))).alias("tire_score"))
