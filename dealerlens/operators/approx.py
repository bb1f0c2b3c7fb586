"""Approximate summaries and repeatable sampling over sale lines.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): fixed-size
  sketches merged map-side, so a hot dealer-month costs one sketch per task.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
  with a rank error of ``1/accuracy`` of the group size.
* Heavy hitters come from frequent-item sketches (``approx_top_k``), one per
  month and task, so memory doesn't grow with the number of parts.
* Sampling draws a uniform pseudo-random number per row from a hash of the
  row and a seed, so the same seed and input give the same rows on any
  cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_start
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.session import ensure_checkpoint_dir
from dealerlens.sources.schemas import SALE_COLUMNS

_UNIT = float(1 << 53)


def uniform_from_hash(seed: int, *cols) -> F.Column:
    """A repeatable number in [0, 1) derived from a row's values and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def approx_distinct_parts(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct part numbers per dealer and month, with exact line counts."""
    return (sales.groupBy("dealernumber", month_start("calendardate").alias("month_start"))
            .agg(F.approx_count_distinct("part_number", rsd).alias("distinct_parts"),
                 F.count(F.lit(1)).alias("lines")))


def approx_sales_quantiles(sales: DataFrame, dealers: DataFrame,
                           accuracy: int = 10_000, dealers_rows: int | None = None) -> DataFrame:
    """Approximate median and 90th percentile of line value per region and month.

    Each (line, master row) pair is one observation, so a dealer listed twice
    weighs twice.  ``n`` is exact.
    """
    master = broadcast_if_small(dealers.select("dealernumber", "region"), bound=dealers_rows)
    obs = sales.where(F.col("value").isNotNull()).join(master, "dealernumber")
    return (obs.groupBy("region", month_start("calendardate").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("value", 0.9, accuracy).alias("p90")))


def heavy_hitter_parts(sales: DataFrame, share: float = 0.01,
                       tracked: int = 10_000) -> DataFrame:
    """Parts making up at least ``share`` of a month's lines with a part number.

    ``est_lines`` is never too low, and too high by at most ``3.5 / tracked``
    of the month's lines, ``n``.
    """
    most = int(1.1 / share) + 1
    return (sales.where(F.col("part_number").isNotNull())
            .groupBy(month_start("calendardate").alias("month_start"))
            .agg(F.expr(f"approx_top_k(part_number, {most}, {tracked})").alias("top"),
                 F.count(F.lit(1)).alias("n"))
            .select("month_start", F.explode("top").alias("part"), "n")
            .select("month_start", F.col("part.item").alias("part_number"),
                    F.least("part.count", "n").alias("est_lines"), "n")
            .where(F.col("est_lines") >= F.lit(share) * F.col("n")))


def stratified_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42,
                      strata: tuple[str, ...] = ("dealernumber", "stratum_month"),
                      sub_ranges: int = 1024) -> DataFrame:
    """A repeatable sample of about ``fraction`` of each dealer-month, at least one row each.

    Each stratum of n rows keeps its k = max(1, round(fraction*n)) rows with
    the smallest hash-derived number u.  No task ranks a whole stratum, of
    which one may hold a third of all lines: u is cut into ``sub_ranges`` equal
    ranges, and the rows of each are counted first.  The ranges before the one
    that holds the k-th row are taken whole, and only that one is ranked.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    cols, keys = list(SALE_COLUMNS), list(strata)
    rows = (sales.withColumn("stratum_month", month_start("calendardate"))
            .withColumn("u", uniform_from_hash(seed, *[F.col(c) for c in cols]))
            .withColumn("sub", F.floor(F.col("u") * sub_ranges).cast("int")))
    stratum = Window.partitionBy(*keys)
    upto = stratum.orderBy("sub").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (rows.groupBy(*keys, "sub").agg(F.count(F.lit(1)).alias("m"))
              .withColumn("k", F.greatest(F.lit(1), F.round(
                  F.lit(fraction) * F.sum("m").over(stratum))).cast("long"))
              .withColumn("before", F.sum("m").over(upto) - F.col("m"))
              .where(F.col("before") < F.col("k"))
              .select(*keys, "sub", "k", "before").checkpoint())
    order = Window.partitionBy(*keys, "sub").orderBy("u", *cols)
    return (rows.join(broadcast_if_small(ranges), [*keys, "sub"])
            .withColumn("pick", F.row_number().over(order))
            .where(F.col("before") + F.col("pick") <= F.col("k")).select(*cols))
