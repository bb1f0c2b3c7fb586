"""Current versions of sale lines.

A sale line may be delivered twice (an exact copy) or corrected later (same
``sale_id``, later ``loaded_at``).  The current version of a line is its row
with the greatest ``loaded_at``; rows equal in ``sale_id`` and ``loaded_at``
are identical copies, so the choice is unique.

The reduction is one aggregation keyed by ``sale_id``: ``max_by`` keeps the
latest row and a distinct count gives the number of versions.  ``sale_id`` is
fine-grained (a handful of rows per key), so the shuffle it needs is evenly
spread even when one dealer holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.sources.schemas import SALE_COLUMNS

PAYLOAD = [c for c in SALE_COLUMNS if c != "sale_id"]


def latest_versions(sales: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per ``sale_id``: its latest version, all seven columns unchanged."""
    aggs = [F.max_by(F.struct(*PAYLOAD), "loaded_at").alias("row")]
    if with_versions:
        aggs.append(F.countDistinct("loaded_at").alias("versions"))
    # Few lines share a sale_id, so combining them before the shuffle would sort
    # the whole table for nothing.
    latest = sales.repartition("sale_id").groupBy("sale_id").agg(*aggs)
    cols = ["sale_id"] + [F.col(f"row.{c}").alias(c) for c in PAYLOAD]
    if with_versions:
        cols.append("versions")
    return latest.select(*cols)


def sales_latest_version(sales: DataFrame) -> DataFrame:
    """Upsert view of sale lines with the number of distinct versions seen."""
    return latest_versions(sales, with_versions=True)


def with_next_load(sales: DataFrame) -> DataFrame:
    """Adds ``next_loaded``, when the row's next version or copy was loaded; NULL for the last.

    Of exact copies all but one are followed by a load at their own time, so a
    row counts at an instant if it was loaded before and ``next_loaded`` isn't.
    """
    loads = Window.partitionBy("sale_id").orderBy("loaded_at")
    return sales.withColumn("next_loaded", F.lead("loaded_at").over(loads))


VALIDATION_RULES = (
    ("part_number", "missing part_number"),
    ("value", "missing value"),
    ("units", "missing units"),
)


def first_failed_rule(rules=VALIDATION_RULES) -> F.Column:
    """The first validation rule a sale line breaks, or NULL when it is valid."""
    expr = None
    for col, reason in rules:
        cond = F.col(col).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
