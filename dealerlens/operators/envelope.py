"""The period envelope every published report carries.

``nation`` is a label chosen by the caller; ``from_period`` and ``to_period``
bound the report month; ``compute_period`` is the number of months covered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlens.functions.dates import col_of, month_end, month_label

DEFAULT_NATION = "NATIONAL"


def nation_col(nation: str = DEFAULT_NATION) -> Column:
    return F.lit(nation).cast("string").alias("nation")


def from_period(month: Column | str) -> Column:
    return col_of(month).alias("from_period")


def to_period(month: Column | str) -> Column:
    return month_end(month).alias("to_period")


def compute_period() -> Column:
    return F.lit(1).cast("int").alias("compute_period")


def envelope(month: Column | str, nation: str = DEFAULT_NATION) -> list[Column]:
    """nation, from_period, to_period, compute_period -- in that order."""
    return [nation_col(nation), from_period(month), to_period(month), compute_period()]


def label(month: Column | str, name: str) -> Column:
    return month_label(month).alias(name)
