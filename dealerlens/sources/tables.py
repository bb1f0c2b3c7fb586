"""Readers for the five tables.

Tables are Parquet folders or files named ``<table>.parquet`` under one base
folder.  They are always read under the declared schema, so that a drifting
file never changes a report's types, and Catalyst can push filters and
column pruning into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.sources.prepared import prepared_table
from dealerlens.sources.schemas import SALE_COLUMNS, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def catalog_prefix(tables_dir: str) -> str:
    """What the catalog names of the tables in ``tables_dir`` begin with."""
    return f"tables_{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}_"


def by_part_name(tables_dir: str, name: str) -> str:
    """Catalog name of the copy of a table that is laid out by part number."""
    return f"{catalog_prefix(tables_dir)}{name}_by_part"


def by_month_name(tables_dir: str) -> str:
    """Catalog name of the copy of the sale lines that is laid out by month."""
    return f"{catalog_prefix(tables_dir)}dealer_sales_by_month"


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale lines for range reads: the copy laid out by month, if there is a current one."""
    path = table_path(tables_dir, "dealer_sales")
    found = prepared_table(spark, by_month_name(tables_dir), path)
    return scan_table(spark, "dealer_sales", path) if found is None else found


@dataclass(frozen=True)
class DealerTables:
    """The five input tables of one dealer network."""

    sales: DataFrame
    parts: DataFrame
    dealers: DataFrame
    objectives: DataFrame
    penetration: DataFrame
    _rows: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession

    def lookup_rows(self, name: str) -> int:
        """Row count of one of the four lookup tables (catalog, master,
        objectives, penetration).

        The four are counted together in one job the first time any is
        asked for.  A grouping of one table never has more rows than the
        table, so these counts prove size bounds for the per-part, per-dealer
        and per-objective lookups without a job of their own.
        """
        if not self._rows:
            frames = {"part_catalog": self.parts, "dealer_master": self.dealers,
                      "dealer_objectives": self.objectives,
                      "dealer_penetration": self.penetration}
            probe = None
            for table, df in frames.items():
                c = df.agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(table))
                probe = c if probe is None else probe.unionByName(c)
            self._rows.update({r["t"]: r["n"] for r in probe.collect()})
        return self._rows[name]


def load_tables(spark: SparkSession, tables_dir: str) -> DealerTables:
    """Lazily read the five tables from ``tables_dir``.

    Where a table was laid out by its part numbers, that copy is read: it joins
    the catalog and gives part-level totals without a shuffle.  Otherwise a
    table with statistics is read through the catalog, which hands these to the
    planner.  Both only count while the table's files are the same.
    """
    def read(name: str) -> DataFrame:
        path = table_path(tables_dir, name)
        for prepared in (by_part_name(tables_dir, name), catalog_prefix(tables_dir) + name):
            found = prepared_table(spark, prepared, path)
            if found is not None:
                return found
        return scan_table(spark, name, path)

    return DealerTables(
        sales=read("dealer_sales"),
        parts=read("part_catalog"),
        dealers=read("dealer_master"),
        objectives=read("dealer_objectives"),
        penetration=read("dealer_penetration"),
    )


def dealer_period_sales(sales: DataFrame, dealer: str, start: dt.date,
                        end: dt.date) -> DataFrame:
    """All sale lines of one dealer with ``start <= calendardate < end``.

    The dealer key is compared exactly (no trimming).  All predicates are
    plain comparisons on stored columns, so they reach the Parquet reader as
    pushed filters.  On a table laid out by month, with a column
    ``sale_month``, only the folders of the range's months are read.
    """
    found = sales.where(
        (F.col("dealernumber") == F.lit(dealer))
        & (F.col("calendardate") >= F.lit(start))
        & (F.col("calendardate") < F.lit(end)))
    if "sale_month" in sales.columns:
        found = found.where((F.col("sale_month") >= F.lit(start.replace(day=1)))
                            & (F.col("sale_month") < F.lit(end)))
    return found.select(*SALE_COLUMNS)
