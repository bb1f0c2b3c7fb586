"""Catalog tables derived from the input tables, and whether they still fit them.

Layouts and statistics are made from the files of a table at one time.  Each
such catalog table notes the state of these files.  Readers use it only while
the state is the same, so a table that changed is never read from an old copy
or planned by old row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE = "dealerlens.source_files"


def files_state(spark: SparkSession, path: str) -> str:
    """Tells one set of files under ``path`` from another by names, sizes and times.

    Only lists the files; nothing in them is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", "modificationTime"))
    state = files.agg(F.count("path"), F.sum("length"),
                      F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()
    return "-".join(str(x or 0) for x in state)


def note_state(spark: SparkSession, table: str, state: str) -> None:
    """Notes that ``table`` was made from files in this ``state``."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{STATE}' = '{state}')")


def prepared_table(spark: SparkSession, table: str, path: str) -> DataFrame | None:
    """The catalog table ``table`` if it was made from the files now under ``path``."""
    if not spark.catalog.tableExists(table):
        return None
    noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if noted.get(STATE) != files_state(spark, path):
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table)
