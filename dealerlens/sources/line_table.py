"""A stored table of the latest versions of sale lines, extended batch by batch.

Each batch adds its own lines and notes which lines are outdated since; what
earlier batches wrote is never written again::

    <table>/ranges/version=<v>/id_range=<r>/   the batch's lines, one per sale_id
    <table>/outdated/version=<v>/              lines that a later version has replaced
    <table>/commits/<v>/                       written last

A batch counts once its commit marker exists; one that was stopped before is
invisible and done again.  Looking up a batch's lines among the stored ones
reads two columns of those ranges of sale ids that the batch has lines in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.sources import store
from dealerlens.sources.schemas import SALE_COLUMNS

#: Sale ids in one range of the table: about a million lines.
IDS_PER_RANGE = 4_000_000

LINE_SCHEMA = ("sale_id BIGINT, dealernumber STRING, part_number STRING, calendardate DATE, "
               "value DECIMAL(16,2), units INT, loaded_at TIMESTAMP, version STRING, id_range BIGINT")
# A stored line is known by its id and the version that wrote it.
LINE_KEY = ["sale_id", "line_version"]
OUTDATED_SCHEMA = "sale_id BIGINT, line_version STRING, version STRING"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """The table's committed batches, in order."""
    markers = store.commits(spark, table_dir)
    return [] if markers is None else sorted(r["version"] for r in markers.select("version").collect())


def add_lines(batch: DataFrame, table_dir: str, earlier: list[str], version: str,
              ids_per_range: int = IDS_PER_RANGE) -> None:
    """Write the lines of ``batch`` as ``version``, on top of the ``earlier`` versions.

    A line replaces the stored one when it was loaded later; otherwise it is
    itself noted as outdated.  The caller commits the version.
    """
    spark = batch.sparkSession
    payload = F.struct(*(c for c in SALE_COLUMNS if c != "sale_id"))
    # A range never has more current lines than ids, so one task can hold it.
    (batch.select(*SALE_COLUMNS).withColumn("id_range", F.floor(F.col("sale_id") / ids_per_range))
     .repartition("id_range").groupBy("id_range", "sale_id")
     .agg(F.max_by(payload, "loaded_at").alias("row")).select("id_range", "sale_id", "row.*")
     .write.mode("errorifexists").partitionBy("id_range")
     .parquet(os.path.join(table_dir, "ranges", f"version={version}")))
    if not earlier:
        return
    new = _stored(spark, table_dir, "ranges", LINE_SCHEMA, [version])
    ranges = [r["id_range"] for r in new.select("id_range").distinct().collect()]
    held = (_stored(spark, table_dir, "ranges", LINE_SCHEMA, earlier).where(F.col("id_range").isin(ranges))
            .select("sale_id", F.col("version").alias("line_version"), F.col("loaded_at").alias("held_at")))
    met = held.join(new.select("sale_id", "loaded_at"), "sale_id")
    if len(earlier) > 1:
        met = met.join(_outdated(spark, table_dir, earlier[1:]), LINE_KEY, "left_anti")
    (met.select("sale_id", F.when(F.col("loaded_at") > F.col("held_at"), F.col("line_version"))
                .otherwise(F.lit(version)).alias("line_version"))
     .write.mode("errorifexists").parquet(os.path.join(table_dir, "outdated", f"version={version}")))


def current_lines(spark: SparkSession, table_dir: str, versions: list[str]) -> DataFrame:
    """One row per ``sale_id``, its latest version, as of the last of ``versions``."""
    if not versions:
        return spark.createDataFrame([], LINE_SCHEMA).select(*SALE_COLUMNS)
    lines = _stored(spark, table_dir, "ranges", LINE_SCHEMA, versions).withColumnRenamed("version", "line_version")
    if len(versions) > 1:
        lines = lines.join(broadcast_if_small(_outdated(spark, table_dir, versions[1:])), LINE_KEY, "left_anti")
    return lines.select(*SALE_COLUMNS)


def line_changes(spark: SparkSession, table_dir: str, versions: list[str]) -> DataFrame:
    """What the last of ``versions`` changed: its lines with ``sign`` 1, outdated ones with -1.

    A line that came too late to count is in both, so sums over the changes
    of all versions are sums over the current lines.
    """
    *earlier, last = versions
    new = _stored(spark, table_dir, "ranges", LINE_SCHEMA, [last])
    added = new.select(*SALE_COLUMNS, F.lit(1).alias("sign"))
    if not earlier:
        return added
    lines = _stored(spark, table_dir, "ranges", LINE_SCHEMA, versions).withColumnRenamed("version", "line_version")
    return added.unionByName(lines.join(_outdated(spark, table_dir, [last]), LINE_KEY, "left_semi")
                             .select(*SALE_COLUMNS, F.lit(-1).alias("sign")))


def _outdated(spark: SparkSession, table_dir: str, versions: list[str]) -> DataFrame:
    """The lines that ``versions`` made outdated; the table's first version never does."""
    return _stored(spark, table_dir, "outdated", OUTDATED_SCHEMA, versions).select(*LINE_KEY)


def _stored(spark: SparkSession, table_dir: str, part: str, schema: str, versions: list[str]) -> DataFrame:
    root = os.path.join(table_dir, part)
    return (spark.read.schema(schema).option("basePath", root)
            .parquet(*(os.path.join(root, f"version={v}") for v in versions)))
