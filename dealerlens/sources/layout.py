"""Physical layouts of the tables for pruning, range reads and shuffle-free joins.

* ``sales_clustered_layout``: sale lines partitioned by sale month, each file
  sorted by dealer and date, so month filters prune folders and dealer/date
  ranges skip row groups.
* ``sales_covering_projection``: a narrow copy with only the five columns the
  reports read, sorted by dealer and date.
* ``join_key_layout``: the five tables bucketed and sorted by their join keys
  and registered in the catalog, so joins on those keys need no exchange.
* ``part_key_layout``: the sale lines and the catalog bucketed by part number,
  which the reports then read without a shuffle for that join.
* ``table_statistics``: per-column statistics, also stored in the catalog for
  the cost-based planner.

Range partitioning always ends in a fine-grained key (``sale_id`` or the
part number) so that a dealer holding a third of all lines is still split
across many tasks and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens.functions.dates import month_start, utc_wall_clock
from dealerlens.session import session_time_zone
from dealerlens.sources import store
from dealerlens.sources.ingest import CURATED_SALES
from dealerlens.sources.schemas import SCHEMAS
from dealerlens.sources.prepared import files_state, note_state
from dealerlens.sources.tables import (DealerTables, by_month_name, by_part_name, scan_table,
                                       table_path)

COVERING_COLUMNS = ["dealernumber", "calendardate", "part_number", "value", "units"]

# Join and lookup keys of each table, in sort order.
JOIN_KEYS = {
    "dealer_sales": ["dealernumber", "calendardate"],
    "part_catalog": ["part_number"],
    "dealer_master": ["dealernumber"],
    "dealer_objectives": ["dealer", "month"],
    "dealer_penetration": ["month", "dealer"],
}
# Bucket columns: tables joined on the same key share the same bucket count.
BUCKET_COLUMNS = {
    "dealer_sales": ["dealernumber"],
    "part_catalog": ["part_number"],
    "dealer_master": ["dealernumber"],
    "dealer_objectives": ["dealer"],
    "dealer_penetration": ["month", "dealer"],
}


def _partitions(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions"))


def sales_clustered_layout(sales: DataFrame, out_dir: str, partitions: int | None = None,
                           tables_dir: str | None = None) -> DataFrame:
    """Rewrite the sale lines partitioned by month and sorted by dealer and date.

    With ``tables_dir``, the folder of the tables that ``sales`` comes from, the
    copy is also registered in the catalog, where range reads find it.
    """
    spark = sales.sparkSession
    n = _partitions(spark, partitions)
    state = files_state(spark, table_path(tables_dir, "dealer_sales")) if tables_dir else None
    laid = (sales.withColumn("sale_month", month_start("calendardate"))
            .repartitionByRange(n, "sale_month", "dealernumber", "calendardate", "sale_id")
            .sortWithinPartitions("sale_month", "dealernumber", "calendardate"))
    path = store.publish(spark, out_dir,
                         lambda p: laid.write.mode("errorifexists")
                         .partitionBy("sale_month").parquet(p))
    if tables_dir:
        name = by_month_name(tables_dir)
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CURATED_SALES.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (sale_month) LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")
        note_state(spark, name, state)
    return spark.read.schema(CURATED_SALES).parquet(path).select(*CURATED_SALES.fieldNames())


def sales_covering_projection(sales: DataFrame, out_dir: str,
                              partitions: int | None = None) -> DataFrame:
    """Write the five report columns, sorted by dealer and date within files."""
    spark = sales.sparkSession
    n = _partitions(spark, partitions)
    narrow = (sales.select(*COVERING_COLUMNS)
              .repartitionByRange(n, "dealernumber", "calendardate", "part_number")
              .sortWithinPartitions("dealernumber", "calendardate"))
    path = store.publish(spark, out_dir, lambda p: narrow.write.mode("errorifexists").parquet(p))
    return spark.read.schema(narrow.schema).parquet(path)


def join_key_layout(tables: DealerTables, out_dir: str, buckets: int = 16,
                    database: str | None = None, prefix: str = "") -> DataFrame:
    """Write the five tables bucketed and sorted by their keys, registered in the catalog.

    Each run writes to a new folder and re-points the catalog tables at it
    (``saveAsTable`` in overwrite mode on an external location), so earlier
    data is never deleted by the job.  Returns (table_name, rows_written).
    """
    spark = tables.spark
    frames = {"dealer_sales": tables.sales, "part_catalog": tables.parts,
              "dealer_master": tables.dealers, "dealer_objectives": tables.objectives,
              "dealer_penetration": tables.penetration}
    version = store.new_version()
    written = []
    for name, df in frames.items():
        qualified = f"{database}.{prefix}{name}" if database else f"{prefix}{name}"
        # Tasks take the buckets in key order, and a large one, such as that of a
        # dealer with a tenth of all lines, is split by its keys into several files.
        bucket = F.pmod(F.hash(*BUCKET_COLUMNS[name]), F.lit(buckets))
        (df.repartitionByRange(bucket, *JOIN_KEYS[name]).write.mode("overwrite")
         .bucketBy(buckets, *BUCKET_COLUMNS[name])
         .sortBy(*JOIN_KEYS[name])
         .option("path", os.path.join(out_dir, name, version))
         .saveAsTable(qualified))
        written.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(written, "table_name STRING, rows_written BIGINT")


def part_key_layout(spark: SparkSession, tables_dir: str, out_dir: str, buckets: int = 64) -> DataFrame:
    """Copies of the sale lines and the catalog, both bucketed by part number.

    ``load_tables`` finds them in the catalog, and every report on them joins
    lines to their part, and sums them by dealer, part and month, where they
    lie.  No dealer fills a bucket: its lines are spread like its parts.  Each
    run writes to a new folder and keeps the earlier one.  Returns the rows of
    ``dealer_sales`` as stored.
    """
    version = store.new_version()
    for name in ("dealer_sales", "part_catalog"):
        path, table = table_path(tables_dir, name), by_part_name(tables_dir, name)
        state = files_state(spark, path)
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table: its files stay
        (scan_table(spark, name, path).repartition(buckets, "part_number").write
         .bucketBy(buckets, "part_number").sortBy("part_number")
         .option("path", os.path.join(out_dir, name, version)).saveAsTable(table))
        note_state(spark, table, state)
    return spark.table(by_part_name(tables_dir, "dealer_sales"))


def _render(c: str, dtype: T.DataType, tz: str) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(utc_wall_clock(col, tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def column_statistics(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Row count, NULL count, distinct estimate, min and max of every column (one pass)."""
    tz = session_time_zone(df.sparkSession)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = f.name
        aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"),
                 F.approx_count_distinct(c, rsd).alias(f"{c}__distinct"),
                 F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rendered = wide.select(
        "__rows",
        *[F.col(f"{f.name}__nulls") for f in df.schema.fields],
        *[F.col(f"{f.name}__distinct") for f in df.schema.fields],
        *[_render(f"{f.name}__min", f.dataType, tz).alias(f"{f.name}__min") for f in df.schema.fields],
        *[_render(f"{f.name}__max", f.dataType, tz).alias(f"{f.name}__max") for f in df.schema.fields])
    parts = ", ".join(
        f"'{f.name}', `{f.name}__nulls`, `{f.name}__distinct`, `{f.name}__min`, `{f.name}__max`"
        for f in df.schema.fields)
    return rendered.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.schema.fields)}, {parts}) AS (column_name, null_count, distinct_count, min_value, max_value)",
        "__rows AS row_count").select(
        "table_name", "column_name", F.col("row_count").cast("long"),
        F.col("null_count").cast("long"), F.col("distinct_count").cast("long"),
        "min_value", "max_value")


def table_statistics(spark: SparkSession, tables_dir: str, database: str | None = None,
                     prefix: str = "") -> DataFrame:
    """Statistics of the five tables, also stored in the catalog for the planner.

    Each table is registered as an external catalog table over its files (no
    data is copied) and analysed with ``ANALYZE TABLE ... FOR ALL COLUMNS``,
    which stores sizes, row counts and column histograms where the
    cost-based optimiser reads them.  They count until the table's files change;
    running again renews them.
    """
    results = []
    for name, schema in SCHEMAS.items():
        path = table_path(tables_dir, name)
        qualified = f"{database}.{prefix}{name}" if database else f"{prefix}{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
        state = files_state(spark, path)
        spark.catalog.refreshTable(qualified)
        spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS FOR ALL COLUMNS")
        note_state(spark, qualified, state)
        df = spark.read.schema(schema).parquet(path)
        results.append(column_statistics(df, name))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
