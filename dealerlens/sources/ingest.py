"""Ingest jobs: raw source rows into curated, typed tables plus quarantine.

* Sale lines: the current version of every ``sale_id`` (latest load), with
  versions whose part, value or units is missing quarantined with the first
  rule they break.  The curated table is partitioned by sale month.
* Objectives: months and figures parsed from text; rows that do not parse
  are quarantined with the first failing column.
* Penetration: keys trimmed, months and shares parsed; bad rows quarantined
  with a reason.

Each output is published as a new committed version (see ``store``), so a
rerun replaces it atomically and a failed run leaves it untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dealerlens.functions.dates import month_start, parse_month_key, parse_month_text
from dealerlens.functions.numbers import (DECIMAL_TEXT, PENETRATION_TYPE, parse_objective,
                                          parse_penetration, trim_key)
from dealerlens.operators.versions import first_failed_rule, latest_versions
from dealerlens.session import ensure_checkpoint_dir
from dealerlens.sources import store
from dealerlens.sources.schemas import DEALER_SALES, SALE_COLUMNS

CURATED_SALES = StructType(DEALER_SALES.fields + [StructField("sale_month", DateType())])
OBJECTIVE_NUMBERS = ["sales_obj", "tires_tier_1_obj", "tires_tier_2_obj", "tires_tier_3_obj"]


# --- sale lines ---------------------------------------------------------------

def current_with_reason(sales: DataFrame) -> DataFrame:
    """Current version of every sale line with its first failed rule (NULL if valid)."""
    return latest_versions(sales).withColumn("reason", first_failed_rule())


def sales_quarantine(sales: DataFrame) -> DataFrame:
    """Current versions that fail validation, with the first rule they break."""
    return (current_with_reason(sales).where(F.col("reason").isNotNull())
            .select(*SALE_COLUMNS, "reason"))


def sales_ingest(sales: DataFrame, out_dir: str) -> DataFrame:
    """Write the curated sale lines and their quarantine; return the curated table.

    The current versions are computed once and checkpointed (to the cluster's
    checkpoint folder), so the curated and quarantine writes share one
    aggregation and a lost executor does not replay the raw scan.
    """
    spark = sales.sparkSession
    ensure_checkpoint_dir(spark)
    current = current_with_reason(sales).checkpoint(eager=True)
    curated = (current.where(F.col("reason").isNull())
               .select(*SALE_COLUMNS, month_start("calendardate").alias("sale_month")))
    rejected = current.where(F.col("reason").isNotNull()).select(*SALE_COLUMNS, "reason")
    store.publish(spark, os.path.join(out_dir, "quarantine"),
                  lambda p: rejected.write.mode("errorifexists").parquet(p))
    path = store.publish(
        spark, os.path.join(out_dir, "curated"),
        lambda p: (curated.repartitionByRange("sale_month", "sale_id")
                   .write.mode("errorifexists").partitionBy("sale_month").parquet(p)))
    return read_curated_sales(spark, path)


def read_curated_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURATED_SALES).parquet(path).select(*CURATED_SALES.fieldNames())


# --- objectives ---------------------------------------------------------------

def objective_failure() -> F.Column:
    """The first column of an objective row that does not parse, or NULL."""
    expr = F.when(parse_month_key("month").isNull(), F.lit("month"))
    for c in OBJECTIVE_NUMBERS:
        ok = F.coalesce(trim_key(c).rlike(DECIMAL_TEXT), F.lit(False))
        expr = expr.when(~ok, F.lit(c))
    return expr


def typed_objectives(objectives: DataFrame) -> DataFrame:
    """Distinct parsed objective rows with how many versions each dealer-month has."""
    valid = objectives.where(objective_failure().isNull())
    parsed = valid.select("dealer", parse_month_key("month").alias("month_start"),
                          *[parse_objective(c).alias(c) for c in OBJECTIVE_NUMBERS]).distinct()
    versions = parsed.groupBy("dealer", "month_start").agg(F.count(F.lit(1)).alias("versions"))
    return parsed.join(versions, ["dealer", "month_start"])


def objectives_quarantine(objectives: DataFrame) -> DataFrame:
    return (objectives.withColumn("failed_column", objective_failure())
            .where(F.col("failed_column").isNotNull()))


def objectives_ingest(objectives: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed objectives and their quarantine; return the typed table."""
    spark = objectives.sparkSession
    store.publish(spark, os.path.join(out_dir, "quarantine"),
                  lambda p: objectives_quarantine(objectives).write.parquet(p))
    typed = typed_objectives(objectives)
    path = store.publish(spark, os.path.join(out_dir, "typed"), lambda p: typed.write.parquet(p))
    return spark.read.schema(typed.schema).parquet(path)


# --- penetration --------------------------------------------------------------

def penetration_failure() -> F.Column:
    """Why a penetration row is quarantined, or NULL when it is kept."""
    key = trim_key("dealer")
    text = trim_key("penetration")
    share = parse_penetration("penetration")
    numeric = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    return (F.when(key.isNull() | (key == ""), F.lit("missing dealer"))
            .when(parse_month_text("month").isNull(), F.lit("bad month"))
            .when(F.col("penetration").isNotNull() & ~numeric, F.lit("non-numeric penetration"))
            .when(F.col("penetration").isNotNull()
                  & ~F.coalesce((share >= 0) & (share <= 1), F.lit(False)),
                  F.lit("penetration out of range")))


def typed_penetration(penetration: DataFrame) -> DataFrame:
    """Kept rows as (trimmed dealer, month, share), exact repeats collapsed with a count."""
    kept = penetration.where(penetration_failure().isNull())
    return (kept.groupBy(trim_key("dealer").alias("dealer"),
                         parse_month_text("month").alias("month_start"),
                         parse_penetration("penetration").cast(PENETRATION_TYPE).alias("penetration"))
            .agg(F.count(F.lit(1)).alias("rows")))


def penetration_quarantine(penetration: DataFrame) -> DataFrame:
    return (penetration.withColumn("reason", penetration_failure())
            .where(F.col("reason").isNotNull()))


def penetration_ingest(penetration: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed penetration and its quarantine; return the typed table."""
    spark = penetration.sparkSession
    store.publish(spark, os.path.join(out_dir, "quarantine"),
                  lambda p: penetration_quarantine(penetration).write.parquet(p))
    typed = typed_penetration(penetration)
    path = store.publish(spark, os.path.join(out_dir, "typed"), lambda p: typed.write.parquet(p))
    return spark.read.schema(typed.schema).parquet(path)
