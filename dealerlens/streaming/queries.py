"""Streaming jobs over arriving sale lines.

Each job takes the folder (or file) the sale lines arrive in and an output
folder holding its checkpoint and sink, runs until all available input is
processed (``availableNow``), and returns its final result read from the
sink.  Restarting with the same output folder resumes from the checkpoint.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlens.functions.dates import month_start, utc_wall_clock
from dealerlens.operators.catalog import part_classes
from dealerlens.operators.monthly import SUM_MONEY
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.operators.versions import first_failed_rule
from dealerlens.plans import reports as R
from dealerlens.session import session_time_zone
from dealerlens.sources import store
from dealerlens.sources.schemas import SALE_COLUMNS
from dealerlens.sources.tables import DealerTables
from dealerlens.streaming.common import (batch_committed, job_dirs, read_snapshot, run_to_end,
                                         sales_stream, totals_sink, version_changes)


def _money_from_cents(c: str) -> F.Column:
    return (F.col(c).cast("decimal(24,0)") * F.lit(Decimal("0.01"))).cast(SUM_MONEY)


# --- dealer-month totals over current versions ---------------------------------------

DEALER_MONTH_SCHEMA = ("dealernumber STRING, month_start DATE, total_sales DECIMAL(26,2), "
                       "total_units BIGINT, lines BIGINT")


def _dealer_month_result(agg: DataFrame) -> DataFrame:
    return (agg.where(F.col("lines") > 0)
            .select("dealernumber", "month_start",
                    F.when(F.col("values") > 0, _money_from_cents("cents")).alias("total_sales"),
                    F.when(F.col("unit_values") > 0, F.col("units")).alias("total_units"),
                    F.col("lines").cast("long").alias("lines")))


def streaming_dealer_month_sales(spark: SparkSession, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Dealer-month totals kept current as sale lines (and corrections) arrive."""
    checkpoint, sink = job_dirs(out_dir)

    def measures(lines: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return lines.select("dealernumber", month_start("calendardate").alias("month_start"),
                            (sign * (F.col("value") * 100).cast("long")).alias("cents"),
                            (sign * F.col("units").cast("long")).alias("units"),
                            sign.alias("lines"),
                            F.when(F.col("value").isNotNull(), sign).alias("values"),
                            F.when(F.col("units").isNotNull(), sign).alias("unit_values"))

    run_to_end(sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        totals_sink(sink, ["dealernumber", "month_start"], version_changes(sink, measures),
                    _dealer_month_result)), checkpoint)
    return read_snapshot(spark, sink, DEALER_MONTH_SCHEMA)


# --- live national tire leaderboard ------------------------------------------------

LEADERBOARD_SCHEMA = "month_start DATE, position INT, dealernumber STRING, tire_units BIGINT"


def _leaderboard(k: int):
    def result(agg: DataFrame) -> DataFrame:
        ranked = (agg.where((F.col("pairs") > 0) & (F.col("unit_values") > 0))
                  .withColumn("position", F.row_number().over(
                      Window.partitionBy("month_start")
                      .orderBy(F.desc("tire_units"), F.asc("dealernumber"))))
                  .where(F.col("position") <= k))
        return ranked.select("month_start",
                             F.col("position").cast("int").alias("position"), "dealernumber",
                             F.col("tire_units").cast("long").alias("tire_units"))
    return result


def streaming_tire_leaderboard(spark: SparkSession, source: str, parts: DataFrame, out_dir: str,
                               k: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """National top-k dealers by tire units per month, updated after every batch."""
    checkpoint, sink = job_dirs(out_dir)
    tires = broadcast_if_small(part_classes(parts).where(F.col("tire_listings") > 0)
                               .select("part_number", F.col("tire_listings").alias("w")))

    def measures(lines: DataFrame) -> DataFrame:
        pairs = F.col("sign") * F.col("w")
        return lines.join(tires, "part_number").select(
            month_start("calendardate").alias("month_start"), "dealernumber",
            (pairs * F.col("units")).alias("tire_units"),
            F.when(F.col("units").isNotNull(), pairs).alias("unit_values"), pairs.alias("pairs"))

    run_to_end(sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        totals_sink(sink, ["month_start", "dealernumber"], version_changes(sink, measures),
                    _leaderboard(k))), checkpoint)
    return read_snapshot(spark, sink, LEADERBOARD_SCHEMA)


# --- routing invalid lines to quarantine ---------------------------------------------

def _committed_batches(spark: SparkSession, out_dir: str, sub: str, schema: str) -> DataFrame:
    markers = store.commits(spark, out_dir)
    if markers is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch STRING").parquet(os.path.join(out_dir, sub))
    committed = broadcast_if_small(markers.select(F.col("version").alias("batch")))
    return rows.join(committed, "batch", "left_semi").drop("batch")


QUARANTINE_SCHEMA = ("sale_id BIGINT, dealernumber STRING, part_number STRING, calendardate DATE, "
                     "value DECIMAL(16,2), units INT, loaded_at TIMESTAMP, reason STRING")
CLEAN_SCHEMA = QUARANTINE_SCHEMA.rsplit(",", 1)[0]


def _route(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out_dir, batch_id):
            return
        version = f"{batch_id:012d}-{store.new_version()[-12:]}"
        tagged = batch.withColumn("reason", first_failed_rule())
        (tagged.where(F.col("reason").isNull()).select(*SALE_COLUMNS)
         .write.mode("errorifexists").parquet(os.path.join(out_dir, "clean", f"batch={version}")))
        (tagged.where(F.col("reason").isNotNull())
         .write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine", f"batch={version}")))
        store.commit(spark, out_dir, version, note=str(batch_id))
    return sink


def streaming_sales_quarantine(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Route failing lines to a quarantine sink and the rest to a clean sink."""
    checkpoint, sink = job_dirs(out_dir)
    stream = sales_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(_route(sink)), checkpoint)
    return _committed_batches(spark, sink, "quarantine", QUARANTINE_SCHEMA)


def clean_sink_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid lines routed by :func:`streaming_sales_quarantine`."""
    return _committed_batches(spark, job_dirs(out_dir)[1], "clean", CLEAN_SCHEMA)


# --- late line router ----------------------------------------------------------------

MARKS_SCHEMA = "calendardate DATE, first_load LONG"


def first_loads(sales: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """When the first line of each sale date was loaded; one row per date."""
    own = sales.select("calendardate", F.unix_micros("loaded_at").alias("first_load"))
    own = own if earlier is None else own.unionByName(earlier)
    return own.groupBy("calendardate").agg(F.min("first_load").alias("first_load"))


def late_lines(sales: DataFrame, lateness_days: int = 7,
               marks: DataFrame | None = None) -> DataFrame:
    """Lines later than the watermark of the lines loaded strictly before them.

    The watermark of a line is the greatest sale date among lines with an
    earlier load time, minus the lateness.  It can only move when a later
    sale date turns up for the first time, so ``marks`` (the first load of
    each sale date, by default taken from ``sales``) says all there is to
    know, in one row per calendar day.  A line is late if some date far enough
    after its own was loaded before it; late lines then look up the greatest.
    """
    marks = first_loads(sales) if marks is None else marks
    later = Window.orderBy(F.unix_date("calendardate")).rangeBetween(
        lateness_days + 1, Window.unboundedFollowing)
    limits = marks.select(F.col("calendardate").alias("day"),
                          F.min("first_load").over(later).alias("late_from"))
    days = marks.agg(F.collect_list(F.struct("first_load", "calendardate"))).scalar()
    load = F.unix_micros("loaded_at")
    seen = F.transform(F.filter("days", lambda d: d["first_load"] < load), lambda d: d["calendardate"])
    return (sales.join(F.broadcast(limits), F.col("calendardate") == F.col("day"))
            .where(load > F.col("late_from"))
            .withColumn("days", days)
            .withColumn("watermark", F.date_sub(F.array_max(seen), lateness_days))
            .select(*SALE_COLUMNS, "watermark"))


LATE_SCHEMA = CLEAN_SCHEMA + ", watermark DATE"


def _late_router(out_dir: str, lateness_days: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out_dir, batch_id):
            return
        last = store.latest_commit(spark, out_dir)
        known = None if last is None else spark.read.schema(MARKS_SCHEMA).parquet(
            os.path.join(out_dir, "marks", last["version"]))
        version = f"{batch_id:012d}-{store.new_version()[-12:]}"
        kept = os.path.join(out_dir, "marks", version)
        first_loads(batch, known).coalesce(1).write.mode("errorifexists").parquet(kept)
        (late_lines(batch, lateness_days, spark.read.schema(MARKS_SCHEMA).parquet(kept))
         .write.mode("errorifexists").parquet(os.path.join(out_dir, "late", f"batch={version}")))
        store.commit(spark, out_dir, version, note=str(batch_id))
    return sink


def streaming_late_line_router(spark: SparkSession, source: str, out_dir: str,
                               lateness_days: int = 7,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Write lines arriving behind the sale-date watermark to a side table.

    Files are expected to arrive in load order.  The first load of every sale
    date is stored with each batch, so a restart resumes from it, and it makes
    no difference where lines of equal load time are cut into batches.
    """
    checkpoint, sink = job_dirs(out_dir)
    stream = sales_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(_late_router(sink, lateness_days)), checkpoint)
    return _committed_batches(spark, sink, "late", LATE_SCHEMA)


# --- incremental payout refresh --------------------------------------------------------

LOG_SCHEMA = CLEAN_SCHEMA + ", batch STRING, sale_month DATE"


# --- load monitor ---------------------------------------------------------------------

def _load_changes(out_dir: str):
    """How a batch changes the totals per load day and sale month.

    The id and load time of every line are stored batch by batch, as they
    arrive.  A batch only changes how the loads of its own lines count: copies
    after the first are repeats, and all that came after the line's first load
    time are corrections, also if that turns up late.
    """
    seen = os.path.join(out_dir, "seen")

    def changes(batch: DataFrame, earlier: list[str], version: str) -> DataFrame:
        spark = batch.sparkSession
        load_day = F.to_date(utc_wall_clock("loaded_at", session_time_zone(spark)))
        (batch.select("sale_id", F.unix_micros("loaded_at").alias("micros"))
         .write.mode("errorifexists").parquet(os.path.join(seen, version)))
        new = spark.read.schema(SEEN_SCHEMA).parquet(os.path.join(seen, version))
        loads = new.withColumn("held", F.lit(False))
        if earlier:
            held = spark.read.schema(SEEN_SCHEMA).parquet(*(os.path.join(seen, v) for v in earlier))
            loads = loads.unionByName(held.join(new, "sale_id", "left_semi").withColumn("held", F.lit(True)))
        # One sort by line and load time serves all; of equal loads, those held already come first.
        line = Window.partitionBy("sale_id").orderBy("micros", F.desc("held"))
        whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        at, held_at = F.col("micros"), F.when(F.col("held"), F.col("micros"))
        counted = loads.select(F.timestamp_micros(at).alias("loaded_at"), at, held_at.alias("held_at"),
                               F.lag(at).over(line).alias("previous"), F.min(at).over(whole).alias("first"),
                               F.min(held_at).over(whole).alias("first_held"))
        again = counted.select(
            load_day.alias("load_date"), F.lit(None).cast("date").alias("sale_month"),
            F.lit(0).cast("long").alias("rows"),
            F.when(F.col("held_at").isNull() & (at == F.col("previous")), 1).otherwise(0).cast("long").alias("repeats"),
            (F.when(at > F.col("first"), 1).otherwise(0)
             - F.when(F.col("held_at") > F.col("first_held"), 1).otherwise(0)).cast("long").alias("corrections"),
            F.lit(None).cast("int").alias("max_age_days"))
        arrived = batch.select(
            load_day.alias("load_date"), month_start("calendardate").alias("sale_month"),
            F.lit(1).cast("long").alias("rows"), F.lit(0).cast("long").alias("repeats"),
            F.lit(0).cast("long").alias("corrections"),
            F.datediff(load_day, "calendardate").alias("max_age_days"))
        return arrived.unionByName(again)
    return changes


SEEN_SCHEMA = "sale_id BIGINT, micros BIGINT"
MONITOR_SCHEMA = ("load_date DATE, rows BIGINT, repeats BIGINT, corrections BIGINT, "
                  "max_age_days INT, months_touched BIGINT")


def _monitor_result(agg: DataFrame) -> DataFrame:
    """Roll the (load day, sale month) totals of the stream up to load days."""
    per_day = (agg.groupBy("load_date")
               .agg(F.sum("rows").alias("rows"), F.sum("repeats").alias("repeats"),
                    F.sum("corrections").alias("corrections"),
                    F.max("max_age_days").alias("max_age_days"),
                    F.count(F.when(F.col("sale_month").isNotNull() & (F.col("rows") > 0),
                                   F.lit(1))).alias("months_touched")))
    return per_day.select("load_date",
                          F.col("rows").cast("long").alias("rows"),
                          F.col("repeats").cast("long").alias("repeats"),
                          F.col("corrections").cast("long").alias("corrections"),
                          F.col("max_age_days").cast("int").alias("max_age_days"),
                          F.col("months_touched").cast("long").alias("months_touched"))


def streaming_load_monitor(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC load day: rows, re-deliveries, corrections, oldest sale and months touched.

    The seen load times of each sale id are stored with every batch, so a
    re-delivery or correction is recognised whatever batch it arrives in.
    The stream keeps totals per load day and sale month (a bounded key set);
    each published snapshot rolls them up to load days.
    """
    checkpoint, sink = job_dirs(out_dir)
    run_to_end(sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        totals_sink(sink, ["load_date", "sale_month"], _load_changes(sink), _monitor_result)), checkpoint)
    return read_snapshot(spark, sink, MONITOR_SCHEMA)
