"""Stream sources and committed running totals.

Running totals
    Later versions of a sale line must replace earlier ones in every running
    total, whatever order the versions arrive in.  Each micro-batch adds its
    lines to a stored table of latest versions
    (:mod:`dealerlens.sources.line_table`) and only what that changed, new
    lines less the ones they replace, to the totals of the batch before.

Snapshots
    Every micro-batch publishes its complete result as a committed snapshot
    named after its batch id.  One commit marker covers lines, totals and
    result, so a batch replayed after a failure finds its commit and is
    skipped, and one that was stopped half way left nothing behind that
    counts; readers take the latest committed snapshot.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.sources import store
from dealerlens.sources.line_table import add_lines, committed_versions, line_changes
from dealerlens.sources.schemas import DEALER_SALES


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale lines arriving as Parquet files in the folder ``path``, each read once.

    ``path`` may also be a single file; streams watch folders, so its folder
    is watched for that name.
    """
    reader = spark.readStream.schema(DEALER_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


# --- running totals and snapshots -----------------------------------------------------------------

def _batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def batch_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    markers = store.commits(spark, out_dir)
    if markers is None:
        return False
    return markers.where(F.col("version").startswith(f"{batch_id:012d}-")).limit(1).count() > 0


def totals_sink(out_dir: str, keys: list[str],
                changes: Callable[[DataFrame, list[str], str], DataFrame],
                result: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that keeps totals per ``keys`` and publishes their ``result``.

    ``changes(batch, earlier, version)`` stores what the batch adds to the state
    and returns how it changes the totals, which are sums except for columns
    named ``max_...``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = committed_versions(spark, out_dir)
        if any(v.startswith(f"{batch_id:012d}-") for v in earlier):
            return
        version = _batch_version(batch_id)
        changed = changes(batch, earlier, version)
        if earlier:
            changed = changed.unionByName(spark.read.parquet(os.path.join(out_dir, "totals", earlier[-1])))
        totals = os.path.join(out_dir, "totals", version)
        (changed.groupBy(*keys)
         .agg(*((F.max if c.startswith("max_") else F.sum)(c).alias(c) for c in changed.columns if c not in keys))
         .write.mode("errorifexists").parquet(totals))
        result(spark.read.parquet(totals)).write.mode("errorifexists").parquet(store.version_path(out_dir, version))
        store.commit(spark, out_dir, version, note=str(batch_id))
    return sink


def version_changes(out_dir: str, measures: Callable[[DataFrame], DataFrame]):
    """The ``changes`` of totals over current versions; ``measures`` gets lines with their ``sign``."""
    def changes(batch: DataFrame, earlier: list[str], version: str) -> DataFrame:
        add_lines(batch, out_dir, earlier, version)
        return measures(line_changes(batch.sparkSession, out_dir, [*earlier, version]))
    return changes


def read_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    path = store.current_path(spark, out_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(query_writer, checkpoint: str):
    """Start a query that processes everything available, and wait for it."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def job_dirs(out_dir: str) -> tuple[str, str]:
    """(checkpoint folder, sink folder) of a streaming job rooted at ``out_dir``."""
    return os.path.join(out_dir, "checkpoint"), os.path.join(out_dir, "sink")
