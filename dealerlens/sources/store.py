"""Versioned outputs with commit markers.

Jobs that write to a folder publish each run as a new version::

    <out>/versions/<version>/...        the data, written by Spark
    <out>/commits/<version>/part-*.json  one small row, written last

A version becomes visible only once its commit marker exists, and readers
take the latest committed version.  So a rerun replaces the output
atomically, a run that fails half way leaves the previous output untouched,
and the jobs never delete anything: superseded versions are left for an
operator's retention policy.  Everything goes through Spark's own readers
and writers, so it works on any file system Spark can write to.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP, rows BIGINT, note STRING"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(out_dir: str, version: str) -> str:
    return os.path.join(out_dir, "versions", version)


def commit(spark: SparkSession, out_dir: str, version: str, rows: int | None = None,
           note: str | None = None) -> None:
    """Write the commit marker of ``version`` (the last step of a publish)."""
    marker = spark.createDataFrame(
        [Row(version=version, committed_at=None, rows=rows, note=note)], COMMIT_SCHEMA)
    (marker.withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("errorifexists")
     .json(os.path.join(out_dir, "commits", version)))


def commits(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All commit markers of ``out_dir``, or ``None`` when nothing was committed."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(os.path.join(out_dir, "commits", "*"))
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, out_dir: str) -> Row | None:
    """The latest committed marker (one small row), or ``None``."""
    markers = commits(spark, out_dir)
    if markers is None:
        return None
    return markers.orderBy(F.desc("version")).first()


def current_path(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the latest committed version of ``out_dir``."""
    last = latest_commit(spark, out_dir)
    return None if last is None else version_path(out_dir, last["version"])


def publish(spark: SparkSession, out_dir: str, write: Callable[[str], int | None],
            note: str | None = None) -> str:
    """Write a new version with ``write(path)`` and commit it; returns its folder.

    What ``write`` returns, the number of rows or nothing, goes into the marker.
    """
    version = new_version()
    path = version_path(out_dir, version)
    rows = write(path)
    commit(spark, out_dir, version, rows, note)
    return path
