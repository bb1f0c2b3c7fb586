"""CSV export of reports.

Reports are written as header-bearing, UTF-8 CSV files.  Every column is
rendered to text explicitly before writing, so the files do not depend on
writer defaults: dates as ``YYYY-MM-DD``, decimals in plain notation with
their full scale, timestamps as UTC ``YYYY-MM-DD HH:MM:SS.ffffff``.  A NULL
is an empty field and an empty string an empty quoted field; fields with
commas, quotes or line breaks are quoted with inner quotes doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens.functions.dates import utc_wall_clock
from dealerlens.session import session_time_zone
from dealerlens.sources import store

# Read back a quoted empty field as this marker, then turn it into "".
_EMPTY_MARK = "\u0001"


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text the way the CSV files carry it."""
    tz = session_time_zone(df.sparkSession)
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out = c
        elif isinstance(f.dataType, T.DateType):
            out = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            wall = utc_wall_clock(c, tz) if isinstance(f.dataType, T.TimestampType) else c
            out = F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out = F.to_json(c)
        else:
            out = c.cast("string")
        cols.append(out.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV files with a header into the new folder ``path``; returns the number of rows."""
    counted = Observation()
    (as_text(df).observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return counted.get["rows"]


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` as Spark's writers see it, and a function for its paths."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop.Path


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` came to its end; Spark then leaves a mark there."""
    files, place = _files(spark, folder)
    return files.exists(place(f"{folder}/_SUCCESS"))


def set_aside(spark: SparkSession, folder: str) -> None:
    """Moves what lies in ``folder`` to ``_earlier/<time>/`` beside it; nothing is deleted.

    Spark's readers skip names that begin with an underscore.
    """
    files, place = _files(spark, folder)
    if files.exists(place(folder)):
        above, name = os.path.split(folder.rstrip("/"))
        kept = os.path.join(above, "_earlier", store.new_version())
        if not (files.mkdirs(place(kept)) and files.rename(place(folder), place(os.path.join(kept, name)))):
            raise OSError(f"can't move the earlier export in {folder}")


def typed(text: DataFrame, like: DataFrame) -> DataFrame:
    """Rows read back as text, in the types of the report that they come from."""
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                         for f in like.schema.fields])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV files back with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
           .option("multiLine", True).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("emptyValue", _EMPTY_MARK).csv(path))
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`"))
                        .alias(c) for c in columns])


def export_csv(report: DataFrame, out_dir: str) -> int:
    """Write ``report`` as the only CSV files in ``out_dir``; returns the number of rows.

    An earlier export there, finished or not, is set aside first.
    """
    set_aside(report.sparkSession, out_dir)
    return write_csv(report, out_dir)


def report_csv_export(report: DataFrame, out_dir: str) -> DataFrame:
    """Export a report and return the written files read back as text."""
    export_csv(report, out_dir)
    return read_csv_text(report.sparkSession, out_dir, report.columns)
