"""From raw documents to packed training windows.

Five stages, each an operator of ``dealerlens.llm`` over all documents that
the stage before it kept.  A stage takes ``(spark, docs, tables_dir)``; its
result is written as Parquet and read back as the next stage's documents, so
that a lost executor costs the stage it worked on and nothing before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm import decontamination, line_runs, packing, quality_rules, simhash
from dealerlens.session import fresh_output_dir
from dealerlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes later copies of repeated line runs; ``n_chars`` follows the text.

    A document of which nothing but blanks is left was a copy as a whole and goes.
    """
    found = line_runs.remove_repeated_runs(docs)
    return (found.where((F.col("n_lines_removed") == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that give a benchmark item away."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training windows."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        out = fresh_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
