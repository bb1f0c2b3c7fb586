"""Entry points of the text operators, each taking ``(spark, tables_dir)``.

They read ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet
tables under ``tables_dir``, apply one operator with its production settings
to the whole table and return one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm import (
    centroids,
    decontamination,
    line_runs,
    main_text,
    packing,
    quality_model,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    simhash,
    web_archive,
)
from dealerlens.session import fresh_output_dir
from dealerlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training windows."""
    return packing.with_checksum(packing.pack(_table(spark, tables_dir, "documents")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of repeated runs of lines."""
    found = line_runs.remove_repeated_runs(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "n_lines_removed", "n_runs_removed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that it gives away."""
    docs = _table(spark, tables_dir, "documents")
    found = decontamination.leaks(docs, _table(spark, tables_dir, "benchmark"))
    return (docs.select("doc_id", decontamination.document_key(docs).alias("key"))
            .join(found, "key", "left")
            .select("doc_id", F.col("item_ids").isNotNull().alias("leaked"), "item_ids",
                    F.coalesce("shared_words", F.lit(0)).alias("shared_words")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and keep-or-drop verdict of every document."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document; a quarter of the ids is held out."""
    found = quality_model.score_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"),
        held_out=F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page in a new folder and lists what the archives hold."""
    out = fresh_output_dir(spark, "web-archives")
    files = web_archive.write_archives(_table(spark, tables_dir, "pages"), out)
    return web_archive.read_archives(files).drop("url", "payload")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    found = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings found elsewhere."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds around 16 centroids."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
