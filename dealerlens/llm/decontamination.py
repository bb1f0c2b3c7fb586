"""Benchmark questions found in documents, also with other numbers or names.

Texts are reduced to templates: numbers, units and names become typed
placeholders.  All windows of template words are hashed, of the benchmark and
of the documents, and joined, so ``WINDOW_WORDS`` equal words in a row are found
wherever they stand.  Each hit lines a benchmark item up with a place in a document.
There the item counts as leaked if enough template words agree and if the
placeholders were filled consistently, so that each value in the item always
stands for the same value in the document.

Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.texts import matched
from dealerlens.llm.words import let, words
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.session import ensure_checkpoint_dir

#: An overlap is found if so many of its words are in a row.
WINDOW_WORDS = 6
#: The shortest template overlap that counts; its words needn't be in a row.
MIN_SHARED = 2 * WINDOW_WORDS - 1
#: An overlap this long counts even if it is less than half of the item.
LONG_SHARED = 25

#: Benchmarks up to this size go to every task.
SENT_BYTES = 32_000_000

NUMBER = r"(?<![\p{L}\d])[$€£]?\d+(?:[.,:]\d+)*%?"
UNIT = (r"(?<=<number> ?)(?:[kcm]?m|[km]?g|lbs?|miles?|seconds?|minutes?|hours?|days?|weeks?"
        r"|months?|years?|dollars?|euros?|cents?|percent)(?![\p{L}\d])")
NAME = r"(?<=[\p{Ll},] )\p{Lu}\p{Ll}+"


def template(text: Column) -> Column:
    """``text`` in lower case with placeholders; it has as many words as before.

    A name is a capitalised word inside a sentence.
    """
    for pattern, placeholder in ((NAME, "<name>"), (NUMBER, "<number>"), (UNIT, "<unit>")):
        text = F.regexp_replace(text, pattern, placeholder)
    return F.lower(text)


def _windows(tokens: Column) -> Column:
    """Hashes of the windows of ``tokens``, by their start."""
    return let(tokens, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice(w, i + 1, WINDOW_WORDS))))


def _overlap(item: Column, doc: Column) -> Column:
    """Shared template words at one alignment, and whether placeholders fit."""
    pairs = F.filter(F.transform(item["template"], lambda t, j: F.struct(
        t.alias("t"), F.get(doc["template"], doc["shift"] + j).alias("d"),
        F.get(item["words"], j).alias("from"),
        F.get(doc["words"], doc["shift"] + j).alias("to"))), lambda x: x["t"] == x["d"])

    def slots(p: Column) -> Column:
        return F.array_distinct(F.transform(
            F.filter(p, lambda x: x["t"].rlike("<(name|number|unit)>")),
            lambda x: F.struct(x["from"], x["to"])))

    return let(pairs, lambda p: F.struct(
        F.size(p).alias("shared"),
        let(slots(p), lambda s: F.size(s) == F.size(F.array_distinct(
            F.transform(s, lambda x: x["from"])))).alias("consistent")))


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
          item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark items found in documents, one row per leaking document.

    ``key`` is the document's id and a hash of its text, ``item_ids`` the
    sorted items and ``shared_words`` the longest overlap.  An item counts if
    it shares at least ``MIN_SHARED`` template words at one alignment, and
    either half of its words or ``LONG_SHARED``.  NULL and shorter texts, on
    either side, match nothing.  Rows equal in id and text are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(document_key(docs, doc_id, text).alias("key"), docs[text].alias("text"))
    items = benchmark.select(
        benchmark[item_id].alias("item_id"), words(benchmark[item_text]).alias("words"),
        words(template(benchmark[item_text])).alias("template")).distinct()
    small = (items.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0) <= SENT_BYTES
    send = F.broadcast if small else (lambda table: table)
    item_windows = items.select(
        F.xxhash64("item_id", "words").alias("item"), F.size("words").alias("n"),
        F.posexplode(_windows(F.col("template"))).alias("at", "hash"))
    hits = (own.select("key", F.posexplode(_windows(words(template(F.col("text")))))
                       .alias("start", "hash"))
            .join(send(item_windows), "hash")
            .select("key", "item", "n", (F.col("start") - F.col("at")).alias("shift"))
            .groupBy("key").agg(F.collect_set(F.struct("item", "n", "shift")).alias("hits")).checkpoint())
    # A document's words are found once; each hit takes only those that the item covers.
    begin = F.greatest(F.col("hit.shift"), F.lit(0))
    found = (matched(own, hits)
             .select("key", words(F.col("text")).alias("words"), words(template(F.col("text"))).alias("template"),
                     "hits")
             .select("key", "words", "template", F.explode("hits").alias("hit"))
             .select("key", "hit.item", F.struct(
                 (F.col("hit.shift") - begin).alias("shift"), F.slice("words", begin + 1, F.col("hit.n")).alias("words"),
                 F.slice("template", begin + 1, F.col("hit.n")).alias("template")).alias("doc"))
             .join(send(items.select("item_id", F.xxhash64("item_id", "words").alias("item"),
                                     F.struct("words", "template").alias("own"))), "item")
             .select("key", "item_id", F.size("own.words").alias("n"),
                     _overlap(F.col("own"), F.col("doc")).alias("o")))
    return (found.where(F.col("o.consistent") & (F.col("o.shared") >= MIN_SHARED)
                        & ((2 * F.col("o.shared") >= F.col("n"))
                           | (F.col("o.shared") >= LONG_SHARED)))
            .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                F.max("o.shared").cast("long").alias("shared_words")))


def document_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Column:
    """What ``leaks`` knows a document by."""
    return F.struct(F.xxhash64(docs[text]).alias("text"), docs[doc_id].alias("id"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) that leak nothing."""
    found = leaks(docs, benchmark).select(F.col("key").alias("_leak_key"))
    return (docs.withColumn("_leak_key", document_key(docs))
            .join(broadcast_if_small(found), "_leak_key", "left_anti").drop("_leak_key"))
