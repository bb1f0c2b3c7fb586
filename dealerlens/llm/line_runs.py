"""Removal of line runs that repeat across a corpus.

Every line that holds a word is a suffix of its document's sequence of lines.
Suffixes are ranked by prefix doubling: the rank of a line is a fingerprint
of its text, and the ranks of runs of 2, 4, 8 ... lines each combine two
ranks of half the length.  A document's lines lie in one row, so doubling
needs no shuffle; only the final ranks are brought together.  Suffixes of
equal rank share a prefix of ``min_lines`` lines.  The first of them in the
corpus keeps its lines, the others lose them, and neighbouring losses form a
maximal repeated run.  A line of ``min_words`` words is a run by itself.

Only the place of each first copy goes back to its document, which loses all
its other runs.  So a line found everywhere costs no more than a rare one.

The first copy of a line is never lost, because a run that covers it can't
have an earlier copy.  Only Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.words import SPACE_RUN, SPACES, let

MIN_LINES = 2
#: A single line counts from so many words on; shorter ones recur by chance.
MIN_WORDS = 5

#: Name of the column that joins documents with what they lose.
KEY = "_line_run_key"


def run_ranks(lines: Column, length: int) -> Column:
    """The rank of each run of ``length`` entries of ``lines``, by its start.

    Doubling reaches the largest power of two within ``length``; two runs of
    that size that overlap make up the rest.
    """
    def joined(shift: int) -> Callable[[Column], Column]:
        return lambda ranks: F.transform(
            F.slice(ranks, 1, F.greatest(F.size(ranks) - shift, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(ranks, i + shift)).alias("a"),
                                  F.hash(x, F.get(ranks, i + shift)).alias("b")))

    ranks = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b")))
    size = 1
    while size < length:
        shift = min(size, length - size)
        ranks = let(ranks, joined(shift))
        size += shift
    return ranks


def counted_runs(text: Column, min_lines: int, min_words: int) -> Column:
    """Rank, first and last line number of each run in ``text`` that counts."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        F.btrim(x, F.lit(SPACES)).alias("line"), i.alias("no"))), lambda x: x["line"] != "")
    long_line = rf"^(?:[^\x20\x09-\x0D]++{SPACE_RUN}){{{max(min_words - 1, 0)}}}"

    def placed(own: Column) -> Column:
        several = F.transform(run_ranks(F.transform(own, lambda x: x["line"]), min_lines),
                              lambda r, i: F.struct(
            r["a"].alias("a"), r["b"].alias("b"), F.get(own, i)["no"].alias("start"),
            F.get(own, i + min_lines - 1)["no"].alias("end")))
        if min_lines == 1:
            return several
        return F.concat(several, F.transform(
            F.filter(own, lambda x: x["line"].rlike(long_line)), lambda x: F.struct(
                F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).alias("b"),
                x["no"].alias("start"), x["no"].alias("end"))))

    return let(lines, placed)


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    A run is ``min_lines`` or more consecutive lines that hold a word, or one
    line of ``min_words`` or more words; blank lines are skipped, and go where
    they lie inside a removed run.  Lines are equal if they differ only in
    white space at their ends.  Earlier means a smaller ``doc_id`` (NULL comes
    last) or, in one document, a smaller line number.  Rows equal in id and
    text are one document and share their fate.

    All columns of ``docs`` are kept and ``text`` is rewritten; the counts
    ``n_lines_removed`` and ``n_runs_removed`` are added (columns of those
    names are replaced).  A NULL text stays NULL.
    """
    key = F.struct(F.xxhash64(docs[text]).alias("text"), docs[doc_id].alias("id"))
    first = (docs.select(key.alias("key"), F.posexplode(
                 counted_runs(docs[text], min_lines, min_words)).alias("at", "run"))
             .groupBy("run.a", "run.b")
             .agg(F.min(F.struct(F.col("key.id").isNull(), "key.id", "key.text", "at")).alias("first"))
             .groupBy(F.struct("first.text", "first.id").alias(KEY))
             .agg(F.collect_list("first.at").alias("firsts")))
    found = docs.withColumn(KEY, key).join(first.hint("shuffle_hash"), KEY, "left")
    none = F.array().cast("array<int>")
    later = let(counted_runs(found[text], min_lines, min_words), lambda runs: F.array_distinct(
        F.flatten(F.transform(
            F.array_except(F.transform(runs, lambda _, i: i), F.coalesce("firsts", none)),
            lambda i: F.sequence(F.get(runs, i)["start"], F.get(runs, i)["end"])))))
    # As the output of a generator it is computed once, also if a filter follows.
    found = found.select("*", F.explode_outer(F.array(F.coalesce(later, none))).alias("gone"))
    kept = let(F.split(found[text], "\n"), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")),
        lambda i: F.get(x, i)), "\n"))
    return (found.withColumns({
        text: F.when(F.size("gone") == 0, found[text]).otherwise(kept),
        "n_lines_removed": F.size("gone").cast("long"),
        "n_runs_removed": F.size(F.array_except(
            F.col("gone"), F.transform("gone", lambda x: x + 1))).cast("long")})
        .drop(KEY, "firsts", "gone"))
