"""Quality rules applied as a short-circuit cascade.

A document is kept when it breaks none of the rules.  The rules are
independent, so their order never changes the verdict, only its price.  Each
rule is therefore timed on a sample of the table, together with the share of
documents it rejects, and the rules run in the order of rejections per
second: a cheap rule that rejects much comes first, and later rules only see
the documents that all earlier ones let through.

Everything is a Spark expression over one row; there is no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.words import SPACES, let, words

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: The sample on which costs and rejections are estimated: its rows, and the
#: characters of its longest text.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for a document that the rule rejects, never NULL."""

    name: str
    fails: Column


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def word_chars(text: Column) -> Column:
    """Code points that belong to words."""
    return F.length(_without(text, SPACES)).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that mark-up, tables and noise are made of."""
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(tokens: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside a ``window``-word sequence found twice or more in the text.

    Windows are compared by a 64-bit hash.  Only a text in which some hash
    repeats is looked at further: its (hash, position) pairs are sorted, so
    that equal windows are neighbours, and the repeated positions are merged.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - window + 1), lambda x, i: F.xxhash64(
            x, *(F.get(w, i + k) for k in range(1, window))))

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = F.filter(p, lambda x, i: (
                F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        return let(let(pairs, starts), lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x,
                                                                        F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    found = let(tokens, lambda w: F.when(F.size(w) <= window, F.lit(0)).otherwise(
        let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
            .otherwise(covered(h)))))
    return found.cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The counts that every document is reported with, by name."""
    text = F.coalesce(text, F.lit(""))
    tokens = words(text)
    return {"n_words": F.size(tokens).cast("long"), "word_chars": word_chars(text),
            "n_symbols": symbol_count(text), "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(tokens)}


def default_rules(measure: dict[str, Column], text: Column) -> list[Rule]:
    """The rules over ``measure`` (expressions, or columns that hold them)."""
    text = F.coalesce(text, F.lit(""))
    n = measure["n_words"]
    return [
        Rule("too_short", n < MIN_WORDS),
        Rule("repeated_words", 100 * measure["n_repeat_words"] > MAX_REPEAT_PERCENT * n),
        Rule("symbols", 10 * measure["n_symbols"] > n),
        Rule("word_length", (measure["word_chars"] < 2 * n) | (measure["word_chars"] > 15 * n)),
        Rule("repeated_lines", 2 * measure["n_dup_lines"] > F.size(F.split(text, "\n"))),
        Rule("no_lower_case", ~F.rlike(text, F.lit(r"[\p{Ll}\p{Lo}]"))),
    ]


def order_rules(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS,
                fraction: float = 0.05) -> list[Rule]:
    """``rules`` by estimated rejections per second of run time, best first.

    ``texts`` has one column, which the rules name.  The estimate fetches at
    most ``sample_rows`` texts of at most ``SAMPLE_CHARS`` characters, taken at
    random from as many partitions as that needs, and no rule runs on others.
    It steers the cost only: on an empty sample the given order stays.
    """
    short = F.coalesce(F.length(texts.columns[0]), F.lit(0)) <= SAMPLE_CHARS
    rows = texts.sample(fraction, seed=7).where(short).limit(sample_rows).collect()
    if not rows:
        return list(rules)
    sample = texts.sparkSession.createDataFrame(rows, texts.schema)
    rank = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.sum(rule.fails.cast("int"))).first()[0]
        rank[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -rank[r.name])


def first_broken(rules: Sequence[Rule]) -> Column:
    """Name of the first broken rule, or NULL; later rules aren't evaluated."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.fails, F.lit(rule.name))
    return verdict


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, unchanged.

    A NULL text counts as empty and is rejected as too short.  Rows are
    judged one by one, so repeated rows share their verdict, and extra
    columns pass through whatever their names.
    """
    rules = default_rules(measures(F.col(text)), F.col(text))
    return docs.where(first_broken(order_rules(docs.select(text), rules)).isNull())


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its measures and its verdict.

    ``base_failed`` tells of the two rules on length and repeated words;
    ``broken_rule`` names the rule that rejected the document in the cascade,
    or is NULL.  A NULL text counts as empty.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    own = measures(F.col("text"))
    order = [r.name for r in order_rules(rows.select("text"), default_rules(own, F.col("text"))[2:])]
    base, more = (r := default_rules({name: F.col(name) for name in own}, F.col("text")))[:2], r[2:]
    return (rows.withColumns(own)
            .withColumn("base_failed", base[0].fails | base[1].fails)
            .withColumn("broken_rule", first_broken(
                [*base, *sorted(more, key=lambda r: order.index(r.name))]))
            .withColumn("kept", F.col("broken_rule").isNull())
            .drop("text"))
