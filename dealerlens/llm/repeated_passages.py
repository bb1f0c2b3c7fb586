"""Removal of passages that an earlier document has too, word for word.

A passage is a window of ``window`` words.  Hashing every window would move
more data than the texts hold, so shorter anchors are compared first, and only
at places that belong to a difference cover: a set of remainders modulo 31 in
which every difference occurs.  However two equal passages lie in their
documents, there is a shift below 31 that brings both onto the cover, so they
share an anchor there.  Around the anchors that two documents share, the
windows are compared in full, by a 128-bit hash.

Tasks compare what they hold first and pass on one document's share of what
they find, so a passage found everywhere is a few rows for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.texts import (
    FOUND,
    MOVED,
    attached,
    blocks,
    bucket_count,
    by_document,
    collected,
    exchanged,
    gathered,
    groups,
    identified,
    matched,
    mixed,
    moved,
    repeated,
    unmatched,
)
from dealerlens.session import ensure_checkpoint_dir

WINDOW_WORDS = 50
PERIOD = 31
#: Each number below 31 is the difference of two of these modulo 31.
COVER = (1, 5, 11, 24, 25, 27)

NO_ID = np.iinfo(np.int64).max
#: Multipliers of the two window hashes and of the hash of a word.
FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all ``texts``, and where each text's words begin.

    The second result has one more entry, the number of words.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    sizes = ends - starts
    powers = np.multiply.accumulate(np.full(int(sizes.max()), FACTORS[2]))
    letters = np.flatnonzero(inside)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spread = mixed(np.arange(1, 257, dtype=np.uint64))
    total = np.add.reduceat(spread[data[letters]] * powers[place], np.cumsum(sizes) - sizes)
    return mixed(total), first


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``size`` words from each of ``starts`` on."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = total * factor + words[starts + k]
    return mixed(total)


ANCHOR = np.dtype([("hash", "<u8"), ("key", "<i8"), ("place", "<i4")])
#: An anchor only shows where to look, so half of its hash is enough within a bucket.
MOVED_ANCHOR = np.dtype([("hash", "<u4"), ("key", "<i8"), ("place", "<i4")])
PASSAGE = np.dtype([("hash", "<u8"), ("more", "<u4"), ("id", "<i8"), ("key", "<i8"), ("place", "<i4")])


def shared(rows: np.ndarray) -> np.ndarray:
    """Mask of the anchors that rows of two documents have."""
    order, starts, ends = groups(rows["hash"])
    if not len(order):
        return np.zeros(0, bool)
    key = rows["key"][order]
    many = np.minimum.reduceat(key, starts) != np.maximum.reduceat(key, starts)
    out = np.zeros(len(rows), bool)
    out[order] = np.repeat(many, ends - starts)
    return out


def earlier(rows: np.ndarray) -> np.ndarray:
    """Mask of the passages that a row with a smaller id has as well."""
    order = np.lexsort((rows["more"], rows["hash"]))
    own = rows[order]
    starts = np.flatnonzero(np.r_[True, (own["hash"][1:] != own["hash"][:-1])
                                  | (own["more"][1:] != own["more"][:-1])] if len(own) else [])
    if not len(own):
        return np.zeros(0, bool)
    least = np.repeat(np.minimum.reduceat(own["id"], starts), np.diff([*starts, len(own)]))
    out = np.zeros(len(rows), bool)
    out[order] = own["id"] > least
    return out


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` of every row of ``docs``.

    Words are separated by ASCII white space.  A word goes if it lies in a
    window whose words also stand in a document with a smaller ``doc_id``
    (NULL counts as the largest); windows are judged on the texts as given.
    ``kept`` holds the other words, joined by blanks.  ``window`` is more than
    31.  Rows with equal ids never take words from each other.  A NULL text
    has no words.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    buckets = bucket_count(docs)
    anchor = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)
    rows = identified(docs, doc_id, text).withColumn("id", F.coalesce(
        F.col("doc_id").cast("long"), F.lit(NO_ID)))
    copies = (matched(rows.select("digest", "key", "id"), repeated(rows), "digest")
              .where(F.col("id") > F.coalesce(F.col("first_id").cast("long"), F.lit(NO_ID)))
              .select("key").distinct().checkpoint())
    rows = rows.drop("digest")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, own in blocks(batches):
            words, first = word_hashes(texts)
            size = np.diff(first)
            place = np.arange(len(words)) - np.repeat(first[:-1], size)
            at = np.flatnonzero(cover[place % PERIOD] & (place + anchor <= np.repeat(size, size)))
            if len(at):
                out = np.empty(len(at), ANCHOR)
                out["hash"] = window_hashes(words, at, anchor, FACTORS[0])
                out["key"], out["place"] = np.repeat(own["key"], size)[at], place[at]
                known = shared(out)
                one = np.zeros(len(out), bool)
                one[np.unique(out["hash"], return_index=True)[1]] = True
                yield moved(out[one | ~known], out[known], buckets, MOVED_ANCHOR)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, judged in gathered(batches, MOVED_ANCHOR, buckets):
            own = own if judged else own[shared(own)]
            yield by_document(own["key"], own["place"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, own in blocks(batches):
            words, first = word_hashes(texts)
            marks = np.zeros(len(words) + 1, np.int32)
            for i, places in enumerate(own["places"]):
                at = np.concatenate([np.frombuffer(p, "<i4") for p in places])
                low = first[i] + np.maximum(at - (window - anchor), 0)
                high = first[i] + np.minimum(at, first[i + 1] - first[i] - window) + 1
                np.add.at(marks, low[low < high], 1)
                np.add.at(marks, high[low < high], -1)
            at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
            if len(at):
                doc = np.searchsorted(first, at, side="right") - 1
                out = np.empty(len(at), PASSAGE)
                out["hash"] = window_hashes(words, at, window, FACTORS[0])
                out["more"] = window_hashes(words, at, window, FACTORS[1])
                out["id"], out["key"], out["place"] = own["id"][doc], own["key"][doc], at - first[doc]
                known = earlier(out)
                yield moved(out[~known], out[known], buckets)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, judged in gathered(batches, PASSAGE, buckets):
            own = own if judged else own[earlier(own)]
            yield by_document(own["key"], own["place"])

    near = collected(exchanged(unmatched(rows.select("text", "key"), copies).mapInArrow(anchors, MOVED))
                     .mapInArrow(compare, FOUND))
    gone = collected(exchanged(matched(rows, near).drop("doc_id")
                               .mapInArrow(passages, MOVED)).mapInArrow(judge, FOUND))

    # A later copy of a whole text has no places of its own: an empty list stands for all.
    gone = gone.unionByName(copies.select("key", F.array().cast("array<binary>").alias("places")))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(texts, places, strict=True):
            words = t.encode("utf-8", "replace").split()
            gone = np.zeros(len(words) + 1, np.int32)
            if own is not None and len(own):
                starts = np.unique(np.concatenate([np.frombuffer(p, "<i4") for p in own]))
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
            elif own is not None and len(words) >= window:
                gone[0] = 1
            lost = np.cumsum(gone[:-1]) > 0
            kept = [w for w, x in zip(words, lost.tolist(), strict=True) if not x]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return (attached(rows.select("doc_id", "text", "key"), gone)
            .select("doc_id", cut("text", "places").alias("x")).select("doc_id", "x.*"))
