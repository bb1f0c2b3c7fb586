"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes counts as repeated if it also starts anywhere
else.  That is what a suffix array shows: sort all suffixes, and repeated
strings are neighbours.  Most suffixes need no sorting, though.  In each string
the smallest hash of ``ANCHOR_BYTES`` bytes is its anchor; equal strings have
equal anchors, and successive strings mostly share one.  Strings with one
anchor form a stretch of text.  A stretch whose anchor occurs nowhere else
holds nothing repeated, and one whose whole text occurs elsewhere holds
nothing else.

What remains are the ends of repeated passages.  Their suffixes are sorted
deep and shallow: first by a few leading bytes, in bulk; then suffixes that
agree in these are told apart by a blind trie, which looks only at the bytes
where its branches part and compares a suffix in full just once.
"""

from __future__ import annotations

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
    keyed,
    matched,
    mixed,
    moved,
)
from dealerlens.session import ensure_checkpoint_dir

LENGTH = 200
ANCHOR_BYTES = 100
#: Leading bytes that suffixes are sorted by in bulk, a multiple of 8.
SHALLOW_BYTES = 16
#: Different texts with one anchor that are sorted together; more are dealt out.
SORTED_TEXTS = 1000

STRETCH = np.dtype([("hash", "<u8"), ("text", "<u8"), ("key", "<i8"), ("start", "<i4"), ("count", "<i4")])
RANGE = np.dtype([("start", "<i4"), ("count", "<i4")])
OPEN = np.dtype([("hash", "<u8"), ("start", "<i4"), ("count", "<i4")])


def rolling(data: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on, put together by doubling."""
    part = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(factor))[data]
    power, width, total, done = np.uint64(factor), 1, None, 0
    while True:
        if size & width:
            if total is None:
                total = part
            else:
                n = len(data) - done - width + 1
                total = total[:n] * power + part[done:done + n]
            done += width
        if done == size:
            return mixed(total)
        part = part[:-width] * power + part[width:]
        with np.errstate(over="ignore"):
            power *= power
        width *= 2


def stretches(texts: list[bytes], key: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """The stretches of ``texts``, each with the hash of its anchor and of its text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, STRETCH)
    anchors = rolling(data, anchor, 0x9E3779B97F4A7C15)
    bits = np.uint64(len(data).bit_length())
    least = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
    reach, width = length - anchor + 1, 1  # the smallest of so many, leftmost if equal
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    size = np.array([len(t) for t in texts])
    first = np.cumsum(size) - size
    doc = np.repeat(np.arange(len(texts)), size)[:len(place)]
    valid = np.arange(len(place)) + length <= (first + size)[doc]
    change = np.r_[True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])]
    starts = np.flatnonzero(change)
    ends = np.r_[starts[1:], len(place)] - 1
    starts, ends = starts[valid[starts]], ends[valid[starts]]
    full = rolling(data, length, 0xC2B2AE3D27D4EB4F)
    out = np.empty(len(starts), STRETCH)
    out["hash"] = anchors[place[starts]]
    out["text"] = mixed(full[starts] * np.uint64(3) + full[ends] * np.uint64(5)
                        + (ends - starts).astype(np.uint64))
    out["key"], out["start"] = key[doc[starts]], starts - first[doc[starts]]
    out["count"] = ends - starts + 1
    return out


def sort_stretches(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches are found elsewhere as a whole, and which are still open.

    The first result is a mask.  The second counts the different texts with
    the stretch's anchor; it is 0 if there is no other, and for all but the
    first of equal stretches, which stands for them.
    """
    order = np.lexsort((rows["text"], rows["hash"]))
    own = rows[order]
    whole, still = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
    if len(own):
        new_hash = np.r_[True, own["hash"][1:] != own["hash"][:-1]]
        new_text = new_hash | np.r_[True, own["text"][1:] != own["text"][:-1]]
        group = np.cumsum(new_hash) - 1
        texts = np.bincount(group[new_text])[group]
        whole[order] = ~new_text | np.r_[~new_text[1:], False]
        still[order] = np.where(new_text & (texts > 1), texts, 0)
    return whole, still


def single_strings(texts: list[bytes], key: np.ndarray, places: np.ndarray,
                   length: int) -> np.ndarray:
    """A stretch of its own for each string that begins in ``places``."""
    parts = []
    for t, k, own in zip(texts, key, places, strict=True):
        data = np.frombuffer(t, np.uint8)
        open_ = np.frombuffer(b"".join(own), OPEN)
        at = np.concatenate([np.arange(a, a + n) for a, n in zip(open_["start"], open_["count"],
                                                                strict=True)])
        out = np.ones(len(at), STRETCH)
        out["hash"] = rolling(data, length, 0x9E3779B97F4A7C15)[at]
        out["text"] = rolling(data, length, 0xC2B2AE3D27D4EB4F)[at]
        out["key"], out["start"] = k, at
        parts.append(out)
    return np.concatenate(parts)


def blind_trie(suffixes: list[bytes]) -> list[int]:
    """For each of ``suffixes``, all of one length, the number of the first equal one.

    An inner node is ``[depth, {byte: child}]`` and a leaf is a number.
    """
    root: list | int = 0
    first = [0]
    for number, own in enumerate(suffixes[1:], 1):
        node = root
        while isinstance(node, list):  # blindly: skipped bytes aren't looked at
            node = node[1].get(own[node[0]]) if own[node[0]] in node[1] else next(iter(node[1].values()))
        other = suffixes[node]
        if own == other:
            first.append(node)
            continue
        first.append(number)
        differ = int.from_bytes(own) ^ int.from_bytes(other)
        depth = len(own) - (differ.bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][own[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][own[depth]] = number
            continue
        branch = [depth, {other[depth]: node, own[depth]: number}]
        if above is None:
            root = branch
        else:
            above[1][own[above[0]]] = branch
    return first


def repeated_suffixes(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a ``length``-byte string starts that occurs twice."""
    data = b"".join(texts)
    size = np.array([len(t) - length + 1 for t in texts])
    begin = np.cumsum([0, *(len(t) for t in texts[:-1])])
    at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.zeros(len(data), np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | padded[k:k + len(data)]
    order = np.lexsort([eight[at + k] for k in range(SHALLOW_BYTES - 8, -1, -8)])
    new = np.zeros(len(at), bool)
    new[:1] = True
    for k in range(0, SHALLOW_BYTES, 8):
        column = eight[at[order] + k]
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff([*starts, len(at)])
    again = np.zeros(len(at), bool)
    for a, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        own = order[a:a + n]
        first = np.array(blind_trie([data[i:i + length] for i in at[own].tolist()]))
        again[own] = np.bincount(first, minlength=n)[first] > 1
    return [np.flatnonzero(x) for x in np.split(again, np.cumsum(size)[:-1])]


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of every row.

    Texts are taken as UTF-8 bytes, NULL as none.  A byte goes if it lies in a
    string of ``length`` bytes that also starts elsewhere, in the same text or
    in another row; all copies go, the first as well.  ``n_spans`` counts the
    separate runs removed and ``kept`` holds the other bytes, which may end in
    the middle of a character.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    buckets = bucket_count(docs)
    rows = keyed(docs, doc_id, text)
    sources = rows.where((F.col("copies") == 1) | F.col("doc_id").eqNullSafe(F.col("first_id"))
                         ).select("text", "key").where(F.octet_length("text") >= length)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, own in blocks(batches):
            found = (single_strings(texts, own["key"], own["places"], length) if "places" in own
                     else stretches(texts, own["key"], length, anchor_bytes))
            whole, _ = sort_stretches(found)
            one = np.zeros(len(found), bool)
            one[np.unique(found[["hash", "text"]], return_index=True)[1]] = True
            yield moved(found[one | ~whole], found[whole], buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, judged in gathered(batches, STRETCH, buckets):
            whole, still = sort_stretches(own)
            if judged:
                whole[:], still[:] = True, 0
            many = still > SORTED_TEXTS
            for mask, kind, state in ((whole, RANGE, "whole"), (many, OPEN, "many"),
                                      ((still > 0) & ~many, OPEN, "open")):
                chosen = np.empty(int(mask.sum()), kind)
                for name in kind.names:
                    chosen[name] = own[name][mask]
                found = by_document(own["key"][mask], chosen)
                yield found.append_column("state", pa.array([state] * found.num_rows, pa.string()))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, own in blocks(batches):
            out: list[tuple] = []
            for t, key, places in zip(texts, own["key"].tolist(), own["places"], strict=True):
                for h, start, count in np.frombuffer(b"".join(places), OPEN).tolist():
                    out.append((h % buckets, h - 2**63, key, start, t[start:start + count - 1 + length]))
            names = ("bucket", "hash", "key", "start", "bytes")
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out, strict=True), strict=True))
                                             if out else {n: [] for n in names}, ENDS_ARROW)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judge(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            own = pa.Table.from_batches(held)
            places = repeated_suffixes(own.column("bytes").to_pylist(), length)
            n = [len(p) for p in places]
            out = np.ones(sum(n), RANGE)
            out["start"] = np.concatenate(places) + np.repeat(own.column("start").to_numpy(), n)
            return by_document(np.repeat(own.column("key").to_numpy(), n), out)

        held, now = [], None
        for batch in batches:
            _, starts, stops = groups(batch.column("bucket").to_numpy())
            for a, b in zip(starts, stops, strict=True):
                if held and batch.column("bucket")[a].as_py() != now:
                    yield judge(held)
                    held = []
                now = batch.column("bucket")[a].as_py()
                held.append(batch.slice(a, b - a))
        if held:
            yield judge(held)

    def compared(texts: DataFrame) -> DataFrame:
        return exchanged(texts.mapInArrow(cut_up, MOVED)).mapInArrow(compare, FOUND + ", state string")

    first = compared(sources).checkpoint()
    still, many = (collected(first.where(F.col("state") == s)) for s in ("open", "many"))
    found = (first.unionByName(compared(matched(sources, many))).where("state = 'whole'")
             .select("key", "places").unionByName(
                 exchanged(matched(sources, still).mapInArrow(ends, ENDS)).mapInArrow(sort, FOUND)))
    gone = collected(found)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, copies: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for t, n, own in zip(texts, copies, places, strict=True):
            data = t.encode("utf-8", "replace")
            marks = np.zeros(len(data) + 1, np.int32)
            if n > 1 and len(data) >= length:
                marks[0] = 1
            elif n == 1 and own is not None:
                found = np.frombuffer(b"".join(own), RANGE)
                np.add.at(marks, found["start"], 1)
                np.add.at(marks, found["start"] + found["count"] - 1 + length, -1)
            lost = np.cumsum(marks[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~lost].tobytes()
            spans = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + bool(len(lost) and lost[0])
            out.append((len(data), len(data) - len(kept), spans, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (attached(rows.select("doc_id", "text", "key", "copies"), gone)
            .select("doc_id", cut("text", "copies", "places").alias("x")).select("doc_id", "x.*"))


ENDS = "bucket int, hash long, key long, start int, bytes binary"
ENDS_ARROW = pa.schema([("bucket", pa.int32()), ("hash", pa.int64()), ("key", pa.int64()),
                        ("start", pa.int32()), ("bytes", pa.binary())])
