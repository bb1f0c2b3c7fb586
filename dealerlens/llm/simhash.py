"""Near-duplicate documents by SimHash fingerprints and vantage points.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form components.

Pairs are found exactly, without comparing everything with everything.  A
tree of vantage points splits the distinct fingerprints by their Hamming
distance to a chosen fingerprint: near ones go one way, far ones the other.
By the triangle inequality two fingerprints ``max_bits`` apart have distances
that differ by at most ``max_bits``, so only the near ones just inside the
border are copied to the far side as well.  The top of the tree is fitted on
a bounded sample and deals the fingerprints out to shards; each shard goes on
splitting on its own until its parts are small enough to be compared.

Copies collapse before any of this, because shards hold distinct
fingerprints: a text found a million times is one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.components import connected_components
from dealerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Distinct fingerprints that one shard should hold, and the most shards: the
#: sample that the top of the tree is fitted on has 64 fingerprints for each.
SHARD_ROWS = 50_000
MAX_SHARDS = 4096
SAMPLE_PER_SHARD = 64
#: Fingerprints that are compared directly instead of being split further.
LEAF_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    Only A-Z are lower-cased.  A text shorter than a shingle is one shingle,
    and a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k:k + n] for k in range(min(shingle_words, len(words)))), strict=True)
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(s), HASH_SEED) for s in shingles]), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * 255):  # a byte can count 255 rows
        bits = np.unpackbits(hashes[at:at + 8 * 255]).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint) of every row of ``docs``."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(docs[doc_id].alias("doc_id"), bits(docs[text]).alias("bits"))


def split(prints: np.ndarray, max_bits: int,
          seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the largest distance of its near side.

    Of a few candidates and borders, the one that leaves the fewest
    fingerprints on the larger side wins, copies at the border included.
    ``None`` if no candidate makes both sides smaller than the whole.
    """
    rng = np.random.default_rng(seed)
    best = None
    for pivot in prints[rng.integers(0, len(prints), 4)]:
        within = np.cumsum(np.bincount(np.bitwise_count(prints ^ pivot), minlength=65))
        copied = within - np.r_[np.zeros(max_bits, np.int64), within[:-max_bits]] if max_bits else 0
        larger = np.maximum(within, len(prints) - within + copied)
        border = int(np.argmin(larger))
        if larger[border] < 0.95 * len(prints) and (best is None or larger[border] < best[0]):
            best = (larger[border], pivot, border)
    return best and best[1:]


def sides(prints: np.ndarray, pivot: np.uint64, border: int,
          max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the near side and of the far side with its copies.

    The far side begins ``max_bits`` before the border, so a linked pair is
    together on at least one side.
    """
    distance = np.bitwise_count(prints ^ pivot).astype(np.int64)
    return distance <= border, distance > border - max_bits


def grow(sample: np.ndarray, depth: int, max_bits: int, seed: int = 1) -> tuple | None:
    """The top of the tree as nested ``(pivot, border, near, far)``; a leaf is ``None``."""
    if depth == 0 or len(sample) < 2 or (cut := split(sample, max_bits, seed)) is None:
        return None
    near, far = sides(sample, *cut, max_bits)
    return (*cut, grow(sample[near], depth - 1, max_bits, 2 * seed),
            grow(sample[far], depth - 1, max_bits, 2 * seed + 1))


def route(tree: tuple | None, prints: np.ndarray, max_bits: int,
          shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The fingerprints that belong to each shard of ``tree``."""
    if tree is None:
        yield shard, prints
        return
    pivot, border, near, far = tree
    inside, outside = sides(prints, pivot, border, max_bits)
    yield from route(near, prints[inside], max_bits, 2 * shard)
    yield from route(far, prints[outside], max_bits, 2 * shard + 1)


def near_pairs(prints: np.ndarray, max_bits: int, seed: int = 1) -> Iterator[np.ndarray]:
    """Pairs ``(a, b)`` at most ``max_bits`` apart, each at least once."""
    cut = split(prints, max_bits, seed) if len(prints) > LEAF_ROWS else None
    if cut is None:
        for i in range(0, len(prints), LEAF_ROWS):
            a = prints[i:i + LEAF_ROWS]
            for j in range(i, len(prints), LEAF_ROWS):
                b = prints[j:j + LEAF_ROWS]
                x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                keep = a[x] < b[y] if i == j else slice(None)
                yield np.stack([a[x][keep], b[y][keep]], axis=1)
        return
    for k, side in enumerate(sides(prints, *cut, max_bits)):
        yield from near_pairs(prints[side], max_bits, 2 * seed + k)


def forest(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest fingerprint that each of ``prints`` (sorted, distinct) is connected to."""
    root = np.arange(len(prints))
    for pairs in near_pairs(prints, max_bits):
        a, b = np.searchsorted(prints, pairs).T
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            low, high = np.minimum(x[apart], y[apart]), np.maximum(x[apart], y[apart])
            np.minimum.at(root, high, low)
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return prints[root]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``bits`` as all near pairs do.

    ``prints`` has one row for each distinct fingerprint.  Each shard reduces
    its pairs to a link from every fingerprint to the smallest that it reaches
    there, so a dense group gives as many links as it has members.
    """
    rows = prints.count()
    depth = math.ceil(math.log2(min(MAX_SHARDS, max(1, rows / SHARD_ROWS * 4))))
    wanted = SAMPLE_PER_SHARD * 2**depth
    sample = prints.sample(min(1.0, 1.2 * wanted / max(rows, 1)), seed=3).limit(wanted)
    top = grow(np.array([r.bits for r in sample.collect()], np.int64).view(np.uint64),
               depth, max_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, own in route(top, batch["bits"].to_numpy().view(np.uint64), max_bits):
                yield pd.DataFrame({"shard": shard, "bits": own.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(shard["bits"].to_numpy().view(np.uint64))
        to = forest(own, max_bits)
        linked = own != to
        return pd.DataFrame({"a": own[linked].view(np.int64), "b": to[linked].view(np.int64)})

    return (prints.select("bits").mapInPandas(deal, "shard long, bits long")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  NULL and empty texts share the fingerprint 0
    and are linked like any other.  A NULL ``doc_id`` never names a
    component, so a component of such rows alone has none.  Repeated rows
    come back repeated.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    prints = own.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    group = connected_components(fingerprint_links(prints, max_bits))
    named = (prints.join(group.withColumnsRenamed({"node": "bits"}), "bits", "left")
             .withColumn("root", F.coalesce("root", "bits")))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (own.join(named.select("bits", "root").join(first, "root").drop("root"), "bits")
            .select("doc_id", "bits", "component_id"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the first id.

    Rows without an id stay unless a document with an id is in their group.
    Of rows that share the id kept, all stay.
    """
    found = near_duplicates(docs, doc_id, text)
    gone = found.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))).select(
        F.struct("doc_id").alias("_copy")).distinct()
    return (docs.withColumn("_copy", F.struct(docs[doc_id].alias("doc_id")))
            .join(gone, "_copy", "left_anti").drop("_copy"))
