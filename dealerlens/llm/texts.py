"""Steps shared by the operators that look for text found elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on at a time; a longer text is taken whole.
BLOCK_BYTES = 1_000_000
#: Bits that tell every task which rows a table may have a match for: 16 MB.
FILTER_BITS = 1 << 27


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows with ``doc_id``, ``text`` (NULL as empty), its ``digest`` and a 64-bit ``key`` of id and text."""
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return rows.withColumns({"digest": F.unhex(F.md5("text")), "key": F.xxhash64("doc_id", "text")})


def repeated(rows: DataFrame) -> DataFrame:
    """The smallest id, ``first_id``, and the number of ``copies`` of each text found more than once, stored."""
    return (rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .where("copies > 1").checkpoint())


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``identified`` rows with ``first_id`` and ``copies`` as in ``repeated``.

    A text that occurs once has its own id there.
    """
    rows = identified(docs, doc_id, text)
    return (attached(rows, repeated(rows), "digest").drop("digest")
            .withColumns({"first_id": F.when(F.col("copies").isNull(), F.col("doc_id"))
                          .otherwise(F.col("first_id")), "copies": F.coalesce("copies", F.lit(1))}))


def _tested(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``met``: false only if ``table`` (already stored) lacks the row's ``key``.

    The table's keys set bits of a map of fixed size, so a few rows without a
    match pass as well; they are more if the table has 100 million keys or so.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = table.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    place = F.bitmap_bit_position(spot).cast("int")
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    met = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    return (rows.withColumn("part", F.bitmap_bucket_number(spot)).join(F.broadcast(bits), "part", "left")
            .withColumn("met", met).drop("part", "bits"))


# Only rows with a likely match travel to these joins.  They merge whatever the
# sizes, so that a small table costs what its share of a large one does.

def matched(rows: DataFrame, table: DataFrame, key: str = "key") -> DataFrame:
    """The rows with a match in ``table`` (already stored, ``key`` unique) and its columns."""
    return _tested(rows, table, key).where("met").drop("met").join(table.hint("merge"), key)


def _rest(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    tested = _tested(rows, table, key)
    return (tested.where("met").join(table.hint("merge"), key, how)
            .unionByName(tested.where("NOT met"), allowMissingColumns=True).drop("met"))


def attached(rows: DataFrame, table: DataFrame, key: str = "key") -> DataFrame:
    """All rows with the columns of ``table``, NULL without a match."""
    return _rest(rows, table, key, "left")


def unmatched(rows: DataFrame, table: DataFrame, key: str = "key") -> DataFrame:
    """The rows without a match in ``table``."""
    return _rest(rows, table, key, "left_anti")


def collected(found: DataFrame) -> DataFrame:
    """The binary ``places`` of each ``key`` in a list, stored."""
    return found.groupBy("key").agg(F.collect_list("places").alias("places")).checkpoint()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], dict[str, np.ndarray]]]:
    """The column ``text`` as bytes and the other columns, some texts at a time."""
    for batch in batches:
        texts = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        others = {n: batch.column(n).to_numpy(zero_copy_only=False)
                  for n in batch.schema.names if n != "text"}
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                yield texts[start:i + 1], {n: v[start:i + 1] for n, v in others.items()}
                start, size = i + 1, 0


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose every bit depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``keys`` and, in it, where each group of equal keys begins and ends."""
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else np.zeros(1, int)
    return order, edges[:-1], edges[1:]


def by_document(key: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """``places`` (of any type) as one binary value for each ``key``."""
    order, starts, ends = groups(key)
    return pa.RecordBatch.from_pydict({
        "key": pa.array(key[order][starts], pa.int64()),
        "places": pa.array([places[order[a:b]].tobytes() for a, b in zip(starts, ends, strict=True)],
                           pa.binary())})


# Rows that must meet travel in buckets: one binary value for each bucket and
# block of texts.  Rows that a task has already judged among its own take the
# same way, in buckets of their own.

MOVED = "bucket int, rows binary"
FOUND = "key long, places binary"


def moved(rows: np.ndarray, judged: np.ndarray, buckets: int, kind: np.dtype | None = None) -> pa.RecordBatch:
    """``rows`` by the bucket of their ``hash``, and ``judged`` by that of their ``key``.

    With a ``kind`` that has a shorter hash, its upper half travels.
    """
    both = np.concatenate([rows, judged])
    bucket = np.concatenate([
        rows["hash"] % np.uint64(buckets),
        mixed(judged["key"].view("u8")) % np.uint64(buckets) + np.uint64(buckets)]).astype(np.int32)
    if kind:
        both["hash"] >>= np.uint64(32)
        both = both.astype(kind)
    order, starts, ends = groups(bucket)
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[order][starts], pa.int32()),
        "rows": pa.array([both[order[a:b]].tobytes() for a, b in zip(starts, ends, strict=True)],
                         pa.binary())})


def exchanged(table: DataFrame) -> DataFrame:
    """``table`` with each bucket in one partition, bucket after bucket."""
    return table.repartition("bucket").sortWithinPartitions("bucket")


def gathered(batches: Iterator[pa.RecordBatch], kind: np.dtype,
             buckets: int) -> Iterator[tuple[np.ndarray, bool]]:
    """The rows of each bucket, and whether they are judged already."""
    held: list[bytes] = []
    now = None
    for batch in batches:
        for bucket, part in zip(batch.column("bucket").to_pylist(), batch.column("rows"), strict=True):
            if bucket != now and held:
                yield np.frombuffer(b"".join(held), kind), now >= buckets
                held = []
            now = bucket
            held.append(part.as_py())
    if held:
        yield np.frombuffer(b"".join(held), kind), now >= buckets


def bucket_count(docs: DataFrame) -> int:
    """More buckets than shuffle partitions, so that they can be dealt out evenly."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
