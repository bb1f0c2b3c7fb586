"""Web archives (WARC) compressed with a dictionary of their own.

Records of one crawl look alike, and each is compressed by itself so that it
can be read alone.  A Zstandard dictionary built from some of the pages makes
up for what that costs.  Each archive begins with a skippable frame that holds
the dictionary; one frame for each record follows.

Pages are archived where they lie: every task writes its partition as one
file, under a temporary name until the file is complete, so a task that runs
again replaces its own file.  Of pages with the same content one is stored
and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.session import ensure_checkpoint_dir

#: First number of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The pages that the dictionary is built from, the characters read of each,
#: and the dictionary's size in bytes.
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 16_000
DICTIONARY_BYTES = 64_000

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, url string, payload binary")


def build_dictionary(pages: list[str]) -> bytes:
    """A Zstandard dictionary for texts like ``pages``; empty if they are too few."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, [p.encode("utf-8", "replace") for p in pages if p]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(kind: str, uri: str, record_id: str, body: bytes, more: dict[str, str],
           date: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Target-URI": uri, **more, "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, html: str, first: int | None,
                date: str) -> bytes:
    """The page as a response or, if ``first`` is given, as a revisit of that page."""
    payload = html.encode("utf-8", "replace")
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    more = {"WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        more |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{RECORD}{first}>"}
    own = RECORD + ("" if page_id is None else str(page_id))
    return record("response" if first is None else "revisit",
                  quote(url or own, safe="!#$%&'()*+,/:;=?@[]~"), own,
                  http + (payload if first is None else b""), more, date)


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Head and body of each record of an open archive."""
    magic, size = struct.unpack("<II", archive.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = archive.read(size)
    reader = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    ).stream_reader(archive, read_across_frames=True)
    held = b""

    def need(n: int) -> None:
        nonlocal held
        parts, have = [held], len(held)
        while have < n and (part := reader.read(max(1 << 17, n - have))):
            parts.append(part)
            have += len(part)
        held = b"".join(parts)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            before = len(held)
            need(before + 1)
            if len(held) == before:
                if held:
                    raise ValueError("the archive ends within a record")
                return
        head = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        need(end + 8 + size)
        if len(held) < end + 8 + size:
            raise ValueError("the archive ends within a record")
        yield head, held[end + 4:end + 4 + size]
        held = held[end + 8 + size:]


def write_archives(pages: DataFrame, out_dir: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Archives every row of ``pages`` under ``out_dir``; returns one row per file.

    ``out_dir`` is a folder that all executors share, as a path or an address
    that Arrow's file systems know.  A NULL page counts as empty.  Of pages
    with equal content the one with the smallest id is stored and the others
    become revisits of it; rows that share that id are all stored, and so are
    pages without an id where no page with one has their content.  Returns
    the columns ``file``, ``records`` and ``bytes``.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    own = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].alias("url"),
                       F.coalesce(pages[html], F.lit("")).alias("html"))
    sample = own.sample(0.2, seed=5).limit(SAMPLE_PAGES).select(
        F.substring("html", 1, SAMPLE_CHARS)).collect()
    dictionary = build_dictionary([r[0] for r in sample])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    digested = own.withColumn("digest", F.sha1("html"))
    first = (digested.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first").checkpoint())
    placed = digested.join(broadcast_if_small(first), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")),
                                         F.col("first")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        name = f"pages-{task.partitionId():06d}.warc.zst"
        unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)
                                        if dictionary else None).compress
        records = 0
        with store.open_output_stream(unfinished, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            out.write(pack(record("warcinfo", "", f"urn:archive:{name}", b"format: WARC/1.1\r\n",
                                  {"Content-Type": "application/warc-fields"}, date)))
            for batch in batches:
                for row in batch.itertuples(index=False):
                    number = [None if pd.isna(x) else int(x) for x in (row.page_id, row.first)]
                    out.write(pack(page_record(number[0], row.url, row.html, number[1], date)))
                    records += 1
            size = out.tell()
        store.move(unfinished, f"{folder}/{name}")
        yield pd.DataFrame({"file": [f"{out_dir}/{name}"], "records": [records], "bytes": [size]})

    as_text = placed.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first")})
    return as_text.mapInPandas(write, "file string, records long, bytes long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """The pages in the archives that the column ``file`` names, one row per record.

    Size and digest are those of the whole page, also for a revisit, which
    has no payload of its own.  The digest of a stored page is computed anew,
    and reading fails where it differs from the record's.
    """
    def number(name: str | None) -> int | None:
        text = (name or "").strip("<>").removeprefix(RECORD)
        return int(text) if text else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["file"]):
            store, inner = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(inner, compression=None) as archive:
                for head, body in read_records(archive):
                    if head["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = body.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = head["WARC-Type"] == "response"
                    if stored and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{path}: {head['WARC-Record-ID']} is damaged")
                    rows.append((number(head["WARC-Record-ID"]), length, digest, head["WARC-Type"],
                                 number(head.get("WARC-Refers-To")), head["WARC-Target-URI"],
                                 payload if stored else None))
                    size += len(body) + 200
                    if size > 16_000_000:
                        yield table(rows)
                        rows, size = [], 0
            yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    # A stated number of partitions stays as it is, so each archive gets its own task.
    return (files.select("file").repartitionByRange(max(1, files.count()), "file")
            .mapInPandas(read, RECORD_SCHEMA))
