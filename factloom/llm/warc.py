"""WARC archives with a two-level capture index.

Pages are range-partitioned and sorted by their URL with the host reversed, so
captures of a site stand together.  Each task writes one archive, a gzip member
per record, and beside it an index: the sorted keys in compressed blocks, then a
sparse directory with the first key of each block.  A look-up bisects the shards,
the shard's directory and the block, and reads only the record's own bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.pages import host_of
from factloom.llm.storage import open_store, shared_folder, stored

LEAST_REVISIT_BYTES = 100
BLOCK_KEYS = 1000
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sorting key of a URL: reversed host, then the rest without its scheme; empty for NULL."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page ``refers_to`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "urn:x-page:unknown").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, object]:
    """Header fields of a record, its ``payload`` and the ``payload_bytes`` its HTTP headers state."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {"payload": payload, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2])}


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload an earlier one already has: ``key``, ``page_id`` and ``refers_to``, the smallest such id."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.where(F.octet_length(payload) >= least_bytes).select("key", "page_id", F.sha2(payload, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return rows.join(first, "digest").where("page_id != refers_to").select("key", "page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in ``folder``; returns the list of shards.

    A revisit's mark is sorted just before its page, so the pages themselves are
    shuffled once.  Every attempt of a task writes files of its own and only those
    of finished tasks are listed.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root)
        name = f"{root}/{uuid4().hex}"
        block: list[tuple[str, int | None, int, int]] = []
        directory: list[tuple[str, int | None, int, int]] = []
        offset, marked = 0, (None, None, None)
        with store.open_output_stream(f"{name}.warc.gz", compression=None) as archive, store.open_output_stream(f"{name}.index", compression=None) as index:

            def end_block() -> None:
                packed = zlib.compress(json.dumps(block).encode())
                directory.append((block[0][0], block[0][1], index.tell(), len(packed)))
                index.write(packed)
                block.clear()

            for batch in batches:
                for row in batch.itertuples(index=False):
                    page_id = None if pd.isna(row.page_id) else int(row.page_id)
                    if not pd.isna(row.refers_to):
                        marked = (row.key, page_id, int(row.refers_to))
                        continue
                    refers_to = marked[2] if marked[:2] == (row.key, page_id) else None
                    record = gzip.compress(record_bytes(page_id, row.url, (row.html or "").encode("utf-8", "surrogatepass"), refers_to, date), 3, mtime=0)
                    archive.write(record)
                    block.append((row.key, page_id, offset, len(record)))
                    offset += len(record)
                    if len(block) == BLOCK_KEYS:
                        end_block()
            if block:
                end_block()
            packed = zlib.compress(json.dumps(directory).encode())
            start = index.tell()
            index.write(packed + struct.pack("<QQ", start, len(packed)))
        if directory:
            yield pd.DataFrame({"key": [directory[0][0]], "page_id": pd.array([directory[0][1]], "Int64"), "shard": [name]})

    keyed = pages.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"), "url", "html")
    marks = revisits(keyed).select("key", "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to")
    rows = keyed.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks)
    ordered = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.desc_nulls_last("refers_to"))
    return stored(ordered.mapInPandas(write, "key string, page_id long, shard string"), "shards")


class CaptureIndex:
    """Look-ups in archives; keeps the directory and the block it used last."""

    def __init__(self, folder: str, shards: list[tuple[str, int | None, str]]):
        self.store, _ = open_store(folder)
        self.shards = sorted(((key, _order(page_id)), shard) for key, page_id, shard in shards)
        self.firsts = [first for first, _ in self.shards]
        self.shard, self.place = "", -1

    def _open(self, shard: str) -> None:
        self.shard, self.place = shard, -1
        self.index, self.archive = (self.store.open_input_file(f"{shard}.{kind}") for kind in ("index", "warc.gz"))
        size = self.index.size()
        start, length = struct.unpack("<QQ", self.index.read_at(16, size - 16))
        self.directory = json.loads(zlib.decompress(self.index.read_at(length, start)))
        self.directory_keys = [(key, _order(page_id)) for key, page_id, _, _ in self.directory]

    def read(self, key: str, page_id: int | None) -> dict[str, object] | None:
        """The record of a page, or None if the archives don't hold it."""
        wanted = (key, _order(page_id))
        at = bisect_right(self.firsts, wanted) - 1
        if at < 0:
            return None
        if self.shards[at][1] != self.shard:
            self._open(self.shards[at][1])
        place = bisect_right(self.directory_keys, wanted) - 1
        if place != self.place:
            self.place = place
            self.block = json.loads(zlib.decompress(self.index.read_at(self.directory[place][3], self.directory[place][2])))
            self.block_keys = [(key, _order(page_id)) for key, page_id, _, _ in self.block]
        found = bisect_right(self.block_keys, wanted) - 1
        if found < 0 or self.block_keys[found] != wanted:
            return None
        return parse_record(gzip.decompress(self.archive.read_at(self.block[found][3], self.block[found][2])))


def _order(page_id: int | None) -> tuple[bool, int]:
    """Puts a missing id first, as Spark sorts it."""
    return page_id is not None, page_id or 0


def read_captures(wanted: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """Read the record of every row of ``wanted`` (``page_id``, ``url``) through the index.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``; what the archives don't hold gives NULLs.  There is one shard per
    writing task, so their list is small.
    """
    listed = [(row["key"], row["page_id"], row["shard"]) for row in shards.collect()]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(folder, listed)
        for batch in batches:
            rows = []
            for key, page_id in zip(batch["key"], batch["page_id"], strict=True):
                page_id = None if pd.isna(page_id) else int(page_id)
                record = index.read(key, page_id)
                if record is None:
                    rows.append((page_id, None, None, None, None))
                    continue
                revisit = record["WARC-Type"] == "revisit"
                digest = record["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(record["payload"]).hexdigest()
                rows.append((page_id, record["payload_bytes"], digest, record["WARC-Type"], int(record["WARC-Refers-To"][len(PAGE_URN) + 1 : -1]) if revisit else None))
            frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)
            yield frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    keys = wanted.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"))
    ordered = keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and read every page back.

    Of equal payloads of at least 100 bytes the page with the smallest id is stored,
    the others revisit it.  NULL HTML is an empty payload; rows that repeat both URL
    and id are read back as their last record.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    return read_captures(pages, write_archives(pages, folder), folder)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages of ``<source_dir>/pages.parquet`` written to WARC archives and read back."""
    return archive_round_trip(spark.read.parquet(f"{source_dir}/pages.parquet"))
