"""Best-fit packing of tokenized documents into fixed-length training sequences.

Each document becomes its token ids and a closing id 0, cut into pieces only where
it exceeds the sequence length.  Pieces of equal length are interchangeable, so
the sorted documents and the sorted gaps are both kept as runs: a length with the
number of its pieces, a gap with a range of sequences.  There are at most as many
runs of lengths as a sequence has tokens, whatever the size of the corpus.

A round sweeps the lengths from long to short.  Every length takes the successor
among the gaps, the smallest that still holds it; where pieces compete for gaps,
the longer length and within it the lower rank goes first; the gaps shrink, and
the round repeats until no gap holds a piece of that length.  Spark counts the
lengths, ranks the pieces within them and puts every piece in its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.storage import map_texts, stored
from factloom.llm.tokens import tokenizer_file, word_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = (0).to_bytes(4, "little")
RANK_BUCKETS = 256
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOKENIZER = "word_bpe_49k.json"


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens: position, length and CRC-32 of the 32-bit ids.  A NULL text is empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + END_OF_DOCUMENT
                for n, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    rows.append((doc_id, n, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_fit_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ``length``, first ``rank``, first ``sequence_id`` and ``offset``.

    Within a run the sequence grows by one from rank to rank, or stays the same
    and the offset grows by the length where ``stacked`` pieces share a sequence.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    placed = []
    sequences = 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (at := bisect_left(gaps, length)) < len(gaps):
            gap = gaps[at]
            first, count = runs[gap].pop()
            taken = min(left, count)
            if taken < count:
                runs[gap].append((first + taken, count - taken))
            elif not runs[gap]:
                del runs[gap], gaps[at]
            placed.append((length, rank, first, size - gap, 1))
            add(gap - length, first, taken)
            rank, left = rank + taken, left - taken
        each = size // length
        full, rest = divmod(left, each)
        if full:
            placed.append((length, rank, sequences, 0, each))
            add(size - each * length, sequences, full)
        if rest:
            placed.append((length, rank + full * each, sequences + full, 0, rest))
            add(size - rest * length, sequences + full, 1)
        sequences += full + (rest > 0)
    return pd.DataFrame(placed, columns=["length", "rank", "sequence_id", "offset", "stacked"], dtype="int64")


def ranked_by_length(pieces: DataFrame, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``rank``: a number from 0 without gaps among the pieces of equal length.

    Each length is dealt over ``buckets`` tasks that number their own pieces; a
    running sum of the bucket counts makes the numbers global.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("bucket")) - F.col("pieces")
    offsets = dealt.groupBy("length", "bucket").agg(F.count("*").alias("pieces")).select("length", "bucket", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    return dealt.withColumn("own", own).join(offsets, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("own")).drop("bucket", "own", "before")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id``, ``piece``, ``length``, ...)."""
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = best_fit_plan(counts, size)
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    runs = [plan[name].to_numpy() for name in ("rank", "sequence_id", "offset", "stacked")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(keys_sorted, (length << 48) + rank, side="right") - 1
            first, sequence, offset, stacked = (column[order][run] for column in runs)
            batch["sequence_id"] = sequence + (rank - first) // stacked
            batch["offset"] = offset + (rank - first) % stacked * length
            yield batch.drop(columns="rank")

    order = np.argsort(keys)
    keys_sorted = keys[order]
    return ranked_by_length(pieces).select(*pieces.columns, "rank").mapInPandas(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``, any other columns) into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  An empty or NULL text is one
    piece holding the closing id; rows that repeat an id are packed each on its
    own; an empty table gives no rows.
    """
    return pack_pieces(stored(token_pieces(documents, tokenizer_path, size), "pieces"), size)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of ``<source_dir>/documents.parquet`` packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file(TOKENIZER))
