"""Token counts of documents in flat token files that have no index.

A flat token file is a run of fixed-width ids in which an end-of-document id
follows every document.  Files are read in blocks of bounded size, each of which is
searched for the separator as one array.  A document may begin blocks before it
ends: a prefix scan over what each block found (how many separators, where the last
one stands) gives every block the number and the start of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.storage import open_store, stored

BLOCK_TOKENS = 4_000_000
BLOCKS_A_GROUP = 4096


def separators(files: DataFrame, separator: int, token_bytes: int, block_tokens: int) -> DataFrame:
    """Per block of every file: ``first`` token, number of ``tokens`` and the places of its separators (``ends``)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                store, path = open_store(row.path)
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(min(block_tokens, row.file_tokens - row.first) * token_bytes, row.first * token_bytes), f"<u{token_bytes}")
                yield pd.DataFrame({"path": [row.path], "block": [row.block], "first": [row.first], "tokens": [len(ids)], "ends": [np.flatnonzero(ids == separator) + row.first]})

    size = F.floor(F.col("bytes") / token_bytes)
    blocks = files.select("path", size.alias("file_tokens"), F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(size / block_tokens) - 1, F.lit(0)))).alias("block"))
    blocks = blocks.withColumn("first", F.col("block") * block_tokens).repartition("path", "block")
    return blocks.mapInPandas(scan, "path string, block long, first long, tokens long, ends array<long>")


def before_each_block(blocks: DataFrame, group: int = BLOCKS_A_GROUP) -> DataFrame:
    """Prefix scan: ``path``, ``block``, documents that ended earlier (``documents``) and the place of the last end (``last_end``).

    Blocks are scanned in groups and the groups' totals once more, so that no task
    holds all blocks of a large file.
    """
    found = blocks.select("path", "block", (F.col("block") / group).cast("long").alias("part"), F.size("ends").cast("long").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("end"))

    def earlier(*keys: str, order: str) -> list:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum("count").over(window), F.lit(0)), F.max("end").over(window)]

    count, end = earlier("path", order="part")
    groups = found.groupBy("path", "part").agg(F.sum("count").alias("count"), F.max("end").alias("end")).select("path", "part", count.alias("group_count"), end.alias("group_end"))
    count, end = earlier("path", "part", order="block")
    own = found.select("path", "block", "part", count.alias("own_count"), end.alias("own_end"))
    return own.join(groups, ["path", "part"]).select("path", "block", (F.col("group_count") + F.col("own_count")).alias("documents"), F.coalesce("own_end", "group_end", F.lit(-1)).alias("last_end"))


def token_counts(files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in flat token files (``path``, ``bytes``).

    Returns ``path``, ``document`` (its number in the file, from 0), ``start`` and
    ``tokens``, the separator not counted.  Tokens behind the last separator form a
    last document; nothing behind it, or an empty file, gives none.  Bytes that
    don't fill a token are ignored; rows that repeat a path count once.
    """
    files = files.where("path IS NOT NULL").groupBy("path").agg(F.max("bytes").alias("bytes"))
    blocks = stored(separators(files, separator, token_bytes, block_tokens), "separators")
    known = blocks.join(before_each_block(blocks), ["path", "block"])
    starts = F.concat(F.array(F.col("last_end") + 1), F.transform("ends", lambda end: end + 1))
    ended = known.select("path", "documents", F.posexplode(F.zip_with("ends", F.slice(starts, 1, F.size("ends")), lambda end, start: F.struct(start.alias("start"), (end - start).alias("tokens")))))
    ended = ended.select("path", (F.col("documents") + F.col("pos")).alias("document"), "col.start", "col.tokens")
    totals = blocks.groupBy("path").agg(F.sum("tokens").alias("size"), F.sum(F.size("ends").cast("long")).alias("document"), F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)).alias("end"))
    rest = totals.where("size > end + 1").select("path", "document", (F.col("end") + 1).alias("start"), (F.col("size") - F.col("end") - 1).alias("tokens"))
    return ended.union(rest)
