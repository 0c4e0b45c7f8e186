"""Near duplicates by SimHash fingerprints, found through multi-index hashing.

A fingerprint summarises a text's word shingles in 64 bits, so similar texts differ
in few bits.  Two fingerprints link when at most two bits differ.  Then either their
upper halves differ in at most one bit, or their lower halves are equal.  Both halves
are therefore indexed in a table of their own; every fingerprint looks up the 33
values within one bit of its upper half and its own lower half, and each match is
verified over all 64 bits.

A half that very many fingerprints share would compare them all with each other.
Fingerprints that look up such a *crowded* half are linked in another way, whose work
grows with their number only: two fingerprints differ in at most two bits exactly
when some value lies within one bit of both, so everyone within one bit of the same
value belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.components import connected_components
from factloom.llm.storage import small_batches, stored
from factloom.operators.lookup import spread_join

SHINGLE_WORDS = 3
SEED = 42
CROWD = 64
# Shingles turned into bits at the same time.
SHINGLES_AT_ONCE = 65536


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    Words are what white space (space, tab to carriage return) separates, with A-Z in
    lower case.  A bit is set if more than half of the shingles' hashes have it.
    """
    found = text.lower().split()
    if not found:
        return 0
    n = max(len(found) - words + 1, 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + words]), SEED) for i in range(start, min(start + SHINGLES_AT_ONCE, n))]
        counts += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = pa.array([fingerprint(text.as_py() or b"", words) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _flipped(value: str, first: int, last: int) -> Column:
    """Array of the value itself and its variants with one of the bits ``first`` to ``last - 1`` flipped."""
    flips = [1 << bit if bit < 63 else -(1 << 63) for bit in range(first, last)]
    return F.array(F.col(value), *[F.col(value).bitwiseXOR(F.lit(flip)) for flip in flips])


def _half(value: Column, upper: bool) -> Column:
    """Index key of a half: that half's bits, with the other half blanked, and which half it is."""
    mask = -(1 << 32) if upper else (1 << 32) - 1
    return F.struct(F.lit(upper).alias("upper"), value.bitwiseAND(F.lit(mask)).alias("bits"))


def fingerprint_links(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most two bits.

    ``distinct`` holds distinct fingerprints in column ``fingerprint``.  Crowded halves
    yield a chain of links to shared neighbour values instead of every pair, so the
    links connect the same fingerprints without listing each pair.
    """
    value = F.col("fingerprint")
    table = stored(distinct.select("fingerprint", F.explode(F.array(_half(value, True), _half(value, False))).alias("half")), "halves")
    # Spark judges exploded rows by the size of what they come from and would send them all through the driver.
    around = F.transform(_flipped("fingerprint", 32, 64), lambda near: _half(near, True))
    probes = distinct.select("fingerprint", F.explode(F.concat(around, F.array(_half(value, False)))).alias("half")).hint("merge")
    crowded = stored(table.groupBy("half").count().where(F.col("count") > crowd).select("half"), "crowded_halves")

    found = table.join(crowded, "half", "left_anti").withColumnRenamed("fingerprint", "b").join(probes.withColumnRenamed("fingerprint", "a"), "half")
    # Both fingerprints of a pair look the other one up, so one order is enough.
    links = found.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b")

    visitors = probes.join(crowded, "half", "left_semi").select("fingerprint").distinct()
    met = visitors.select("fingerprint", F.explode(_flipped("fingerprint", 0, 64)).alias("value"))
    least = met.groupBy("value").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("most")).where("a < most").select("value", "a").hint("merge")
    return links.union(met.join(least, "value").where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))).distinct()


def simhash_components(documents: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """Which documents (``doc_id``, ``text``, any other columns) are connected by similar fingerprints.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` that links lead to, its own included.
    Texts without words, NULL ones too, have fingerprint zero and link like any other.
    Rows without an id are kept and never give a component its id; it is NULL where no
    row of the component has one.
    """
    printed = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    classes = connected_components(fingerprint_links(distinct, crowd))
    labelled = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("merge")
    labels = stored(spread_join(labelled.select("component", "fingerprint"), ids, "component").select("fingerprint", "component_id"), "component_ids")
    found = spread_join(printed, labels.hint("merge"), "fingerprint", how="inner")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of similar fingerprints over all documents of ``<source_dir>/documents.parquet``."""
    return simhash_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
