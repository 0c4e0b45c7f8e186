"""Exact deduplication that holds up when one text makes up much of the corpus.

Texts are combined in three stages, each of which groups by the digest *and* the
whole text, so two texts that merely share a digest are never merged:

1. every input partition combines its own copies before anything is shuffled;
2. what remains is merged per text and salt, so the partitions' partial groups of
   a very frequent text meet in many tasks instead of one;
3. the winners of the salts, at most ``salts`` rows per text, are merged globally.

Only digests travel when the groups are attached to the documents again.  That
is safe because the last stage counts the texts behind each digest and fails the
job if there are two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALTS = 64


def text_groups(documents: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``text``, ``keep_id`` (largest id) and ``group_size``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), digest(text).alias("text_sha256"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("text_sha256", "text", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("text_sha256", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(documents: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """Which document stays for every text of ``documents`` (``doc_id``, ``text``, any other columns).

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.  Of equal texts the largest ``doc_id`` stays.  A NULL text
    counts as empty; a NULL id loses against any other; rows repeating both id and
    text yield one row but each count in ``group_size``.
    """
    several = (
        text_groups(documents, salts, digest)
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts"))
        .where("group_size > 1")
        .select("text_sha256", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("two different texts share a digest")).cast("long")).alias("group_size"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", digest(text).alias("text_sha256")).distinct()
    found = rows.join(several, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents of ``<source_dir>/documents.parquet``."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
