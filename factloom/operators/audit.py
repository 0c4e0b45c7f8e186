"""Data-quality reports that explain what a load will do with dirty input.

Each report is a two-level aggregation: rows are first combined map-side on
their full grouping key, so a key that holds a large share of the rows is
reduced before the shuffle instead of being sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.keys import key_text, surrogate_key
from factloom.identifiers import col


def duplicate_keys(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Natural keys carried by two or more rows (NULL counts as a value).

    Columns: the keys, ``copies`` (rows), ``distinct_copies`` (distinct rows
    over all columns), and ``first_time`` / ``last_time``, the least and
    greatest value of ``time_column`` in the group.
    """
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*[col(k) for k in keys]).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_copies"),
        F.min(col(time_column)).alias("first_time"),
        F.max(col(time_column)).alias("last_time"),
    )
    return per_key.where(F.col("copies") >= 2)


def key_collisions(df: DataFrame, keys: Sequence[str], length: int | None = 16) -> DataFrame:
    """Surrogate keys shared by different natural-key values (NULL counts as a value).

    Columns: ``surrogate_key``, ``key_pairs`` (distinct natural keys sharing
    it) and ``key_texts`` (distinct key texts among them: 1 means the keys
    collide through NULL skipping or an unescaped separator, more means the
    digest prefix collides).  Keys are hashed once per distinct natural key.
    """
    pairs = df.select(*[col(k) for k in keys]).distinct()
    hashed = pairs.select(
        key_text(*keys).alias("key_text"),
        surrogate_key(*keys, length=length).alias("surrogate_key"),
    )
    return (
        hashed.groupBy("surrogate_key")
        .agg(F.count(F.lit(1)).alias("key_pairs"), F.countDistinct("key_text").alias("key_texts"))
        .where(F.col("key_pairs") >= 2)
    )


def lookup_misses(source: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None) -> DataFrame:
    """Source key values that find no lookup row, with their source row counts.

    A NULL key never finds a row and forms one group.  Columns: the key and
    ``source_rows``.
    """
    lookup_key = lookup_key or key
    counted = source.groupBy(col(key)).agg(F.count(F.lit(1)).alias("source_rows"))
    known = lookup.select(col(lookup_key).alias(key)).where(col(key).isNotNull()).distinct()
    return counted.join(known, on=[key], how="left_anti")


def lookup_fanout(source: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Lookup keys listed more than once, and how many rows they add to a left join.

    Columns: the key, ``lookup_rows``, ``source_rows`` (repeats counted) and
    ``extra_rows`` = source_rows * (lookup_rows - 1).  Only keys present in the
    source are reported; NULL keys never join and are left out.
    """
    repeated = (
        lookup.where(col(key).isNotNull())
        .groupBy(col(key))
        .agg(F.count(F.lit(1)).alias("lookup_rows"))
        .where(F.col("lookup_rows") >= 2)
    )
    used = source.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("source_rows"))
    joined = repeated.join(used, on=[key], how="inner")
    return joined.select(
        col(key),
        "lookup_rows",
        "source_rows",
        (F.col("source_rows") * (F.col("lookup_rows") - 1)).alias("extra_rows"),
    )
