"""Finding new records and rows with incomplete natural keys.

Equality on the natural key is plain ``=`` on every part, so a NULL part never
matches.  All NULL keys hash alike, so without care every such row would land
in one shuffle partition.  Joins therefore carry an extra salt column: a hash of
the whole row for rows with a NULL key part, 0 otherwise.  The salt spreads
those rows over the partitions, is deterministic (a retried task rebuilds the
same partitions), and cannot create a match because their key never matches.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.identifiers import col

SALT = "__null_key_salt"

# Key marks take 2 ** MARK_BITS bits, 64 to a row: at most half a million short rows.
MARK_BITS = 25


def key_complete(keys: Sequence[str], alias: str | None = None) -> Column:
    """True when every natural-key part is non-NULL."""
    return functools.reduce(lambda a, b: a & b, [col(k, alias).isNotNull() for k in keys])


def key_incomplete(keys: Sequence[str], alias: str | None = None) -> Column:
    """True when some natural-key part is NULL."""
    return ~key_complete(keys, alias)


def _hashable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _hashable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_hashable(f.dataType) for f in dt.fields)
    return True


def row_hash(df: DataFrame, alias: str | None = None) -> Column:
    """Hash over all columns that Spark can hash (maps are left out)."""
    return F.xxhash64(*[col(f.name, alias) for f in df.schema.fields if _hashable(f.dataType)])


def null_key_salt(df: DataFrame, keys: Sequence[str], alias: str | None = None) -> Column:
    """Join salt: a row hash when some key part is NULL, else 0."""
    return F.when(key_incomplete(keys, alias), row_hash(df, alias)).otherwise(F.lit(0).cast("long"))


def zero_salt(keys: Sequence[str]) -> Column:
    """Salt of rows that can match: always 0, but not a constant, which the optimizer would drop from the shuffle key."""
    return F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(1).cast("long"))


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose natural key has a NULL part; empty strings are values, not NULL."""
    return df.where(key_incomplete(keys))


def target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct complete natural keys of a table, with a zero salt column.

    Only key columns are read, and duplicates collapse map-side before the
    shuffle.
    """
    found = target.select(*[col(k) for k in keys]).where(key_complete(keys)).distinct()
    return found.withColumn(SALT, zero_salt(keys))


def new_records(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose natural key matches no target row.

    Rows with a NULL key part, repeated rows and repeated new keys are all kept.
    Columns keep the source order.  The target contributes only its distinct
    key columns to the anti join.
    """
    if not keys:
        raise ValueError("a natural key needs at least one column")
    salted = source.withColumn(SALT, null_key_salt(source, keys))
    fresh = salted.join(target_keys(target, keys), on=[*keys, SALT], how="left_anti")
    return fresh.select(*[col(c) for c in source.columns])


def unmatched_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct complete natural keys of the source that the target lacks.

    Only key columns are shuffled, each side once and after its copies collapsed map-side.
    """
    wanted, held = [df.select(*[col(k) for k in keys]).where(key_complete(keys)).distinct() for df in (source, target)]
    return wanted.join(held, on=list(keys), how="left_anti")


def rows_with_keys(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose natural key is among the ``listed`` keys, which were taken from ``df``.

    Each listed key marks one bit, and the marks are broadcast.  Rows without a mark
    are dropped where they are read; only the others meet the keys themselves, so a
    few keys out of a large table don't shuffle that table.
    """
    place = F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(1 << MARK_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    places = listed.select(word.alias("__word"), bit.alias("__bit"))
    marks = places.groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__marks"))
    marked = df.join(F.broadcast(marks), on=(word == F.col("__word")) & (F.getbit("__marks", bit) == 1), how="left_semi")
    return marked.join(listed, on=list(keys), how="left_semi").select(*[col(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Per complete natural key, the distinct rows with the greatest ``order_column``.

    Rows with a NULL key part are all kept as they are.  Ties at the greatest
    value keep every distinct row, so a later merge can reject them.  The
    greatest value per key comes from an aggregation (combined map-side); the
    rows are then matched on (key, value), which spreads a key with many rows
    over many partitions.
    """
    complete = df.where(key_complete(keys))
    latest = complete.groupBy(*[col(k) for k in keys]).agg(F.max(col(order_column)).alias(order_column))
    kept = complete.join(latest, on=[*keys, order_column], how="left_semi").distinct()
    kept = kept.select(*[col(c) for c in df.columns])
    return kept.unionByName(null_key_rows(df, keys))


def first_per_key(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]) -> DataFrame:
    """Per complete natural key, one row with the least ``order_columns`` (compared in order).

    Rows with a NULL key part are all kept.  Uses ``min_by`` on a struct of the
    row, an aggregate that combines map-side, so no key's rows are gathered
    into one task.  Among exact ties any one row is kept.
    """
    complete = df.where(key_complete(keys))
    row = F.struct(*[col(c) for c in df.columns])
    order = F.struct(*[col(c) for c in order_columns])
    firsts = complete.groupBy(*[col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.min_by(row, order).alias("__row"))
    picked = firsts.select("__row.*")
    return picked.unionByName(null_key_rows(df, keys))
