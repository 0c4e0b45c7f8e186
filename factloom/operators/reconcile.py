"""Comparing two tables without sending their rows anywhere.

Each table is summed up per range (a month, say) by its row count and the sum of its row
hashes, which depend neither on order nor on partitioning.  Only ranges whose sums
differ are read again, row by row.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.identifiers import col
from factloom.sources.tables import in_partitions


def range_digests(rows: DataFrame, range_column: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``range_column``: ``row_count`` and ``digest``, the sum of the hashes over ``columns``.

    Rows that repeat count each time.  NULL differs from every value, also where it only
    changes places with one.
    """
    # Hashes skip NULLs, also those inside arrays and structs, so both are spelled out.
    nested = {f.name for f in rows.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType))}
    values = [F.to_json(col(c), {"ignoreNullFields": "false"}) if c in nested else col(c) for c in columns]
    digest = F.sum(F.xxhash64(*values, *[col(c).isNull() for c in columns]).cast("decimal(38,0)"))
    return rows.groupBy(col(range_column)).agg(F.count(F.lit(1)).alias("row_count"), digest.alias("digest"))


def differing_ranges(left: DataFrame, right: DataFrame, range_column: str, columns: Sequence[str]) -> list[dict[str, str | None]]:
    """The ranges, as text, whose rows differ between the tables or that only one of them has."""
    sides = [range_digests(side, range_column, columns).select(col(range_column).cast("string").alias(range_column), F.struct("row_count", "digest").alias("sums")) for side in (left, right)]
    joined = sides[0].alias("l").join(sides[1].alias("r"), col(range_column, "l").eqNullSafe(col(range_column, "r")), "full")
    found = joined.where(~F.col("l.sums").eqNullSafe(F.col("r.sums")))
    return [{range_column: r[0]} for r in found.select(F.coalesce(col(range_column, "l"), col(range_column, "r"))).collect()]


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], range_column: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Keys whose rows differ between ``source`` and ``target``, compared over the target's columns but the ``ignored``.

    Columns: the keys, ``difference`` (``missing`` from the target, ``extra`` in it, or
    ``changed``) and ``changed_columns``, those whose sets of values differ (all that have
    a value where the key is missing or extra).  Of both tables only ranges with
    differences are read in full; there may be as many as the target has partitions.
    """
    skipped = {c.lower() for c in ignored}
    columns = [c for c in target.columns if c.lower() not in skipped]
    compared = [c for c in columns if c not in keys]
    source = source.select(*[col(c).cast(target.schema[c].dataType).alias(c) for c in columns])
    target = target.select(*[col(c) for c in columns])
    touched = in_partitions(differing_ranges(source, target, range_column, columns))
    marked = source.where(touched).withColumn("__copies", F.lit(1)).union(target.where(touched).withColumn("__copies", F.lit(-1)))
    unlike = marked.groupBy(*[col(c) for c in columns]).agg(F.sum("__copies").alias("__copies")).where("__copies != 0")

    def values(name: str, sign: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.expr(f"__copies {sign} 0"), F.struct(col(name)))))

    differs = [F.when(~values(c, ">").eqNullSafe(values(c, "<")), F.lit(c)) for c in compared]
    both = functools.reduce(lambda a, b: a & b, [F.max(F.expr(f"__copies {sign} 0")) for sign in "><"])
    kind = F.when(both, "changed").when(F.max("__copies") > 0, "missing").otherwise("extra")
    return unlike.groupBy(*[col(k) for k in keys]).agg(kind.alias("difference"), F.array_compact(F.array(*differs)).alias("changed_columns"))
