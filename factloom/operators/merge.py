"""Upsert (type-1 merge) of a source batch into a target table, as DataFrame plans.

Semantics, matching a two-clause ``MERGE`` with a conditional update:

* a target row and a source row match when every natural-key part is non-NULL
  and equal (plain ``=``); a NULL part never matches;
* tracked columns are the source columns that are neither key nor excluded;
* a matched target row is updated when some tracked column differs with both
  values non-NULL (``t.c != s.c`` is TRUE); with ``null_safe=True`` a change
  between NULL and a value also counts.  An update copies every tracked
  column from the source, NULLs included; key and excluded columns keep the
  target's values;
* unmatched source rows are inserted whole; columns only the target has are
  NULL; unmatched target rows stay; nothing is deleted;
* a matched key with two or more source rows is an error.

Plan shape: the target is read once and left-joined to the source's complete
keys (Spark broadcasts the source when its measured size is small, so the
target is not shuffled at all); target rows with a NULL key part carry a hash
salt so they spread over partitions instead of meeting in one.  Inserts come
from an anti join of the source against the target's distinct keys only.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.identifiers import col
from factloom.operators.records import SALT, key_complete, new_records, null_key_salt, zero_salt
from factloom.sources.tables import Staging

TARGET = "t"
SOURCE = "s"

# Row categories reported by merge_change_counts, in report order.
CHANGE_CATEGORIES = ("inserted", "updated", "null_only", "unchanged", "target_only", "after")


class MergeError(ValueError):
    """The merge cannot run with these inputs; the target was not touched."""


class MergeCardinalityError(MergeError):
    """Several source rows match the same target key."""


def _lower(names: Sequence[str]) -> set[str]:
    return {n.lower() for n in names}


def tracked_columns(source_columns: Sequence[str], keys: Sequence[str], excluded: Sequence[str] = ()) -> list[str]:
    """Source columns compared and updated by the merge: neither key nor excluded."""
    skip = _lower(keys) | _lower(excluded)
    return [c for c in source_columns if c.lower() not in skip]


def align_source(source: DataFrame, target: DataFrame) -> DataFrame:
    """Match source columns to the target's by name (ignoring case) and cast them to its types.

    A source column that the target lacks is an error: the merge never widens
    the target's schema.
    """
    by_name = {f.name.lower(): f for f in target.schema.fields}
    missing = [c for c in source.columns if c.lower() not in by_name]
    if missing:
        raise MergeError(f"source columns missing from the target: {missing}")
    return source.select(
        *[col(c).cast(by_name[c.lower()].dataType).alias(by_name[c.lower()].name) for c in source.columns]
    )


def _check_comparable(df: DataFrame, tracked: Sequence[str]) -> None:
    types = {f.name.lower(): f.dataType for f in df.schema.fields}

    def has_map(dt: T.DataType) -> bool:
        if isinstance(dt, T.MapType):
            return True
        if isinstance(dt, T.ArrayType):
            return has_map(dt.elementType)
        if isinstance(dt, T.StructType):
            return any(has_map(f.dataType) for f in dt.fields)
        return False

    bad = [c for c in tracked if has_map(types[c.lower()])]
    if bad:
        raise MergeError(f"map columns cannot be compared; list them as excluded: {bad}")


def change_test(tracked: Sequence[str], null_safe: bool = False) -> Column:
    """Whether a matched pair (aliases ``t`` and ``s``) differs in a tracked column.

    Without ``null_safe`` a NULL on either side never counts as a change; with
    it, NULL and a value differ and two NULLs are equal.  Arrays and structs
    compare element by element, NULL elements as values.
    """
    if not tracked:
        return F.lit(False)
    if null_safe:
        tests = [~col(c, TARGET).eqNullSafe(col(c, SOURCE)) for c in tracked]
    else:
        tests = [F.coalesce(col(c, TARGET) != col(c, SOURCE), F.lit(False)) for c in tracked]
    return functools.reduce(lambda a, b: a | b, tests)


def _key_match(keys: Sequence[str], salted: bool = False) -> Column:
    parts = [col(k, TARGET) == col(k, SOURCE) for k in keys]
    if salted:
        parts.append(col(SALT, TARGET) == col(SALT, SOURCE))
    return functools.reduce(lambda a, b: a & b, parts)


def _prepare(target: DataFrame, source: DataFrame, keys: Sequence[str], excluded: Sequence[str]):
    if not keys:
        raise MergeError("a merge needs at least one key column")
    source = align_source(source, target)
    canonical = {c.lower(): c for c in target.columns}
    for k in keys:
        if k.lower() not in canonical or k.lower() not in _lower(source.columns):
            raise MergeError(f"key column {k!r} must be in both source and target")
    keys = [canonical[k.lower()] for k in keys]
    tracked = tracked_columns(source.columns, keys, excluded)
    _check_comparable(source, tracked)
    return source, list(keys), tracked


def _matched_pairs(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join target and source rows on complete keys.

    For ``left`` every target row is kept, NULL-key rows included (salted);
    for ``inner`` and ``full_outer`` only complete keys take part.
    """
    s = source.where(key_complete(keys))
    if how == "left":
        t = target.withColumn(SALT, null_key_salt(target, keys)).alias(TARGET)
        s = s.withColumn(SALT, zero_salt(keys)).alias(SOURCE)
        return t.join(s, on=_key_match(keys, salted=True), how=how)
    t = target.where(key_complete(keys)).alias(TARGET)
    return t.join(s.alias(SOURCE), on=_key_match(keys), how=how)


def _updated_projection(target: DataFrame, tracked: Sequence[str], null_safe: bool, matched: Column) -> list[Column]:
    update = matched & change_test(tracked, null_safe)
    tracked_lower = _lower(tracked)
    out = []
    for c in target.columns:
        if c.lower() in tracked_lower:
            out.append(F.when(update, col(c, SOURCE)).otherwise(col(c, TARGET)).alias(c))
        else:
            out.append(col(c, TARGET).alias(c))
    return out


def _as_target_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    present = {c.lower(): c for c in rows.columns}
    return rows.select(
        *[
            (col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.schema.fields
        ]
    )


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows the merge inserts: no target row has their key (NULL key parts included)."""
    return new_records(source, keys_in_batch(target, source, keys), keys)


def keys_in_batch(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Complete keys of the target that the batch has too; a small batch is broadcast and the target not shuffled."""
    held = target.select(*[col(k) for k in keys]).where(key_complete(keys))
    return held.join(source.select(*[col(k) for k in keys]).where(key_complete(keys)), on=list(keys), how="left_semi")


def merge_update(
    target: DataFrame, source: DataFrame, keys: Sequence[str], excluded: Sequence[str] = (), null_safe: bool = False
) -> DataFrame:
    """Matched target rows as they stand after the conditional update (one per target row)."""
    source, keys, tracked = _prepare(target, source, keys, excluded)
    pairs = _matched_pairs(target, source, keys, "inner")
    return pairs.select(*_updated_projection(target, tracked, null_safe, F.lit(True)))


def merge_result(
    target: DataFrame, source: DataFrame, keys: Sequence[str], excluded: Sequence[str] = (), null_safe: bool = False
) -> DataFrame:
    """The whole target after the merge, in the target's schema.

    Call :func:`check_merge_cardinality` first: a matched key with several
    source rows would otherwise multiply target rows.
    """
    return rows_after_update(target, source, keys, excluded, null_safe).unionByName(inserted_rows(target, source, keys))


def rows_after_update(
    target: DataFrame, source: DataFrame, keys: Sequence[str], excluded: Sequence[str] = (), null_safe: bool = False
) -> DataFrame:
    """All target rows, matched or not, as they stand after the conditional update."""
    source, keys, tracked = _prepare(target, source, keys, excluded)
    pairs = _matched_pairs(target, source, keys, "left")
    matched = col(keys[0], SOURCE).isNotNull()
    return pairs.select(*_updated_projection(target, tracked, null_safe, matched))


def inserted_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the merge adds, in the target's schema."""
    return _as_target_rows(merge_insert(target, align_source(source, target), keys), target)


def update_moves(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str], excluded: Sequence[str] = (), null_safe: bool = False
) -> DataFrame:
    """Target rows that the merge updates: the keys, and ``columns`` before (``old_<c>``) and after (``new_<c>``)."""
    source, keys, tracked = _prepare(target, source, keys, excluded)
    pairs = _matched_pairs(target, source, keys, "inner").where(change_test(tracked, null_safe))
    return pairs.select(
        *[col(k, TARGET).alias(k) for k in keys],
        *[col(c, TARGET).alias(f"old_{c}") for c in columns],
        *[col(c, SOURCE if c.lower() in _lower(tracked) else TARGET).alias(f"new_{c}") for c in columns],
    )


def cardinality_violations(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Complete keys held by the target that two or more source rows carry.

    Columns: the keys, ``source_rows`` (repeats counted), ``distinct_rows``
    (distinct source rows over all columns) and ``target_rows``.  Both counts
    are two-level aggregations, so a key holding a large share of the rows is
    combined map-side instead of landing whole in one task.
    """
    keys = list(keys)
    per_row = source.where(key_complete(keys)).groupBy(*[col(c) for c in source.columns]).count()
    per_key = per_row.groupBy(*[col(k) for k in keys]).agg(
        F.sum("count").alias("source_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_key = per_key.where(F.col("source_rows") >= 2)
    held = target.where(key_complete(keys)).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("target_rows"))
    return per_key.join(held, on=keys, how="inner").select(
        *[col(k) for k in keys], "source_rows", "distinct_rows", "target_rows"
    )


def check_merge_cardinality(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`MergeCardinalityError` when a target key has several source rows.

    All such keys are listed in a table that the error names.
    """
    keys = list(keys)
    repeated = (
        source.where(key_complete(keys))
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    area = Staging(target.sparkSession)
    listed = area.write(keys_in_batch(target, repeated, keys).distinct(), "merge_conflicts")
    if not area.read(listed).isEmpty():
        raise MergeCardinalityError(f"several source rows match one target row; table {listed} lists the keys")
    area.drop_all()


def merge_match(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    target_columns: Sequence[str] = (),
    source_columns: Sequence[str] = (),
) -> DataFrame:
    """Pair target and source rows on the key: ``matched``, ``target_only`` and ``source_only``.

    Columns: the keys (the target's when present, else the source's),
    ``match_kind``, then ``target_<c>`` and ``source_<c>`` for the requested
    columns, NULL for the absent side.  One full outer join; rows with a NULL
    key part are salted on both sides, so they stay unmatched and spread out.
    """
    keys = list(keys)
    present = "__present"
    t = target.withColumn(SALT, null_key_salt(target, keys)).withColumn(present, F.lit(True)).alias(TARGET)
    s = source.withColumn(SALT, null_key_salt(source, keys)).withColumn(present, F.lit(True)).alias(SOURCE)
    pairs = t.join(s, on=_key_match(keys, salted=True), how="full_outer")
    t_present = col(present, TARGET).isNotNull()
    s_present = col(present, SOURCE).isNotNull()
    kind = F.when(t_present & s_present, "matched").when(t_present, "target_only").otherwise("source_only")
    return pairs.select(
        *[F.when(t_present, col(k, TARGET)).otherwise(col(k, SOURCE)).alias(k) for k in keys],
        kind.alias("match_kind"),
        *[col(c, TARGET).alias(f"target_{c}") for c in target_columns],
        *[col(c, SOURCE).alias(f"source_{c}") for c in source_columns],
    )


def changed_pairs(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    excluded: Sequence[str] = (),
    target_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per matched pair with both change tests: ``changed`` and ``changed_null_safe``."""
    source, keys, tracked = _prepare(target, source, keys, excluded)
    pairs = _matched_pairs(target, source, keys, "inner")
    return pairs.select(
        *[col(k, TARGET).alias(k) for k in keys],
        *[col(c, TARGET).alias(f"target_{c}") for c in target_columns],
        change_test(tracked, False).alias("changed"),
        change_test(tracked, True).alias("changed_null_safe"),
    )


def merge_audit_trail(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    excluded: Sequence[str] = (),
    target_columns: Sequence[str] = (),
    source_columns: Sequence[str] = (),
) -> DataFrame:
    """What the merge does with each source row and why: one row per matched pair and per inserted row.

    Columns: the keys, ``action`` (``inserted``, ``updated``, ``null_only`` or
    ``unchanged``), ``changed_columns`` (tracked columns that differ with both
    values non-NULL), ``null_columns`` (those NULL on one side only), then
    ``target_<c>`` and ``source_<c>`` for the requested columns.
    """
    source, keys, tracked = _prepare(target, source, keys, excluded)
    tracked = [c for c in target.columns if c.lower() in _lower(tracked)]

    def named(differs) -> Column:
        return F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in tracked]).cast("array<string>"))

    pairs = _matched_pairs(target, source, keys, "inner").select(
        *[col(k, SOURCE).alias(k) for k in keys],
        named(lambda c: col(c, TARGET) != col(c, SOURCE)).alias("changed_columns"),
        named(lambda c: col(c, TARGET).isNull() != col(c, SOURCE).isNull()).alias("null_columns"),
        *[col(c, TARGET).alias(f"target_{c}") for c in target_columns],
        *[col(c, SOURCE).alias(f"source_{c}") for c in source_columns],
    )
    action = F.when(F.size("changed_columns") > 0, "updated").when(F.size("null_columns") > 0, "null_only").otherwise("unchanged")
    none = F.array().cast("array<string>")
    inserted = merge_insert(target, source, keys).select(
        *[col(k) for k in keys],
        F.lit("inserted").alias("action"),
        none.alias("changed_columns"),
        none.alias("null_columns"),
        *[F.lit(None).cast(target.schema[c].dataType).alias(f"target_{c}") for c in target_columns],
        *[col(c).alias(f"source_{c}") for c in source_columns],
    )
    return pairs.withColumn("action", action).select(inserted.columns).union(inserted)


def merge_change_counts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], excluded: Sequence[str] = ()
) -> DataFrame:
    """What the merge would do, as six (category, row_count) rows.

    ``inserted`` source rows without a match; ``updated`` target rows whose
    change test holds; ``null_only`` matched target rows that differ only by a
    NULL; ``unchanged`` other matched target rows; ``target_only`` target rows
    without a match; ``after`` the target's row count after the merge.
    """
    source, keys, tracked = _prepare(target, source, keys, excluded)
    pairs = _matched_pairs(target, source, keys, "left")
    matched = col(keys[0], SOURCE).isNotNull()
    category = (
        F.when(~matched, "target_only")
        .when(change_test(tracked, False), "updated")
        .when(change_test(tracked, True), "null_only")
        .otherwise("unchanged")
    )
    rows = pairs.select(category.alias("category"))
    rows = rows.unionByName(merge_insert(target, source, keys).select(F.lit("inserted").alias("category")))
    counted = rows.agg(
        *[F.count(F.when(F.col("category") == c, 1)).alias(c) for c in CHANGE_CATEGORIES if c != "after"]
    )
    after = "inserted + updated + null_only + unchanged + target_only"
    pairs_sql = ", ".join(f"'{c}', {c if c != 'after' else after}" for c in CHANGE_CATEGORIES)
    return counted.selectExpr(f"stack({len(CHANGE_CATEGORIES)}, {pairs_sql}) AS (category, row_count)")
