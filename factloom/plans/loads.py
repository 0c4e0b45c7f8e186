"""Load templates: full load, incremental load and merge (upsert) load.

Every load is one function from an extracted batch to a written table.  Row
counts are collected with :class:`pyspark.sql.Observation` while the data is
written, so counting adds no Spark job; only an incremental batch is counted first,
as its size decides how it is loaded.  Rows are staged under the shared
checkpoint folder before they are appended or merged, and a replaced target keeps
its old contents until the new table is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import DEFAULT_KEY_LENGTH, with_surrogate_key
from factloom.operators.merge import align_source, check_merge_cardinality, inserted_rows, keys_in_batch, merge_result, rows_after_update, update_moves
from factloom.operators.records import key_complete, key_incomplete, new_records, null_key_rows, rows_with_keys, unmatched_keys
from factloom.identifiers import col
from factloom.sources.tables import (
    Staging,
    align_to_table,
    check_known_columns,
    finish_rewrite,
    in_partitions,
    overwrite_table,
    partition_columns,
    qualified,
    read_table,
    replace_rows,
    rewrite_partitions,
    staging,
)

log = logging.getLogger("factloom.loads")

# Audit columns the load templates insert but never compare or update.
AUDIT_COLUMNS = ("tbl_crt_dttm", "tbl_updt_dttm")
# Incremental loads stage batches of up to this many rows whole.
STAGED_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class LoadSpec:
    """What a load writes: target table, natural key, surrogate key and audit columns.

    The surrogate key is made from ``surrogate_columns``, by default the natural key.
    """

    target: str
    natural_key: tuple[str, ...]
    surrogate_key: str
    surrogate_length: int | None = DEFAULT_KEY_LENGTH
    excluded: tuple[str, ...] = AUDIT_COLUMNS
    table_format: str | None = None
    surrogate_columns: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    comment: str | None = None

    def __post_init__(self):
        if not self.natural_key:
            raise ValueError("a load needs a natural key")
        object.__setattr__(self, "natural_key", tuple(self.natural_key))
        object.__setattr__(self, "excluded", tuple(self.excluded))
        object.__setattr__(self, "surrogate_columns", tuple(self.surrogate_columns) or self.natural_key)


@dataclass
class LoadResult:
    """Outcome of one load run."""

    target: str
    mode: str
    extracted_rows: int
    written_rows: int
    skipped: bool = False
    details: dict = field(default_factory=dict)


def observed_rows(obs: Observation) -> int:
    """The rows that :func:`observed` counted; call it after the action."""
    return int(obs.get.get("rows", 0) or 0)


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df``, and an observation that counts its rows during the next action on it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def full_load(spark: SparkSession, batch: DataFrame, spec: LoadSpec) -> LoadResult:
    """Key every extracted row and replace the target's rows and schema with them.

    Creates the target when it is missing; an empty batch leaves an empty table.
    """
    keyed = with_surrogate_key(batch, spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length)
    keyed, obs = observed(keyed, "full_load")
    overwrite_table(keyed, spec.target, spec.table_format, spec.partitioned_by, spec.comment)
    n = observed_rows(obs)
    log.info("full load of %s wrote %d rows", spec.target, n)
    return LoadResult(spec.target, "full", n, n)


def incremental_rows(batch: DataFrame, target: DataFrame, spec: LoadSpec) -> tuple[DataFrame, Observation]:
    """The batch rows whose natural key the target lacks, keyed and shaped like the target.

    The anti join runs before the surrogate key, so only new rows are hashed, and meets
    only those target keys that the batch has too: with a small batch the target is read
    but not shuffled.  Returns the rows and an observation counting the extracted rows.
    """
    counted, extracted = observed(batch, "extracted")
    fresh = new_records(counted, keys_in_batch(target, batch, spec.natural_key), spec.natural_key)
    keyed = with_surrogate_key(fresh, spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length)
    return align_to_table(keyed, target), extracted


def _rows_of_new_keys(area: Staging, batch: DataFrame, target: DataFrame, spec: LoadSpec) -> DataFrame:
    """As :func:`incremental_rows`, for a large batch: finds the new keys first, then reads only their rows from it."""
    keys = spec.natural_key
    listed = area.read(area.write(unmatched_keys(batch, target, keys), "new_keys"))
    fresh = rows_with_keys(batch, listed, keys).unionByName(null_key_rows(batch, keys))
    return align_to_table(with_surrogate_key(fresh, spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length), target)


def incremental_load(spark: SparkSession, batch: DataFrame, spec: LoadSpec, staged_batch_rows: int = STAGED_BATCH_ROWS) -> LoadResult:
    """Append the batch rows whose natural key is not yet in the target.

    Rows with a NULL key part never match and are appended on every run.  Rows
    whose key the target already holds are ignored, even when their values
    differ.  The target must exist, and every batch column must exist in it;
    otherwise nothing is written.  When no row is new the target is not
    written at all.

    A batch of up to ``staged_batch_rows`` rows is staged, and its keys may be broadcast.
    A larger one, such as a whole extract of which little is new, is neither stored nor
    shuffled: it is read once for its keys and once more for the rows to append.
    """
    target = _open_target(spark, spec.target)
    check_known_columns(batch, target)
    with staging(spark) as area:
        n_extracted = batch.count()
        if n_extracted > staged_batch_rows:
            rows = _rows_of_new_keys(area, batch, target, spec)
        else:
            # Read from storage, the batch is the same in both joins, and Spark knows its size.
            rows, _ = incremental_rows(area.read(area.write(batch, "batch")), target, spec)
        rows, appended = observed(rows, "appended")
        staged = area.write(rows, "increment")
        n_new = observed_rows(appended)
        if n_new == 0:
            log.info("incremental load of %s: %d rows extracted, nothing new", spec.target, n_extracted)
            return LoadResult(spec.target, "incremental", n_extracted, 0, skipped=True)
        area.read(staged).write.insertInto(qualified(spec.target), overwrite=False)
    log.info("incremental load of %s: %d rows extracted, %d appended", spec.target, n_extracted, n_new)
    return LoadResult(spec.target, "incremental", n_extracted, n_new)


def _open_target(spark: SparkSession, name: str) -> DataFrame:
    finish_rewrite(spark, name)
    return read_table(spark, name)


def merge_table(
    spark: SparkSession,
    batch: DataFrame,
    target_name: str,
    keys: Sequence[str],
    excluded: Sequence[str] = AUDIT_COLUMNS,
    null_safe: bool = False,
    before_swap: Callable[[int], None] | None = None,
) -> LoadResult:
    """Upsert a batch into an existing table (type-1 slowly changing dimension).

    See :mod:`factloom.operators.merge` for the rules.  The batch is staged
    first; a batch column missing from the target, or a target key matched by
    several batch rows, fails the merge before the target is touched.  The target
    keeps its format, partitioning, comment and properties.  Of a partitioned table
    only the partitions that hold changed rows are written, and none if nothing
    changes; any other table is written beside the target and then takes its name.
    Either way a failure leaves the target as it was, or is completed by the next
    load.  ``before_swap`` gets the target's future row count just before the change
    is put in place.
    """
    target = _open_target(spark, target_name)
    aligned = align_source(batch, target)
    with staging(spark) as area:
        aligned, extracted = observed(aligned, "merge_source")
        source = area.read(area.write(aligned, "merge_source"))
        check_merge_cardinality(target, source, keys)
        if partition_columns(spark, target_name):
            result = _merge_partitions(spark, area, target, source, target_name, keys, excluded, null_safe, before_swap)
        else:
            merged, after = observed(merge_result(target, source, keys, excluded, null_safe), "merge_result")
            replace_rows(merged, target_name, lambda: before_swap(observed_rows(after)) if before_swap else None)
            result = LoadResult(target_name, "merge", 0, observed_rows(after))
    result.extracted_rows = observed_rows(extracted)
    log.info("merge into %s: %d source rows, %d rows after", target_name, result.extracted_rows, result.written_rows)
    return result


def _merge_partitions(
    spark: SparkSession,
    area: Staging,
    target: DataFrame,
    source: DataFrame,
    target_name: str,
    keys: Sequence[str],
    excluded: Sequence[str],
    null_safe: bool,
    before_swap: Callable[[int], None] | None,
) -> LoadResult:
    """Merge into a partitioned table by rewriting the partitions that gain, change or lose a row.

    ``details["partitions"]`` lists them with the rows inserted and updated in each;
    like the catalog's own list of partitions, it is held on the driver.
    """
    parts = partition_columns(spark, target_name)
    moves = area.read(area.write(update_moves(target, source, keys, parts, excluded, null_safe), "moves"))
    inserted = area.read(area.write(inserted_rows(target, source, keys), "inserted"))

    def counted(rows: DataFrame, prefix: str, inserts: int, updates: int) -> DataFrame:
        places = [col(f"{prefix}{c}").cast("string").alias(c) for c in parts]
        return rows.groupBy(*places).agg((F.count("*") * inserts).alias("inserted"), (F.count("*") * updates).alias("updated"))

    changes = counted(moves, "new_", 0, 1).union(counted(moves, "old_", 0, 0)).union(counted(inserted, "", 1, 0))
    touched = [r.asDict() for r in changes.groupBy(*[col(c) for c in parts]).agg(F.sum("inserted").alias("__inserted"), F.sum("updated").alias("__updated")).collect()]
    places = [{c: t[c] for c in parts} for t in touched]
    details = {"partitions": [(place, t["__inserted"], t["__updated"]) for place, t in zip(places, touched, strict=True)]}
    n_after = target.count() + sum(t["__inserted"] for t in touched)
    if touched:
        changed = source.join(moves.select(*[col(k) for k in keys]), on=list(keys), how="left_semi").select(source.columns)
        rows = rows_after_update(target.where(in_partitions(places)), changed, keys, excluded, null_safe).unionByName(inserted)
        rewrite_partitions(rows, target_name, places, lambda: before_swap(n_after) if before_swap else None)
    return LoadResult(target_name, "merge", 0, n_after, skipped=not touched, details=details)


def merge_load(spark: SparkSession, batch: DataFrame, spec: LoadSpec, null_safe: bool = False) -> LoadResult:
    """Key the batch (unless it already carries the surrogate key) and merge it into the target."""
    if spec.surrogate_key.lower() not in {c.lower() for c in batch.columns}:
        batch = with_surrogate_key(batch, spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length)
    return merge_table(spark, batch, spec.target, spec.natural_key, spec.excluded, null_safe)


__all__ = [
    "AUDIT_COLUMNS",
    "LoadResult",
    "LoadSpec",
    "full_load",
    "incremental_load",
    "incremental_rows",
    "merge_load",
    "merge_table",
    "key_complete",
    "key_incomplete",
]
