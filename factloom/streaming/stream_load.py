"""Incremental loads and merges fed by Structured Streaming.

* :func:`start_stream_append` keeps exactly one row per natural key that the
  starting target lacks: the one with the least ordering values.  Rows arrive late
  and out of order, so a micro-batch may bring a row that precedes the one already
  loaded for its key; it then replaces it.  The starting target's keys are saved
  once, next to the stream's checkpoint, and its rows are never replaced.  Rows
  with a NULL key part are all loaded, once each.  The result depends neither on
  micro-batch boundaries nor on restarts.
* :func:`start_stream_merge` reduces each micro-batch to the latest copy per key
  and merges it into the target.

The common micro-batch is a plain append; only when a late row supersedes a loaded one
are rows rewritten: the partitions concerned, or all of an unpartitioned target.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factloom.functions.keys import with_surrogate_key
from factloom.operators.records import first_per_key, key_complete, key_incomplete, latest_per_key, new_records, target_keys
from factloom.plans.loads import LoadSpec, merge_table
from factloom.sources.tables import (
    align_to_table,
    finish_rewrite,
    in_partitions,
    partition_columns,
    qualified,
    read_table,
    replace_rows,
    rewrite_partitions,
    staging,
)
from factloom.streaming.ledger import BatchLedger

log = logging.getLogger("factloom.streaming")

Prepare = Callable[[DataFrame], DataFrame]


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table, a single file or a folder of files, with the schema stored in it."""
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if [file.rpartition("/")[2] for file in table.inputFiles()] == [name]:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class FirstRowPerKey:
    """``foreachBatch`` function keeping the first row of each new key in the target."""

    def __init__(self, spec: LoadSpec, prepare: Prepare, order_columns: Sequence[str], checkpoint: str):
        self.spec = spec
        self.prepare = prepare
        self.order_columns = tuple(order_columns)
        self.frozen_path = f"{checkpoint.rstrip('/')}/frozen_keys"
        self.ledger_path = f"{checkpoint.rstrip('/')}/ledger"

    def freeze_target_keys(self, spark: SparkSession) -> None:
        """Save the starting target's keys once; later starts reuse them."""
        try:
            spark.read.parquet(self.frozen_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            keys = target_keys(read_table(spark, self.spec.target), self.spec.natural_key).select(*self.spec.natural_key)
            keys.write.mode("errorifexists").parquet(self.frozen_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, spec, keys = batch.sparkSession, self.spec, list(self.spec.natural_key)
        finish_rewrite(spark, spec.target)
        spark.catalog.refreshTable(spec.target)
        target = read_table(spark, spec.target)
        before = target.count()
        ledger = BatchLedger(spark, self.ledger_path)
        if ledger.wrote(batch_id, before):
            log.info("micro-batch %d of %s already written; skipped", batch_id, spec.target)
            return
        rows = new_records(self.prepare(batch), spark.read.parquet(self.frozen_path), keys)
        rows = align_to_table(with_surrogate_key(rows, spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length), target)
        with staging(spark) as area:
            staged = area.read(area.write(rows, "batch"))
            first = area.read(area.write(first_per_key(staged.where(key_complete(keys)), keys, self.order_columns), "first"))
            order = F.struct(*self.order_columns)
            loaded = target.join(first.select(*keys), on=keys, how="left_semi").select(*keys, order.alias("__loaded"))
            compared = first.join(loaded, on=keys, how="left")
            earlier = compared.where(order < F.col("__loaded"))
            added = compared.where(F.col("__loaded").isNull()).unionByName(earlier).select(*target.columns)
            added = area.read(area.write(added.unionByName(staged.where(key_incomplete(keys))), "added"))
            replaced = area.read(area.write(earlier.select(*keys), "replaced"))
            n_added, n_replaced = added.count(), replaced.count()
            ledger.record(batch_id, before, before + n_added - n_replaced)
            parts = partition_columns(spark, spec.target)
            if n_replaced and parts:
                places = target.join(replaced, on=keys, how="left_semi").select(*parts).union(added.select(*parts))
                places = [r.asDict() for r in places.select(*[F.col(c).cast("string") for c in parts]).distinct().collect()]
                kept = target.where(in_partitions(places)).join(replaced, on=keys, how="left_anti")
                rewrite_partitions(kept.select(*target.columns).unionByName(added), spec.target, places)
            elif n_replaced:
                replace_rows(target.join(replaced, on=keys, how="left_anti").select(*target.columns).unionByName(added), spec.target)
            elif n_added:
                added.write.insertInto(qualified(spec.target))
        log.info("micro-batch %d of %s: %d rows added, %d replaced", batch_id, spec.target, n_added - n_replaced, n_replaced)


class MergeLatest:
    """``foreachBatch`` function: merge each micro-batch's latest copy per key into the target."""

    def __init__(self, spec: LoadSpec, prepare: Prepare, order_column: str, ledger_path: str, null_safe: bool = False):
        self.spec = spec
        self.prepare = prepare
        self.order_column = order_column
        self.ledger_path = ledger_path
        self.null_safe = null_safe

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = BatchLedger(spark, self.ledger_path)
        before = read_table(spark, self.spec.target).count()
        if ledger.wrote(batch_id, before):
            return
        rows = latest_per_key(self.prepare(batch), self.spec.natural_key, self.order_column)
        rows = with_surrogate_key(rows, self.spec.surrogate_columns, self.spec.surrogate_key, self.spec.surrogate_length)
        # Noted before the merged rows are put in place, so that a replay after them is recognised.
        noted = lambda after: ledger.record(batch_id, before, after)
        merge_table(spark, rows, self.spec.target, self.spec.natural_key, self.spec.excluded, self.null_safe, noted)


def _start(stream: DataFrame, fn, checkpoint_location: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/progress")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_stream_append(
    stream: DataFrame,
    prepare: Prepare,
    spec: LoadSpec,
    order_columns: Sequence[str],
    checkpoint_location: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the streaming incremental load; the target table must exist."""
    fn = FirstRowPerKey(spec, prepare, order_columns, checkpoint_location)
    fn.freeze_target_keys(stream.sparkSession)
    return _start(stream, fn, checkpoint_location, trigger, name)


def start_stream_merge(
    stream: DataFrame,
    prepare: Prepare,
    spec: LoadSpec,
    order_column: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    null_safe: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start the streaming merge; the target table must exist."""
    ledger = f"{checkpoint_location.rstrip('/')}/ledger"
    return _start(stream, MergeLatest(spec, prepare, order_column, ledger, null_safe), checkpoint_location, trigger, name)
