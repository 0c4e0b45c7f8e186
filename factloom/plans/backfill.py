"""Loading a large table slice by slice, so that a stopped load carries on where it was.

The target is partitioned by the slice.  A slice replaces its partition, so one that was
broken off leaves nothing behind when it is repeated, and a progress table names the
slices that are finished, which are not loaded again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.plans.loads import LoadResult, LoadSpec, observed, observed_rows
from factloom.sources.tables import overwrite_partitions, overwrite_table, qualified, table_exists

log = logging.getLogger("factloom.backfill")

PROGRESS_SCHEMA = "run_no int, slice string, written_rows long, recorded_at timestamp_ntz"
# The slice that stands for the start of a run.
STARTED = ""


def _record(spark: SparkSession, table: str, run_no: int, done: str, rows: int) -> None:
    spark.createDataFrame([(run_no, done, rows, dt.datetime.now())], PROGRESS_SCHEMA).coalesce(1).write.insertInto(qualified(table))


def backfill(spark: SparkSession, slices: Mapping[object, DataFrame], spec: LoadSpec, progress_table: str) -> LoadResult:
    """Load the ``slices`` that ``progress_table`` doesn't list yet, in the given order.

    Each slice is a batch with the value that its rows get in ``spec.partitioned_by``, a
    single column.  Separate batches let every slice read only its own part of the source.
    The first run creates the progress table and the target; to load everything anew, drop
    the progress table.  ``details`` has the number of this run and the slices it loaded.
    """
    if len(spec.partitioned_by) != 1:
        raise ValueError("a backfill needs a target partitioned by one column")

    def keyed(value: object) -> DataFrame:
        rows = with_surrogate_key(slices[value], spec.surrogate_columns, spec.surrogate_key, spec.surrogate_length)
        return rows.withColumn(spec.partitioned_by[0], F.lit(value))

    if not slices:
        return LoadResult(spec.target, "backfill", 0, 0, skipped=True)
    if not table_exists(spark, progress_table):
        overwrite_table(keyed(next(iter(slices))).limit(0), spec.target, spec.table_format, spec.partitioned_by, spec.comment)
        overwrite_table(spark.createDataFrame([], PROGRESS_SCHEMA), progress_table)
    progress = spark.table(qualified(progress_table)).collect()
    run_no = max((r["run_no"] for r in progress), default=0) + 1
    finished = {r["slice"] for r in progress}
    _record(spark, progress_table, run_no, STARTED, 0)
    written, loaded = 0, [value for value in slices if str(value) not in finished]
    for value in loaded:
        rows, counted = observed(keyed(value), "slice")
        overwrite_partitions(rows, spec.target)
        _record(spark, progress_table, run_no, str(value), observed_rows(counted))
        written += observed_rows(counted)
        log.info("backfill of %s: slice %s has %d rows", spec.target, value, observed_rows(counted))
    return LoadResult(spec.target, "backfill", written, written, skipped=not loaded, details={"run_no": run_no, "slices": loaded})
