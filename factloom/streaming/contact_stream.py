"""The contact fact loaded from the contact extract read as a stream.

Each micro-batch of ``service_contacts`` rows is joined to the (static) queue
list, reduced to the earliest-extracted copy of each new contact, and appended
to the contact fact.  A restart resumes from the saved progress.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.common import new_workspace, run_in
from factloom.plans.contact_fact import CONTACT_FACT_FULL_LOAD_REFERENCE_SQL, FIRST_LOAD_CUTOFF, contact_fact_spec, contact_rows
from factloom.sources.tables import checkpoint_root
from factloom.streaming.stream_load import read_table_stream, start_stream_append, start_stream_merge

ORDER = ("tbl_crt_dttm",)


def _setup(spark: SparkSession, source_dir: str) -> tuple[str, str, str]:
    workspace = new_workspace(spark, "contact_stream")
    target = f"{workspace}.contact_fact"
    run_in(spark, workspace, "contact_fact_full_load", source_dir=source_dir, target=target, until=FIRST_LOAD_CUTOFF)
    checkpoint = f"{checkpoint_root(spark)}/factloom_streams/{workspace}-{uuid.uuid4().hex[:8]}"
    return workspace, target, checkpoint


def _prepare(queues_path: str):
    """Micro-batch extract; the queue list is read anew for every micro-batch."""

    def prepare(batch: DataFrame) -> DataFrame:
        return contact_rows(batch.sparkSession, batch, batch.sparkSession.read.parquet(queues_path))

    return prepare


def run_contact_stream_append(
    spark: SparkSession, contacts_path: str, queues_path: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
) -> None:
    """Run the streaming contact load until the table is exhausted, or stop it after some batches."""
    stream = read_table_stream(spark, contacts_path, max_files_per_trigger)
    spec = contact_fact_spec(target)
    if stop_after_batches is None:
        start_stream_append(stream, _prepare(queues_path), spec, ORDER, checkpoint).awaitTermination()
        return
    query = start_stream_append(stream, _prepare(queues_path), spec, ORDER, checkpoint, trigger={"processingTime": "0 seconds"})
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
            time.sleep(0.2)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def contact_fact_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the contact extract into the 2025 contact fact, keeping the first copy of each new key."""
    _, target, checkpoint = _setup(spark, source_dir)
    run_contact_stream_append(spark, f"{source_dir}/service_contacts.parquet", f"{source_dir}/service_queues.parquet", target, checkpoint)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def contact_fact_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each micro-batch's latest copy per contact into the 2025 contact fact."""
    _, target, checkpoint = _setup(spark, source_dir)
    stream = read_table_stream(spark, f"{source_dir}/service_contacts.parquet")
    start_stream_merge(stream, _prepare(f"{source_dir}/service_queues.parquet"), contact_fact_spec(target), "tbl_crt_dttm", checkpoint).awaitTermination()
    spark.catalog.refreshTable(target)
    return spark.table(target)


def contact_fact_stream_restart(spark: SparkSession, source_dir: str, contacts_path: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Stop the streaming contact load after its first micro-batch, then restart it to the end."""
    _, target, checkpoint = _setup(spark, source_dir)
    contacts_path = contacts_path or f"{source_dir}/service_contacts.parquet"
    for stop_after_batches in (1, None):
        run_contact_stream_append(spark, contacts_path, f"{source_dir}/service_queues.parquet", target, checkpoint, files_per_batch, stop_after_batches)
    spark.catalog.refreshTable(target)
    return spark.table(target)


# Exact when no two different copies of a key share the least extraction time;
# with such ties the load may keep any one of them.
CONTACT_FACT_STREAM_LOAD_REFERENCE_SQL = """
WITH e AS ({fact}),
t0 AS (SELECT * FROM e WHERE tbl_crt_dttm < TIMESTAMP '{cutoff}'),
rest AS (SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM t0 WHERE t0.protocol_no = e.protocol_no AND t0.channel_code = e.channel_code)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY protocol_no, channel_code ORDER BY tbl_crt_dttm) AS rn
           FROM rest WHERE protocol_no IS NOT NULL AND channel_code IS NOT NULL)
SELECT * FROM t0
UNION ALL SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL SELECT * FROM rest WHERE protocol_no IS NULL OR channel_code IS NULL
""".format(fact=CONTACT_FACT_FULL_LOAD_REFERENCE_SQL, cutoff=FIRST_LOAD_CUTOFF)
CONTACT_FACT_STREAM_RESTART_REFERENCE_SQL = CONTACT_FACT_STREAM_LOAD_REFERENCE_SQL
