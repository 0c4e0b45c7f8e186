"""The survey fact loaded from survey answers read as a stream.

For each contact not answered in the starting target, the fact keeps exactly one
answer: the one with the least ``answered_at`` (ties: least ``answer_id``), however
late it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.common import new_workspace, run_in
from factloom.plans.survey_fact import FACT_REFERENCE_SQL, FIRST_LOAD_CUTOFF, survey_fact_spec, survey_rows
from factloom.sources.tables import checkpoint_root
from factloom.streaming.stream_load import read_table_stream, start_stream_append

ORDER = ("answered_at", "answer_id")


def start_survey_stream(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming survey load; the target table must exist."""
    return start_stream_append(stream, lambda batch: survey_rows(batch.sparkSession, batch), survey_fact_spec(target), ORDER, checkpoint, trigger)


def survey_fact_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream survey answers into the 2025 survey fact, keeping the first answer per contact."""
    workspace = new_workspace(spark, "survey_stream")
    target = f"{workspace}.survey_fact"
    run_in(spark, workspace, "survey_fact_full_load", source_dir=source_dir, target=target, until=FIRST_LOAD_CUTOFF)
    checkpoint = f"{checkpoint_root(spark)}/factloom_streams/{workspace}-{uuid.uuid4().hex[:8]}"
    start_survey_stream(read_table_stream(spark, f"{source_dir}/survey_answers.parquet"), target, checkpoint).awaitTermination()
    spark.catalog.refreshTable(target)
    return spark.table(target)


SURVEY_FACT_STREAM_LOAD_REFERENCE_SQL = f"""
WITH e AS (SELECT * FROM ({FACT_REFERENCE_SQL})),
t0 AS (SELECT * FROM e WHERE tbl_crt_dttm < TIMESTAMP '{FIRST_LOAD_CUTOFF}'),
rest AS (SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM t0 WHERE t0.protocol_no = e.protocol_no AND t0.channel_code = e.channel_code)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY protocol_no, channel_code ORDER BY answered_at, answer_id) AS rn
           FROM rest WHERE protocol_no IS NOT NULL AND channel_code IS NOT NULL)
SELECT * FROM t0
UNION ALL SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL SELECT * FROM rest WHERE protocol_no IS NULL OR channel_code IS NULL
"""
