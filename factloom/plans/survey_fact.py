"""Survey fact: satisfaction answers, loaded once per contact.

The natural key is the contact answered about, ``(protocol_no,
channel_code)``, so an incremental load keeps the first answer a contact got
and ignores later ones.  Both audit columns carry the answer time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.operators.records import new_records
from factloom.plans.common import new_workspace, parquet_table, run_in, window
from factloom.plans.jobs import register_job
from factloom.plans.loads import AUDIT_COLUMNS, LoadSpec, full_load, incremental_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import extract, read_source_tables

SURVEY_KEY = ("protocol_no", "channel_code")
SURVEY_SK = "survey_sk"
TIME_COLUMN = "tbl_crt_dttm"
# The survey fact as first loaded holds the answers given before this time.
FIRST_LOAD_CUTOFF = "2026-01-01 00:00:00"

SURVEY_EXTRACT_SQL = """
SELECT answer_id, protocol_no, channel_code, answered_at, nps_score, csat_score, comment, answer_channel,
       answered_at AS tbl_crt_dttm, answered_at AS tbl_updt_dttm
FROM {answers}
"""


def survey_fact_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=SURVEY_KEY, surrogate_key=SURVEY_SK, excluded=AUDIT_COLUMNS)


def survey_rows(spark: SparkSession, answers: DataFrame) -> DataFrame:
    return extract(spark, SURVEY_EXTRACT_SQL, answers=answers)


def _extract_window(spark: SparkSession, params: dict) -> DataFrame:
    t = read_source_tables(spark, ("survey_answers",), params.get("source_dir"), params.get("source_database"))
    return window(survey_rows(spark, t["survey_answers"]), TIME_COLUMN, params)


@register_job("survey_fact_full_load")
def run_survey_full_load(spark: SparkSession, params: dict):
    """Replace the survey fact with the (optionally windowed) answers."""
    return full_load(spark, _extract_window(spark, params), survey_fact_spec(params["target"]))


@register_job("survey_fact_incremental_load")
def run_survey_incremental_load(spark: SparkSession, params: dict):
    """Append answers about contacts the survey fact holds no answer for."""
    return incremental_load(spark, _extract_window(spark, params), survey_fact_spec(params["target"]))


def survey_fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the answers given before 2026, then append answers about contacts not yet answered."""
    workspace = new_workspace(spark, "survey_fact")
    target = f"{workspace}.survey_fact"
    run_in(spark, workspace, "survey_fact_full_load", source_dir=source_dir, target=target, until=FIRST_LOAD_CUTOFF)
    run_in(spark, workspace, "survey_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.table(target)


def survey_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every answer with a surrogate key over (answer_id, answered_at) last."""
    return with_surrogate_key(parquet_table(spark, source_dir, "survey_answers"), ("answer_id", "answered_at"), "answer_sk")


_EXTRACT_REFERENCE = """
SELECT answer_id, protocol_no, channel_code, answered_at, nps_score, csat_score, comment, answer_channel,
       answered_at AS tbl_crt_dttm, answered_at AS tbl_updt_dttm
FROM survey_answers
"""
FACT_REFERENCE_SQL = with_surrogate_key_sql(_EXTRACT_REFERENCE, SURVEY_KEY, SURVEY_SK)
SURVEY_FACT_INCREMENTAL_LOAD_REFERENCE_SQL = f"""
WITH e AS ({FACT_REFERENCE_SQL}),
t0 AS (SELECT * FROM e WHERE tbl_crt_dttm < TIMESTAMP '{FIRST_LOAD_CUTOFF}')
SELECT * FROM t0
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM t0 WHERE t0.protocol_no = e.protocol_no AND t0.channel_code = e.channel_code)
"""
SURVEY_SURROGATE_KEY_REFERENCE_SQL = with_surrogate_key_sql(
    "SELECT * FROM survey_answers", ("answer_id", "answered_at"), "answer_sk"
)


def survey_orphan_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers about contacts that never appear in the contact extract (they still load).

    Keys are compared without surrounding spaces and letter case, which some contacts carry.
    """
    answers = parquet_table(spark, source_dir, "survey_answers")
    contacts = parquet_table(spark, source_dir, "service_contacts")
    clean = {f"clean_{key}": F.upper(F.trim(key)) for key in SURVEY_KEY}
    return new_records(answers.withColumns(clean), contacts.select(*[c.alias(k) for k, c in clean.items()]), list(clean)).select(answers.columns)


SURVEY_ORPHAN_ANSWERS_REFERENCE_SQL = """
SELECT * FROM survey_answers AS a WHERE NOT EXISTS (
  SELECT 1 FROM service_contacts AS c
  WHERE upper(trim(c.protocol_no)) = upper(trim(a.protocol_no)) AND upper(trim(c.channel_code)) = upper(trim(a.channel_code)))
"""
