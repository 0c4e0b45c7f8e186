"""Routing-step fact: every logged step, enriched with the handling agent's team and site.

The agent lookup is a left join on ``agent_id``; an agent listed in several HR
snapshots yields one row per snapshot (see ``agent_lookup_fanout``).  The
natural key is ``(protocol_no, channel_code, step_no)`` and both audit columns
carry the time the step reached the platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.operators.audit import lookup_fanout
from factloom.operators.records import latest_per_key
from factloom.plans.common import new_workspace, parquet_table, run_in, window
from factloom.plans.jobs import register_job
from factloom.plans.loads import AUDIT_COLUMNS, LoadSpec, full_load, incremental_load, merge_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import extract, read_source_tables

STEP_KEY = ("protocol_no", "channel_code", "step_no")
STEP_SK = "step_sk"
TIME_COLUMN = "tbl_crt_dttm"
# The step fact as first loaded holds the steps logged before this time.
FIRST_LOAD_CUTOFF = "2026-01-01 00:00:00"

STEP_EXTRACT_SQL = """
SELECT s.protocol_no, s.channel_code, s.step_no, s.queue_id, s.agent_id, s.started_at, s.ended_at,
       s.outcome, s.hold_sec, a.team, a.site, s.logged_at AS tbl_crt_dttm, s.logged_at AS tbl_updt_dttm
FROM {steps} AS s
LEFT JOIN {agents} AS a ON s.agent_id = a.agent_id
"""


def step_fact_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=STEP_KEY, surrogate_key=STEP_SK, excluded=AUDIT_COLUMNS)


def step_rows(spark: SparkSession, steps: DataFrame, agents: DataFrame) -> DataFrame:
    return extract(spark, STEP_EXTRACT_SQL, steps=steps, agents=agents)


def _extract_window(spark: SparkSession, params: dict) -> DataFrame:
    t = read_source_tables(spark, ("contact_steps", "agents"), params.get("source_dir"), params.get("source_database"))
    return window(step_rows(spark, t["contact_steps"], t["agents"]), TIME_COLUMN, params)


@register_job("step_fact_full_load")
def run_step_full_load(spark: SparkSession, params: dict):
    """Replace the step fact with the (optionally windowed) step extract."""
    return full_load(spark, _extract_window(spark, params), step_fact_spec(params["target"]))


@register_job("step_fact_incremental_load")
def run_step_incremental_load(spark: SparkSession, params: dict):
    """Append steps whose three-part key the step fact lacks, late steps included."""
    return incremental_load(spark, _extract_window(spark, params), step_fact_spec(params["target"]))


@register_job("step_fact_merge_upsert")
def run_step_merge(spark: SparkSession, params: dict):
    """Upsert the latest later state of each changed step, with the agent's latest team and site."""
    t = read_source_tables(spark, ("contact_step_updates", "agents"), params.get("source_dir"), params.get("source_database"))
    updates = latest_per_key(t["contact_step_updates"], STEP_KEY, "logged_at")
    agents = latest_per_key(t["agents"], ("agent_id",), "snapshot_at")
    return merge_load(spark, step_rows(spark, updates, agents), step_fact_spec(params["target"]), bool(params.get("null_safe")))


def _loaded(spark: SparkSession, source_dir: str, until: str | None = FIRST_LOAD_CUTOFF) -> tuple[str, str]:
    workspace = new_workspace(spark, "step_fact")
    target = f"{workspace}.step_fact"
    params = {"source_dir": source_dir, "target": target}
    if until:
        params["until"] = until
    run_in(spark, workspace, "step_fact_full_load", **params)
    return workspace, target


def step_fact_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the step fact; returns the written table."""
    _, target = _loaded(spark, source_dir, until=None)
    return spark.table(target)


def step_fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the steps logged before 2026, then append new keys through the incremental job."""
    workspace, target = _loaded(spark, source_dir)
    run_in(spark, workspace, "step_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.table(target)


def step_fact_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every logged step, then merge the steps' later states; returns the written table."""
    workspace, target = _loaded(spark, source_dir, until=None)
    run_in(spark, workspace, "step_fact_merge_upsert", source_dir=source_dir, target=target)
    return spark.table(target)


def step_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every routing step with the surrogate key of its three-part natural key last."""
    return with_surrogate_key(parquet_table(spark, source_dir, "contact_steps"), STEP_KEY, STEP_SK)


def agent_lookup_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent ids listed more than once, and the step rows they add to the agent lookup."""
    steps = parquet_table(spark, source_dir, "contact_steps")
    agents = parquet_table(spark, source_dir, "agents")
    found = lookup_fanout(steps, agents, "agent_id")
    return found.select(
        "agent_id", F.col("lookup_rows").alias("agent_rows"), F.col("source_rows").alias("step_rows"), "extra_rows"
    )


_EXTRACT_REFERENCE = """
SELECT s.protocol_no, s.channel_code, s.step_no, s.queue_id, s.agent_id, s.started_at, s.ended_at,
       s.outcome, s.hold_sec, a.team, a.site, s.logged_at AS tbl_crt_dttm, s.logged_at AS tbl_updt_dttm
FROM contact_steps AS s LEFT JOIN agents AS a ON s.agent_id = a.agent_id
"""
STEP_FACT_FULL_LOAD_REFERENCE_SQL = with_surrogate_key_sql(_EXTRACT_REFERENCE, STEP_KEY, STEP_SK)
STEP_FACT_INCREMENTAL_LOAD_REFERENCE_SQL = f"""
WITH e AS ({STEP_FACT_FULL_LOAD_REFERENCE_SQL}),
t0 AS (SELECT * FROM e WHERE tbl_crt_dttm < TIMESTAMP '{FIRST_LOAD_CUTOFF}')
SELECT * FROM t0
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM t0 WHERE t0.protocol_no = e.protocol_no AND t0.channel_code = e.channel_code AND t0.step_no = e.step_no)
"""
STEP_SURROGATE_KEY_REFERENCE_SQL = with_surrogate_key_sql("SELECT * FROM contact_steps", STEP_KEY, STEP_SK)
AGENT_LOOKUP_FANOUT_REFERENCE_SQL = """
WITH a AS (SELECT agent_id, count(*) AS agent_rows FROM agents WHERE agent_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
s AS (SELECT agent_id, count(*) AS step_rows FROM contact_steps WHERE agent_id IS NOT NULL GROUP BY 1)
SELECT a.agent_id, a.agent_rows, s.step_rows, s.step_rows * (a.agent_rows - 1) AS extra_rows
FROM a JOIN s USING (agent_id)
"""
_STEP_TRACKED = ("queue_id", "agent_id", "started_at", "ended_at", "outcome", "hold_sec", "team", "site", STEP_SK)
_STEP_ALL = (*STEP_KEY, *_STEP_TRACKED[:-1], *AUDIT_COLUMNS, STEP_SK)
_STEP_CHANGED = " OR ".join(f"coalesce(t.{c} <> s.{c}, false)" for c in _STEP_TRACKED)
_STEP_PAIR = " AND ".join(f"t.{k} = s.{k}" for k in STEP_KEY)
_UPDATES_REFERENCE = """
SELECT s.protocol_no, s.channel_code, s.step_no, s.queue_id, s.agent_id, s.started_at, s.ended_at,
       s.outcome, s.hold_sec, a.team, a.site, s.logged_at AS tbl_crt_dttm, s.logged_at AS tbl_updt_dttm
FROM (SELECT DISTINCT * FROM contact_step_updates QUALIFY rank() OVER (PARTITION BY protocol_no, channel_code, step_no ORDER BY logged_at DESC) = 1) AS s
LEFT JOIN (SELECT DISTINCT * FROM agents QUALIFY rank() OVER (PARTITION BY agent_id ORDER BY snapshot_at DESC) = 1) AS a ON s.agent_id = a.agent_id
"""
STEP_FACT_MERGE_UPSERT_REFERENCE_SQL = f"""
WITH t AS ({STEP_FACT_FULL_LOAD_REFERENCE_SQL}),
s AS ({with_surrogate_key_sql(_UPDATES_REFERENCE, STEP_KEY, STEP_SK)})
SELECT {", ".join(f"CASE WHEN s.step_no IS NOT NULL AND ({_STEP_CHANGED}) THEN s.{c} ELSE t.{c} END AS {c}" if c in _STEP_TRACKED else f"t.{c}" for c in _STEP_ALL)}
FROM t LEFT JOIN s ON {_STEP_PAIR}
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_STEP_PAIR})
"""
