"""Customer and agent dimensions.

The customer dimension is keyed by a surrogate of the customer document as
stored (punctuation included), so two customer ids registered with one
document share a key.  The agent dimension holds HR snapshots keyed by a
surrogate of ``agent_id``; later snapshots are applied as a type-1 upsert that
keeps ``snapshot_at`` as an audit column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.identifiers import col
from factloom.plans.common import new_workspace, run_in
from factloom.plans.jobs import register_job
from factloom.plans.loads import LoadSpec, full_load, merge_table
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import read_source_tables

CUSTOMER_SK = "customer_sk"
AGENT_SK = "agent_sk"
AGENT_KEY = ("agent_id",)
SNAPSHOT = "snapshot_at"


def customer_dim_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=("customer_doc",), surrogate_key=CUSTOMER_SK, excluded=())


def agent_dim_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=AGENT_KEY, surrogate_key=AGENT_SK, excluded=(SNAPSHOT,))


def snapshots_at(agents: DataFrame, which: str) -> DataFrame:
    """Agent rows at each agent's first (``which="first"``) or latest later (``"latest"``) snapshot.

    ``latest`` keeps an agent only when its greatest snapshot time is greater
    than its least.  The per-agent bounds come from an aggregation and the rows
    are matched on (agent_id, snapshot_at), so no agent's rows gather in one task.
    """
    bounds = agents.where(col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.min(SNAPSHOT).alias("first"), F.max(SNAPSHOT).alias("latest")
    )
    if which == "first":
        picked = bounds.select("agent_id", F.col("first").alias(SNAPSHOT))
    elif which == "latest":
        picked = bounds.where(F.col("latest") > F.col("first")).select("agent_id", F.col("latest").alias(SNAPSHOT))
    else:
        raise ValueError("which must be 'first' or 'latest'")
    kept = agents.join(picked, on=["agent_id", SNAPSHOT], how="left_semi")
    return kept.select(*[col(c) for c in agents.columns])


def _agents(spark: SparkSession, params: dict) -> DataFrame:
    return read_source_tables(spark, ("agents",), params.get("source_dir"), params.get("source_database"))["agents"]


@register_job("customer_dim_full_load")
def run_customer_dim_full_load(spark: SparkSession, params: dict):
    """Replace the customer dimension with all customers."""
    t = read_source_tables(spark, ("service_customers",), params.get("source_dir"), params.get("source_database"))
    return full_load(spark, t["service_customers"], customer_dim_spec(params["target"]))


@register_job("agent_dim_full_load")
def run_agent_dim_full_load(spark: SparkSession, params: dict):
    """Replace the agent dimension with every snapshot, or with each agent's first (``snapshots: first``)."""
    agents = _agents(spark, params)
    if params.get("snapshots", "all") != "all":
        agents = snapshots_at(agents, params["snapshots"])
    return full_load(spark, agents, agent_dim_spec(params["target"]))


@register_job("agent_dim_merge_upsert")
def run_agent_dim_merge(spark: SparkSession, params: dict):
    """Upsert each agent's latest snapshot into the agent dimension (snapshot time kept as audit)."""
    spec = agent_dim_spec(params["target"])
    batch = with_surrogate_key(snapshots_at(_agents(spark, params), "latest"), AGENT_KEY, AGENT_SK)
    return merge_table(spark, batch, spec.target, spec.natural_key, spec.excluded, bool(params.get("null_safe")))


def customer_dim_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the customer dimension; returns the written table."""
    workspace = new_workspace(spark, "customer_dim")
    target = f"{workspace}.customer_dim"
    run_in(spark, workspace, "customer_dim_full_load", source_dir=source_dir, target=target)
    return spark.table(target)


def agent_dim_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the agent dimension with every snapshot; returns the written table."""
    workspace = new_workspace(spark, "agent_dim")
    target = f"{workspace}.agent_dim"
    run_in(spark, workspace, "agent_dim_full_load", source_dir=source_dir, target=target)
    return spark.table(target)


def agent_dim_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each agent's first snapshot, then upsert the latest later snapshots."""
    workspace = new_workspace(spark, "agent_dim")
    target = f"{workspace}.agent_dim"
    run_in(spark, workspace, "agent_dim_full_load", source_dir=source_dir, target=target, snapshots="first")
    run_in(spark, workspace, "agent_dim_merge_upsert", source_dir=source_dir, target=target)
    return spark.table(target)


CUSTOMER_DIM_FULL_LOAD_REFERENCE_SQL = with_surrogate_key_sql("SELECT * FROM service_customers", ("customer_doc",), CUSTOMER_SK)
AGENT_DIM_FULL_LOAD_REFERENCE_SQL = with_surrogate_key_sql("SELECT * FROM agents", AGENT_KEY, AGENT_SK)
_AGENT_TRACKED = ("login", "full_name", "team", "site", "supervisor_id", "hired_at", "left_at", AGENT_SK)
_AGENT_ALL = ("agent_id", "login", "full_name", "team", "site", "supervisor_id", "hired_at", "left_at", SNAPSHOT, AGENT_SK)
_AGENT_CHANGED = " OR ".join(f"coalesce(t.{c} <> s.{c}, false)" for c in _AGENT_TRACKED)
AGENT_DIM_MERGE_UPSERT_REFERENCE_SQL = f"""
WITH keyed AS ({AGENT_DIM_FULL_LOAD_REFERENCE_SQL}),
b AS (SELECT agent_id, min(snapshot_at) AS f, max(snapshot_at) AS l FROM keyed GROUP BY 1),
t AS (SELECT k.* FROM keyed AS k JOIN b ON k.agent_id = b.agent_id AND k.snapshot_at = b.f),
s AS (SELECT k.* FROM keyed AS k JOIN b ON k.agent_id = b.agent_id AND k.snapshot_at = b.l WHERE b.l > b.f)
SELECT {", ".join(f"CASE WHEN s.agent_id IS NOT NULL AND ({_AGENT_CHANGED}) THEN s.{c} ELSE t.{c} END AS {c}" if c in _AGENT_TRACKED else f"t.{c}" for c in _AGENT_ALL)}
FROM t LEFT JOIN s ON t.agent_id = s.agent_id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.agent_id = s.agent_id)
"""


def customer_shared_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer documents registered under two or more customer ids, which then share one customer_sk."""
    customers = read_source_tables(spark, ("service_customers",), source_dir)["service_customers"]
    per_doc = customers.where(col("customer_doc").isNotNull()).groupBy("customer_doc").agg(
        F.count(F.lit(1)).alias("customer_ids"), F.min("customer_id").alias("first_customer_id"), F.max("customer_id").alias("last_customer_id")
    )
    keyed = with_surrogate_key(per_doc.where(F.col("customer_ids") >= 2), ("customer_doc",), CUSTOMER_SK)
    return keyed


CUSTOMER_SHARED_DOCUMENTS_REFERENCE_SQL = with_surrogate_key_sql(
    """SELECT customer_doc, count(*) AS customer_ids, min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM service_customers WHERE customer_doc IS NOT NULL GROUP BY customer_doc HAVING count(*) >= 2""",
    ("customer_doc",),
    CUSTOMER_SK,
)
