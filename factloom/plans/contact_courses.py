"""Facts about the course of contacts and the work of teams.

* The contact history has one row per state that a contact went through, with the
  time it was valid.
* The contact journey fact has one row per contact with its route through the queues,
  its final outcome and its first survey score.
* The repeat fact says for each contact when its customer came back, the basis of
  first-contact resolution.
* The team-month fact counts routing steps for the team that the agent belonged to
  when the step started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.operators.lookup import spread_join
from factloom.plans.common import new_workspace, run_in
from factloom.plans.contact_fact import CONTACT_KEY, CONTACT_SK, contact_fact_spec
from factloom.plans.contact_marts import STATE_COLUMNS, current_contacts, timed_copies
from factloom.plans.jobs import register_job
from factloom.plans.loads import LoadResult, LoadSpec, full_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.plans.step_fact import STEP_KEY
from factloom.sources.tables import read_source_tables

# The customer id of callers who were not identified.
UNKNOWN_CUSTOMER = 4000000000000
REPEAT_WITHIN = "INTERVAL '7' DAY"
STEP_STATE = ("queue_id", "agent_id", "started_at", "ended_at", "outcome", "hold_sec")
TEAM_MONTH_KEY = ("team", "site", "service_month")
TEAM_MONTH_SK = "team_month_sk"


def contact_versions(contacts: DataFrame) -> DataFrame:
    """Every distinct state of a contact in order of extraction, with ``version_no``, ``valid_from`` and ``valid_to``.

    Repeated deliveries are combined before the shuffle, so a task orders only a
    contact's distinct extraction times.  NULL is a value like any other; a return to an
    earlier state is a new version.
    """
    ordered = Window.partitionBy(*CONTACT_KEY).orderBy("extracted_at")
    state = F.struct(*STATE_COLUMNS)
    copies = timed_copies(contacts).withColumn("before", F.lag(state).over(ordered))
    starts = copies.where(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return starts.select(
        *CONTACT_KEY, *STATE_COLUMNS,
        F.row_number().over(ordered).alias("version_no"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(ordered).alias("valid_to"),
    )


def current_steps(steps: DataFrame, updates: DataFrame) -> DataFrame:
    """The state logged last of every routing step; of equal times the one with the greatest values."""
    columns = [*STEP_KEY, "logged_at", *STEP_STATE]
    logged = steps.select(columns).union(updates.select(columns))
    latest = logged.groupBy(*STEP_KEY).agg(F.max(F.struct("logged_at", *STEP_STATE)).alias("state"))
    return latest.select(*STEP_KEY, "state.*")


def contact_journeys(contacts: DataFrame, steps: DataFrame, answers: DataFrame) -> DataFrame:
    """Current contacts with what their current steps and survey answers say; ``steps`` come from :func:`current_steps`."""
    routes = steps.groupBy(*CONTACT_KEY).agg(
        F.count("*").alias("steps"),
        F.transform(F.array_sort(F.collect_list(F.struct("step_no", "queue_id"))), lambda step: step["queue_id"]).alias("queue_path"),
        F.max(F.struct("step_no", "outcome"))["outcome"].alias("last_outcome"),
        F.sum(F.coalesce("hold_sec", F.lit(0))).alias("hold_sec"),
    )
    scores = answers.groupBy(*CONTACT_KEY).agg(F.min(F.struct("answered_at", "answer_id", "nps_score"))["nps_score"].alias("nps_score"))
    found = contacts.join(routes, list(CONTACT_KEY), "left").join(scores, list(CONTACT_KEY), "left")
    none = F.lit(0).cast("long")
    return found.select(
        *CONTACT_KEY, "customer_id", "status", "opened_at", F.coalesce("steps", none).alias("steps"),
        F.coalesce("queue_path", F.array().cast("array<bigint>")).alias("queue_path"), "last_outcome", F.coalesce("hold_sec", none).alias("hold_sec"), "nps_score",
    )


def contact_repeats(contacts: DataFrame) -> DataFrame:
    """Current contacts with the next time their customer opened another, and whether that was within seven days.

    Contacts opened at the same instant don't follow each other.  Nobody knows who comes
    back where the customer is NULL or not identified: both columns are NULL there, and
    those rows, a large share, are spread over all tasks.
    """
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != UNKNOWN_CUSTOMER)
    openings = contacts.where(known).select("customer_id", "opened_at").distinct()
    following = F.lead("opened_at").over(Window.partitionBy("customer_id").orderBy("opened_at"))
    following = openings.select(F.struct("customer_id", "opened_at").alias("opening"), following.alias("next_opened_at"))
    rows = contacts.select(*CONTACT_KEY, "customer_id", "reason_code", "opened_at", F.when(known, F.struct("customer_id", "opened_at")).alias("opening"))
    repeated = F.coalesce(F.col("next_opened_at") <= F.col("opened_at") + F.expr(REPEAT_WITHIN), F.lit(False))
    found = spread_join(rows, following, "opening", common=[])
    return found.withColumn("repeated", F.when(known, repeated)).drop("opening")


def team_months(steps: DataFrame, agents: DataFrame) -> DataFrame:
    """Steps per team, site and month; an agent's later move leaves earlier months alone.

    Each agent has few snapshots, so they travel as one list, and the steps of the
    self-service bot, which are very many, are spread over the tasks.
    """
    snapshots = agents.groupBy("agent_id").agg(F.collect_set(F.struct("snapshot_at", "team", "site")).alias("snapshots"))
    found = spread_join(steps.select("agent_id", "started_at", "outcome", "hold_sec"), snapshots, "agent_id")
    at_the_time = F.array_max(F.filter("snapshots", lambda snapshot: snapshot["snapshot_at"] <= F.col("started_at")))
    month = F.trunc(F.col("started_at").cast("date"), "month")
    return found.groupBy(at_the_time["team"].alias("team"), at_the_time["site"].alias("site"), month.alias("service_month")).agg(
        F.count("*").alias("steps"),
        F.count_if(F.col("outcome") == "RESOLVED").alias("resolved"),
        F.count_if(F.col("outcome") == "TRANSFER").alias("transferred"),
        F.sum(F.coalesce("hold_sec", F.lit(0))).alias("hold_sec"),
    )


def _sources(spark: SparkSession, params: dict, *names: str) -> list[DataFrame]:
    return list(read_source_tables(spark, names, params.get("source_dir"), params.get("source_database")).values())


@register_job("contact_history_load")
def run_contact_history_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the contact history."""
    (contacts,) = _sources(spark, params, "service_contacts")
    return full_load(spark, contact_versions(contacts), contact_fact_spec(params["target"]))


@register_job("contact_journey_fact_load")
def run_contact_journey_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the contact journey fact."""
    contacts, steps, updates, answers = _sources(spark, params, "service_contacts", "contact_steps", "contact_step_updates", "survey_answers")
    return full_load(spark, contact_journeys(current_contacts(contacts), current_steps(steps, updates), answers), contact_fact_spec(params["target"]))


@register_job("contact_repeat_fact_load")
def run_contact_repeat_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the repeat fact."""
    (contacts,) = _sources(spark, params, "service_contacts")
    return full_load(spark, contact_repeats(current_contacts(contacts)), contact_fact_spec(params["target"]))


@register_job("team_month_fact_load")
def run_team_month_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the team-month fact."""
    steps, updates, agents = _sources(spark, params, "contact_steps", "contact_step_updates", "agents")
    return full_load(spark, team_months(current_steps(steps, updates), agents), LoadSpec(params["target"], TEAM_MONTH_KEY, TEAM_MONTH_SK, excluded=()))


def _written(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    workspace = new_workspace(spark, job)
    run_in(spark, workspace, job, source_dir=source_dir, target=f"{workspace}.target")
    return spark.table(f"{workspace}.target")


def contact_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the contact history; returns the written table."""
    return _written(spark, source_dir, "contact_history_load")


def contact_journey_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the contact journey fact; returns the written table."""
    return _written(spark, source_dir, "contact_journey_fact_load")


def contact_repeat_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the repeat fact; returns the written table."""
    return _written(spark, source_dir, "contact_repeat_fact_load")


def team_month_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the team-month fact; returns the written table."""
    return _written(spark, source_dir, "team_month_fact_load")


# DuckDB reference queries over the tables registered under their own names --------------

_GREATEST = ", ".join(f"{name} DESC NULLS LAST" for name in STATE_COLUMNS)
_COPIES = f"""
SELECT * REPLACE (trim(protocol_no, ' ') AS protocol_no, upper(trim(channel_code, ' ')) AS channel_code)
FROM service_contacts WHERE protocol_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(protocol_no, ' '), upper(trim(channel_code, ' ')), extracted_at ORDER BY {_GREATEST}) = 1
"""
_CURRENT = f"SELECT * FROM ({_COPIES}) QUALIFY row_number() OVER (PARTITION BY protocol_no, channel_code ORDER BY extracted_at DESC) = 1"
_STATE_LIST = ", ".join(STATE_COLUMNS)
_DIFFERS = " OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in STATE_COLUMNS)
CONTACT_HISTORY_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""SELECT protocol_no, channel_code, {_STATE_LIST}, row_number() OVER v AS version_no, extracted_at AS valid_from, lead(extracted_at) OVER v AS valid_to
FROM (SELECT *, row_number() OVER w = 1 OR {_DIFFERS} AS starts FROM ({_COPIES}) WINDOW w AS (PARTITION BY protocol_no, channel_code ORDER BY extracted_at))
WHERE starts WINDOW v AS (PARTITION BY protocol_no, channel_code ORDER BY extracted_at)""",
    CONTACT_KEY,
    CONTACT_SK,
)
_STEPS = f"""
SELECT * FROM (SELECT {", ".join((*STEP_KEY, "logged_at", *STEP_STATE))} FROM contact_steps
  UNION ALL SELECT {", ".join((*STEP_KEY, "logged_at", *STEP_STATE))} FROM contact_step_updates)
QUALIFY row_number() OVER (PARTITION BY protocol_no, channel_code, step_no
  ORDER BY logged_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in STEP_STATE)}) = 1
"""
CONTACT_JOURNEY_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""WITH s AS ({_STEPS}), route AS (
  SELECT protocol_no, channel_code, count(*) AS steps, list(queue_id ORDER BY step_no) AS queue_path,
    list(outcome ORDER BY step_no)[-1] AS last_outcome, sum(coalesce(hold_sec, 0))::BIGINT AS hold_sec FROM s GROUP BY ALL)
SELECT c.protocol_no, c.channel_code, c.customer_id, c.status, c.opened_at, coalesce(r.steps, 0) AS steps,
  coalesce(r.queue_path, []) AS queue_path, r.last_outcome, coalesce(r.hold_sec, 0) AS hold_sec,
  (SELECT a.nps_score FROM survey_answers AS a WHERE a.protocol_no = c.protocol_no AND a.channel_code = c.channel_code ORDER BY a.answered_at, a.answer_id LIMIT 1) AS nps_score
FROM ({_CURRENT}) AS c LEFT JOIN route AS r ON c.protocol_no = r.protocol_no AND c.channel_code = r.channel_code""",
    CONTACT_KEY,
    CONTACT_SK,
)
CONTACT_REPEAT_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""WITH c AS ({_CURRENT}), n AS (
  SELECT a.protocol_no, a.channel_code, min(b.opened_at) AS next_opened_at FROM c AS a
  JOIN c AS b ON a.customer_id = b.customer_id AND b.opened_at > a.opened_at WHERE a.customer_id <> {UNKNOWN_CUSTOMER} GROUP BY ALL)
SELECT c.protocol_no, c.channel_code, c.customer_id, c.reason_code, c.opened_at, n.next_opened_at,
  CASE WHEN c.customer_id <> {UNKNOWN_CUSTOMER} THEN coalesce(n.next_opened_at <= c.opened_at + {REPEAT_WITHIN}, false) END AS repeated
FROM c LEFT JOIN n ON c.protocol_no = n.protocol_no AND c.channel_code = n.channel_code""",
    CONTACT_KEY,
    CONTACT_SK,
)
TEAM_MONTH_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""SELECT a.team, a.site, date_trunc('month', s.started_at)::DATE AS service_month, count(*) AS steps,
  count(*) FILTER (s.outcome = 'RESOLVED') AS resolved, count(*) FILTER (s.outcome = 'TRANSFER') AS transferred, sum(coalesce(s.hold_sec, 0))::BIGINT AS hold_sec
FROM ({_STEPS}) AS s ASOF LEFT JOIN (SELECT DISTINCT agent_id, snapshot_at, team, site FROM agents) AS a
  ON s.agent_id = a.agent_id AND s.started_at >= a.snapshot_at GROUP BY ALL""",
    TEAM_MONTH_KEY,
    TEAM_MONTH_SK,
)
