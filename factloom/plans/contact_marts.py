"""Tables built from the contact extract for reporting: current contacts, linked contacts and queue days.

* The current contact fact has one row per contact in its latest state.  Contacts
  are told apart by a cleaned key, so a copy with a stray space or a lower-case
  channel counts as the contact it belongs to, and ``contact_sk`` equals the key of
  the contact's survey answers.
* The star fact links every extracted row to the customer and agent dimensions by
  surrogate key.
* The queue-day fact counts, per queue and opening day, the current contacts, those
  answered and those answered within the queue's target time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import surrogate_key
from factloom.operators.lookup import common_ids, spread_join
from factloom.plans.common import new_workspace, run_in
from factloom.plans.contact_fact import CONTACT_KEY, CONTACT_SK, contact_fact_spec, contact_rows
from factloom.plans.dimensions import AGENT_SK, CUSTOMER_SK
from factloom.plans.jobs import register_job
from factloom.plans.loads import LoadResult, LoadSpec, full_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import extract, overwrite_table, read_source_tables

# The contact's own values, in the order that decides between copies extracted at the same time.
STATE_COLUMNS = (
    "customer_id", "agent_id", "queue_id", "status", "reason_code", "opened_at", "answered_at", "closed_at",
    "wait_sec", "handle_sec", "csat_score", "credit_amount", "tags",
)
QUEUE_DAY_KEY = ("queue_id", "service_day")
QUEUE_DAY_SK = "queue_day_sk"

QUEUE_DAY_SQL = """
SELECT c.queue_id, CAST(c.opened_at AS DATE) AS service_day, max(q.queue_code) AS queue_code,
       count(*) AS contacts, count(c.answered_at) AS answered,
       CASE WHEN max(q.sla_seconds) IS NOT NULL
            THEN count_if(c.answered_at IS NOT NULL AND c.wait_sec <= q.sla_seconds) END AS in_target
FROM {contacts} AS c LEFT JOIN {queues} AS q ON c.queue_id = q.queue_id
GROUP BY c.queue_id, CAST(c.opened_at AS DATE)
"""


def _clean_copies(contacts: DataFrame, *keys: str) -> DataFrame:
    """Per contact, under its cleaned key, and the further ``keys``, the copy with the latest and then the greatest values.

    Rows without a protocol number are left out.  The choice is an aggregate that combines before the shuffle.
    """
    clean = [F.trim("protocol_no").alias("protocol_no"), F.upper(F.trim("channel_code")).alias("channel_code")]
    copies = contacts.where("protocol_no IS NOT NULL").select(*clean, *[F.col(k).alias(f"by_{k}") for k in keys], F.struct("extracted_at", *STATE_COLUMNS).alias("copy"))
    chosen = copies.groupBy(*CONTACT_KEY, *[f"by_{k}" for k in keys]).agg(F.max("copy").alias("copy"))
    return chosen.select(*CONTACT_KEY, "copy.*")


def current_contacts(contacts: DataFrame) -> DataFrame:
    """The latest copy of each contact; of copies extracted at the same time the one with the greatest values stays."""
    return _clean_copies(contacts)


def timed_copies(contacts: DataFrame) -> DataFrame:
    """One copy of each contact for every time it was extracted, chosen as for :func:`current_contacts`."""
    return _clean_copies(contacts, "extracted_at")


def linked_contacts(contacts: DataFrame, customers: DataFrame, agents: DataFrame) -> DataFrame:
    """Every contact row with ``customer_sk`` and ``agent_sk`` instead of the ids, NULL where a dimension lacks the id.

    Each lookup has one row per id, so none adds rows.  Many contacts name the catch-all
    customer, whose rows are spread over the tasks.
    """
    customer_keys = customers.dropDuplicates(["customer_id"]).select("customer_id", surrogate_key("customer_doc").alias(CUSTOMER_SK))
    agent_keys = agents.select("agent_id").distinct().select("agent_id", surrogate_key("agent_id").alias(AGENT_SK))
    linked = spread_join(spread_join(contacts, customer_keys, "customer_id"), agent_keys, "agent_id", common=common_ids(contacts, "agent_id"))
    audit = [F.col("extracted_at").alias(name) for name in ("tbl_crt_dttm", "tbl_updt_dttm")]
    return linked.select(*CONTACT_KEY, CUSTOMER_SK, AGENT_SK, *STATE_COLUMNS[2:], *audit)


def _sources(spark: SparkSession, params: dict, *names: str) -> list[DataFrame]:
    return list(read_source_tables(spark, names, params.get("source_dir"), params.get("source_database")).values())


@register_job("contact_current_fact_load")
def run_contact_current_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the current contact fact; rows without a protocol number go to ``set_aside``."""
    contacts, queues = _sources(spark, params, "service_contacts", "service_queues")
    overwrite_table(contacts.where("protocol_no IS NULL"), params["set_aside"])
    return full_load(spark, contact_rows(spark, current_contacts(contacts), queues), contact_fact_spec(params["target"]))


@register_job("contact_star_fact_load")
def run_contact_star_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the contact fact that links to the customer and agent dimensions."""
    tables = _sources(spark, params, "service_contacts", "service_customers", "agents")
    return full_load(spark, linked_contacts(*tables), contact_fact_spec(params["target"]))


@register_job("queue_day_fact_load")
def run_queue_day_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the daily service-level fact of the queues."""
    contacts, queues = _sources(spark, params, "service_contacts", "service_queues")
    days = extract(spark, QUEUE_DAY_SQL, contacts=current_contacts(contacts), queues=queues)
    return full_load(spark, days, LoadSpec(params["target"], QUEUE_DAY_KEY, QUEUE_DAY_SK, excluded=()))


def contact_current_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the current contact fact; returns the written table."""
    workspace = new_workspace(spark, "contact_current")
    target = f"{workspace}.contact_current"
    run_in(spark, workspace, "contact_current_fact_load", source_dir=source_dir, target=target, set_aside=f"{workspace}.contacts_without_protocol")
    return spark.table(target)


def contact_star_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the linked contact fact; returns the written table."""
    workspace = new_workspace(spark, "contact_star")
    target = f"{workspace}.contact_star"
    run_in(spark, workspace, "contact_star_fact_load", source_dir=source_dir, target=target)
    return spark.table(target)


def queue_day_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily service-level fact; returns the written table."""
    workspace = new_workspace(spark, "queue_day")
    target = f"{workspace}.queue_day"
    run_in(spark, workspace, "queue_day_fact_load", source_dir=source_dir, target=target)
    return spark.table(target)


# DuckDB reference queries over the tables registered under their own names --------------

_STATE = ", ".join(f"c.{name}" for name in STATE_COLUMNS)
_CURRENT_REFERENCE = f"""
SELECT * REPLACE (trim(protocol_no, ' ') AS protocol_no, upper(trim(channel_code, ' ')) AS channel_code)
FROM service_contacts WHERE protocol_no IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trim(protocol_no, ' '), upper(trim(channel_code, ' '))
  ORDER BY extracted_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in STATE_COLUMNS)}) = 1
"""
CONTACT_CURRENT_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""SELECT c.protocol_no, c.channel_code, {_STATE}, q.queue_code, q.area, c.extracted_at AS tbl_crt_dttm, c.extracted_at AS tbl_updt_dttm
FROM ({_CURRENT_REFERENCE}) AS c LEFT JOIN service_queues AS q ON c.queue_id = q.queue_id""",
    CONTACT_KEY,
    CONTACT_SK,
)
CONTACT_STAR_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""SELECT c.protocol_no, c.channel_code, d.customer_sk, a.agent_sk, {", ".join(f"c.{name}" for name in STATE_COLUMNS[2:])},
  c.extracted_at AS tbl_crt_dttm, c.extracted_at AS tbl_updt_dttm
FROM service_contacts AS c
LEFT JOIN ({with_surrogate_key_sql("SELECT customer_id, customer_doc FROM service_customers", ("customer_doc",), CUSTOMER_SK)}) AS d ON c.customer_id = d.customer_id
LEFT JOIN ({with_surrogate_key_sql("SELECT DISTINCT agent_id FROM agents", ("agent_id",), AGENT_SK)}) AS a ON c.agent_id = a.agent_id""",
    CONTACT_KEY,
    CONTACT_SK,
)
QUEUE_DAY_FACT_LOAD_REFERENCE_SQL = with_surrogate_key_sql(
    f"""SELECT c.queue_id, c.opened_at::DATE AS service_day, any_value(q.queue_code) AS queue_code, count(*) AS contacts, count(c.answered_at) AS answered,
  CASE WHEN any_value(q.sla_seconds) IS NOT NULL THEN count(*) FILTER (c.answered_at IS NOT NULL AND c.wait_sec <= q.sla_seconds) END AS in_target
FROM ({_CURRENT_REFERENCE}) AS c LEFT JOIN service_queues AS q ON c.queue_id = q.queue_id GROUP BY 1, 2""",
    QUEUE_DAY_KEY,
    QUEUE_DAY_SK,
)
