"""Master customers: registrations that belong to one customer, under one common id.

Two registrations are linked if their documents have the same digits or their emails are
the same, apart from case and surrounding spaces; links carry on from one registration to
the next.  Documents without a digit from 1 to 9 and blank emails say nothing.  Each
document and each email links its registrations to the least id among them, so the links
grow with the registrations, however many share one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import surrogate_key
from factloom.operators.components import linked_groups
from factloom.plans.common import new_workspace, run_in
from factloom.plans.jobs import register_job
from factloom.plans.loads import LoadResult, observed, observed_rows
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import overwrite_table, read_source_tables, staging

MASTER_SK = "master_sk"


def _links(customers: DataFrame, shared: Column) -> DataFrame:
    """Link every registration to the least id with the same value of ``shared``."""
    rows = customers.select(F.col("customer_id").alias("a"), shared.alias("shared")).where("shared IS NOT NULL")
    least = rows.groupBy("shared").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(least, "shared").select("a", "b")


def master_links(customers: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between customer ids that share a document or an email."""
    digits = F.regexp_replace("customer_doc", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    return _links(customers, F.when(digits.rlike("[1-9]"), digits)).union(_links(customers, F.when(email != "", email)))


@register_job("customer_master_load")
def run_customer_master_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the master customer table: one row per registration with its master's id and key."""
    customers = read_source_tables(spark, ("service_customers",), params.get("source_dir"), params.get("source_database"))["service_customers"]
    with staging(spark) as area:
        groups = linked_groups(master_links(customers), area).withColumnRenamed("id", "customer_id")
        rows = customers.select("customer_id", "customer_doc").join(groups, "customer_id", "left").withColumn("master_id", F.coalesce("least_id", "customer_id"))
        # The master is the registration whose own id is the least of its group.
        masters = rows.groupBy("master_id").agg(F.count("*").alias("registrations"), F.max(F.when(F.col("customer_id") == F.col("master_id"), F.col("customer_doc"))).alias("master_doc"))
        masters = masters.select("master_id", "registrations", surrogate_key("master_doc").alias(MASTER_SK))
        found, counted = observed(rows.select("customer_id", "master_id").join(masters, "master_id").select("customer_id", "master_id", "registrations", MASTER_SK), "masters")
        overwrite_table(found, params["target"])
    return LoadResult(params["target"], "full", observed_rows(counted), observed_rows(counted))


def customer_master_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the master customers; returns the written table."""
    workspace = new_workspace(spark, "customer_master")
    run_in(spark, workspace, "customer_master_load", source_dir=source_dir, target=f"{workspace}.customer_master")
    return spark.table(f"{workspace}.customer_master")


# DuckDB reference query over the tables registered under their own names ----------------

_SHARED = """
SELECT customer_id, 'd' || regexp_replace(customer_doc, '[^0-9]', '', 'g') AS shared FROM service_customers WHERE regexp_matches(customer_doc, '[1-9]')
UNION ALL SELECT customer_id, 'e' || lower(trim(email, ' ')) FROM service_customers WHERE trim(email, ' ') <> ''
"""
CUSTOMER_MASTER_LOAD_REFERENCE_SQL = f"""
SELECT customer_id, master_id, registrations, {MASTER_SK} FROM ({with_surrogate_key_sql(f'''
WITH RECURSIVE shared AS ({_SHARED}), reached(customer_id, other) AS (
  SELECT customer_id, customer_id FROM service_customers
  UNION SELECT r.customer_id, b.customer_id FROM reached AS r JOIN shared AS a ON r.other = a.customer_id JOIN shared AS b ON a.shared = b.shared)
SELECT r.customer_id, min(r.other) AS master_id, count(*) AS registrations,
  (SELECT c.customer_doc FROM service_customers AS c WHERE c.customer_id = min(r.other)) AS master_doc
FROM reached AS r GROUP BY 1''', ("master_doc",), MASTER_SK)})
"""
