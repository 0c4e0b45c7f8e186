"""Contact facts stored by month: one merged month by month, one loaded month by month.

* The monthly contact fact holds current contacts under their cleaned key, partitioned
  by the month they were opened in.  A merge rewrites only the months that change and
  reports what it did to each; a reconciliation lists what still differs from the source.
* The backfill rebuilds the contact fact in slices by extraction month and, after a
  stop, carries on with the months that are not finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.operators.reconcile import reconcile
from factloom.plans.backfill import backfill
from factloom.plans.common import new_workspace, run_in, window
from factloom.plans.contact_fact import CONTACT_KEY, CONTACT_SK, FIRST_LOAD_CUTOFF, contact_rows
from factloom.plans.contact_marts import STATE_COLUMNS, current_contacts
from factloom.plans.jobs import register_job
from factloom.plans.loads import AUDIT_COLUMNS, LoadResult, LoadSpec, full_load, merge_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import overwrite_table, qualified, read_source_tables, staging

OPENED_MONTH = "opened_month"
LOAD_MONTH = "load_month"


def month_fact_spec(target: str) -> LoadSpec:
    return LoadSpec(target, CONTACT_KEY, CONTACT_SK, partitioned_by=(OPENED_MONTH,), comment="Current contacts by the month they were opened in")


def backfill_spec(target: str) -> LoadSpec:
    return LoadSpec(target, CONTACT_KEY, CONTACT_SK, partitioned_by=(LOAD_MONTH,), comment="Extracted contacts by the month they were extracted in")


def _first_of_month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def _sources(spark: SparkSession, params: dict) -> tuple[DataFrame, DataFrame]:
    tables = read_source_tables(spark, ("service_contacts", "service_queues"), params.get("source_dir"), params.get("source_database"))
    return tables["service_contacts"], tables["service_queues"]


def _month_rows(spark: SparkSession, params: dict) -> DataFrame:
    """Current contacts among the copies extracted from ``since`` until ``until``, with their opening month."""
    contacts, queues = _sources(spark, params)
    return contact_rows(spark, current_contacts(window(contacts, "extracted_at", params)), queues).withColumn(OPENED_MONTH, _first_of_month("opened_at"))


def monthly_extracts(spark: SparkSession, params: dict) -> dict[dt.date, DataFrame]:
    """The contact extract of each month that has any, oldest first; each reads only its month."""
    contacts, queues = _sources(spark, params)
    months = sorted(r[0] for r in contacts.select(_first_of_month("extracted_at")).distinct().collect())

    def rows(month: dt.date) -> DataFrame:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        return contact_rows(spark, window(contacts, "extracted_at", {"since": month.isoformat(), "until": following.isoformat()}), queues)

    return {month: rows(month) for month in months}


@register_job("contact_month_fact_full_load")
def run_month_fact_load(spark: SparkSession, params: dict) -> LoadResult:
    """Replace the monthly contact fact."""
    return full_load(spark, _month_rows(spark, params), month_fact_spec(params["target"]))


def month_files(spark: SparkSession, table: str) -> DataFrame:
    """Per opening month the rows and a checksum over the names of the files that hold them."""
    spark.catalog.refreshTable(table)
    per_file = spark.table(qualified(table)).groupBy(OPENED_MONTH, F.col("_metadata.file_path").alias("file")).count()
    return per_file.groupBy(OPENED_MONTH).agg(F.sum("count").alias("fact_rows"), F.bit_xor(F.xxhash64("file")).alias("files"))


@register_job("contact_month_fact_merge")
def run_month_fact_merge(spark: SparkSession, params: dict) -> LoadResult:
    """Merge later copies into the monthly contact fact and write what became of each month to ``report_table``."""
    spec = month_fact_spec(params["target"])
    with staging(spark) as area:
        before = area.read(area.write(month_files(spark, spec.target), "month_files"))
        result = merge_load(spark, _month_rows(spark, params), spec, bool(params.get("null_safe")))
        changes = [(place[OPENED_MONTH], inserted, updated) for place, inserted, updated in result.details["partitions"]]
        changes = spark.createDataFrame(changes, "month string, inserted long, updated long").select(F.col("month").cast("date").alias(OPENED_MONTH), "inserted", "updated")
        months = month_files(spark, spec.target).join(before.select(OPENED_MONTH, F.col("files").alias("files_before")), OPENED_MONTH, "full").join(changes, OPENED_MONTH, "left")
        none = F.lit(0).cast("long")
        report = months.select(OPENED_MONTH, *[F.coalesce(c, none).alias(c) for c in ("fact_rows", "inserted", "updated")], (~F.col("files").eqNullSafe(F.col("files_before"))).alias("rewritten"))
        overwrite_table(report, params["report_table"])
    return result


@register_job("contact_month_fact_reconciliation")
def run_month_fact_reconciliation(spark: SparkSession, params: dict) -> None:
    """Write to ``report_table`` the contacts that the monthly fact holds in another state than the source."""
    target = spark.table(qualified(params["target"]))
    source = with_surrogate_key(_month_rows(spark, params), CONTACT_KEY, CONTACT_SK)
    overwrite_table(reconcile(source, target, CONTACT_KEY, OPENED_MONTH, AUDIT_COLUMNS), params["report_table"])


@register_job("contact_fact_backfill")
def run_contact_backfill(spark: SparkSession, params: dict) -> LoadResult:
    """Load the months of the contact fact that ``progress_table`` doesn't list as finished."""
    return backfill(spark, monthly_extracts(spark, params), backfill_spec(params["target"]), params["progress_table"])


def _merged_months(spark: SparkSession, source_dir: str) -> tuple[str, str, str]:
    workspace = new_workspace(spark, "contact_months")
    target, report = f"{workspace}.contact_months", f"{workspace}.merge_report"
    run_in(spark, workspace, "contact_month_fact_full_load", source_dir=source_dir, target=target, until=FIRST_LOAD_CUTOFF)
    run_in(spark, workspace, "contact_month_fact_merge", source_dir=source_dir, target=target, since=FIRST_LOAD_CUTOFF, report_table=report)
    return workspace, target, report


def contact_fact_partition_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the contacts extracted before 2026 by month, merge the later ones; returns the merge's report."""
    return spark.table(_merged_months(spark, source_dir)[2])


def contact_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts whose merged fact row still differs from the source: those where a value only came or went."""
    workspace, target, _ = _merged_months(spark, source_dir)
    run_in(spark, workspace, "contact_month_fact_reconciliation", source_dir=source_dir, target=target, report_table=f"{workspace}.differences")
    return spark.table(f"{workspace}.differences")


# DuckDB reference query over the tables registered under their own names ----------------

_TRACKED = (*STATE_COLUMNS, "queue_code", "area")


def _current_reference(condition: str) -> str:
    return f"""
SELECT c.*, q.queue_code, q.area, date_trunc('month', c.opened_at)::DATE AS month FROM (
  SELECT * REPLACE (trim(protocol_no, ' ') AS protocol_no, upper(trim(channel_code, ' ')) AS channel_code)
  FROM service_contacts WHERE protocol_no IS NOT NULL AND {condition}
  QUALIFY row_number() OVER (PARTITION BY trim(protocol_no, ' '), upper(trim(channel_code, ' '))
    ORDER BY extracted_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in STATE_COLUMNS)}) = 1
) AS c LEFT JOIN service_queues AS q ON c.queue_id = q.queue_id"""


CONTACT_FACT_PARTITION_MERGE_REFERENCE_SQL = f"""
WITH t AS ({_current_reference(f"extracted_at < TIMESTAMP '{FIRST_LOAD_CUTOFF}'")}),
s AS ({_current_reference(f"extracted_at >= TIMESTAMP '{FIRST_LOAD_CUTOFF}'")}),
m AS (
  SELECT t.month AS old_month, s.month AS new_month, t.month IS NULL AS inserted,
    coalesce({" OR ".join(f"coalesce(t.{name} <> s.{name}, false)" for name in _TRACKED)}, false) AS updated
  FROM t FULL JOIN s ON t.protocol_no = s.protocol_no AND t.channel_code = s.channel_code),
after AS (SELECT old_month, CASE WHEN inserted OR updated THEN new_month ELSE old_month END AS month, inserted, updated AND NOT inserted AS updated FROM m),
months AS (SELECT month FROM after UNION SELECT old_month FROM after WHERE old_month IS NOT NULL)
SELECT months.month AS opened_month, count(*) FILTER (a.month = months.month) AS fact_rows,
  count(*) FILTER (a.month = months.month AND a.inserted) AS inserted, count(*) FILTER (a.month = months.month AND a.updated) AS updated,
  coalesce(bool_or(a.inserted OR a.updated), false) AS rewritten
FROM months JOIN after AS a ON a.month = months.month OR a.old_month = months.month GROUP BY 1
"""
_UNMERGED = ", ".join(f"CASE WHEN t.{name} IS DISTINCT FROM s.{name} THEN '{name}' END" for name in _TRACKED)
CONTACT_FACT_RECONCILIATION_REFERENCE_SQL = f"""
WITH t AS ({_current_reference(f"extracted_at < TIMESTAMP '{FIRST_LOAD_CUTOFF}'")}),
s AS ({_current_reference(f"extracted_at >= TIMESTAMP '{FIRST_LOAD_CUTOFF}'")}),
d AS (SELECT t.protocol_no, t.channel_code, list_filter([{_UNMERGED}], lambda name: name IS NOT NULL) AS changed_columns
  FROM t JOIN s ON t.protocol_no = s.protocol_no AND t.channel_code = s.channel_code
  WHERE NOT ({" OR ".join(f"coalesce(t.{name} <> s.{name}, false)" for name in _TRACKED)}))
SELECT protocol_no, channel_code, 'changed' AS difference, changed_columns FROM d WHERE len(changed_columns) > 0
"""
CONTACT_FACT_BACKFILL_REFERENCE_SQL = f"""
SELECT date_trunc('month', extracted_at)::DATE AS load_month, count(*) AS fact_rows,
  CASE WHEN date_trunc('month', extracted_at) < TIMESTAMP '{FIRST_LOAD_CUTOFF}' THEN 1 ELSE 2 END::INTEGER AS run_no
FROM service_contacts GROUP BY ALL
"""
