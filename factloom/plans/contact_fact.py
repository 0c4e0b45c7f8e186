"""Contact fact: one row per extracted contact copy, enriched with its queue.

The extract joins every ``service_contacts`` row to ``service_queues`` on
``queue_id`` (a left join: unknown or NULL queues give NULL queue fields),
stamps both audit columns with the extraction time, and is keyed by a
16-character surrogate of ``(protocol_no, channel_code)``.

Registered jobs (see :mod:`factloom.plans.jobs`): ``contact_fact_full_load``,
``contact_fact_incremental_load`` and ``contact_fact_merge_upsert``.  The
functions taking ``(spark, source_dir)`` run those jobs, or the operators
behind them, over sample tables stored as ``<source_dir>/<table>.parquet``,
each in a fresh workspace database, and return what was written or found.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.keys import key_digest, key_text, base62, with_surrogate_key
from factloom.operators.audit import duplicate_keys, key_collisions, lookup_misses
from factloom.operators.columns import drop_columns
from factloom.operators.merge import (
    cardinality_violations,
    changed_pairs,
    merge_audit_trail,
    merge_change_counts,
    merge_insert,
    merge_match,
    merge_update,
)
from factloom.operators.records import latest_per_key, new_records, null_key_rows
from factloom.plans.jobs import register_job, run_job
from factloom.plans.loads import AUDIT_COLUMNS, LoadSpec, full_load, incremental_load, merge_table
from factloom.plans.reference_sql import key_text_sql, with_surrogate_key_sql
from factloom.plans.workspace import new_workspace
from factloom.sources.releases import publish, roll_back
from factloom.sources.tables import extract, overwrite_table, read_source_tables, read_table, staging

CONTACT_KEY = ("protocol_no", "channel_code")
CONTACT_SK = "contact_sk"
TIME_COLUMN = "tbl_crt_dttm"
# The contact fact as first loaded holds the contacts extracted before this time.
FIRST_LOAD_CUTOFF = "2026-01-01 00:00:00"
# Months of the scheduled incremental runs start here.
FIRST_MONTHLY_BOUND = "2026-02-01 00:00:00"

CONTACT_EXTRACT_SQL = """
SELECT c.protocol_no, c.channel_code, c.customer_id, c.agent_id, c.queue_id, c.status, c.reason_code,
       c.opened_at, c.answered_at, c.closed_at, c.wait_sec, c.handle_sec, c.csat_score, c.credit_amount,
       c.tags, q.queue_code, q.area,
       c.extracted_at AS tbl_crt_dttm, c.extracted_at AS tbl_updt_dttm
FROM {contacts} AS c
LEFT JOIN {queues} AS q ON c.queue_id = q.queue_id
"""


def contact_fact_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=CONTACT_KEY, surrogate_key=CONTACT_SK, excluded=AUDIT_COLUMNS)


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def contact_rows(spark: SparkSession, contacts: DataFrame, queues: DataFrame) -> DataFrame:
    """The contact extract: contacts left-joined to their queue, with audit times."""
    return extract(spark, CONTACT_EXTRACT_SQL, contacts=contacts, queues=queues)


def _sources(spark: SparkSession, params: dict) -> tuple[DataFrame, DataFrame]:
    tables = read_source_tables(
        spark, ("service_contacts", "service_queues"), params.get("source_dir"), params.get("source_database")
    )
    return tables["service_contacts"], tables["service_queues"]


def _window(rows: DataFrame, params: dict) -> DataFrame:
    if params.get("since"):
        rows = rows.where(F.col(TIME_COLUMN) >= _ts(params["since"]))
    if params.get("until"):
        rows = rows.where(F.col(TIME_COLUMN) < _ts(params["until"]))
    return rows


def _extract_window(spark: SparkSession, params: dict) -> DataFrame:
    contacts, queues = _sources(spark, params)
    return _window(contact_rows(spark, contacts, queues), params)


@register_job("contact_fact_full_load")
def run_contact_full_load(spark: SparkSession, params: dict):
    """Replace the contact fact with the extract (optionally limited to ``since``/``until``)."""
    return full_load(spark, _extract_window(spark, params), contact_fact_spec(params["target"]))


@register_job("contact_fact_incremental_load")
def run_contact_incremental_load(spark: SparkSession, params: dict):
    """Append extracted rows whose natural key the contact fact lacks."""
    return incremental_load(spark, _extract_window(spark, params), contact_fact_spec(params["target"]))


def _merge_batch(spark: SparkSession, params: dict) -> DataFrame:
    """The extract from ``since`` on, per key the distinct copies extracted last; NULL-key rows are kept as they are."""
    batch = latest_per_key(_extract_window(spark, params), CONTACT_KEY, TIME_COLUMN)
    return with_surrogate_key(batch, CONTACT_KEY, CONTACT_SK)


@register_job("contact_fact_merge_upsert")
def run_contact_merge(spark: SparkSession, params: dict):
    """Upsert the latest extracted copy of each contact into the contact fact."""
    spec = contact_fact_spec(params["target"])
    batch = _merge_batch(spark, params)
    return merge_table(spark, batch, spec.target, spec.natural_key, spec.excluded, bool(params.get("null_safe")))


@register_job("contact_merge_audit_trail")
def run_contact_merge_audit(spark: SparkSession, params: dict) -> None:
    """Write to ``audit_table`` what the merge with the same parameters would do to each row, and why."""
    spec = contact_fact_spec(params["target"])
    with staging(spark) as area:
        batch = area.read(area.write(_merge_batch(spark, params), "audit_source"))
        trail = merge_audit_trail(read_table(spark, spec.target), batch, CONTACT_KEY, spec.excluded, [TIME_COLUMN], [TIME_COLUMN])
        trail = trail.withColumnsRenamed({f"target_{TIME_COLUMN}": "target_crt_dttm", f"source_{TIME_COLUMN}": "source_crt_dttm"})
        overwrite_table(trail, params["audit_table"])


# Acceptance runs over sample tables ------------------------------------------------------


def _run(spark: SparkSession, workspace: str, job: str, **params) -> object:
    run = run_job(spark, job, json.dumps(params), status_table=f"{workspace}.job_runs")
    return run.result


def _contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/service_contacts.parquet")


def _keyed_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    contacts, queues = _sources(spark, {"source_dir": source_dir})
    return with_surrogate_key(contact_rows(spark, contacts, queues), CONTACT_KEY, CONTACT_SK)


def _loaded_workspace(spark: SparkSession, source_dir: str, until: str | None = FIRST_LOAD_CUTOFF) -> tuple[str, str]:
    workspace = new_workspace(spark, "contact_fact")
    target = f"{workspace}.contact_fact"
    params = {"source_dir": source_dir, "target": target}
    if until:
        params["until"] = until
    _run(spark, workspace, "contact_fact_full_load", **params)
    return workspace, target


def contact_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact rows joined to their queue, with the audit times of the contact fact."""
    contacts, queues = _sources(spark, {"source_dir": source_dir})
    return contact_rows(spark, contacts, queues)


def contact_fact_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the contact fact through the named job; returns the written table."""
    _, target = _loaded_workspace(spark, source_dir, until=None)
    return spark.table(target)


def contact_fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the 2025 contact fact, then run the incremental job over the whole extract."""
    workspace, target = _loaded_workspace(spark, source_dir)
    _run(spark, workspace, "contact_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.table(target)


def contact_fact_incremental_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental load twice, as a restart after its write does."""
    workspace, target = _loaded_workspace(spark, source_dir)
    for _ in range(2):
        _run(spark, workspace, "contact_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.table(target)


def contact_fact_empty_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a rerun of the incremental load has rows to write (it skips the write if not)."""
    workspace, target = _loaded_workspace(spark, source_dir)
    _run(spark, workspace, "contact_fact_incremental_load", source_dir=source_dir, target=target)
    rerun = _run(spark, workspace, "contact_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.createDataFrame([(rerun.written_rows, rerun.skipped)], "new_rows BIGINT, skipped BOOLEAN")


def contact_load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows extracted and rows appended by one incremental run on the 2025 contact fact."""
    workspace, target = _loaded_workspace(spark, source_dir)
    result = _run(spark, workspace, "contact_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.createDataFrame(
        [(result.extracted_rows, result.written_rows)], "extracted_rows BIGINT, appended_rows BIGINT"
    )


def contact_fact_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, then overwrite the same table with a narrower batch; returns the table."""
    _, target = _loaded_workspace(spark, source_dir, until=None)
    narrow = drop_columns(_keyed_extract(spark, source_dir), ["tags", "queue_code", "area"])
    overwrite_table(narrow, target)
    return spark.table(target)


def _merge_run(spark: SparkSession, source_dir: str, null_safe: bool) -> DataFrame:
    workspace, target = _loaded_workspace(spark, source_dir)
    _run(
        spark, workspace, "contact_fact_merge_upsert",
        source_dir=source_dir, target=target, since=FIRST_LOAD_CUTOFF, null_safe=null_safe,
    )
    return spark.table(target)


def contact_fact_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest 2026 copy of each contact into the 2025 contact fact."""
    return _merge_run(spark, source_dir, null_safe=False)


def contact_fact_null_safe_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the standard merge, but a change between NULL and a value counts as a change."""
    return _merge_run(spark, source_dir, null_safe=True)


def _month_bounds(spark: SparkSession, contacts: DataFrame) -> list[dt.datetime]:
    last = contacts.agg(F.max("extracted_at").alias("m")).first()["m"]
    bound = dt.datetime.fromisoformat(FIRST_MONTHLY_BOUND)
    bounds = []
    while True:
        bounds.append(bound)
        if last is None or bound > last:
            break
        bound = (bound.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return bounds


def contact_fact_monthly_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incremental runs over the growing extract, from the 2025 contact fact on."""
    workspace, target = _loaded_workspace(spark, source_dir)
    for bound in _month_bounds(spark, _contacts(spark, source_dir)):
        _run(
            spark, workspace, "contact_fact_incremental_load",
            source_dir=source_dir, target=target, until=bound.isoformat(sep=" "),
        )
    return spark.table(target)


@register_job("contact_fact_release")
def run_contact_release(spark: SparkSession, params: dict) -> int:
    """Publish the contact fact as a new release of ``target``, which readers see once it is complete."""
    return publish(with_surrogate_key(_extract_window(spark, params), CONTACT_KEY, CONTACT_SK), params["target"])


@register_job("contact_fact_roll_back")
def run_contact_roll_back(spark: SparkSession, params: dict) -> int:
    """Show the release of ``target`` before the current one again, or the one given as ``release``."""
    return roll_back(spark, params["target"], params.get("release"))


def contact_fact_release_roll_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the 2025 contact fact, then the whole one, and go back to the first; returns what readers see."""
    workspace = new_workspace(spark, "contact_releases")
    target = f"{workspace}.contact_fact"
    _run(spark, workspace, "contact_fact_release", source_dir=source_dir, target=target, until=FIRST_LOAD_CUTOFF)
    _run(spark, workspace, "contact_fact_release", source_dir=source_dir, target=target)
    _run(spark, workspace, "contact_fact_roll_back", target=target)
    return spark.table(target)


def contact_drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop notes and origin by name (any case); a nested path or unknown name is ignored."""
    return drop_columns(_contacts(spark, source_dir), ["notes", "ORIGIN", "origin.geo_state", "no_such_column"])


def _target_and_batch(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = _keyed_extract(spark, source_dir)
    target = rows.where(F.col(TIME_COLUMN) < _ts(FIRST_LOAD_CUTOFF))
    later = rows.where(F.col(TIME_COLUMN) >= _ts(FIRST_LOAD_CUTOFF))
    return target, latest_per_key(later, CONTACT_KEY, TIME_COLUMN)


def contact_new_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed extract rows whose natural key the 2025 contact fact does not hold."""
    workspace, target = _loaded_workspace(spark, source_dir)
    fresh = new_records(contact_extract(spark, source_dir), spark.table(target), CONTACT_KEY)
    return with_surrogate_key(fresh, CONTACT_KEY, CONTACT_SK)


def contact_merge_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched, target-only and source-only rows of the contact merge."""
    target, batch = _target_and_batch(spark, source_dir)
    pairs = merge_match(target, batch, CONTACT_KEY, [TIME_COLUMN], [TIME_COLUMN])
    return pairs.select(
        *CONTACT_KEY, "match_kind",
        F.col(f"target_{TIME_COLUMN}").alias("target_crt_dttm"),
        F.col(f"source_{TIME_COLUMN}").alias("source_crt_dttm"),
    )


def contact_changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both change tests of the contact merge for each matched pair."""
    target, batch = _target_and_batch(spark, source_dir)
    pairs = changed_pairs(target, batch, CONTACT_KEY, AUDIT_COLUMNS, [TIME_COLUMN])
    return pairs.select(
        *CONTACT_KEY, F.col(f"target_{TIME_COLUMN}").alias("target_crt_dttm"), "changed", "changed_null_safe"
    )


def contact_merge_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched contact fact rows after the conditional update."""
    target, batch = _target_and_batch(spark, source_dir)
    return merge_update(target, batch, CONTACT_KEY, AUDIT_COLUMNS)


def contact_merge_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch rows the contact merge inserts."""
    target, batch = _target_and_batch(spark, source_dir)
    return merge_insert(target, batch, CONTACT_KEY)


def contact_merge_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted, updated, NULL-only, unchanged, target-only and final row counts of the contact merge."""
    target, batch = _target_and_batch(spark, source_dir)
    return merge_change_counts(target, batch, CONTACT_KEY, AUDIT_COLUMNS)


def contact_merge_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the contact merge inserts, updates or leaves each row; returns the written audit table."""
    workspace, target = _loaded_workspace(spark, source_dir)
    audit = f"{workspace}.merge_audit"
    _run(spark, workspace, "contact_merge_audit_trail", source_dir=source_dir, target=target, since=FIRST_LOAD_CUTOFF, audit_table=audit)
    return spark.table(audit)


def contact_merge_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that would fail a merge of the raw 2026 batch: several batch rows for one target key."""
    rows = _keyed_extract(spark, source_dir)
    target = rows.where(F.col(TIME_COLUMN) < _ts(FIRST_LOAD_CUTOFF))
    raw = rows.where(F.col(TIME_COLUMN) >= _ts(FIRST_LOAD_CUTOFF))
    return cardinality_violations(target, raw, CONTACT_KEY)


def contact_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys extracted more than once, with copy counts and extraction time range."""
    found = duplicate_keys(_contacts(spark, source_dir), CONTACT_KEY, "extracted_at")
    return found.select(
        *CONTACT_KEY, "copies", "distinct_copies",
        F.col("first_time").alias("first_extracted"), F.col("last_time").alias("last_extracted"),
    )


def contact_null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine contact rows with a NULL key part into their own table; returns that table."""
    workspace = new_workspace(spark, "contact_quarantine")
    table = f"{workspace}.contact_null_keys"
    overwrite_table(null_key_rows(_contacts(spark, source_dir), CONTACT_KEY), table)
    return spark.table(table)


def contact_key_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-key text of every contact row."""
    return _contacts(spark, source_dir).select(*CONTACT_KEY, key_text(*CONTACT_KEY).alias("key_text"))


def contact_key_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 of every contact row's key text."""
    texts = contact_key_text(spark, source_dir)
    return texts.select(*CONTACT_KEY, "key_text", F.sha2("key_text", 256).alias("key_digest"))


def contact_key_base62(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-width base-62 text of every contact key digest."""
    digests = _contacts(spark, source_dir).select(*CONTACT_KEY, key_digest(*CONTACT_KEY).alias("key_digest"))
    return digests.select(*CONTACT_KEY, "key_digest", base62("key_digest", None).alias("key_base62"))


def contact_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every contact row with its 16-character surrogate key as the last column."""
    return with_surrogate_key(_contacts(spark, source_dir), CONTACT_KEY, CONTACT_SK)


def contact_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys shared by different contact natural keys."""
    found = key_collisions(_contacts(spark, source_dir), CONTACT_KEY)
    return found.select(F.col("surrogate_key").alias(CONTACT_SK), "key_pairs", "key_texts")


def queue_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact queue ids with no queue row, and how many contact rows carry each."""
    contacts, queues = _sources(spark, {"source_dir": source_dir})
    return lookup_misses(contacts, queues, "queue_id").select("queue_id", F.col("source_rows").alias("contact_rows"))


# DuckDB reference queries over the tables registered under their own names --------------

_EXTRACT_REFERENCE = """
SELECT c.protocol_no, c.channel_code, c.customer_id, c.agent_id, c.queue_id, c.status, c.reason_code,
       c.opened_at, c.answered_at, c.closed_at, c.wait_sec, c.handle_sec, c.csat_score, c.credit_amount,
       c.tags, q.queue_code, q.area, c.extracted_at AS tbl_crt_dttm, c.extracted_at AS tbl_updt_dttm
FROM service_contacts AS c LEFT JOIN service_queues AS q ON c.queue_id = q.queue_id
"""
_FACT_REFERENCE = with_surrogate_key_sql(_EXTRACT_REFERENCE, CONTACT_KEY, CONTACT_SK)
CONTACT_FACT_RELEASE_ROLL_BACK_REFERENCE_SQL = f"SELECT * FROM ({_FACT_REFERENCE}) WHERE tbl_crt_dttm < TIMESTAMP '{FIRST_LOAD_CUTOFF}'"
_KEY_MATCH = "t.protocol_no = e.protocol_no AND t.channel_code = e.channel_code"
_COMMON = f"""
e AS ({_FACT_REFERENCE}),
t0 AS (SELECT * FROM e WHERE tbl_crt_dttm < TIMESTAMP '{FIRST_LOAD_CUTOFF}'),
new_rows AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_KEY_MATCH}))
"""
_TRACKED = (
    "customer_id", "agent_id", "queue_id", "status", "reason_code", "opened_at", "answered_at", "closed_at",
    "wait_sec", "handle_sec", "csat_score", "credit_amount", "tags", "queue_code", "area", CONTACT_SK,
)
_ALL = ("protocol_no", "channel_code", *_TRACKED[:-1], "tbl_crt_dttm", "tbl_updt_dttm", CONTACT_SK)
_MERGE_INPUTS = f"""
{_COMMON},
later AS (SELECT * FROM e WHERE tbl_crt_dttm >= TIMESTAMP '{FIRST_LOAD_CUTOFF}'),
s AS (
  SELECT DISTINCT l.* FROM later AS l
  JOIN (SELECT protocol_no, channel_code, max(tbl_crt_dttm) AS m FROM later
        WHERE protocol_no IS NOT NULL AND channel_code IS NOT NULL GROUP BY ALL) AS g
    ON l.protocol_no = g.protocol_no AND l.channel_code = g.channel_code AND l.tbl_crt_dttm = g.m
  UNION ALL
  SELECT * FROM later WHERE protocol_no IS NULL OR channel_code IS NULL
)
"""
_CHANGED = " OR ".join(f"coalesce(t.{c} <> s.{c}, false)" for c in _TRACKED)
_CHANGED_NULL_SAFE = " OR ".join(f"t.{c} IS DISTINCT FROM s.{c}" for c in _TRACKED)
_PAIR = "t.protocol_no = s.protocol_no AND t.channel_code = s.channel_code"


def _merged_reference(change: str) -> str:
    cols = ", ".join(
        f"CASE WHEN s.protocol_no IS NOT NULL AND ({change}) THEN s.{c} ELSE t.{c} END AS {c}" if c in _TRACKED else f"t.{c}"
        for c in _ALL
    )
    return f"""
WITH {_MERGE_INPUTS}
SELECT {cols} FROM t0 AS t LEFT JOIN s ON {_PAIR}
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_PAIR})
"""


CONTACT_EXTRACT_REFERENCE_SQL = _EXTRACT_REFERENCE
CONTACT_FACT_FULL_LOAD_REFERENCE_SQL = _FACT_REFERENCE
CONTACT_FACT_INCREMENTAL_LOAD_REFERENCE_SQL = f"""
WITH {_COMMON}
SELECT * FROM t0 UNION ALL SELECT * FROM new_rows
"""
CONTACT_FACT_INCREMENTAL_RERUN_REFERENCE_SQL = f"""
WITH {_COMMON}
SELECT * FROM t0 UNION ALL SELECT * FROM new_rows
UNION ALL SELECT * FROM e WHERE protocol_no IS NULL OR channel_code IS NULL
"""
CONTACT_FACT_EMPTY_INCREMENT_REFERENCE_SQL = """
SELECT count(*) AS new_rows, count(*) = 0 AS skipped
FROM service_contacts WHERE protocol_no IS NULL OR channel_code IS NULL
"""
CONTACT_LOAD_ROW_COUNTS_REFERENCE_SQL = f"""
WITH {_COMMON}
SELECT (SELECT count(*) FROM e) AS extracted_rows, (SELECT count(*) FROM new_rows) AS appended_rows
"""
CONTACT_FACT_OVERWRITE_REFERENCE_SQL = f"SELECT * EXCLUDE (tags, queue_code, area) FROM ({_FACT_REFERENCE})"
CONTACT_FACT_MERGE_UPSERT_REFERENCE_SQL = _merged_reference(_CHANGED)
CONTACT_FACT_NULL_SAFE_MERGE_REFERENCE_SQL = _merged_reference(_CHANGED_NULL_SAFE)
CONTACT_FACT_MONTHLY_INCREMENTAL_REFERENCE_SQL = f"""
WITH {_COMMON},
bounds AS (
  SELECT unnest(generate_series(TIMESTAMP '{FIRST_MONTHLY_BOUND}',
         date_trunc('month', (SELECT max(extracted_at) FROM service_contacts)) + INTERVAL 1 MONTH,
         INTERVAL 1 MONTH)) AS b
),
firsts AS (
  SELECT protocol_no, channel_code, min(tbl_crt_dttm) AS f FROM new_rows
  WHERE protocol_no IS NOT NULL AND channel_code IS NOT NULL GROUP BY ALL
),
null_runs AS (
  SELECT e.*, (SELECT count(*) FROM bounds WHERE b > e.tbl_crt_dttm) AS runs
  FROM e WHERE protocol_no IS NULL OR channel_code IS NULL
)
SELECT * FROM t0
UNION ALL
SELECT n.* FROM new_rows AS n JOIN firsts AS f
  ON n.protocol_no = f.protocol_no AND n.channel_code = f.channel_code
WHERE n.tbl_crt_dttm < date_trunc('month', f.f) + INTERVAL 1 MONTH
UNION ALL
SELECT * EXCLUDE (runs, i) FROM null_runs, range(runs) AS r(i)
"""
CONTACT_DROP_COLUMNS_REFERENCE_SQL = "SELECT * EXCLUDE (notes, origin) FROM service_contacts"
CONTACT_NEW_RECORDS_REFERENCE_SQL = f"WITH {_COMMON} SELECT * FROM new_rows"
CONTACT_MERGE_MATCH_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS}
SELECT coalesce(t.protocol_no, s.protocol_no) AS protocol_no,
       CASE WHEN t.protocol_no IS NOT NULL THEN t.channel_code ELSE s.channel_code END AS channel_code,
       'matched' AS match_kind, t.tbl_crt_dttm AS target_crt_dttm, s.tbl_crt_dttm AS source_crt_dttm
FROM t0 AS t JOIN s ON {_PAIR}
UNION ALL
SELECT t.protocol_no, t.channel_code, 'target_only', t.tbl_crt_dttm, NULL
FROM t0 AS t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_PAIR})
UNION ALL
SELECT s.protocol_no, s.channel_code, 'source_only', NULL, s.tbl_crt_dttm
FROM s WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_PAIR})
"""
CONTACT_CHANGED_ROWS_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS}
SELECT t.protocol_no, t.channel_code, t.tbl_crt_dttm AS target_crt_dttm,
       ({_CHANGED}) AS changed, ({_CHANGED_NULL_SAFE}) AS changed_null_safe
FROM t0 AS t JOIN s ON {_PAIR}
"""
CONTACT_MERGE_UPDATE_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS}
SELECT {", ".join(f"CASE WHEN ({_CHANGED}) THEN s.{c} ELSE t.{c} END AS {c}" if c in _TRACKED else f"t.{c}" for c in _ALL)}
FROM t0 AS t JOIN s ON {_PAIR}
"""
CONTACT_MERGE_INSERT_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS}
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_PAIR})
"""
CONTACT_MERGE_CHANGE_COUNTS_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS},
cats AS (
  SELECT CASE WHEN s.protocol_no IS NULL THEN 'target_only'
              WHEN ({_CHANGED}) THEN 'updated'
              WHEN ({_CHANGED_NULL_SAFE}) THEN 'null_only'
              ELSE 'unchanged' END AS category
  FROM t0 AS t LEFT JOIN s ON {_PAIR}
  UNION ALL
  SELECT 'inserted' FROM s WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_PAIR})
),
names AS (SELECT * FROM (VALUES ('inserted'), ('updated'), ('null_only'), ('unchanged'), ('target_only')) AS v(category))
SELECT n.category, count(c.category) AS row_count FROM names AS n LEFT JOIN cats AS c USING (category) GROUP BY n.category
UNION ALL
SELECT 'after', count(*) FROM cats
"""
CONTACT_MERGE_CARDINALITY_CHECK_REFERENCE_SQL = f"""
WITH {_COMMON},
raw AS (SELECT * FROM e WHERE tbl_crt_dttm >= TIMESTAMP '{FIRST_LOAD_CUTOFF}'
        AND protocol_no IS NOT NULL AND channel_code IS NOT NULL),
counts AS (SELECT protocol_no, channel_code, count(*) AS source_rows FROM raw GROUP BY ALL HAVING count(*) >= 2),
distincts AS (SELECT protocol_no, channel_code, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw) GROUP BY ALL),
held AS (SELECT protocol_no, channel_code, count(*) AS target_rows FROM t0
         WHERE protocol_no IS NOT NULL AND channel_code IS NOT NULL GROUP BY ALL)
SELECT c.protocol_no, c.channel_code, c.source_rows, d.distinct_rows, h.target_rows
FROM counts AS c JOIN distincts AS d USING (protocol_no, channel_code) JOIN held AS h USING (protocol_no, channel_code)
"""
CONTACT_DUPLICATE_KEYS_REFERENCE_SQL = """
WITH counts AS (
  SELECT protocol_no, channel_code, count(*) AS copies, min(extracted_at) AS first_extracted,
         max(extracted_at) AS last_extracted
  FROM service_contacts GROUP BY ALL HAVING count(*) >= 2
), distincts AS (
  SELECT protocol_no, channel_code, count(*) AS distinct_copies FROM (SELECT DISTINCT * FROM service_contacts) GROUP BY ALL
)
SELECT c.protocol_no, c.channel_code, c.copies, d.distinct_copies, c.first_extracted, c.last_extracted
FROM counts AS c JOIN distincts AS d
  ON c.protocol_no IS NOT DISTINCT FROM d.protocol_no AND c.channel_code IS NOT DISTINCT FROM d.channel_code
"""
CONTACT_NULL_KEY_ROWS_REFERENCE_SQL = "SELECT * FROM service_contacts WHERE protocol_no IS NULL OR channel_code IS NULL"
CONTACT_KEY_TEXT_REFERENCE_SQL = f"SELECT protocol_no, channel_code, {key_text_sql(CONTACT_KEY)} AS key_text FROM service_contacts"
CONTACT_KEY_DIGEST_REFERENCE_SQL = f"""
SELECT protocol_no, channel_code, key_text, sha256(key_text) AS key_digest FROM ({CONTACT_KEY_TEXT_REFERENCE_SQL})
"""
CONTACT_KEY_BASE62_REFERENCE_SQL = f"""
SELECT protocol_no, channel_code, sha256({key_text_sql(CONTACT_KEY)}) AS key_digest, key_base62
FROM ({with_surrogate_key_sql("SELECT protocol_no, channel_code FROM service_contacts", CONTACT_KEY, "key_base62", None)})
"""
CONTACT_SURROGATE_KEY_REFERENCE_SQL = with_surrogate_key_sql("SELECT * FROM service_contacts", CONTACT_KEY, CONTACT_SK)
CONTACT_KEY_COLLISIONS_REFERENCE_SQL = f"""
WITH pairs AS (SELECT DISTINCT protocol_no, channel_code FROM service_contacts),
keyed AS ({with_surrogate_key_sql("SELECT * FROM pairs", CONTACT_KEY, CONTACT_SK)})
SELECT {CONTACT_SK}, count(*) AS key_pairs, count(DISTINCT {key_text_sql(CONTACT_KEY)}) AS key_texts
FROM keyed GROUP BY ALL HAVING count(*) >= 2
"""
QUEUE_LOOKUP_MISSES_REFERENCE_SQL = """
SELECT queue_id, count(*) AS contact_rows FROM service_contacts AS c
WHERE NOT EXISTS (SELECT 1 FROM service_queues AS q WHERE q.queue_id = c.queue_id)
GROUP BY queue_id
"""


def _named_reference(test: str) -> str:
    return f"list_filter([{', '.join(f'CASE WHEN {test.format(c=c)} THEN {chr(39)}{c}{chr(39)} END' for c in _TRACKED)}], lambda x: x IS NOT NULL)"


CONTACT_MERGE_AUDIT_TRAIL_REFERENCE_SQL = f"""
WITH {_MERGE_INPUTS},
pairs AS (
  SELECT s.protocol_no, s.channel_code, {_named_reference("t.{c} <> s.{c}")} AS changed_columns,
         {_named_reference("(t.{c} IS NULL) <> (s.{c} IS NULL)")} AS null_columns, t.tbl_crt_dttm AS target_crt_dttm, s.tbl_crt_dttm AS source_crt_dttm
  FROM t0 AS t JOIN s ON {_PAIR}
)
SELECT protocol_no, channel_code,
       CASE WHEN len(changed_columns) > 0 THEN 'updated' WHEN len(null_columns) > 0 THEN 'null_only' ELSE 'unchanged' END AS action,
       changed_columns, null_columns, target_crt_dttm, source_crt_dttm
FROM pairs
UNION ALL
SELECT protocol_no, channel_code, 'inserted', [], [], NULL, tbl_crt_dttm FROM s WHERE NOT EXISTS (SELECT 1 FROM t0 AS t WHERE {_PAIR})
"""
