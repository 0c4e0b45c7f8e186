"""Order fact: every order enriched with its customer's name and segment.

The lookup keeps only customers outside the MACHINERY segment, so orders of
those customers (and of unknown customers) get NULL customer fields.  The
natural key is ``(o_orderkey, o_custkey)`` and the surrogate key ``order_sk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factloom.functions.keys import with_surrogate_key
from factloom.operators.records import new_records
from factloom.plans.common import new_workspace, parquet_table, run_in, window
from factloom.plans.jobs import register_job
from factloom.plans.loads import LoadSpec, full_load, incremental_load
from factloom.plans.reference_sql import with_surrogate_key_sql
from factloom.sources.tables import extract, read_source_tables

ORDER_KEY = ("o_orderkey", "o_custkey")
ORDER_SK = "order_sk"
TIME_COLUMN = "o_orderdate"
# The order fact as first loaded holds the orders placed before this time.
FIRST_LOAD_CUTOFF = "1999-01-01 00:00:00"

ORDER_EXTRACT_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, c.c_name, c.c_mktsegment
FROM {orders} AS o
LEFT JOIN (SELECT * FROM {customer} WHERE c_mktsegment <> 'MACHINERY') AS c ON o.o_custkey = c.c_custkey
"""


def order_fact_spec(target: str) -> LoadSpec:
    return LoadSpec(target=target, natural_key=("o_orderkey",), surrogate_columns=ORDER_KEY, surrogate_key=ORDER_SK, excluded=())


def order_rows(spark: SparkSession, orders: DataFrame, customer: DataFrame) -> DataFrame:
    return extract(spark, ORDER_EXTRACT_SQL, orders=orders, customer=customer)


def _extract_window(spark: SparkSession, params: dict) -> DataFrame:
    t = read_source_tables(spark, ("orders", "customer"), params.get("source_dir"), params.get("source_database"))
    return window(order_rows(spark, t["orders"], t["customer"]), TIME_COLUMN, params)


@register_job("order_fact_full_load")
def run_order_full_load(spark: SparkSession, params: dict):
    """Replace the order fact with the (optionally windowed) order extract."""
    return full_load(spark, _extract_window(spark, params), order_fact_spec(params["target"]))


@register_job("order_fact_incremental_load")
def run_order_incremental_load(spark: SparkSession, params: dict):
    """Append orders whose natural key the order fact lacks."""
    return incremental_load(spark, _extract_window(spark, params), order_fact_spec(params["target"]))


def _loaded(spark: SparkSession, source_dir: str, until: str | None = FIRST_LOAD_CUTOFF) -> tuple[str, str]:
    workspace = new_workspace(spark, "order_fact")
    target = f"{workspace}.order_fact"
    params = {"source_dir": source_dir, "target": target}
    if until:
        params["until"] = until
    run_in(spark, workspace, "order_fact_full_load", **params)
    return workspace, target


def order_fact_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the order fact; returns the written table."""
    _, target = _loaded(spark, source_dir, until=None)
    return spark.table(target)


def order_fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders before 1999, then append the rest through the incremental job."""
    workspace, target = _loaded(spark, source_dir)
    run_in(spark, workspace, "order_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.table(target)


def order_fact_new_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed, enriched orders whose natural key the pre-1999 order fact lacks."""
    _, target = _loaded(spark, source_dir)
    fresh = new_records(_extract_window(spark, {"source_dir": source_dir}), spark.table(target), ORDER_KEY)
    return with_surrogate_key(fresh, ORDER_KEY, ORDER_SK)


def order_fact_empty_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second incremental run finds nothing new and writes nothing."""
    workspace, target = _loaded(spark, source_dir)
    run_in(spark, workspace, "order_fact_incremental_load", source_dir=source_dir, target=target)
    rerun = run_in(spark, workspace, "order_fact_incremental_load", source_dir=source_dir, target=target)
    return spark.createDataFrame([(rerun.written_rows,)], "new_rows BIGINT")


def order_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the surrogate key of (o_orderkey, o_custkey) last."""
    return with_surrogate_key(parquet_table(spark, source_dir, "orders"), ORDER_KEY, ORDER_SK)


def lineitem_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line item with the surrogate key of (l_orderkey, l_linenumber) last."""
    return with_surrogate_key(parquet_table(spark, source_dir, "lineitem"), ("l_orderkey", "l_linenumber"), "line_sk")


_EXTRACT_REFERENCE = """
SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, c.c_name, c.c_mktsegment
FROM orders AS o LEFT JOIN (SELECT * FROM customer WHERE c_mktsegment <> 'MACHINERY') AS c ON o.o_custkey = c.c_custkey
"""
ORDER_FACT_FULL_LOAD_REFERENCE_SQL = with_surrogate_key_sql(_EXTRACT_REFERENCE, ORDER_KEY, ORDER_SK)
ORDER_FACT_INCREMENTAL_LOAD_REFERENCE_SQL = ORDER_FACT_FULL_LOAD_REFERENCE_SQL
ORDER_FACT_NEW_RECORDS_REFERENCE_SQL = f"""
WITH e AS ({ORDER_FACT_FULL_LOAD_REFERENCE_SQL}),
t0 AS (SELECT * FROM e WHERE o_orderdate < TIMESTAMP '{FIRST_LOAD_CUTOFF}')
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM t0 WHERE t0.o_orderkey = e.o_orderkey AND t0.o_custkey = e.o_custkey)
"""
ORDER_FACT_EMPTY_INCREMENT_REFERENCE_SQL = "SELECT 0::BIGINT AS new_rows"
ORDER_SURROGATE_KEY_REFERENCE_SQL = with_surrogate_key_sql("SELECT * FROM orders", ORDER_KEY, ORDER_SK)
LINEITEM_SURROGATE_KEY_REFERENCE_SQL = with_surrogate_key_sql(
    "SELECT * FROM lineitem", ("l_orderkey", "l_linenumber"), "line_sk"
)
