"""Physical-plan checks: vectorised key encoding, no row-at-a-time UDF, no nested-loop joins."""

from pyspark.sql import functions as F

from factloom.functions.keys import with_surrogate_key
from factloom.plans.contact_fact import contact_rows
from factloom.plans.loads import LoadSpec, full_load, incremental_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_surrogate_key_is_arrow_batched(spark, data_dir):
    li = spark.read.parquet(f"{data_dir}/sf0.001/lineitem.parquet")
    text = plan(with_surrogate_key(li, ["l_orderkey", "l_linenumber"], "sk"))
    assert "ArrowEvalPython" in text
    assert "BatchEvalPython" not in text


def test_incremental_rows_hash_only_after_anti_join(spark, workspace, data_dir):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/service_contacts.parquet")
    queues = spark.read.parquet(f"{data_dir}/sf0.001/service_queues.parquet")
    rows = contact_rows(spark, contacts, queues)
    spec = LoadSpec(f"{workspace}.contact_fact", ("protocol_no", "channel_code"), "contact_sk")
    full_load(spark, rows.limit(10), spec)
    fresh, _ = incremental_rows(rows, spark.table(spec.target), spec)
    text = plan(fresh)
    assert text.index("ArrowEvalPython") < text.index("LeftAnti")
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_small_batch_does_not_shuffle_the_target(spark, workspace):
    spec = LoadSpec(f"{workspace}.fact", ("k",), "sk", excluded=())
    full_load(spark, spark.range(5000).selectExpr("id AS k", "id AS v"), spec)
    spark.range(4990, 5010).selectExpr("id AS k", "id AS v").write.saveAsTable(f"{workspace}.batch")
    rows, _ = incremental_rows(spark.table(f"{workspace}.batch"), spark.table(spec.target), spec)
    lines = plan(rows).splitlines()
    target = next(n for n, line in enumerate(lines) if "FileScan" in line and ".fact[" in line)
    above = next(line for line in reversed(lines[:target]) if "Exchange" in line or "Join" in line)
    assert "BroadcastHashJoin" in above and "LeftSemi" in above
    assert rows.count() == 10


def test_extract_window_filter_reaches_scan(spark, data_dir):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/service_contacts.parquet")
    queues = spark.read.parquet(f"{data_dir}/sf0.001/service_queues.parquet")
    rows = contact_rows(spark, contacts, queues).where(F.col("tbl_crt_dttm") < F.lit("2026-01-01").cast("timestamp_ntz"))
    text = plan(rows.select("protocol_no", "queue_code"))
    assert "PushedFilters: [IsNotNull(extracted_at), LessThan(extracted_at" in text
    assert "ReadSchema: struct<protocol_no:string,queue_id:bigint,extracted_at:timestamp_ntz>" in text
