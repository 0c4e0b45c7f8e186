import json

import pytest
from pyspark.sql import functions as F

from factloom.plans.jobs import JobStatus, run_job
from factloom.plans.loads import LoadSpec, full_load, incremental_load
from factloom.sources.tables import SchemaMismatch, Staging, TableNotFound, overwrite_table, read_table


@pytest.fixture()
def batch(spark):
    rows = [("p1", "C", 1), ("p2", "C", 2), ("p2", "C", 2), (None, "C", 3), ("p3", None, 4)]
    return spark.createDataFrame(rows, "p string, ch string, v int")


def spec(name):
    return LoadSpec(target=name, natural_key=("p", "ch"), surrogate_key="sk", excluded=())


def test_full_load_creates_then_replaces_schema(spark, workspace, batch):
    name = f"{workspace}.fact"
    result = full_load(spark, batch, spec(name))
    assert result.written_rows == 5
    assert spark.table(name).columns == ["p", "ch", "v", "sk"]
    full_load(spark, batch.drop("v").withColumn("w", F.lit("x")), spec(name))
    assert spark.table(name).columns == ["p", "ch", "w", "sk"]
    full_load(spark, batch.limit(0), spec(name))
    assert spark.table(name).count() == 0


def test_incremental_load_appends_new_keys_and_null_keys_each_run(spark, workspace, batch):
    name = f"{workspace}.fact"
    full_load(spark, batch.where("p = 'p1'"), spec(name))
    first = incremental_load(spark, batch, spec(name))
    assert (first.extracted_rows, first.written_rows, first.skipped) == (5, 4, False)
    second = incremental_load(spark, batch, spec(name))
    assert (second.written_rows, second.skipped) == (2, False)
    assert spark.table(name).count() == 1 + 4 + 2


def test_large_batch_is_loaded_without_storing_it(spark, workspace, monkeypatch):
    name = f"{workspace}.fact"
    rows = spark.range(3000).selectExpr("concat('p', id % 2000) AS p", "IF(id % 100 = 7, NULL, 'C') AS ch", "CAST(id AS INT) AS v")
    full_load(spark, rows.where("v % 2000 < 1900"), spec(name))
    stored, write = {}, Staging.write

    def counted(area, df, label="stage"):
        table = write(area, df, label)
        stored[label] = area.read(table).count()
        return table

    monkeypatch.setattr(Staging, "write", counted)
    result = incremental_load(spark, rows, spec(name), staged_batch_rows=2999)
    # New are p1900 to p1999, once each; one of them and 29 other rows have no channel.
    assert (result.extracted_rows, result.written_rows) == (3000, 129)
    assert stored == {"new_keys": 99, "increment": 129}
    appended = spark.table(name).where("v BETWEEN 1900 AND 1999")
    assert appended.count() == appended.select("v").distinct().count() == 100
    keyed = rows.where("ch IS NOT NULL")
    assert incremental_load(spark, keyed, spec(name), staged_batch_rows=0).skipped


def test_incremental_load_skips_write_when_nothing_new(spark, workspace, batch):
    name = f"{workspace}.fact"
    keyed = batch.where("p IS NOT NULL AND ch IS NOT NULL")
    full_load(spark, keyed, spec(name))
    files = sorted(spark.table(name).inputFiles())
    result = incremental_load(spark, keyed, spec(name))
    assert result.skipped and result.written_rows == 0
    spark.catalog.refreshTable(name)
    assert sorted(spark.table(name).inputFiles()) == files


def test_incremental_load_needs_target_and_known_columns(spark, workspace, batch):
    with pytest.raises(TableNotFound):
        incremental_load(spark, batch, spec(f"{workspace}.missing"))
    name = f"{workspace}.fact"
    full_load(spark, batch.where("p = 'p1'"), spec(name))
    with pytest.raises(SchemaMismatch):
        incremental_load(spark, batch.withColumn("extra", F.lit(1)), spec(name))
    assert spark.table(name).count() == 1


def test_incremental_load_matches_columns_by_name(spark, workspace, batch):
    name = f"{workspace}.fact"
    full_load(spark, batch.where("p = 'p1'"), spec(name))
    incremental_load(spark, batch.select("v", "ch", "p"), spec(name))
    assert spark.table(name).where("p = 'p2'").select("v").distinct().first().v == 2


def test_job_runner_rejects_empty_name(spark):
    with pytest.raises(ValueError):
        run_job(spark, "", "{}")
    with pytest.raises(ValueError):
        run_job(spark, "   ", "{}")


def test_job_runner_records_success_and_failure(spark, workspace, data_dir):
    status = f"{workspace}.job_runs"
    params = json.dumps({"source_dir": f"{data_dir}/sf0.001", "target": f"{workspace}.customer_dim"})
    run = run_job(spark, "customer_dim_full_load", params, status_table=status)
    assert run.status is JobStatus.SUCCESS and run.start_time <= run.end_time
    with pytest.raises(TableNotFound):
        run_job(spark, "contact_fact_incremental_load", json.dumps({"source_dir": f"{data_dir}/sf0.001", "target": f"{workspace}.nope"}), status_table=status)
    with pytest.raises(LookupError):
        run_job(spark, "no_such_job", "{}", status_table=status)
    rows = spark.table(status).orderBy("start_time").collect()
    assert [r.status for r in rows] == ["SUCCESS", "FATAL_ERROR", "FATAL_ERROR"]
    assert all(r.start_time is not None and r.end_time is not None for r in rows)
    assert spark.table(f"{workspace}.customer_dim").columns[-1] == "customer_sk"


def test_failed_overwrite_keeps_rows_and_schema(spark, workspace):
    name = f"{workspace}.kept"
    overwrite_table(spark.range(5), name)
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(spark.range(9).selectExpr("IF(id = 7, raise_error('made to fail'), id) AS other"), name)
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 5
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__previous")
    assert read_table(spark, name).count() == 5


def test_null_keys_spread_over_partitions(spark):
    from factloom.operators.records import new_records

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(8000).selectExpr("id AS row", "CAST(NULL AS BIGINT) AS k")
        spread = new_records(rows, spark.range(10).selectExpr("id AS k"), ["k"]).selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in spread) == 8000
    assert max(r["count"] for r in spread) < 2000
