import collections
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.plans.contact_fact import CONTACT_KEY, contact_fact_spec, contact_rows
from factloom.plans.common import run_in
from factloom.sources.tables import checkpoint_root, overwrite_table
from factloom.streaming.contact_stream import contact_fact_stream_restart, run_contact_stream_append
from factloom.streaming.stream_load import FirstRowPerKey, read_table_stream
from factloom.streaming.survey_stream import start_survey_stream


def split_files(spark, df, column, parts):
    """Write df ordered by column as several files in a new folder, oldest first (small test data)."""
    folder = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex}"
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(column)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def hashable(value):
    if hasattr(value, "asDict"):
        return tuple(hashable(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(hashable(v) for v in value)
    return value


def bag(df):
    return collections.Counter(hashable(r) for r in df.collect())


def test_stream_over_many_batches_equals_single_batch(spark, workspace, data_dir):
    src = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{src}/service_contacts.parquet")
    folder = split_files(spark, contacts, "extracted_at", 4)
    results = []
    for batches in (None, 1):
        target = f"{workspace}.fact_{uuid.uuid4().hex[:6]}"
        run_in(spark, workspace, "contact_fact_full_load", source_dir=src, target=target, until="2026-01-01 00:00:00")
        checkpoint = f"{checkpoint_root(spark)}/test-ckpt-{uuid.uuid4().hex}"
        run_contact_stream_append(spark, folder, f"{src}/service_queues.parquet", target, checkpoint, batches)
        spark.catalog.refreshTable(target)
        results.append(spark.table(target))
    one, many = results
    assert bag(one) == bag(many)
    new_keys = many.where(F.col("tbl_crt_dttm") >= F.lit("2026-01-01").cast("timestamp_ntz"))
    new_keys = new_keys.where(F.col("protocol_no").isNotNull() & F.col("channel_code").isNotNull())
    assert new_keys.groupBy(*CONTACT_KEY).count().where("count > 1").count() == 0
    null_key = F.col("protocol_no").isNull() | F.col("channel_code").isNull()
    early = F.col("extracted_at") < F.lit("2026-01-01").cast("timestamp_ntz")
    null_rows = contacts.where(null_key).count() + contacts.where(null_key & early).count()
    assert many.where(F.col("protocol_no").isNull() | F.col("channel_code").isNull()).count() == null_rows


def test_restart_after_stop_matches_uninterrupted_run(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{src}/service_contacts.parquet")
    folder = split_files(spark, contacts, "extracted_at", 5)
    restarted = contact_fact_stream_restart(spark, src, contacts_path=folder)
    from factloom.streaming.contact_stream import contact_fact_stream_load

    assert bag(restarted) == bag(contact_fact_stream_load(spark, src))


def test_replayed_micro_batch_is_skipped(spark, workspace, data_dir):
    src = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{src}/service_contacts.parquet")
    queues = spark.read.parquet(f"{src}/service_queues.parquet")
    target = f"{workspace}.fact"
    run_in(spark, workspace, "contact_fact_full_load", source_dir=src, target=target, until="2026-01-01 00:00:00")
    fn = FirstRowPerKey(contact_fact_spec(target), lambda b: contact_rows(b.sparkSession, b, queues), ["tbl_crt_dttm"], f"{checkpoint_root(spark)}/ledger-{uuid.uuid4().hex}")
    fn.freeze_target_keys(spark)
    fn(contacts, 0)
    spark.catalog.refreshTable(target)
    after_first = spark.table(target).count()
    fn(contacts, 0)
    spark.catalog.refreshTable(target)
    assert spark.table(target).count() == after_first


@pytest.mark.parametrize("partitioned_by", [(), ("answer_channel",)])
def test_late_survey_answer_replaces_later_one(spark, workspace, partitioned_by):
    schema = "answer_id bigint, protocol_no string, channel_code string, answered_at timestamp_ntz, nps_score int, csat_score int, comment string, answer_channel string"
    ts = lambda s: F.lit(s).cast("timestamp_ntz")
    # Made-up answers: contact P1 is answered late on 5 March, the answer of 1 March arrives in the next file.
    first = spark.createDataFrame([(1, "P1", "CHAT", None, 9, 5, "ok", "SMS"), (2, "P2", "CHAT", None, 7, 4, None, "SMS"), (3, None, "CHAT", None, 5, 3, None, "IVR")], schema.replace("timestamp_ntz", "string"))
    first = first.withColumn("answered_at", F.when(F.col("answer_id") == 1, ts("2026-03-05 10:00:00")).otherwise(ts("2026-03-02 10:00:00")))
    late = spark.createDataFrame([(4, "P1", "CHAT", None, 3, 1, "late", "EMAIL"), (5, "P2", "CHAT", None, 1, 1, None, "SMS"), (6, None, "CHAT", None, 2, 2, None, "IVR")], schema.replace("timestamp_ntz", "string"))
    late = late.withColumn("answered_at", F.when(F.col("answer_id") == 4, ts("2026-03-01 10:00:00")).otherwise(ts("2026-04-01 10:00:00")))
    target = f"{workspace}.survey"
    fact_cols = ["answer_id", "protocol_no", "channel_code", "answered_at", "nps_score", "csat_score", "comment", "answer_channel"]
    seed = first.limit(0).select(*fact_cols).withColumn("tbl_crt_dttm", F.col("answered_at")).withColumn("tbl_updt_dttm", F.col("answered_at")).withColumn("survey_sk", F.lit("x"))
    overwrite_table(seed, target, partitioned_by=partitioned_by)
    folder = f"{checkpoint_root(spark)}/test-answers-{uuid.uuid4().hex}"
    first.select(*fact_cols).coalesce(1).write.parquet(folder)
    late.select(*fact_cols).coalesce(1).write.mode("append").parquet(folder)
    stream = read_table_stream(spark, folder, 1)
    start_survey_stream(stream, target, f"{checkpoint_root(spark)}/test-ckpt-{uuid.uuid4().hex}").awaitTermination()
    spark.catalog.refreshTable(target)
    assert sorted(r.answer_id for r in spark.table(target).collect()) == [2, 3, 4, 6]


def test_stream_merge_equals_batch_merge_of_the_same_batch(spark, data_dir):
    from factloom.operators.merge import merge_result
    from factloom.operators.records import latest_per_key
    from factloom.plans.contact_fact import _keyed_extract
    from factloom.streaming.contact_stream import contact_fact_stream_merge

    src = f"{data_dir}/sf0.001"
    streamed = contact_fact_stream_merge(spark, src)
    rows = _keyed_extract(spark, src)
    start = rows.where(F.col("tbl_crt_dttm") < F.lit("2026-01-01").cast("timestamp_ntz"))
    batch = latest_per_key(rows, CONTACT_KEY, "tbl_crt_dttm")
    expected = merge_result(start, batch, CONTACT_KEY, ("tbl_crt_dttm", "tbl_updt_dttm"))
    assert bag(streamed) == bag(expected)


def test_later_copies_first_give_the_same_table(spark, workspace, data_dir):
    src = f"{data_dir}/sf0.001"
    contacts = spark.read.parquet(f"{src}/service_contacts.parquet")
    folder = split_files(spark, contacts, F.desc("extracted_at"), 3)
    results = []
    for path, files in ((f"{src}/service_contacts.parquet", None), (folder, 1)):
        target = f"{workspace}.fact_{uuid.uuid4().hex[:6]}"
        run_in(spark, workspace, "contact_fact_full_load", source_dir=src, target=target, until="2026-01-01 00:00:00")
        run_contact_stream_append(spark, path, f"{src}/service_queues.parquet", target, f"{checkpoint_root(spark)}/test-ckpt-{uuid.uuid4().hex}", files)
        spark.catalog.refreshTable(target)
        results.append(bag(spark.table(target)))
    assert results[0] == results[1]
