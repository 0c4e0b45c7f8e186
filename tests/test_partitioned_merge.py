"""Merges keep the target's definition, and of a partitioned target every untouched file."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from factloom.operators.merge import merge_result
from factloom.plans import loads
from factloom.plans.loads import LoadSpec, incremental_load, merge_table
from factloom.sources import tables
from factloom.sources.tables import finish_rewrite, overwrite_table, partition_columns, read_table

COLUMNS = "k int, v string, at string, place string"
ROWS = [(1, "a", "t0", "x"), (2, "b", "t0", "x"), (3, "c", "t0", "y"), (4, "d", "t0", "z'q"), (5, "e", "t0", None), (None, "n", "t0", "y"), (6, "f", "t0", "w")]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def files(spark, name):
    spark.catalog.refreshTable(name)
    found = spark.table(name).select("place", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {p: {r["file"] for r in found if r["place"] == p} for p in {r["place"] for r in found}}


def definition(spark, name):
    skipped = ("Created Time", "Last Access", "Created By", "Location", "Statistics", "Partition Statistics", "Table Properties")
    described = [tuple(r) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r["col_name"] not in skipped]
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if not r["key"].startswith("transient")}
    return described, properties


@pytest.fixture()
def partitioned(spark, workspace):
    name = f"{workspace}.placed"
    overwrite_table(spark.createDataFrame(ROWS, COLUMNS), name, "orc", ["place"], "It's the \\ table")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner team' = 'a''b')")
    return name


def test_only_touched_partitions_are_rewritten(spark, partitioned):
    before, described = files(spark, partitioned), definition(spark, partitioned)
    facts = {r[0]: r[1] for r in described[0]}
    assert facts["Provider"] == "orc" and facts["Comment"] == "It's the \\ table"
    # 1 changes, 2 stays, 4 moves to a new place and leaves its own empty, 5 changes where the place is NULL, 9 is new.
    batch = spark.createDataFrame([(1, "A", "t1", "x"), (2, "b", "t1", "x"), (4, "D", "t1", "new"), (5, "E", "t1", None), (9, "i", "t1", "w")], COLUMNS)
    expected = bag(merge_result(spark.table(partitioned), batch, ["k"], ["at"]))
    result = merge_table(spark, batch, partitioned, ["k"], ["at"])
    after = files(spark, partitioned)
    assert bag(spark.table(partitioned)) == expected and result.written_rows == len(ROWS) + 1
    assert after["y"] == before["y"] and "z'q" not in after
    assert all(after[p].isdisjoint(before.get(p, ())) for p in ("x", "w", "new", None))
    assert {p["place"]: (i, u) for p, i, u in result.details["partitions"]} == {"x": (0, 1), "z'q": (0, 0), "new": (0, 1), None: (0, 1), "w": (1, 0)}
    assert definition(spark, partitioned) == described
    again = merge_table(spark, batch, partitioned, ["k"], ["at"])
    assert again.skipped and files(spark, partitioned) == after


def test_stopped_rewrite_is_completed_by_the_next_load(spark, partitioned, monkeypatch):
    batch = spark.createDataFrame([(1, "A", "t1", "y"), (4, "D", "t1", "new")], COLUMNS)
    expected = bag(merge_result(spark.table(partitioned), batch, ["k"], ["at"]))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "finish_rewrite", stop)
        patched.setattr(loads, "finish_rewrite", finish_rewrite)
        with pytest.raises(KeyboardInterrupt):
            merge_table(spark, batch, partitioned, ["k"], ["at"])
    assert bag(read_table(spark, partitioned)) == Counter(ROWS)
    known = spark.createDataFrame([(1, "ignored", "t2", "y")], COLUMNS).drop("sk")
    assert incremental_load(spark, known, LoadSpec(partitioned, ("k",), "v", excluded=())).skipped
    assert bag(spark.table(partitioned)) == expected


def test_unpartitioned_target_keeps_its_definition(spark, workspace):
    name = f"{workspace}.plain"
    overwrite_table(spark.createDataFrame(ROWS, COLUMNS), name, "orc", comment="kept")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('a' = 'b')")
    described = definition(spark, name)
    merge_table(spark, spark.createDataFrame([(1, "A", "t1", "q")], COLUMNS), name, ["k"], ["at"])
    assert definition(spark, name) == described and partition_columns(spark, name) == []
    assert bag(spark.table(name).where("k = 1")) == Counter([(1, "A", "t0", "q")])
