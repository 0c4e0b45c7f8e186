from collections import Counter

import pytest
from pyspark.sql import functions as F

from factloom.operators.columns import drop_columns
from factloom.operators.merge import (
    MergeCardinalityError,
    MergeError,
    merge_change_counts,
    merge_match,
    merge_result,
)
from factloom.operators.records import first_per_key, latest_per_key, new_records
from factloom.plans.loads import merge_table
from factloom.sources.tables import TableNotFound, overwrite_table

TARGET = [
    (1, "a", 10), (2, "b", 20), (3, None, 30), (4, "d", 40), (5, None, 50), (6, "f", 60),
    (7, "g", 70), (7, "h", 71), (None, "n", 0),
]
SOURCE = [(1, "a", 10), (2, "B", 20), (3, "c", 30), (4, None, 40), (5, "e", 51), (7, "g", 70), (8, "x", 80), (8, "y", 81), (None, "n", 0)]


@pytest.fixture()
def frames(spark):
    target = spark.createDataFrame([(k, n, q, "t0", "keep") for k, n, q in TARGET], "k int, name string, qty int, audit string, note string")
    source = spark.createDataFrame([(k, n, q, "t1") for k, n, q in SOURCE], "k int, name string, qty int, audit string")
    return target, source


def bag(df):
    return Counter(tuple(r) for r in df.collect())


EXPECTED = Counter([
    (1, "a", 10, "t0", "keep"), (2, "B", 20, "t0", "keep"), (3, None, 30, "t0", "keep"), (4, "d", 40, "t0", "keep"),
    (5, "e", 51, "t0", "keep"), (6, "f", 60, "t0", "keep"), (7, "g", 70, "t0", "keep"), (7, "g", 70, "t0", "keep"),
    (8, "x", 80, "t1", None), (8, "y", 81, "t1", None), (None, "n", 0, "t0", "keep"), (None, "n", 0, "t1", None),
])


def test_golden_merge(frames):
    target, source = frames
    assert bag(merge_result(target, source, ["k"], ["audit"])) == EXPECTED


def test_golden_merge_null_safe(frames):
    target, source = frames
    expected = EXPECTED.copy()
    expected -= Counter([(3, None, 30, "t0", "keep"), (4, "d", 40, "t0", "keep")])
    expected += Counter([(3, "c", 30, "t0", "keep"), (4, None, 40, "t0", "keep")])
    assert bag(merge_result(target, source, ["k"], ["audit"], null_safe=True)) == expected


def test_new_records_on_golden_inputs(frames):
    target, source = frames
    assert sorted(bag(new_records(source, target, ["k"])).elements(), key=str) == sorted(
        [(8, "x", 80, "t1"), (8, "y", 81, "t1"), (None, "n", 0, "t1")], key=str
    )


def test_change_counts_add_up(frames):
    target, source = frames
    counts = dict(merge_change_counts(target, source, ["k"], ["audit"]).collect())
    assert counts == {"inserted": 3, "updated": 3, "null_only": 2, "unchanged": 2, "target_only": 2, "after": 12}


def test_merge_match_kinds(frames):
    target, source = frames
    kinds = Counter(r.match_kind for r in merge_match(target, source, ["k"]).collect())
    assert kinds == {"matched": 7, "target_only": 2, "source_only": 3}


def test_merge_only_keys_and_excluded_inserts_only(spark):
    target = spark.createDataFrame([(1, "t0")], "k int, audit string")
    source = spark.createDataFrame([(1, "t1"), (2, "t1")], "k int, audit string")
    assert bag(merge_result(target, source, ["k"], ["audit"])) == Counter([(1, "t0"), (2, "t1")])


def test_merge_rejects_unknown_source_column_and_map_column(spark):
    target = spark.createDataFrame([(1, {"a": 1})], "k int, m map<string,int>")
    with pytest.raises(MergeError):
        merge_result(target, spark.createDataFrame([(1, 2)], "k int, extra int"), ["k"])
    with pytest.raises(MergeError):
        merge_result(target, spark.createDataFrame([(1, {"a": 2})], "k int, m map<string,int>"), ["k"])


def test_merge_table_duplicate_source_key_fails_and_keeps_target(spark, workspace, frames):
    target, source = frames
    name = f"{workspace}.golden"
    overwrite_table(target, name)
    before = bag(spark.table(name))
    doubled = source.unionByName(source.where("k = 2").withColumn("qty", F.lit(99)))
    with pytest.raises(MergeCardinalityError):
        merge_table(spark, doubled, name, ["k"], ["audit"])
    assert bag(spark.table(name)) == before


def test_merge_table_writes_result(spark, workspace, frames):
    target, source = frames
    name = f"{workspace}.golden"
    overwrite_table(target, name)
    result = merge_table(spark, source, name, ["k"], ["audit"])
    assert result.written_rows == 12
    assert bag(spark.table(name)) == EXPECTED


def test_merge_table_missing_target(spark, frames):
    with pytest.raises(TableNotFound):
        merge_table(spark, frames[1], "no_such_db_table", ["k"])


def test_drop_columns_ignores_case_paths_and_unknown(spark):
    df = spark.createDataFrame([(1, (2, 3), "n")], "a int, origin struct<x:int,y:int>, notes string")
    assert drop_columns(df, ["NOTES", "origin.x", "nope"]).columns == ["a", "origin"]
    assert drop_columns(df, ["ORIGIN"]).columns == ["a", "notes"]


def test_latest_and_first_per_key(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 2, "z"), ("b", 5, "q"), (None, 1, "n"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    assert bag(latest_per_key(df, ["k"], "t")) == Counter([("a", 2, "y"), ("a", 2, "z"), ("b", 5, "q"), (None, 1, "n"), (None, 1, "n")])
    firsts = bag(first_per_key(df, ["k"], ["t", "v"]))
    assert firsts == Counter([("a", 1, "x"), ("b", 5, "q"), (None, 1, "n"), (None, 1, "n")])


def test_new_records_hot_null_key_keeps_every_row(spark):
    # A third of the rows share one NULL key; all of them must survive the anti join.
    rows = [(None, i) for i in range(300)] + [(f"k{i}", i) for i in range(600)]
    source = spark.createDataFrame(rows, "k string, v int")
    target = spark.createDataFrame([(f"k{i}", 0) for i in range(0, 600, 2)], "k string, v int")
    out = new_records(source, target, ["k"])
    assert out.count() == 300 + 300
    assert out.columns == ["k", "v"]
