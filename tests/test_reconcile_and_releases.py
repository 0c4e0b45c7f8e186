"""Reconciliation of tables, and releases behind a view."""

import pytest
from pyspark.errors import PySparkException

from factloom.operators.reconcile import differing_ranges, reconcile
from factloom.sources.releases import current_release, publish, releases, roll_back
from factloom.sources.tables import TableNotFound

SCHEMA = "k int, month string, v string, w array<int>, audit int"


def test_one_altered_row_is_found_in_its_range(spark):
    rows = [(n, f"m{n % 5}", f"v{n}", [n, None], n) for n in range(200)] + [(7, "m2", "v7", [7, None], 7)] * 2
    target = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert differing_ranges(spark.createDataFrame(rows[::-1], SCHEMA), target, "month", target.columns) == []
    altered = [(*rows[13][:3], [13], 0), *rows[:13], *rows[14:]]
    source = spark.createDataFrame(altered, SCHEMA)
    assert differing_ranges(source, target, "month", ["k", "v", "w"]) == [{"month": "m3"}]
    assert [tuple(r) for r in reconcile(source, target, ["k"], "month", ["audit"]).collect()] == [(13, "changed", ["w"])]


def test_every_kind_of_difference(spark):
    same = (1, "a", "x", None, 0)
    target = spark.createDataFrame([same, (2, "a", None, None, 0), (3, None, "x", None, 0), (4, "b", "x", None, 0), (5, "b", "x", None, 0), (None, "c", "x", None, 0)], SCHEMA)
    source = spark.createDataFrame([same, (2, "a", "y", None, 1), (4, "d", "x", None, 0), (5, "b", "x", None, 0), (5, "b", "x", None, 0), (6, None, "x", None, 0), (None, "c", "x", None, 0)], SCHEMA)
    found = {r["k"]: (r["difference"], r["changed_columns"]) for r in reconcile(source, target, ["k"], "month", ["audit"]).collect()}
    assert found.keys() == {2, 3, 4, 5, 6}
    assert found[2] == ("changed", ["v"]) and found[4] == ("changed", ["month"])
    assert found[3][0] == "extra" and found[5][0] == found[6][0] == "missing"


def test_releases_can_be_rolled_back(spark, workspace):
    name = f"{workspace}.published"
    assert current_release(spark, name) is None
    with pytest.raises(TableNotFound):
        roll_back(spark, name)
    for number in range(1, 6):
        assert publish(spark.range(number).withColumnRenamed("id", f"c{number}"), name, kept=2) == number
    assert releases(spark, name) == [3, 4, 5] and spark.table(name).columns == ["c5"] and spark.table(name).count() == 5
    with pytest.raises(PySparkException):
        publish(spark.range(3).selectExpr("raise_error('made to fail') AS c"), name)
    assert current_release(spark, name) == 5
    assert roll_back(spark, name) == 4 and spark.table(name).columns == ["c4"]
    assert roll_back(spark, name, 5) == 5 and spark.table(name).count() == 5
    with pytest.raises(TableNotFound):
        roll_back(spark, name, 1)
