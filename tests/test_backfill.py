"""A backfill that stops carries on, and a slice that was written but not noted replaces itself."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from factloom.plans.backfill import backfill
from factloom.plans.loads import LoadSpec


def test_backfill_resumes_without_repeating_slices(spark, workspace):
    spec = LoadSpec(f"{workspace}.fact", ("k",), "sk", excluded=(), partitioned_by=("part",))
    progress = f"{workspace}.progress"
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    slices = {part: spark.createDataFrame(rows, "k int, v string") for part in (3, 1, 2)}
    broken = dict(slices)
    broken[1] = slices[1].selectExpr("k", "IF(v = 'c', raise_error('made to fail'), v) AS v")
    with pytest.raises(PySparkException):
        backfill(spark, broken, spec, progress)
    spark.catalog.refreshTable(spec.target)
    assert Counter(r["part"] for r in spark.table(spec.target).collect()) == {3: 4}

    # The second run writes slice 1 but stops before it notes it, so the third writes it again.
    spark.sql(f"INSERT INTO {spec.target} SELECT k, v, sk, 1 FROM {spec.target} WHERE v = 'a'")
    result = backfill(spark, slices, spec, progress)
    assert (result.details, result.written_rows) == ({"run_no": 2, "slices": [1, 2]}, 8)
    found = Counter((r["part"], r["k"], r["v"]) for r in spark.table(spec.target).collect())
    assert found == Counter((part, *row) for part in slices for row in rows)
    last = backfill(spark, slices, spec, progress)
    assert last.skipped and last.written_rows == 0
    assert {(r["slice"], r["run_no"]) for r in spark.table(progress).where("slice != ''").collect()} == {("3", 1), ("1", 2), ("2", 2)}


def test_nothing_to_load(spark, workspace):
    spec = LoadSpec(f"{workspace}.fact", ("k",), "sk", excluded=(), partitioned_by=("part",))
    assert backfill(spark, {}, spec, f"{workspace}.progress").skipped
