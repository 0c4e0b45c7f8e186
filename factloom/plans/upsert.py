"""Upsert a batch into a copy of a table, for trying a merge before running it.

``merge_into_copy`` writes the given target rows to a new table in a fresh
workspace, merges the batch into it with the load's merge rules, and returns
the merged table, leaving the real target untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.loads import merge_table
from factloom.plans.workspace import new_workspace
from factloom.sources.tables import overwrite_table


def merge_into_copy(
    spark: SparkSession,
    target_rows: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    excluded: Sequence[str] = (),
    null_safe: bool = False,
    label: str = "merge_trial",
) -> DataFrame:
    workspace = new_workspace(spark, label)
    table = f"{workspace}.target"
    overwrite_table(target_rows, table)
    merge_table(spark, batch, table, keys, excluded, null_safe)
    return spark.table(table)
