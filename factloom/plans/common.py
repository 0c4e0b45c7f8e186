"""Helpers shared by the plan modules."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.plans.jobs import run_job
from factloom.plans.workspace import new_workspace


def ts(value: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value).cast("timestamp_ntz")


def window(rows: DataFrame, column: str, params: dict) -> DataFrame:
    """Keep rows with ``since <= column < until`` for the bounds present in ``params``."""
    if params.get("since"):
        rows = rows.where(F.col(column) >= ts(params["since"]))
    if params.get("until"):
        rows = rows.where(F.col(column) < ts(params["until"]))
    return rows


def run_in(spark: SparkSession, workspace: str, job: str, **params) -> object:
    """Run a named job, recording its status in the workspace's ``job_runs`` table."""
    return run_job(spark, job, json.dumps(params), status_table=f"{workspace}.job_runs").result


def parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


__all__ = ["new_workspace", "parquet_table", "run_in", "ts", "window"]
