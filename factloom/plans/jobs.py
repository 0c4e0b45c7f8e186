"""Named load jobs with JSON parameters and a recorded run status.

A job is looked up by name, given its parameters as a JSON object, and run
once.  The run's status (``SUCCESS`` or ``FATAL_ERROR``), start and end time
and message are returned and, when ``status_table`` is given, appended to that
table.  Failures are re-raised after they are recorded, with their cause.

Command line::

    python -m factloom.plans.jobs contact_fact_full_load '{"source_dir": "...", "target": "dw.contact_fact"}'
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import SparkSession
from pyspark.sql import types as T

log = logging.getLogger("factloom.jobs")


class JobStatus(str, Enum):
    SUCCESS = "SUCCESS"
    FATAL_ERROR = "FATAL_ERROR"


@dataclass
class JobRun:
    name: str
    params: dict
    # A run that is broken off has failed.
    status: JobStatus = JobStatus.FATAL_ERROR
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None
    message: str = ""
    result: object = None


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("params_json", T.StringType()),
    ]
)

JobFunction = Callable[[SparkSession, dict], object]
_JOBS: dict[str, JobFunction] = {}


def register_job(name: str) -> Callable[[JobFunction], JobFunction]:
    """Decorator that makes ``fn(spark, params)`` runnable by name."""

    def wrap(fn: JobFunction) -> JobFunction:
        _JOBS[name] = fn
        return fn

    return wrap


def job_names() -> list[str]:
    _load_catalog()
    return sorted(_JOBS)


_PLAN_MODULES = ("contact_courses", "contact_fact", "contact_marts", "contact_months", "customer_master", "dimensions", "order_fact", "step_fact", "survey_fact")


def _load_catalog() -> None:
    """Import the plan modules; each registers its jobs when imported."""
    for module in _PLAN_MODULES:
        importlib.import_module(f"factloom.plans.{module}")


def _record(spark: SparkSession, run: JobRun, status_table: str) -> None:
    row = (run.name, run.status.value, run.start_time, run.end_time, run.message, json.dumps(run.params, default=str))
    frame = spark.createDataFrame([row], STATUS_SCHEMA)
    if spark.catalog.tableExists(status_table):
        frame.write.insertInto(status_table)
    else:
        frame.write.mode("append").saveAsTable(status_table)


def run_job(spark: SparkSession, name: str, params_json: str = "{}", status_table: str | None = None) -> JobRun:
    """Run the job ``name`` with parameters given as a JSON object."""
    if not name or not name.strip():
        raise ValueError("a job name is required")
    params = json.loads(params_json or "{}")
    if not isinstance(params, dict):
        raise ValueError("job parameters must be a JSON object")
    _load_catalog()
    run = JobRun(name=name, params=params, start_time=dt.datetime.now())
    log.info("starting job %s", name)
    try:
        if name not in _JOBS:
            raise LookupError(f"unknown job {name!r}; known jobs: {sorted(_JOBS)}")
        run.result = _JOBS[name](spark, params)
        run.status = JobStatus.SUCCESS
        run.message = "job finished"
    except Exception as exc:
        run.status = JobStatus.FATAL_ERROR
        run.message = f"{type(exc).__name__}: {exc}"
        log.exception("job %s failed", name)
        raise
    finally:
        run.end_time = dt.datetime.now()
        log.info("job %s finished with status %s", name, run.status.value)
        if status_table:
            _record(spark, run, status_table)
    return run


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or not argv[0].strip():
        print("usage: python -m factloom.plans.jobs JOB_NAME [PARAMS_JSON]", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.getOrCreate()
    params = argv[1] if len(argv) > 1 else "{}"
    status_table = json.loads(params).get("status_table")
    run = run_job(spark, argv[0], params, status_table)
    print(json.dumps({"job": run.name, "status": run.status.value, "start": str(run.start_time), "end": str(run.end_time)}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
