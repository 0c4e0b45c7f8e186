"""A fresh catalog database per run of the bundled acceptance jobs.

The jobs in :mod:`factloom.plans` that take ``(spark, source_dir)`` load the
bundled sample tables into target tables and return what they wrote.  Each run
gets its own database under the shared checkpoint folder, so a run never sees
tables left by an earlier one and runs can go side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from factloom.identifiers import quote
from factloom.sources.tables import checkpoint_root


def new_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty database for one run and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{checkpoint_root(spark)}/factloom_runs/{name}.db"
    spark.sql(f"CREATE DATABASE {quote(name)} LOCATION '{location}'")
    return name
