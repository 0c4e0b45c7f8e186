"""Column-level operators: drop columns, move a derived column last."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from factloom.functions.keys import with_last_column
from factloom.identifiers import col


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop top-level columns by name, ignoring case.

    Unknown names and nested paths such as ``origin.geo_state`` are ignored, and
    every other column keeps its position and values.  The result is a single
    projection, so Catalyst prunes the dropped columns from the scan.
    """
    drop = {n.lower() for n in names}
    return df.select(*[col(c) for c in df.columns if c.lower() not in drop])


__all__ = ["drop_columns", "with_last_column"]
