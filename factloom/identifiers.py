"""Quoting of column and table identifiers.

Every column reference goes through :func:`col` so that names containing dots,
spaces or back-ticks are read as one top-level column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-tick quote one identifier part."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str, alias: str | None = None) -> Column:
    """Column reference to a top-level column, optionally qualified by a DataFrame alias."""
    if alias is None:
        return F.col(quote(name))
    return F.col(f"{quote(alias)}.{quote(name)}")
