"""Lookup joins whose rows crowd on a few ids.

A fact often points to one catch-all id ("not identified", a bot, a default) from
a large share of its rows.  An ordinary shuffle join sends all of them to one task.
Here a frequency sketch names the ids that are common enough to matter; their rows
are dealt over ``SALTS`` groups by a hash of the row, and only the lookup rows of
those ids are repeated once per group.  Which ids the sketch names affects how the
work is spread, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.identifiers import col
from factloom.operators.records import row_hash

SALTS = 64
# An id counts as common when it holds at least one row in so many.
COMMON_ONE_IN = 500
SALT = "__lookup_salt"


def common_ids(rows: DataFrame, key: str, one_in: int = COMMON_ONE_IN) -> list:
    """Ids that hold at least one of ``one_in`` rows, at most ``one_in`` of them.

    The counts come from a frequent-items sketch, a single aggregate of fixed size
    that reads the key column only.  NULL is never among them.
    """
    sketch = F.expr(f"approx_top_k(`{key.replace('`', '``')}`, {one_in}, {one_in * 20})")
    found = rows.where(col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n"), sketch.alias("top")).first()
    return [entry["item"] for entry in found["top"] or [] if entry["count"] * one_in >= found["n"]]


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", common: list | None = None, salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, with the rows of common ids spread over many tasks.

    ``how`` is ``left`` or ``inner``.  Columns: the key, the other columns of ``rows``,
    then those of ``lookup``.  ``common`` are the ids to spread, by default those of
    :func:`common_ids`.  Rows with a NULL key match nothing and are spread as well.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    common = common_ids(rows, key) if common is None else common

    def spread(where_common: Column, otherwise: Column) -> Column:
        return F.when(col(key).isin(common), where_common).otherwise(otherwise) if common else otherwise

    row_salt = F.pmod(row_hash(rows), F.lit(salts)).cast("int")
    salted = rows.withColumn(SALT, F.when(col(key).isNull(), row_salt).otherwise(spread(row_salt, F.lit(0))))
    groups = spread(F.sequence(F.lit(0), F.lit(salts - 1)), F.array(F.lit(0)))
    repeated = lookup.withColumn(SALT, F.explode(groups))
    return salted.join(repeated, on=[key, SALT], how=how).drop(SALT)
