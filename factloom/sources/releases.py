"""Tables published as releases behind a view.

Each release is a table of its own, and readers use a view of the current one.  The view
is replaced in one catalog operation once the release is complete, so a reader always
finds a full table, and an earlier release can be put back at once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from factloom.sources.tables import TableNotFound, overwrite_table, qualified

RELEASE = "__release_"
KEPT = 3


def releases(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the stored releases of ``name``, oldest first."""
    database, _, table = name.rpartition(".")
    found = [re.fullmatch(re.escape(table + RELEASE) + r"(\d+)", t.name) for t in spark.catalog.listTables(database or None)]
    return sorted(int(match[1]) for match in found if match)


def current_release(spark: SparkSession, name: str) -> int | None:
    """The release that the view ``name`` shows, if there is such a view."""
    if not spark.catalog.tableExists(name):
        return None
    return int(spark.sql(f"SHOW TBLPROPERTIES {qualified(name)} ('release')").first()["value"])


def _show(spark: SparkSession, name: str, number: int) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(name)} TBLPROPERTIES ('release' = '{number}') AS SELECT * FROM {qualified(f'{name}{RELEASE}{number}')}")


def publish(df: DataFrame, name: str, kept: int = KEPT) -> int:
    """Write ``df`` as the next release of ``name`` and let readers see it; returns its number.

    A failure while writing leaves the current release as it was.  Of the releases before
    this one the ``kept`` newest stay for :func:`roll_back`, the others are dropped.
    """
    spark = df.sparkSession
    number = max(releases(spark, name), default=0) + 1
    overwrite_table(df, f"{name}{RELEASE}{number}")
    _show(spark, name, number)
    for old in releases(spark, name)[: -kept - 1]:
        spark.sql(f"DROP TABLE {qualified(f'{name}{RELEASE}{old}')}")
    return number


def roll_back(spark: SparkSession, name: str, number: int | None = None) -> int:
    """Show an earlier release again, by default the one before the current; returns its number.

    Later releases stay stored, so a roll-back can itself be taken back.
    """
    current = current_release(spark, name)
    earlier = [n for n in releases(spark, name) if current is not None and (n < current if number is None else n == number)]
    if not earlier:
        raise TableNotFound(f"{name} has no such release to go back to")
    _show(spark, name, earlier[-1])
    return earlier[-1]
