"""Reading sources and writing target tables.

Targets are catalog tables addressed by name, so the same code runs against a
Hive metastore, a cloud catalog or the session catalog used in tests.  Writes
go through Spark's file commit protocol, so a failed task is retried.  A table is
replaced by writing the new one first and renaming it, so a failed job leaves the
previous contents in place.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.identifiers import col, quote


class TableNotFound(LookupError):
    """The named table does not exist."""


class SchemaMismatch(ValueError):
    """A batch carries columns the target table does not have."""


def qualified(name: str) -> str:
    """Quote a possibly dotted table name part by part."""
    return ".".join(quote(p) for p in name.split("."))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in it."""
    return spark.read.parquet(path)


def read_source_tables(spark: SparkSession, names: Sequence[str], source_dir: str | None = None, database: str | None = None) -> dict[str, DataFrame]:
    """Load source tables by name, from ``<source_dir>/<name>.parquet`` or from a catalog database."""
    if (source_dir is None) == (database is None):
        raise ValueError("give exactly one of source_dir and database")
    if source_dir is not None:
        base = source_dir.rstrip("/")
        return {n: spark.read.parquet(f"{base}/{n}.parquet") for n in names}
    return {n: spark.table(qualified(f"{database}.{n}")) for n in names}


def extract(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run an extraction query.

    ``frames`` are referenced in the SQL as ``{name}`` placeholders, ``args``
    as ``:name`` parameter markers; no temporary views are registered.
    """
    if args:
        return spark.sql(sql, args=dict(args), **frames)
    return spark.sql(sql, **frames)


PREVIOUS = "__previous"
PENDING = "__pending"
TOUCHED = "factloom.touched_partitions"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table exists; an overwrite that stopped between its two renames is taken back first."""
    if spark.catalog.tableExists(name):
        return True
    if not spark.catalog.tableExists(name + PREVIOUS):
        return False
    _rename(spark, name + PREVIOUS, name)
    return True


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {qualified(old)} RENAME TO {qualified(new)}")
    if partition_columns(spark, new):
        # Not every catalog moves the recorded folders of the partitions along with the table.
        spark.sql(f"MSCK REPAIR TABLE {qualified(new)} SYNC PARTITIONS")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Current rows of a table; :class:`TableNotFound` when it does not exist."""
    if not table_exists(spark, name):
        raise TableNotFound(f"table {name} does not exist")
    return spark.table(qualified(name))


def overwrite_table(df: DataFrame, name: str, table_format: str | None = None, partitioned_by: Sequence[str] = (), comment: str | None = None) -> None:
    """Create the table or replace all of its rows and its schema.

    The new table is written in full beside the old one, which ``df`` may read, and
    then takes its name; the old one is dropped last.  A failure while writing
    leaves the old table as it was, and one between the renames is taken back by
    the next read.  An empty DataFrame leaves an empty table with its schema.
    """
    spark = df.sparkSession
    if table_format == "delta":
        df.write.mode("overwrite").format(table_format).option("overwriteSchema", "true").saveAsTable(name, partitionBy=list(partitioned_by) or None)
        return

    def write(incoming: str) -> None:
        rows = df.hint("rebalance", *partitioned_by) if partitioned_by else df
        rows.write.mode("errorifexists").format(table_format or "parquet").saveAsTable(incoming, partitionBy=list(partitioned_by) or None)
        if comment is not None:
            spark.sql(f"COMMENT ON TABLE {qualified(incoming)} IS {_literal(comment)}")

    incoming = _write_beside(spark, name, write)
    _take_name(spark, incoming, name)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name + PENDING)}")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write_beside(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new table beside ``name``; it is dropped again if that fails."""
    incoming = f"{name}__incoming_{uuid.uuid4().hex}"
    try:
        write(incoming)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(incoming)}")
        raise
    return incoming


def _take_name(spark: SparkSession, incoming: str, name: str) -> None:
    if table_exists(spark, name):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(name + PREVIOUS)}")
        _rename(spark, name, name + PREVIOUS)
    _rename(spark, incoming, name)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name + PREVIOUS)}")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns a table is partitioned by."""
    return [column.name for column in spark.catalog.listColumns(name) if column.isPartition]


def _create_like(spark: SparkSession, name: str, new: str) -> None:
    """Create an empty table with the schema, format, partitioning, comment and properties of ``name``."""
    spark.sql(f"CREATE TABLE {qualified(new)} LIKE {qualified(name)}")
    comment = spark.catalog.getTable(name).description
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {qualified(new)} IS {_literal(comment)}")
    # Properties that the catalog keeps for itself describe the old files.
    own = [r for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(name)}").collect() if not r["key"].startswith(("transient_", "spark.sql.", "numFiles", "totalSize"))]
    if own:
        spark.sql(f"ALTER TABLE {qualified(new)} SET TBLPROPERTIES ({', '.join(f'{_literal(r.key)} = {_literal(r.value)}' for r in own)})")


def replace_rows(df: DataFrame, name: str, before_swap: Callable[[], None] | None = None) -> None:
    """Replace all rows of an existing table and keep its definition.

    Columns are matched by name.  The rows are written beside the table, which ``df``
    may read, and then take its place as in :func:`overwrite_table`; ``before_swap`` is
    called once they are complete.
    """
    spark = df.sparkSession
    columns, parts = spark.table(qualified(name)).columns, partition_columns(spark, name)

    def write(incoming: str) -> None:
        _create_like(spark, name, incoming)
        rows = df.select(*[col(c) for c in columns])
        (rows.hint("rebalance", *parts) if parts else rows).write.insertInto(qualified(incoming))

    incoming = _write_beside(spark, name, write)
    if before_swap:
        before_swap()
    _take_name(spark, incoming, name)


Partition = dict[str, str | None]


def in_partitions(partitions: Sequence[Partition]) -> Column:
    """Whether a row lies in one of the partitions, each given by its columns' values as text."""
    tests = [functools.reduce(lambda a, b: a & b, [col(c).cast("string").eqNullSafe(F.lit(v)) for c, v in partition.items()]) for partition in partitions]
    return functools.reduce(lambda a, b: a | b, tests, F.lit(False))


def rewrite_partitions(df: DataFrame, name: str, partitions: Sequence[Partition], before_swap: Callable[[], None] | None = None) -> None:
    """Replace the rows of some partitions of a table; the files of all others stay as they are.

    ``df``, which may read the table, holds all rows that the ``partitions`` are to have.
    They are written beside the table first.  From then on the change is certain: if it
    stops while partitions are being replaced, :func:`finish_rewrite` completes it.
    """
    spark = df.sparkSession
    columns = spark.table(qualified(name)).columns

    def write(incoming: str) -> None:
        _create_like(spark, name, incoming)
        rows = df.select(*[col(c) for c in columns]).hint("rebalance", *partition_columns(spark, name))
        rows.write.insertInto(qualified(incoming))
        spark.sql(f"ALTER TABLE {qualified(incoming)} SET TBLPROPERTIES ({_literal(TOUCHED)} = {_literal(json.dumps(list(partitions)))})")

    incoming = _write_beside(spark, name, write)
    if before_swap:
        before_swap()
    _rename(spark, incoming, name + PENDING)
    finish_rewrite(spark, name)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Write ``df``, whose columns are in the table's order, in place of the partitions that it has rows for."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.write.insertInto(qualified(name), overwrite=True)
    finally:
        spark.conf.set(setting, before)


def finish_rewrite(spark: SparkSession, name: str) -> None:
    """Carry out a partition rewrite that was written but not, or only partly, put in place.

    Every load calls this before it reads its target.
    """
    pending = name + PENDING
    if not spark.catalog.tableExists(pending):
        return
    touched = json.loads(spark.sql(f"SHOW TBLPROPERTIES {qualified(pending)} ({_literal(TOUCHED)})").first()["value"])
    rows, parts = spark.table(qualified(pending)), partition_columns(spark, name)
    filled = {tuple(r) for r in rows.select(*[col(c).cast("string") for c in parts]).distinct().collect()}
    overwrite_partitions(rows, name)
    for partition in touched:
        if tuple(partition[c] for c in parts) not in filled:
            values = ", ".join(f"{quote(c)} = {'NULL' if v is None else _literal(v)}" for c, v in partition.items())
            spark.sql(f"ALTER TABLE {qualified(name)} DROP IF EXISTS PARTITION ({values})")
    spark.sql(f"DROP TABLE {qualified(pending)}")


def check_known_columns(df: DataFrame, target: DataFrame) -> None:
    """Raise :class:`SchemaMismatch` if ``df`` has columns that the target lacks."""
    known = {c.lower() for c in target.columns}
    extra = [c for c in df.columns if c.lower() not in known]
    if extra:
        raise SchemaMismatch(f"columns missing from the target: {extra}")


def align_to_table(df: DataFrame, target: DataFrame) -> DataFrame:
    """Order a batch's columns as the target's, matched by name ignoring case.

    Target columns the batch lacks become NULL; batch columns the target lacks
    raise :class:`SchemaMismatch` before anything is written.
    """
    check_known_columns(df, target)
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (col(present[f.name.lower()]).cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.schema.fields
        ]
    )


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    aligned = align_to_table(df, read_table(spark, name))
    aligned.write.insertInto(qualified(name), overwrite=False)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; staging data lives under it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


STAGING_DATABASE = "factloom_staging"


class Staging:
    """Short-lived tables under the shared checkpoint folder.

    A batch written here is read back from files: its lineage is cut, it is
    computed exactly once even if it is read several times, its measured size
    lets the planner decide on broadcasting, and a lost executor costs a task
    retry rather than a recomputation.  Only tables created by this object are
    dropped.
    """

    def __init__(self, spark: SparkSession, database: str = STAGING_DATABASE):
        self.spark = spark
        self.database = database
        self._created: list[str] = []
        location = f"{checkpoint_root(spark)}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")

    def write(self, df: DataFrame, label: str = "stage") -> str:
        name = f"{self.database}.{label}_{uuid.uuid4().hex}"
        self._created.append(name)
        df.write.mode("errorifexists").format("parquet").saveAsTable(qualified(name))
        return name

    def read(self, name: str) -> DataFrame:
        return self.spark.table(qualified(name))

    def drop_all(self) -> None:
        while self._created:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified(self._created.pop())}")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Staging]:
    area = Staging(spark)
    try:
        yield area
    finally:
        area.drop_all()
