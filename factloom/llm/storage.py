"""Intermediate results and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.sources.tables import checkpoint_root


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{checkpoint_root(spark)}/factloom_llm/{label}-{uuid.uuid4().hex}"


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_stored(paths: list[str]) -> Iterator[None]:
    """Add the folder of everything :func:`stored` meanwhile to ``paths``."""
    token = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(token)


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders noted by :func:`noting_stored`, once nothing reads them any more, and empty the list."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once, a lost executor costs a reread instead of a
    recomputation, and the planner knows their size.
    """
    path = shared_folder(df.sparkSession, label)
    if (paths := _noted.get()) is not None:
        paths.append(path)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri)


ROWS_AT_ONCE = 500


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches, so that few long texts are Python strings at the same time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over small batches, for rows that hold whole texts."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(batch.to_pandas() for batch in small_batches(batches)):
            if len(found):
                yield from pa.Table.from_pandas(found, columns, preserve_index=False).combine_chunks().to_batches()

    return df.mapInArrow(run, schema)
