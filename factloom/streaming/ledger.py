"""A record of the micro-batch a streaming load wrote last.

Spark replays a micro-batch whose commit it did not record, for example after a
stop in the middle of it.  The ledger, a small Parquet folder next to the stream's
checkpoint, notes before the write how many rows the target has and how many it
will have, so a replay can tell whether the rows arrived.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LEDGER_SCHEMA = "batch_id long, rows_before long, rows_after long"


class BatchLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def wrote(self, batch_id: int, rows_now: int) -> bool:
        """Whether the target, which has ``rows_now`` rows, already holds the micro-batch."""
        try:
            last = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return last is not None and last["batch_id"] == batch_id and last["rows_after"] == rows_now != last["rows_before"]

    def record(self, batch_id: int, rows_before: int, rows_after: int) -> None:
        """Note a micro-batch, replacing the note on the one before."""
        row = (int(batch_id), int(rows_before), int(rows_after))
        self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.path)
