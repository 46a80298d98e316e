"""Tables that a stream extends batch by batch, each batch counted once however often it is tried.

A batch writes its rows to a folder of its own and then one line to the log,
which makes them part of the table.  A batch that stopped halfway has no line,
so its folder is never read; a batch that is tried again after its line was
written changes nothing.  ``replace`` writes the rows of all batches so far as
one, which later reads take instead; earlier folders stay, so a reader that has
already begun is not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LOG = "batch long, folder string, whole boolean, report map<string, bigint>"


class BatchTable:
    """Rows of ``schema`` under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema

    def log(self) -> list[Row]:
        """Finished batches in order; a batch has one line, and ``whole`` ones stand for all up to theirs."""
        try:
            rows = self.spark.read.schema(LOG).parquet(self.root + "/log").collect()
        except AnalysisException:  # nothing was written yet
            return []
        return sorted(rows, key=lambda r: (r.batch, r.whole, r.folder))

    def done(self, batch: int) -> Row | None:
        """The log's line of a finished batch."""
        return next((r for r in self.log() if r.batch == batch or r.whole and r.batch > batch), None)

    def read(self) -> DataFrame:
        """The rows of all finished batches."""
        log = self.log()
        whole = [r for r in log if r.whole][-1:]
        folders = [r.folder for r in whole + [r for r in log if not r.whole and (not whole or r.batch > whole[0].batch)]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def _write(self, rows: DataFrame, batch: int, whole: bool, report: dict[str, int]) -> None:
        folder = f"rows-{batch}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(batch, folder, whole, report)], LOG).coalesce(1).write.mode("append").parquet(self.root + "/log")

    def add(self, rows: DataFrame, batch: int, report: dict[str, int] | None = None) -> None:
        """Add a batch's rows, unless the batch is finished already."""
        if self.done(batch) is None:
            self._write(rows, batch, False, report or {})

    def replace(self, rows: DataFrame) -> None:
        """Let ``rows`` stand for everything that was added so far."""
        log = self.log()
        if log:
            self._write(rows, log[-1].batch, True, {})
