"""Tables that grow by batches and whose changes become visible together.

Every table lies below one folder as Parquet files by calendar month and batch. The file ``current``
lists the parts that readers see, so a change to any number of tables and months takes effect when
that one small file is replaced; what a stopped job left behind is in no list and is never read.
Small parts are merged in the same way. The files they came from stay for readers still at work;
delete them by age with the rules of the storage.

One job at a time may write to a folder; any number may read.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.sources import places

FILE_ROWS = 1_000_000
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


class Part(NamedTuple):
    """One batch in one month of a table."""

    month: str | None
    batch: str
    rows: int
    files: int


class Store:
    """The tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.current = os.path.join(root, "current")

    def _state(self) -> dict:
        if not places.exists(self.spark, self.current):
            return {"done": {}, "tables": {}}
        return json.loads(places.read_text(self.spark, self.current))

    def done(self, job: str, default=None):
        """What ``job`` noted with its last change, such as the number of a batch."""
        return self._state()["done"].get(job, default)

    def parts(self, table: str) -> list[Part]:
        return [Part(*p) for p in self._state()["tables"].get(table, [])]

    def read(self, table: str, schema: str, parts: list[Part] | None = None, more: list[Part] = ()) -> DataFrame:
        """Rows of ``table`` with its ``month``: of all its parts or the given ones, and of ``more``
        that are staged but not visible yet. A filter on ``month`` opens only that month's files."""
        folder = os.path.join(self.root, table)
        chosen = [*(self.parts(table) if parts is None else parts), *more]
        if not chosen:
            return self.spark.createDataFrame([], f"{schema}, month string")
        paths = [os.path.join(folder, f"month={p.month or NO_MONTH}", f"batch={p.batch}") for p in chosen]
        reader = self.spark.read.schema(f"{schema}, month string, batch string").option("basePath", folder)
        return reader.parquet(*paths).drop("batch")

    def stage(self, table: str, rows: DataFrame, month: Column | None = None) -> list[Part]:
        """Write ``rows`` as new parts of ``table`` that nobody sees until they are committed.
        Tables without ``month`` are kept as one."""
        folder, batch = os.path.join(self.root, table), uuid.uuid4().hex
        placed = rows.withColumns({"month": F.lit("all") if month is None else month, "batch": F.lit(batch)})
        if month is not None:  # few files for each month, however many tasks hold its rows
            placed = placed.hint("rebalance", "month")
        placed.write.mode("append").partitionBy("month", "batch").parquet(folder)
        try:
            written = self.spark.read.schema("month string").option("basePath", folder).parquet(f"{folder}/month=*/batch={batch}")
        except AnalysisException as error:  # no rows, no files
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        counts = written.groupBy("month").agg(F.count("*"), F.count_distinct("_metadata.file_path"))
        return [Part(r[0], batch, r[1], r[2]) for r in counts.collect()]

    def commit(self, added: dict[str, list[Part]], done: dict | None = None, removed: dict[str, list[Part]] | None = None) -> None:
        """Make staged parts visible, take ``removed`` ones away and note ``done``, all in one step."""
        state = self._state()
        for table, parts in (removed or {}).items():
            gone = {(p.month, p.batch) for p in parts}
            state["tables"][table] = [p for p in state["tables"].get(table, []) if (p[0], p[1]) not in gone]
        for table, parts in added.items():
            state["tables"].setdefault(table, []).extend(parts)
        state["done"] |= done or {}
        places.write_text(self.spark, json.dumps(state), self.current)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of everything in ``table``."""
        self.commit({table: self.stage(table, rows)}, removed={table: self.parts(table)})

    def merge_small(self, table: str, schema: str, allowed: int = 1, file_rows: int = FILE_ROWS) -> None:
        """Merge the small files of every month that has more than ``allowed`` of them.

        A month then has at most one file, and one for every full ``file_rows`` of its rows. Files
        of that size are never written again, so the work stays in proportion to what arrives.
        """
        small: dict[str | None, list[Part]] = {}
        for part in self.parts(table):
            if part.files * file_rows > part.rows:
                small.setdefault(part.month, []).append(part)
        crowded = {month: parts for month, parts in small.items() if sum(p.files for p in parts) > allowed}
        if not crowded:
            return
        files = {month: max(1, sum(p.rows for p in parts) // file_rows) for month, parts in crowded.items()}
        old = [part for parts in crowded.values() for part in parts]
        share = F.coalesce(*(F.when(F.col("month").eqNullSafe(month), F.lit(n)) for month, n in files.items()))
        rows = self.read(table, schema, old).withColumn("file", F.monotonically_increasing_id() % share)
        spread = rows.repartition(sum(files.values()), "month", "file").drop("file")
        self.commit({table: self.stage(table, spread, F.col("month"))}, removed={table: old})
