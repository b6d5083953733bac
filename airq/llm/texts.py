"""Helpers the corpus operators share: table reading, batch-wise text functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.sources.workspace import new_run_dir

PART_BYTES = 2 << 20  # how much of a record batch is worked on at a time


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, benchmark, labels) below ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared checkpoint folder and read back: later
    steps neither repeat its work nor depend on the executors that did it."""
    path = os.path.join(new_run_dir(df.sparkSession, name), "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES``; a longer row is a batch of its own. What is
    made of a batch is held in memory several times over, by the worker and by its executor."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` (record batches to column dictionaries) to every partition, a small batch at a time."""
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in df.sparkSession.createDataFrame([], schema).schema])

    def batches(source):
        for columns in rows(_in_parts(source)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(batches, schema)


def _arrow_type(data_type):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(data_type)


class Remembered(dict):
    """Results of a function by argument; forgets all of them when ``size`` are held."""

    def __init__(self, function: Callable, size: int = 400_000):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value

