"""Readings that arrive as a stream, kept by calendar month in few files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.severity import month_label
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS
from airq.streaming.daily import read_measurement_stream

TABLE = "readings"
SMALL_FILES = 20  # of a month, before they are merged while the stream goes on


def keep_readings(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                  name_filter: str | None = None) -> Store:
    """Add every measurement file that is new under ``source`` to the readings table below ``root``.

    A batch and the note that it is done become visible in one step, so a batch that is repeated
    after a stop is neither lost nor added twice. Returns when all files are in, merged.
    """
    store = Store(spark, root)

    def add(batch: DataFrame, number: int) -> None:
        if number > store.done("stream", -1):
            store.commit({TABLE: store.stage(TABLE, batch, month_label(F.col("date")))}, {"stream": number})
        store.merge_small(TABLE, SCHEMAS["measurements"], SMALL_FILES)

    stream = read_measurement_stream(spark, source, max_files_per_trigger, name_filter)
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(root, "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    store.merge_small(TABLE, SCHEMAS["measurements"])
    return store


def readings(store: Store) -> DataFrame:
    """All readings kept so far with their ``month``."""
    return store.read(TABLE, SCHEMAS["measurements"])


def months(rows: DataFrame) -> DataFrame:
    """Readings, sum of values and data files of each month."""
    return rows.withColumn("file", F.input_file_name()).groupBy("month").agg(
        F.count("*").alias("readings"),
        F.sum("value").cast("decimal(20,3)").alias("value_sum"),
        F.count_distinct("file").cast("int").alias("files"),
    )
