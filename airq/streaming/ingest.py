"""Incremental ingest of landed API responses with Structured Streaming.

Responses arrive as Parquet files in any order and any number of batches. Each micro-batch adds
two things in one step: its responses, parsed and without their bodies, and what they change in
the readings table. That table only grows. A later attempt can replace the values of an earlier
one, and a later sensor list can rename what was read before; such readings are withdrawn by a row
of their own. So the table is right after every batch, and a batch that is repeated after a stop
is not added again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.severity import month_label
from airq.operators import responses
from airq.operators.ingest import READING_COLUMNS, daily_readings
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS

CHANGES_SCHEMA = (
    "location_id bigint, location_name string, city string, parameter string, date date, value double, "
    "unit string, change bigint"
)
SMALL_FILES = 20  # of a table's month, before they are merged
LOG_FILE_ROWS = 10_000  # a logged response holds up to some hundred values


def read_response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                            name_filter: str | None = None) -> DataFrame:
    """Parquet files of landed responses under ``source`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["api_responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(source)


def reading_changes(catalog_df: DataFrame, log: DataFrame, published: DataFrame, batch: DataFrame) -> DataFrame:
    """What ``published`` changes lack to give the readings of ``log``, as readings to add (change
    above 0) and to withdraw (below 0). Only stations with responses in ``batch`` are looked at."""
    stations = batch.select("location_id").distinct()
    log = log.join(stations, "location_id", "left_semi")
    outcomes = responses.request_outcomes(responses.logged_landings(log))
    now = daily_readings(catalog_df, outcomes, responses.logged_elements(log)).withColumn("change", F.lit(1))
    before = published.join(stations, "location_id", "left_semi").withColumn("change", -F.col("change"))
    both = now.unionByName(before.select(*READING_COLUMNS, "change"))
    return both.groupBy(*READING_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")


def start_ingest(spark: SparkSession, source: str, catalog_df: DataFrame, root: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, name_filter: str | None = None):
    """Start the stream that keeps the readings table below ``root`` equal to the daily readings of
    all responses landed under ``source``; returns the query."""
    store = Store(spark, root)

    def ingest(batch: DataFrame, number: int) -> None:
        if number > store.done("stream", -1):
            landed = store.stage("responses", responses.response_log(batch))
            log = store.read("responses", responses.LOG_SCHEMA, more=landed)
            new = store.read("responses", responses.LOG_SCHEMA, [], landed)
            changes = reading_changes(catalog_df, log.drop("month"), store.read("readings", CHANGES_SCHEMA), new)
            readings = store.stage("readings", changes, month_label(F.col("date")))
            store.commit({"responses": landed, "readings": readings}, {"stream": number})
        store.merge_small("responses", responses.LOG_SCHEMA, SMALL_FILES, LOG_FILE_ROWS)
        store.merge_small("readings", CHANGES_SCHEMA, SMALL_FILES)

    writer = read_response_stream(spark, source, max_files_per_trigger, name_filter).writeStream.foreachBatch(ingest)
    writer = writer.option("checkpointLocation", os.path.join(root, "progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings that stand after all batches so far, repeats kept."""
    changes = Store(spark, root).read("readings", CHANGES_SCHEMA)
    standing = changes.groupBy(*READING_COLUMNS).agg(F.sum("change").alias("times")).where("times > 0")
    return standing.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(*READING_COLUMNS)
