"""City daily averages and WHO-limit breach alerts kept current over a stream of readings.

Readings arrive as files in any order and any number of batches, including late backfill dated
long before earlier rows, so no watermark can ever close a day. Each micro-batch therefore:

1. sums its plausible readings per station, pollutant and day (thousandths and counts) and adds
   those partial sums by month to a table below the state folder in the checkpoint location,
   together with the note that the batch is in, so a repeated batch is never counted twice; small
   files are merged as they gather;
2. recomputes the city-day rows of only the months it touched, from the partial sums of every
   batch for those months (the month partitions are pruned, other months are not read);
3. replaces exactly those month partitions of the published table (dynamic partition overwrite).

The state grows with station-days, not with readings, and no per-key station list is kept: a
day's reporting stations are counted, and their cities looked up, when the day is recomputed, so
readings may arrive before their station is listed. The
published table always equals the batch result over every reading processed so far, and the
stream's own checkpoint records which input files have been processed, so a restart resumes
without losing or repeating input.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.decimals import rounded_mean
from airq.functions.severity import month_label
from airq.operators.daily import classify_daily, sanity_cap, station_day_totals
from airq.sources import places
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS

PARTIAL_SCHEMA = (
    "location_id bigint, parameter string, date date, value_milli bigint, readings bigint"
)
SMALL_FILES = 20  # of a month's partial sums, before they are merged
DAILY_COLUMNS = ["city", "parameter", "date", "avg_value", "stations_reporting"]
CLASSIFIED_SCHEMA = (
    "city string, parameter string, avg_value decimal(12,2), stations_reporting bigint, who_limit decimal(10,3), "
    "cpcb_limit decimal(10,3), times_who_limit decimal(12,2), aqi_category string, breaches_who_limit int, "
    "date date, month string"
)
DAILY_SCHEMA = "city string, parameter string, avg_value decimal(12,2), stations_reporting bigint, date date, month string"


def read_measurement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                            name_filter: str | None = None) -> DataFrame:
    """Parquet files of measurements under ``source`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["measurements"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(source)


def station_partials(readings: DataFrame, caps: dict[str, Decimal] | None = None) -> DataFrame:
    """Per station, pollutant and day of ``readings``: the sum of plausible values in thousandths
    and their count."""
    return station_day_totals(sanity_cap(readings, caps))


def days_from_partials(partials: DataFrame) -> DataFrame:
    """City daily averages from partial sums that may split a station-day over several batches."""
    station_days = partials.groupBy("city", "parameter", "date", "location_id").agg(
        F.sum("value_milli").alias("value_milli"), F.sum("readings").alias("readings")
    )
    days = station_days.groupBy("city", "parameter", "date").agg(
        F.sum("value_milli").alias("value_milli"),
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("stations_reporting"),
    )
    return days.select(
        "city", "parameter", "date",
        rounded_mean(F.col("value_milli"), F.col("readings"), 3, 2).alias("avg_value"),
        F.col("stations_reporting").cast("long"),
    )


def _publisher(spark: SparkSession, locations: DataFrame, thresholds: DataFrame | None, state_dir: str, output: str):
    store = Store(spark, state_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        last = store.done("batch", {"number": -1, "months": []})
        if batch_id > last["number"]:
            parts = store.stage("partials", station_partials(batch), month_label(F.col("date")))
            last = {"number": batch_id, "months": [p.month for p in parts]}
            store.commit({"partials": parts}, {"batch": last})
        store.merge_small("partials", PARTIAL_SCHEMA, SMALL_FILES)
        relevant = store.read("partials", PARTIAL_SCHEMA).where(F.col("month").isin(last["months"]))
        relevant = relevant.join(locations.select("location_id", "city"), "location_id")
        days = days_from_partials(relevant)
        if thresholds is not None:
            days = classify_daily(days, thresholds)
        out = days.withColumn("month", month_label(F.col("date"))).repartition("month")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(output)

    return publish


def _start(spark: SparkSession, source: str, publish, checkpoint: str, available_now: bool,
           max_files_per_trigger: int | None, name_filter: str | None):
    stream = read_measurement_stream(spark, source, max_files_per_trigger, name_filter)
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(checkpoint, "progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_city_daily_avg(spark: SparkSession, source: str, locations: DataFrame, checkpoint: str, output: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         name_filter: str | None = None):
    """Start the stream that keeps ``output`` equal to the city daily averages of every reading
    that has arrived under ``source``; progress and partial sums live under ``checkpoint``."""
    publish = _publisher(spark, locations, None, os.path.join(checkpoint, "state"), output)
    return _start(spark, source, publish, checkpoint, available_now, max_files_per_trigger, name_filter)


def start_breach_alerts(spark: SparkSession, source: str, locations: DataFrame, thresholds: DataFrame,
                        checkpoint: str, output: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, name_filter: str | None = None):
    """Start the stream that keeps ``output`` equal to the classified city-day rows, from which
    ``read_breach_alerts`` takes the days above the WHO limit. A day whose average falls back to
    the limit is reclassified in place, so it leaves the alerts."""
    publish = _publisher(spark, locations, thresholds, os.path.join(checkpoint, "state"), output)
    return _start(spark, source, publish, checkpoint, available_now, max_files_per_trigger, name_filter)


def _published(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The table at ``output``; it has no rows as long as no file has arrived."""
    if not places.exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


def read_city_daily_avg(spark: SparkSession, output: str) -> DataFrame:
    """The published city daily averages."""
    return _published(spark, output, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def breach_alerts(classified: DataFrame) -> DataFrame:
    """City pollutant-days whose average is above the WHO limit."""
    return classified.filter(F.col("breaches_who_limit") == 1).select(
        "city", "parameter", "date", "avg_value", "times_who_limit", "aqi_category"
    )


def read_breach_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current breach alerts of a published classified table."""
    return breach_alerts(_published(spark, output, CLASSIFIED_SCHEMA))
