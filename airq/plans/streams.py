"""Runnable streaming jobs over a data folder; each returns what the stream published.

Each run streams a table's files from ``data_dir`` with a fresh checkpoint below the session's
checkpoint folder, processes everything available, and returns the published result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airq.sources.tables import Tables, stream_source
from airq.sources.workspace import new_run_dir
from airq.streaming import daily, ingest, store


def streaming_city_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """City daily averages maintained by a checkpointed stream over the measurements."""
    out = new_run_dir(spark, "stream-daily")
    t = Tables(spark, data_dir)
    source = stream_source(spark, data_dir, "measurements")
    q = daily.start_city_daily_avg(
        spark, source, t.locations, os.path.join(out, "checkpoint"), os.path.join(out, "city_daily_avg"),
    )
    q.awaitTermination()
    return daily.read_city_daily_avg(spark, os.path.join(out, "city_daily_avg"))


def streaming_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City pollutant-days above the WHO limit, maintained by a checkpointed stream."""
    out = new_run_dir(spark, "stream-alerts")
    t = Tables(spark, data_dir)
    source = stream_source(spark, data_dir, "measurements")
    q = daily.start_breach_alerts(
        spark, source, t.locations, t.pollutant_thresholds,
        os.path.join(out, "checkpoint"), os.path.join(out, "breach_alerts"),
    )
    q.awaitTermination()
    return daily.read_breach_alerts(spark, os.path.join(out, "breach_alerts"))


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings from landed responses processed as a checkpointed stream."""
    out = new_run_dir(spark, "stream-ingest")
    source = stream_source(spark, data_dir, "api_responses")
    q = ingest.start_ingest(spark, source, Tables(spark, data_dir).station_catalog, out)
    q.awaitTermination()
    return ingest.ingested_readings(spark, out)


def readings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements kept by month from a stream: rows, sum of values and files of each month."""
    source = stream_source(spark, data_dir, "measurements")
    kept = store.keep_readings(spark, source, new_run_dir(spark, "readings-store"))
    return store.months(store.readings(kept))
