"""Flat daily readings from the station catalogue and the landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators import catalog, responses

READING_COLUMNS = ["location_id", "location_name", "city", "parameter", "date", "value", "unit"]


def daily_readings(catalog_df: DataFrame, outcomes: DataFrame, elements: DataFrame,
                   done: DataFrame | None = None) -> DataFrame:
    """Flat daily readings of the core pollutants at target-city stations, skipping stations
    listed in ``done``; request outcomes and parsed elements come from ``parsed_responses``
    (or from a stored ``response_log``)."""
    targets = catalog.target_stations(catalog.catalog_current(catalog_df))
    if done is not None:
        # Reduce the written readings to their distinct stations first (map-side), so the
        # anti-join meets one row per finished station rather than every reading.
        finished = done.select(F.col("location_id").alias("station_id")).distinct()
        targets = targets.join(finished, "station_id", "left_anti")
    stations = targets.select("station_id", F.col("name").alias("location_name"), "city")
    days = responses.labeled_days(elements, outcomes)
    return responses.station_readings(days, stations, core_only=True).select(*READING_COLUMNS)
