"""How far the city ranking hangs on single stations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.functions.decimals import rounded_mean, rounded_whole, unscaled
from airq.operators.daily import sanity_cap, station_day_totals
from airq.operators.reports import with_position
from airq.sources.workspace import new_run_dir


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` written once and read back, so that the steps after them don't repeat their work."""
    path = os.path.join(new_run_dir(rows.sparkSession, "ranking-robustness"), "stations")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ranking_robustness(measurements: DataFrame, locations: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each reporting station with its city's severity and position, and both without the station.

    The readings are averaged once. Of a city-day, the mean without a station follows from the
    day's sum and count less the station's own, and of a city, only the days on which the station
    reported change. Days that only this station covers go; a city without any day left has no
    severity and no position.
    """
    limits = thresholds.select("parameter", unscaled(F.col("who_limit"), 3).alias("who_limit"))
    stations = locations.select("location_id", "location_name", "city")
    # Dealt by pollutant and day, readings move once: for their station's day and for their city's.
    station_days = (
        station_day_totals(sanity_cap(measurements).repartition("parameter", "date"))
        .join(stations, "location_id").join(limits, "parameter")
    )
    day = Window.partitionBy("city", "parameter", "date")  # holds the stations of one city
    total, readings = F.sum("value_milli").over(day), F.sum("readings").over(day)
    first = F.col("location_id") == F.min("location_id").over(day)  # one row for each city-day

    def times(milli, count):
        """The mean in hundredths as a multiple of the limit, in hundredths."""
        return rounded_whole(rounded_whole(milli, count * 10) * 1000, F.col("who_limit"))

    compared = station_days.select(
        "location_id", "location_name", "city", "value_milli", "readings", "who_limit",
        total.alias("total"), readings.alias("all_readings"), first.alias("first"),
    ).select(
        "location_id", "location_name", "city", "first", times(F.col("total"), F.col("all_readings")).alias("times"),
        times(F.col("total") - F.col("value_milli"), F.col("all_readings") - F.col("readings")).alias("times_rest"),
        (F.col("all_readings") > F.col("readings")).cast("long").alias("stays"),
    )
    of_city = F.when(F.col("first"), F.col("times"))
    single = _kept(compared.groupBy("location_id", "location_name", "city").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_sum") for c in ("times", "times_rest")),
        *(F.count(c).alias(f"{c}_count") for c in ("times", "times_rest")),
        (F.count("*") - F.sum("stays")).alias("days_gone"),
        F.sum(of_city).alias("first_sum"), F.count(of_city).alias("first_count"), F.count_if("first").alias("first_days"),
    ))
    cities = single.groupBy("city").agg(
        F.sum("first_sum").alias("city_sum"), F.sum("first_count").alias("city_count"), F.sum("first_days").alias("city_days"),
    ).withColumn("avg_times_who_limit", rounded_mean(F.col("city_sum"), F.col("city_count"), 2, 2))
    ranked = with_position(cities, F.col("avg_times_who_limit").desc_nulls_last(), F.col("city").asc())
    single = single.withColumnRenamed("city", "station_city")
    joined = single.join(ranked, F.col("station_city").eqNullSafe(F.col("city")))
    changed = joined.withColumn("avg_without", rounded_mean(
        F.coalesce("city_sum", F.lit(0)) - F.col("times_sum") + F.col("times_rest_sum"),
        F.col("city_count") - F.col("times_count") + F.col("times_rest_count"), 2, 2,
    ))
    # One entry for each city, so the list stays short whatever the number of readings.
    severities = cities.agg(F.collect_list(F.struct("city", F.col("avg_times_who_limit").alias("avg")))).scalar()
    avg, city = F.col("avg_without"), F.col("city")

    def ahead(other):
        earlier = F.coalesce(other["city"] < city, other["city"].isNull())
        tied = other["avg"].eqNullSafe(avg) & earlier
        return ~other["city"].eqNullSafe(city) & (F.coalesce(other["avg"] > avg, avg.isNull() & other["avg"].isNotNull()) | tied)

    left = F.col("city_days") > F.col("days_gone")
    return changed.withColumn("severities", severities).select(
        "location_id", "location_name", "city", "avg_times_who_limit", "position",
        F.when(left, avg).alias("avg_without"),
        F.when(left, F.size(F.filter("severities", ahead)) + 1).cast("int").alias("position_without"),
    )
