"""Plausible readings, city-level daily averages and their classification against safety limits.

These are the base layers every report reads: ``sanity_cap`` drops faulty readings,
``city_daily_avg`` averages the rest per city, pollutant and local day, and ``city_daily_aqi``
attaches the WHO and CPCB limits, the WHO multiple, a severity tier and a breach flag.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.config import SANITY_CAPS
from airq.functions.decimals import rounded_mean, unscaled
from airq.functions.severity import breach_flag, severity_tier, times_limit


def cap_predicate(parameter: Column, value: Column, caps: dict[str, Decimal] | None = None) -> Column:
    """True for a non-NULL reading of a listed pollutant at or below its cap.

    Written as an OR of literal (parameter, cap) terms so the whole predicate reaches the
    Parquet scan as a pushed filter and row groups outside every cap are skipped.
    """
    caps = SANITY_CAPS if caps is None else caps
    cond = None
    for parameter_name, cap in caps.items():
        term = (parameter == F.lit(parameter_name)) & (value <= F.lit(Decimal(cap)))
        cond = term if cond is None else cond | term
    return value.isNotNull() & cond


def cap_value(parameter: Column, caps: dict[str, Decimal] | None = None) -> Column:
    """The cap of a listed pollutant; NULL for any other parameter."""
    caps = SANITY_CAPS if caps is None else caps
    out = None
    for parameter_name, cap in caps.items():
        cond = parameter == F.lit(parameter_name)
        lit = F.lit(Decimal(cap)).cast("decimal(10,3)")
        out = F.when(cond, lit) if out is None else out.when(cond, lit)
    return out


def sanity_cap(measurements: DataFrame, caps: dict[str, Decimal] | None = None) -> DataFrame:
    """Readings of the listed pollutants whose value is non-NULL and at most the pollutant's cap.
    Negative values and repeated rows stay; units are not looked at."""
    return measurements.filter(cap_predicate(F.col("parameter"), F.col("value"), caps))


def station_day_totals(kept: DataFrame) -> DataFrame:
    """Sum (in thousandths) and count of readings per station, pollutant and day.

    Aggregating on the station first keeps a dense station's many rows from meeting in one task
    at the later city join, and turns the distinct station count into a plain row count.
    """
    # Summing the decimal column itself lets Spark add the unscaled longs of decimal(10,3) values
    # directly; the sum is turned into thousandths once per group, not once per reading.
    sums = kept.groupBy("location_id", "parameter", "date").agg(
        F.sum("value").alias("value_sum"),
        F.count(F.lit(1)).alias("readings"),
    )
    return sums.select(
        "location_id", "parameter", "date", unscaled(F.col("value_sum"), 3).alias("value_milli"), "readings"
    )


def city_daily_avg(measurements: DataFrame, locations: DataFrame,
                   caps: dict[str, Decimal] | None = None) -> DataFrame:
    """Mean of the plausible readings and number of reporting stations per city, pollutant and day.

    Every kept reading counts in the mean (repeats and co-located sensors too); the mean is
    rounded half away from zero to 2 places. City text is compared exactly. ``locations`` holds
    one row per location_id, so after the per-station step each station meets its city once and
    the reporting stations are a row count.
    """
    per_station = station_day_totals(sanity_cap(measurements, caps))
    station_city = locations.select("location_id", "city")
    joined = per_station.join(station_city, "location_id")
    daily = joined.groupBy("city", "parameter", "date").agg(
        F.sum("value_milli").alias("value_milli"),
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("stations_reporting"),
    )
    return daily.select(
        "city",
        "parameter",
        "date",
        rounded_mean(F.col("value_milli"), F.col("readings"), 3, 2).alias("avg_value"),
        F.col("stations_reporting").cast("long"),
    )


def classify_daily(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach limits, the WHO multiple, the severity tier and the breach flag to daily averages.
    Pollutants without a limits row are dropped."""
    limits = thresholds.select("parameter", "who_limit", "cpcb_limit")
    joined = daily.join(limits, "parameter")
    avg, who, cpcb = F.col("avg_value"), F.col("who_limit"), F.col("cpcb_limit")
    return joined.select(
        "city",
        "parameter",
        "date",
        "avg_value",
        "stations_reporting",
        "who_limit",
        "cpcb_limit",
        times_limit(avg, who).alias("times_who_limit"),
        severity_tier(avg, cpcb).alias("aqi_category"),
        breach_flag(avg, who).alias("breaches_who_limit"),
    )


def city_daily_aqi(measurements: DataFrame, locations: DataFrame, thresholds: DataFrame,
                   caps: dict[str, Decimal] | None = None) -> DataFrame:
    """Classified city-day averages from the raw tables."""
    return classify_daily(city_daily_avg(measurements, locations, caps), thresholds)
