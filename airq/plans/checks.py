"""Runnable data-quality jobs over the loaded star tables; each takes a session and a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airq.operators import quality
from airq.sources.tables import Tables


def capped_out_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and pollutants whose readings the cap filter drops, with the worst value."""
    return quality.capped_out_readings(Tables(spark, data_dir).measurements)


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-pollutant-days with several readings, and how many are exact repeats."""
    return quality.duplicate_reading_keys(Tables(spark, data_dir).measurements)


def unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in a unit other than the one the limits are stated in."""
    t = Tables(spark, data_dir)
    return quality.unit_mismatch(t.measurements, t.pollutant_thresholds)


def peer_outliers(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Readings far above their city's same-day median."""
    t = Tables(spark, data_dir)
    return quality.peer_outliers(t.measurements, t.locations, factor)


def coverage_gaps(spark: SparkSession, data_dir: str, min_gap_days: int = 7) -> DataFrame:
    """Long runs of missing days inside each station's pollutant series."""
    return quality.coverage_gaps(Tables(spark, data_dir).measurements, min_gap_days)


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with data and date range per city and pollutant, uncapped."""
    t = Tables(spark, data_dir)
    return quality.coverage_check(t.measurements, t.locations)


def station_comparison(spark: SparkSession, data_dir: str, city: str = "Mumbai", parameter: str = "pm25",
                       dates: tuple[date, ...] = (date(2026, 5, 1), date(2026, 5, 2), date(2026, 5, 8))) -> DataFrame:
    """Every station's raw value in one city for one pollutant on chosen dates."""
    t = Tables(spark, data_dir)
    return quality.station_comparison(t.measurements, t.locations, city, parameter, list(dates))


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded readings whose station is missing from the station dimension."""
    t = Tables(spark, data_dir)
    return quality.orphan_measurements(t.measurements, t.locations)


def city_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, reporting stations and readings per city."""
    t = Tables(spark, data_dir)
    return quality.city_station_counts(t.locations, t.measurements)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline size of the loaded data."""
    t = Tables(spark, data_dir)
    return quality.dataset_overview(t.locations, t.measurements)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names in the station dimension that differ only in case or white space."""
    return quality.city_spelling_variants(Tables(spark, data_dir).locations)


def station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days each station reported each pollutant between its first and last reading."""
    return quality.station_uptime(Tables(spark, data_dir).measurements)


def unit_converted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant readings expressed in the limits' unit, converting ppb and ppm gas readings."""
    t = Tables(spark, data_dir)
    return quality.unit_converted_readings(t.measurements, t.pollutant_thresholds)
