"""Runnable analytics jobs: each takes a Spark session and the folder holding the tables.

Every job reads the loaded star tables (measurements, locations, pollutant_thresholds) and
builds one lazy plan from the capped readings up to its report, so Catalyst sees the whole
chain: the cap predicate reaches the Parquet scan and only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.operators import daily, quality, reports, robustness
from airq.sources import views
from airq.sources.tables import Tables, table_path


def _aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily.city_daily_aqi(t.measurements, t.locations, t.pollutant_thresholds)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_aqi(spark, data_dir))


def sanity_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible readings: the six pollutants at or below their caps."""
    return daily.sanity_cap(Tables(spark, data_dir).measurements)


def city_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible reading and reporting stations per city, pollutant and day."""
    t = Tables(spark, data_dir)
    return daily.city_daily_avg(t.measurements, t.locations)


def city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-day averages with limits, WHO multiple, severity tier and breach flag."""
    return _aqi(spark, data_dir)


def city_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and pollutant: mean, worst day, breach days, observed days, breach share."""
    return reports.city_summary_stats(_aqi(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, worst day, breach days and observed days per city and pollutant."""
    return _monthly(spark, data_dir)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily average per city, pollutant and weekday."""
    return reports.weekday_pattern(_aqi(spark, data_dir))


def city_overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-pollutant severity row per city."""
    return reports.city_overall_ranking(_aqi(spark, data_dir))


def ranked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which city's air is worst: the city ranking in severity order with positions."""
    return reports.rank_cities(reports.city_overall_ranking(_aqi(spark, data_dir)))


def monthly_series(spark: SparkSession, data_dir: str, city: str = "delhi", parameter: str = "pm25") -> DataFrame:
    """One city's monthly series for one pollutant, matched ignoring case."""
    return reports.monthly_series(_monthly(spark, data_dir), city, parameter)


def weekday_series(spark: SparkSession, data_dir: str, city: str = "delhi", parameter: str = "no2") -> DataFrame:
    """One city's Monday-to-Sunday pattern for one pollutant, matched ignoring case."""
    return reports.weekday_series(reports.weekday_pattern(_aqi(spark, data_dir)), city, parameter)


def lookup_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city summary with each pollutant's limits and unit attached."""
    t = Tables(spark, data_dir)
    summary = reports.city_summary_stats(daily.city_daily_aqi(t.measurements, t.locations, t.pollutant_thresholds))
    return reports.lookup_limit(summary, t.pollutant_thresholds)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """WHO multiple and breach share at all-cities, city, pollutant and month levels."""
    return reports.drill_down(_aqi(spark, data_dir))


def any_breach_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's days with at least one pollutant in breach."""
    return reports.any_breach_days(_aqi(spark, data_dir))


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' most recent classified day."""
    return reports.latest_conditions(_aqi(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with the change from the previous calendar month."""
    return reports.month_over_month_change(_monthly(spark, data_dir))


def city_best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' cleanest month and its breach share."""
    return reports.city_best_month(_monthly(spark, data_dir))


def pollutant_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean WHO multiple of the six pollutants side by side per city."""
    return reports.pollutant_comparison_matrix(_aqi(spark, data_dir))


def weekday_weekend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday against weekend mean per series."""
    return reports.weekday_weekend_gap(_aqi(spark, data_dir))


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive breach days per series."""
    return reports.breach_streaks(_aqi(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and share of days per severity tier per series."""
    return reports.tier_distribution(_aqi(spark, data_dir))


def worst_days_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each city's ten worst pollutant-days by WHO multiple."""
    return reports.worst_days(_aqi(spark, data_dir), k)


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each series per 30 days."""
    return reports.trend_slope(_aqi(spark, data_dir))


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of pollutant pairs' daily averages within each city."""
    return reports.pollutant_correlation(_aqi(spark, data_dir))


def rolling_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day mean of each city and pollutant's daily average, the dashboard trend line."""
    return reports.rolling_week_average(_aqi(spark, data_dir))


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level and breach share per city, pollutant and meteorological season."""
    return reports.season_profile(_aqi(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plausible readings per city and pollutant."""
    t = Tables(spark, data_dir)
    return quality.approx_value_percentiles(t.measurements, t.locations)


def approx_stations_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per city, pollutant and month."""
    t = Tables(spark, data_dir)
    return quality.approx_stations_reporting(t.measurements, t.locations)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six analytics views over the tables of ``data_dir`` and report their sizes."""
    paths = {n: table_path(data_dir, n) for n in ("measurements", "locations", "pollutant_thresholds")}
    base = views.register_base_tables(spark, paths, prefix="airq_base_")
    views.publish_views(spark, base["measurements"], base["locations"], base["pollutant_thresholds"])
    return views.view_row_counts(spark)


def city_daily_overall_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst severity tier of each city and day with the pollutant that sets it."""
    return reports.city_daily_overall_tier(_aqi(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily average of the day after each series' latest, with its past error."""
    return reports.next_day_forecast(city_daily_avg(spark, data_dir))


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that stay well above or below their city's monthly mean for months."""
    t = Tables(spark, data_dir)
    return quality.station_drift(t.measurements, t.locations, _monthly(spark, data_dir))


def ranking_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the city ranking hangs on single stations: severity and position with and without each."""
    t = Tables(spark, data_dir)
    return robustness.ranking_robustness(t.measurements, t.locations, t.pollutant_thresholds)
