"""Hand-worked expectations for the daily averages and every report built on them.

The readings below are invented for the test: stations 1 and 2 are in Delhi, 3 and 4 in Mumbai.
They cover every severity tier, inclusive caps, a rounding tie, a NULL value, a negative value, two
sensors at one station, a faulty spike and a parameter without limits.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from airq.operators import daily, quality, reports
from airq.sources.star import threshold_seed

READINGS = [
    (1, "pm25", date(2026, 4, 30), D("30.000")),
    (2, "pm25", date(2026, 4, 30), D("30.010")),
    (1, "pm25", date(2026, 5, 1), D("15.004")),
    (1, "pm25", date(2026, 5, 2), D("1000.000")),
    (1, "pm25", date(2026, 5, 2), D("100.000")),
    (2, "pm25", date(2026, 5, 2), D("-20.000")),
    (1, "no2", date(2026, 5, 2), D("20.000")),
    (3, "pm25", date(2026, 5, 1), D("57300.000")),
    (4, "pm25", date(2026, 5, 1), D("90.000")),
    (3, "pm25", date(2026, 5, 2), None),
    (4, "pm10", date(2026, 5, 2), D("200.000")),
    (4, "o3", date(2026, 5, 2), D("300.000")),
    (4, "temperature", date(2026, 5, 2), D("31.000")),
]
STATIONS = [(1, "North Gate", "Delhi"), (2, "South Gate", "Delhi"), (3, "Bay Front", "Mumbai"), (4, "Hill Top", "Mumbai")]


@pytest.fixture(scope="module")
def tables(spark):
    m = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], "µg/m³") for r in READINGS],
        "location_id bigint, parameter string, date date, value decimal(10,3), unit string",
    )
    loc = spark.createDataFrame(STATIONS, "location_id bigint, location_name string, city string")
    return m, loc, threshold_seed(spark)


@pytest.fixture(scope="module")
def aqi(tables):
    m, loc, t = tables
    return daily.city_daily_aqi(m, loc, t).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_city_daily_aqi(aqi):
    got = rows(aqi, "city", "parameter", "date", "avg_value", "stations_reporting", "times_who_limit",
               "aqi_category", "breaches_who_limit")
    assert got == [
        ("Delhi", "no2", date(2026, 5, 2), D("20.00"), 1, D("0.80"), "Good", 0),
        ("Delhi", "pm25", date(2026, 4, 30), D("30.01"), 2, D("2.00"), "Satisfactory", 1),
        ("Delhi", "pm25", date(2026, 5, 1), D("15.00"), 1, D("1.00"), "Good", 0),
        ("Delhi", "pm25", date(2026, 5, 2), D("360.00"), 2, D("24.00"), "Severe", 1),
        ("Mumbai", "o3", date(2026, 5, 2), D("300.00"), 1, D("3.00"), "Very Poor", 1),
        ("Mumbai", "pm10", date(2026, 5, 2), D("200.00"), 1, D("4.44"), "Poor", 1),
        ("Mumbai", "pm25", date(2026, 5, 1), D("90.00"), 1, D("6.00"), "Moderate", 1),
    ]


def test_ranking_and_order(aqi):
    ranking = reports.city_overall_ranking(aqi)
    assert rows(ranking, "city", "avg_times_who_limit", "pct_days_any_breach", "pollutants_tracked") == [
        ("Delhi", D("6.95"), D("50.0"), 2),
        ("Mumbai", D("4.48"), D("100.0"), 3),
    ]
    ordered = reports.rank_cities(ranking).orderBy("position").collect()
    assert [(r.city, r.position) for r in ordered] == [("Delhi", 1), ("Mumbai", 2)]


def test_summary_month_weekday(aqi):
    s = reports.city_summary_stats(aqi).filter("city = 'Delhi' AND parameter = 'pm25'").collect()[0]
    assert (s.mean_value, s.worst_day_value, s.days_breached_who, s.total_days, s.pct_days_breached) == (
        D("135.00"), D("360.00"), 2, 3, D("66.7"))
    m = rows(reports.monthly_trend(aqi).filter("city = 'Delhi' AND parameter = 'pm25'"),
             "month", "monthly_avg", "monthly_worst", "days_breached_who", "days_in_month")
    assert m == [("2026-04", D("30.01"), D("30.01"), 1, 1), ("2026-05", D("187.50"), D("360.00"), 1, 2)]
    w = rows(reports.weekday_pattern(aqi).filter("city = 'Delhi' AND parameter = 'pm25'"),
             "day_of_week", "day_type", "avg_value")
    assert w == [("Friday", "Weekday", D("15.00")), ("Saturday", "Weekend", D("360.00")),
                 ("Thursday", "Weekday", D("30.01"))]


def test_monthly_days_sum_to_total_days(aqi):
    total = {(r.city, r.parameter): r.total_days for r in reports.city_summary_stats(aqi).collect()}
    summed: dict = {}
    for r in reports.monthly_trend(aqi).collect():
        summed[(r.city, r.parameter)] = summed.get((r.city, r.parameter), 0) + r.days_in_month
    assert summed == total


def test_city_day_breach_share_differs_from_pollutant_days(aqi):
    got = {r.city: r.pct_city_days_breached for r in reports.any_breach_days(aqi).collect()}
    assert got["Delhi"] == D("66.7")


def test_coverage_counts_uncapped_days(tables):
    m, loc, _ = tables
    got = {(r.city, r.parameter): r.days_with_data for r in quality.coverage_check(m, loc).collect()}
    assert got[("Mumbai", "pm25")] == 2
    assert got[("Mumbai", "temperature")] == 1


def test_station_comparison_order(tables):
    m, loc, _ = tables
    out = quality.station_comparison(m, loc, "mumbai", "PM25", [date(2026, 5, 1), date(2026, 5, 2)])
    got = [(r.value, r.position) for r in out.orderBy("position").collect()]
    assert got == [(D("57300.000"), 1), (D("90.000"), 2), (None, 3)]


def test_reading_above_cap_changes_nothing(spark, tables):
    m, loc, t = tables
    spike = spark.createDataFrame(
        [(1, "pm25", date(2026, 5, 1), D("1000.001"), "µg/m³")],
        "location_id bigint, parameter string, date date, value decimal(10,3), unit string",
    )
    before = rows(daily.city_daily_aqi(m, loc, t), "city", "parameter", "date", "avg_value", "stations_reporting")
    after = rows(daily.city_daily_aqi(m.unionByName(spike), loc, t),
                 "city", "parameter", "date", "avg_value", "stations_reporting")
    assert before == after


def test_results_ignore_partitioning(tables):
    m, loc, t = tables
    a = rows(daily.city_daily_aqi(m.repartition(7), loc, t), "city", "parameter", "date", "avg_value")
    b = rows(daily.city_daily_aqi(m.coalesce(1), loc, t), "city", "parameter", "date", "avg_value")
    assert a == b


def test_rolling_week_and_seasons(aqi):
    rolled = {(r.city, r.parameter, r.date): (r.rolling_avg, r.days_in_window)
              for r in reports.rolling_week_average(aqi).collect()}
    assert rolled[("Delhi", "pm25", date(2026, 5, 2))] == (D("135.00"), 3)
    assert rolled[("Delhi", "pm25", date(2026, 4, 30))] == (D("30.01"), 1)
    seasons = {(r.city, r.parameter, r.season): (r.days, r.mean_value, r.pct_days_breached)
               for r in reports.season_profile(aqi).collect()}
    assert seasons[("Delhi", "pm25", "Pre-monsoon")] == (3, D("135.00"), D("66.7"))


def test_station_uptime(tables):
    m, _, _ = tables
    got = {(r.location_id, r.parameter): (r.span_days, r.days_reported, r.uptime_pct)
           for r in quality.station_uptime(m).collect()}
    assert got[(1, "pm25")] == (3, 3, D("100.0"))
    assert got[(3, "pm25")] == (1, 1, D("100.0"))
    assert (4, "temperature") not in got
