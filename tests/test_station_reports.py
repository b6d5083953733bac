"""Daily labels, forecasts and sensor drift on small tables invented for the tests."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from airq.operators import quality, reports

AQI = "city string, date date, parameter string, avg_value decimal(12,2), cpcb_limit decimal(10,3), aqi_category string"


def test_overall_tier(spark):
    day, next_day = date(2026, 5, 1), date(2026, 5, 2)
    rows = [
        ("Delhi", day, "pm25", D("70.00"), D("60"), "Moderate"),
        ("Delhi", day, "pm10", D("180.00"), D("100"), "Poor"),
        # Equal multiples of the limit: the first name wins.
        ("Delhi", next_day, "so2", D("160.00"), D("80"), "Poor"),
        ("Delhi", next_day, "no2", D("160.00"), D("80"), "Poor"),
        # No limit: the tier counts, but the pollutant comes last in it.
        ("Pune", day, "a", D("900.00"), None, "Severe"),
        ("Pune", day, "b", D("400.00"), D("100"), "Severe"),
        ("Pune", next_day, "a", D("1.00"), D("0"), "Severe"),
        ("Pune", next_day, "b", D("1.00"), D("100"), "Good"),
    ]
    got = reports.city_daily_overall_tier(spark.createDataFrame(rows, AQI)).orderBy("city", "date").collect()
    assert [tuple(r) for r in got] == [
        ("Delhi", day, "Poor", "pm10", D("180.00")),
        ("Delhi", next_day, "Poor", "no2", D("160.00")),
        ("Pune", day, "Severe", "b", D("400.00")),
        ("Pune", next_day, "Severe", "a", D("1.00")),
    ]


def test_forecast(spark):
    start = date(2026, 1, 1)
    # Values alternate between 10 and 20; the shorter series has too few days.
    rows = [("Delhi", "pm25", start + timedelta(i), D(10 + 10 * (i % 2))) for i in range(60)]
    rows += [("Pune", "pm25", start + timedelta(i), D(5)) for i in range(59)]
    daily = spark.createDataFrame(rows, "city string, parameter string, date date, avg_value decimal(12,2)")
    (got,) = reports.next_day_forecast(daily).collect()
    assert tuple(got) == ("Delhi", "pm25", start + timedelta(60), 15.0, 5.0, 10.0)


def test_station_drift(spark):
    # Station 1 reads 20 against a city mean of 10, except in March, when it is exactly 1.25 times
    # the mean; station 2 reads 2 across the turn of the year.
    months = [(2025, 11), (2025, 12), (2026, 1), (2026, 2), (2026, 3), (2026, 4)]
    high = [D("20"), D("20"), D("20"), D("20"), D("12.5"), D("20")]
    rows = [(1, "pm25", date(y, m, d), v) for (y, m), v in zip(months, high) for d in (1, 2)]
    rows += [(2, "pm25", date(y, m, 1), D("2")) for y, m in months[1:4]]
    measurements = spark.createDataFrame(rows, "location_id bigint, parameter string, date date, value decimal(10,3)")
    locations = spark.createDataFrame([(1, "A", "Delhi"), (2, "B", "Delhi")], "location_id bigint, location_name string, city string")
    monthly = spark.createDataFrame(
        [("Delhi", "pm25", f"{y}-{m:02}", D("10.00")) for y, m in months],
        "city string, parameter string, month string, monthly_avg decimal(12,2)",
    )
    got = quality.station_drift(measurements, locations, monthly).orderBy("location_id").collect()
    assert [tuple(r)[:8] for r in got] == [
        (1, "A", "Delhi", "pm25", "high", "2025-11", "2026-02", 4),
        (2, "B", "Delhi", "pm25", "low", "2025-12", "2026-02", 3),
    ]
    assert [r.last_ratio for r in got] == pytest.approx([2.0, 0.2])
