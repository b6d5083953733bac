from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from airq.functions.decimals import rounded_whole
from airq.operators.robustness import ranking_robustness
from airq.sources.tables import Tables


def test_days_and_cities_that_hang_on_one_station(spark):
    readings = [(1, "pm25", "2025-01-01", 30), (2, "pm25", "2025-01-01", 60), (1, "pm25", "2025-01-02", 150),
                (3, "pm25", "2025-01-01", 60), (3, "nh3", "2025-01-01", 60), (4, "pm25", "2025-01-01", 5000)]
    measurements = spark.createDataFrame(readings, "location_id long, parameter string, date string, value int").selectExpr(
        "location_id", "parameter", "CAST(date AS date) AS date", "CAST(value AS decimal(10,3)) AS value")
    locations = spark.createDataFrame([(1, "a", "X"), (2, "b", "X"), (3, "c", "Y"), (4, "d", "Y")], "location_id long, location_name string, city string")
    limits = spark.createDataFrame([("pm25", Decimal(15), Decimal(60))], "parameter string, who_limit decimal(10,3), cpcb_limit decimal(10,3)")
    rows = {r["location_id"]: tuple(r)[3:] for r in ranking_robustness(measurements, locations, limits).collect()}
    # X: 3.00 and 10.00 on two days; without station 1 only 4.00 on the first, level with Y.
    assert rows == {
        1: (Decimal("6.50"), 1, Decimal("4.00"), 1), 2: (Decimal("6.50"), 1, Decimal("6.00"), 1),
        3: (Decimal("4.00"), 2, None, None),
    }


def test_readings_are_compared_once(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = ranking_robustness(t.measurements, t.locations, t.pollutant_thresholds)
    assert not set(rows.inputFiles()) & set(t.measurements.inputFiles())  # what follows reads a row for each station


def test_whole_quotients_round_half_away_from_zero(spark):
    pairs = [(5, 10), (-5, 10), (4, 10), (15, -10), (-15, -10), (7, 0), (None, 3), (0, 3)]
    rows = spark.createDataFrame(pairs, "n long, d long").select(rounded_whole(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in rows] == [1, -1, 0, -2, 2, None, None, 0]
