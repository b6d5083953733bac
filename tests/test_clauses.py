"""Cases at the edge of a rule, with results worked out by hand. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from airq.functions.text import equals_ignore_case, fold_case
from airq.operators.catalog import utc_instant
from airq.operators.quality import peer_outliers


def test_outliers_at_exactly_the_factor(spark):
    rows = [(i, "no2", date(2026, 1, 1), Decimal(v), "µg/m³") for i, v in enumerate(["0.070", "0.070", "0.070", "0.700", "0.699"])]
    m = spark.createDataFrame(rows, "location_id long, parameter string, date date, value decimal(10,3), unit string")
    loc = spark.createDataFrame([(i, f"s{i}", "Pune") for i in range(5)], "location_id long, location_name string, city string")
    assert [r["location_id"] for r in peer_outliers(m, loc).collect()] == [3]


def test_case_folds_one_character_for_one(spark):
    df = spark.createDataFrame([("İzmir", "izmir"), ("ΑΣ", "ασ"), ("DELHI", "delhi")], "a string, b string")
    assert df.where(fold_case(F.col("a")) == fold_case(F.col("b"))).count() == 3
    assert df.where(equals_ignore_case(F.col("a"), "Delhi")).count() == 1


def test_dates_are_read_as_utc(spark):
    df = spark.createDataFrame([("2026-06-30",), ("2026-06-30T05:30:00+05:30",), ("2026-06-30T00:00:00",)], "t string")
    assert {r[0] for r in df.select(F.unix_timestamp(utc_instant(F.col("t")))).collect()} == {
        int(datetime(2026, 6, 30, tzinfo=timezone.utc).timestamp())
    }
