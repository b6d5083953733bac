"""Readings files appended to loaded tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airq.operators import readings
from airq.operators.daily import city_daily_aqi
from airq.plans import ingest
from airq.sources.loads import LoadedTables
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS, Tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def _changes(before, after):
    """Days of ``after`` that differ from ``before``, from both full results."""
    old = {(r.city, r.parameter, r.date): (r.avg_value, r.aqi_category) for r in before.collect()}
    new = {(r.city, r.parameter, r.date): (r.avg_value, r.aqi_category) for r in after.collect()}
    return {k: (*old.get(k, (None, None)), *v) for k, v in new.items() if old.get(k, (None,))[0] != v[0]}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_restated_days_equal_the_difference_of_full_results(spark, small_dir, data_root, folder):
    t = Tables(spark, small_dir if folder == "small" else f"{data_root}/odd")
    clean = readings.coerce_measurements(readings.clean_lines(t.raw_readings)).drop("line_no")
    merged = readings.merge_locations(t.locations, t.raw_readings)
    after = city_daily_aqi(t.measurements.unionByName(clean), merged, t.pollutant_thresholds)
    expected = _changes(city_daily_aqi(t.measurements, t.locations, t.pollutant_thresholds), after)
    found = ingest.append_load(spark, t.data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected) > 0


@pytest.fixture()
def tables(spark, tmp_path):
    """Two loaded readings, one of a station that is still missing, made up for the test."""
    day = date(2026, 1, 1)
    loaded = [(1, "pm25", day, Decimal(10), "µg/m³"), (2, "pm25", day, Decimal(50), "µg/m³")]
    known = spark.createDataFrame([(1, "A", "Pune")], SCHEMAS["locations"])
    return LoadedTables(Store(spark, str(tmp_path / "s")), spark.createDataFrame(loaded, SCHEMAS["measurements"]), known)


@pytest.fixture()
def limits(spark):
    return spark.createDataFrame([("pm25", Decimal(15), Decimal(60), "µg/m³")], SCHEMAS["pollutant_thresholds"])


def _file(spark, *lines):
    return spark.createDataFrame([(*line, i) for i, line in enumerate(lines)], SCHEMAS["raw_readings"])


def test_new_station_lets_earlier_readings_count(spark, tables, limits):
    lines = _file(spark, (2, "B", "Pune", "pm25", date(2026, 1, 2), 20.0, "µg/m³"), (3, None, "Pune", "pm25", date(2026, 1, 1), 1.0, "µg/m³"))
    found = tables.restated(tables.append(lines, limits)).orderBy("date").collect()
    assert [(r.date.day, r.old_avg_value, r.old_aqi_category, r.avg_value, r.aqi_category) for r in found] == [
        (1, Decimal("10.00"), "Good", Decimal("30.00"), "Good"), (2, None, None, Decimal("20.00"), "Good"),
    ]
    rejected = tables.store.read("rejected", "location_id bigint, broken_rules array<string>").collect()
    assert [(r.location_id, r.broken_rules) for r in rejected] == [(3, ["name_null"])]


def test_a_file_is_loaded_once(spark, tables, limits):
    lines = _file(spark, *[(2, "B", "Pune", "pm25", date(2026, 1, 2), 20.0, "µg/m³")] * 2)  # repeats are kept
    file = tables.append(lines, limits)
    once = {n: _rows(tables.table(n)) for n in ("measurements", "locations")}
    assert len(once["measurements"]) == 4 and len(once["locations"]) == 2
    assert tables.append(lines.repartition(3).select(*reversed(lines.columns)), limits) == file
    assert {n: _rows(tables.table(n)) for n in once} == once
    assert tables.append(lines.limit(1), limits) != file and tables.table("measurements").count() == 5


def test_a_stopped_load_shows_nothing(spark, tables, limits, monkeypatch):
    lines = _file(spark, (2, "B", "Pune", "pm25", date(2026, 1, 2), 20.0, "µg/m³"))
    stage = tables.store.stage

    def stop_at_readings(table, *args):
        if table == "measurements":
            raise RuntimeError("stopped")
        return stage(table, *args)

    monkeypatch.setattr(tables.store, "stage", stop_at_readings)
    with pytest.raises(RuntimeError):
        tables.append(lines, limits)
    assert (tables.table("locations").count(), tables.table("measurements").count()) == (1, 2)
    monkeypatch.undo()
    tables.append(lines, limits)
    assert (tables.table("locations").count(), tables.table("measurements").where(F.col("location_id") == 2).count()) == (2, 2)
