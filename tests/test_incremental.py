"""Restartable work: streams resumed from checkpoints, resumed batch ingest, repeated loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airq.operators import daily, readings
from airq.sources import star
from airq.sources.tables import read_table
from airq.streaming import daily as daily_stream
from airq.streaming import ingest as ingest_stream


def _sorted(df):
    return sorted(map(repr, df.collect()))


def _land(df, folder, name):
    """Write ``df`` beside ``folder`` and move its data files in, as an uploader lands files."""
    staging = folder + "-staging-" + name
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_streaming_daily_average_survives_restarts(spark, small_dir, tmp_path):
    m = read_table(spark, small_dir, "measurements")
    loc = read_table(spark, small_dir, "locations")
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    # Recent rows first, then the rest, then late backfill dated long before the earlier rows.
    _land(m.filter("date >= '2025-07-01'"), landing, "part1")
    q = daily_stream.start_city_daily_avg(spark, landing, loc, ckpt, out, max_files_per_trigger=1)
    q.awaitTermination()
    first = daily_stream.read_city_daily_avg(spark, out).count()
    _land(m.filter("date < '2025-07-01' AND date >= '2024-07-01'"), landing, "part2")
    _land(m.filter("date < '2024-07-01'"), landing, "part3")
    for _ in range(2):  # a second restart with nothing new changes nothing
        q = daily_stream.start_city_daily_avg(spark, landing, loc, ckpt, out, max_files_per_trigger=1)
        q.awaitTermination()
    result = daily_stream.read_city_daily_avg(spark, out)
    assert first < result.count()
    assert _sorted(result) == _sorted(daily.city_daily_avg(m, loc))


def test_streaming_breach_alerts_drop_days_that_fall_back(spark, small_dir, tmp_path):
    m = read_table(spark, small_dir, "measurements")
    loc = read_table(spark, small_dir, "locations")
    t = read_table(spark, small_dir, "pollutant_thresholds")
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    _land(m.filter("value > 40"), landing, "high")
    q = daily_stream.start_breach_alerts(spark, landing, loc, t, ckpt, out)
    q.awaitTermination()
    _land(m.filter("value <= 40 OR value IS NULL"), landing, "rest")
    q = daily_stream.start_breach_alerts(spark, landing, loc, t, ckpt, out)
    q.awaitTermination()
    expected = daily_stream.breach_alerts(daily.city_daily_aqi(m, loc, t))
    assert _sorted(daily_stream.read_breach_alerts(spark, out)) == _sorted(expected)


def test_incremental_ingest_withdraws_replaced_readings(spark, tmp_path):
    # A made-up station: its values are fetched twice, the newer ones landing first, and a later
    # sensor list gives the sensor another unit.
    catalog = spark.createDataFrame([(1, "Site, Pune - X", "Pune", "IN", 1)], "station_id long, name string, locality string, country_code string, list_position long")
    for name in ("listed_at", "sensors", "datetime_last"):
        catalog = catalog.withColumn(name, F.lit(None))

    def response(number, endpoint, hour, body):
        sensor = 5 if endpoint == "days" else None
        return (number, endpoint, 1, sensor, None, None, 1, 1, 200, f"2026-01-01 0{hour}:00:00", body)

    def days(*values):
        times = ['{"value":%s,"period":{"datetimeFrom":{"local":"2026-01-0%dT00:00:00+05:30"}}}' % (v, i + 1) for i, v in enumerate(values)]
        return '{"results":[%s]}' % ",".join(times)

    def sensors(unit):
        return '{"results":[{"id":5,"parameter":{"name":"pm25","units":"%s"}}]}' % unit

    batches = [
        ([response(2, "days", 2, days(7, 7, 9))], set()),
        ([response(3, "sensors", 2, sensors("a"))], {(1, 7.0, "a"), (2, 7.0, "a"), (3, 9.0, "a")}),
        ([response(1, "days", 1, days(1, 2, 3))], {(1, 7.0, "a"), (2, 7.0, "a"), (3, 9.0, "a")}),
        ([response(4, "days", 4, days(7, 8)), response(5, "sensors", 5, sensors("b"))], {(1, 7.0, "b"), (2, 8.0, "b")}),
        ([response(6, "days", 6, '{"results":[]}] cut')], set()),
    ]
    landing, root = (str(tmp_path / n) for n in ("landing", "root"))
    names = "response_id, endpoint, location_id, sensor_id, date_from, date_to, page, attempt, status, fetched_at, body".split(", ")
    types = "long, string, long, long, date, date, int, int, int, string, string".split(", ")
    for number, (rows, expected) in enumerate(batches):
        landed = spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, types))))
        _land(landed.withColumn("fetched_at", F.to_timestamp("fetched_at")), landing, f"b{number}")
        ingest_stream.start_ingest(spark, landing, catalog, root).awaitTermination()
        found = [(r["date"].day, r["value"], r["unit"]) for r in ingest_stream.ingested_readings(spark, root).collect()]
        assert (set(found), len(found)) == (expected, len(expected))


@pytest.fixture()
def namespace(tmp_path):
    return "airq_test_" + os.path.basename(str(tmp_path)).replace("-", "_").lower()


def test_star_load_is_repeatable(spark, data_root, tmp_path, namespace):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_readings")
    root = str(tmp_path / "star")
    first = {r.table_name: r.rows for r in star.star_load(spark, raw, namespace, root).collect()}
    snapshot = {t: _sorted(spark.table(f"{namespace}.{t}")) for t in ("locations", "measurements", "quarantine")}
    second = {r.table_name: r.rows for r in star.star_load(spark, raw, namespace, root).collect()}
    assert first == second
    assert snapshot == {t: _sorted(spark.table(f"{namespace}.{t}")) for t in snapshot}
    bad = readings.constraint_violations(raw).select("line_no").distinct().count()
    assert first["quarantined"] == bad
    assert first["measurements"] == raw.count() - bad
    assert spark.table(f"{namespace}.pollutant_thresholds").count() == 6
    types = {f.name: f.dataType.simpleString() for f in spark.table(f"{namespace}.measurements").schema}
    assert types["value"] == "decimal(10,3)"


def test_merge_locations_is_repeatable(spark, small_dir, tmp_path, namespace):
    raw = read_table(spark, small_dir, "raw_readings")
    known = read_table(spark, small_dir, "locations")
    root = str(tmp_path / "dim")
    table = star.create_table(spark, namespace, "locations", "location_id BIGINT, location_name STRING, city STRING", root)
    known.limit(3).write.insertInto(table, overwrite=True)
    once = _sorted(star.merge_into_locations(spark, table, raw, root))
    twice = _sorted(star.merge_into_locations(spark, table, raw, root))
    assert once == twice
    kept = {r.location_id: r for r in known.limit(3).collect()}
    merged = {r.location_id: r for r in spark.table(table).collect()}
    assert all(merged[k] == v for k, v in kept.items())
