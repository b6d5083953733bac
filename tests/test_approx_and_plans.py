"""Approximate results stay within their stated error, and plans keep the work inside Spark."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest

from airq.operators import daily, quality
from airq.plans import analytics, checks, ingest
from airq.sources.tables import read_table


def test_percentiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m, loc = read_table(spark, d, "measurements"), read_table(spark, d, "locations")
    got = {(r.city, r.parameter): r for r in quality.approx_value_percentiles(m, loc).collect()}
    kept = daily.sanity_cap(m).join(loc.select("location_id", "city"), "location_id")
    values: dict = {}
    for r in kept.select("city", "parameter", "value").collect():
        values.setdefault((r.city, r.parameter), []).append(float(r.value))
    assert set(values) == set(got)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].readings == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[key][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (key, col, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (key, col)


def test_station_estimate_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m, loc = read_table(spark, d, "measurements"), read_table(spark, d, "locations")
    got = {(r.city, r.parameter, r.month): r for r in quality.approx_stations_reporting(m, loc).collect()}
    kept = daily.sanity_cap(m).join(loc.select("location_id", "city"), "location_id")
    exact: dict = {}
    counts: dict = {}
    for r in kept.select("city", "parameter", "date", "location_id").collect():
        k = (r.city, r.parameter, r.date.strftime("%Y-%m"))
        exact.setdefault(k, set()).add(r.location_id)
        counts[k] = counts.get(k, 0) + 1
    assert set(exact) == set(got)
    for k, ids in exact.items():
        assert got[k].readings == counts[k]
        assert abs(got[k].stations_estimate - len(ids)) <= 0.05 * len(ids)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    analytics.ranked_cities, analytics.pollutant_correlation, analytics.breach_streaks, checks.peer_outliers,
    checks.duplicate_reading_keys, ingest.daily_readings_ingest, ingest.constraint_violations,
])
def test_no_python_evaluation_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_cap_reaches_scan_and_dimensions_are_broadcast(spark, small_dir):
    plan = _plan(analytics.city_daily_avg(spark, small_dir))
    assert "PushedFilters: [IsNotNull(value), Or(" in plan
    assert "BroadcastHashJoin" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert "struct<location_id:bigint,parameter:string,date:date,value:decimal(10,3)>" in "".join(schemas)
