"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from airq.plans import analytics, checks, ingest, streams
from airq.plans.reference import reference_names, reference_sql

TABLES = ["station_catalog", "api_responses", "raw_readings", "locations", "measurements", "pollutant_thresholds"]
MODULES = (analytics, checks, ingest, streams)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no tables with odd rows next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return _duck(odd_dir)


@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, small_dir, duck, name):
    df = _job(name)(spark, small_dir)
    res = duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())


# Tables with NULLs, repeated rows and repeated keys, for the jobs most exposed to them.
ODD_CASES = [
    "city_daily_aqi", "capped_out_readings", "duplicate_reading_keys", "repeated_raw_lines",
    "station_name_conflicts", "constraint_violations", "coerce_measurements", "catalog_current",
    "extract_city", "split_responses", "sensor_days", "daily_readings_ingest", "peer_outliers",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    df = _job(name)(spark, odd_dir)
    res = odd_duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
