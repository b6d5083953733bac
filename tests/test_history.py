"""Windows of daily values that arrive in pages, compared with reading the bodies one by one."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from airq.operators.catalog import catalog_current, target_stations
from airq.operators.history import values_at
from airq.plans import history as jobs
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS, Tables

POLLUTANTS = {"pm25", "pm10", "no2", "so2", "co", "o3"}


def _rows(df):
    return sorted(map(repr, df.collect()))


def usable(row):
    try:
        body = json.loads(row.body or "")
    except ValueError:
        return None
    return body if row.status == 200 and isinstance(body, dict) and isinstance(body.get("results"), list) else None


def finals(table):
    """Final response of each request and its body, if that is usable."""
    out = {}
    for r in table.collect():
        key = (r.endpoint, r.location_id, r.sensor_id, r.date_from, r.date_to, r.page)
        if key not in out or (r.fetched_at, r.attempt, r.response_id) > (out[key].fetched_at, out[key].attempt, out[key].response_id):
            out[key] = r
    return {key: (r, usable(r)) for key, r in out.items()}


def complete(found):
    """Pages of each complete window."""
    windows = defaultdict(dict)
    for (endpoint, *window, page), (row, body) in found.items():
        if endpoint == "days":
            windows[tuple(window)][page] = (row, body)
    out = {}
    for window, pages in windows.items():
        meta = (pages.get(1, (None, None))[1] or {}).get("meta") or {}
        if isinstance(meta.get("found"), int) and meta.get("limit"):
            n = max(1, math.ceil(meta["found"] / meta["limit"]))
            if all(pages.get(p, (None, None))[1] for p in range(1, n + 1)):
                out[window] = [pages[p] for p in range(1, n + 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_history_equals_reading_the_bodies(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    newest = {}
    for (location, sensor, *_), pages in complete(finals(t.history_responses)).items():
        for row, body in pages:
            for place, e in enumerate(body["results"]):
                day = (((e.get("period") or {}).get("datetimeFrom") or {}).get("local") or "")[:10]
                if day:
                    entry = ((row.fetched_at, row.response_id, place), e["parameter"]["name"], e["parameter"]["units"], e.get("value"))
                    key = (location, sensor, date.fromisoformat(day))
                    newest[key] = max(newest.get(key, entry), entry, key=lambda x: x[0])
    found = jobs.history_backfill(spark, t.data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: v[1:] for k, v in newest.items()}
    assert len(found) == len(newest) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_next_requests_equal_checking_every_day(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    as_of, api = date(2026, 7, 10), finals(t.api_responses)
    fetched = defaultdict(set)
    for table in (api, finals(t.history_responses)):
        for location, sensor, start, end in complete(table):
            if start and end:
                fetched[location, sensor] |= {start + timedelta(i) for i in range((end - start).days + 1)}
    expected = set()
    for station in {r.station_id for r in target_stations(catalog_current(t.station_catalog)).collect()}:
        lists = [body for (endpoint, location, *_), (_, body) in api.items() if (endpoint, location) == ("sensors", station) and body]
        if not lists:
            expected.add(("sensors", station, None, None, None))
        for sensor in {e["id"] for body in lists for e in body["results"] if e["parameter"]["name"] in POLLUTANTS and e["id"] is not None}:
            start = None
            for i in range(182):
                day = as_of - timedelta(180 - i)
                lacking = i < 181 and day not in fetched[station, sensor]
                if lacking and start is None:
                    start = day
                elif not lacking and start:
                    expected.add(("days", station, sensor, start, day - timedelta(1)))
                    start = None
    found = jobs.next_requests(spark, t.data_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


# Made-up pages of one window, of which each test lands some.
def page(number, response, found=450, hour=1, status=200, value=1.5, day="2025-01-0{}"):
    element = {"value": value, "parameter": {"name": "o3", "units": "ppm"}, "period": {"datetimeFrom": {"local": day.format(number) + "T00:00:00+05:30"}}}
    body = json.dumps({"meta": {"found": found, "limit": 200}, "results": [element]})
    return (response, "days", 1, 2, date(2025, 1, 1), date(2026, 6, 30), number, 1, status, f"2026-01-01 0{hour}:00:00", body)


@pytest.fixture()
def land(spark):
    schema = SCHEMAS["history_responses"].replace("fetched_at timestamp", "fetched_at string")
    return lambda *pages: spark.createDataFrame(list(pages), schema).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_lacking_pages_are_listed(spark, tmp_path, land):
    store = Store(spark, str(tmp_path / "s"))
    cases = [
        ([page(2, 2)], [(1, 1)]), ([page(1, 1), page(3, 3)], [(2, 2)]), ([page(1, 1, found=10**15)], [(2, 5 * 10**12)]),
        ([page(1, 1, found=None), page(2, 2)], [(1, 1)]), ([page(1, 1), page(2, 2, status=500), page(3, 3)], [(2, 2)]),
    ]
    for pages, expected in cases:
        jobs.update_history(store, land(*pages))
        (row,) = store.read("lacking", jobs.LACKING_SCHEMA).collect()
        assert [tuple(run) for run in row.lacks] == expected
        assert store.read("history", jobs.HISTORY_SCHEMA).count() == 0


def test_history_is_repeatable_and_keeps_the_newest(spark, tmp_path, land):
    store = Store(spark, str(tmp_path / "s"))
    whole = [page(n, n) for n in (1, 2, 3)]

    def kept():
        return {r.date.day: r.value for r in store.read("history", jobs.HISTORY_SCHEMA).collect()}

    for _ in range(2):
        jobs.update_history(store, land(*whole))
        assert kept() == {1: 1.5, 2: 1.5, 3: 1.5} and store.read("lacking", jobs.LACKING_SCHEMA).isEmpty()
    newer = [page(1, 9, found=1, hour=5, value=None, day="2025-01-02"), page(1, 10, found=1, hour=5, value=4.0, day="2025-02-01")]
    for response in newer:
        jobs.update_history(store, land(response))
    jobs.update_history(store, land(*whole))  # late and older
    rows = store.read("history", jobs.HISTORY_SCHEMA).orderBy("date").collect()
    assert [(r.date, r.value) for r in rows] == [
        (date(2025, 1, 1), 1.5), (date(2025, 1, 2), None), (date(2025, 1, 3), 1.5), (date(2025, 2, 1), 4.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_replaying_the_responses(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    said = defaultdict(dict)  # by sensor and day, then by time
    for rank, table in enumerate((t.api_responses, t.history_responses)):
        for row in table.where("endpoint = 'days'").collect():
            for place, e in enumerate((usable(row) or {"results": []})["results"]):
                day = (((e.get("period") or {}).get("datetimeFrom") or {}).get("local") or "")[:10]
                if day:
                    times = said[row.location_id, row.sensor_id, date.fromisoformat(day)]
                    entry = ((rank, row.response_id, place), e.get("value"))
                    times[row.fetched_at] = max(times.get(row.fetched_at, entry), entry, key=lambda x: x[0])
    expected = {}
    for key, times in said.items():
        last = None
        for moment, (_, value) in sorted(times.items()):
            if last is None or expected[last][0] != value:
                if last:
                    expected[last][1] = moment
                last = (*key, moment)
                expected[last] = [value, None]
    versions = jobs.reading_versions(spark, t.data_dir)
    found = versions.collect()
    assert {(r.location_id, r.sensor_id, r.date, r.valid_from): [r.value, r.valid_to] for r in found} == expected
    assert len(found) == len(expected)
    moment = sorted(key[3] for key in expected)[len(expected) // 2]
    standing = {key[:3] for key, (_, end) in expected.items() if key[3] <= moment and (end is None or end > moment)}
    assert {tuple(r)[:3] for r in values_at(versions, moment).collect()} == standing
