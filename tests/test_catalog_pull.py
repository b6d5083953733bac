"""The station catalogue from landed listing pages, compared with reading the bodies one by one."""

from __future__ import annotations

import json
import os

import pytest

from airq.operators.catalog import catalog_current
from airq.plans.ingest import catalog_snapshot, pull_catalog
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS, Tables
from airq.sources.workspace import checkpoint_root


def expected_stations(table):
    final = {}
    for r in table.collect():
        key, order = (r.listing_id, r.page), (r.fetched_at, r.attempt, r.response_id)
        if key not in final or order > final[key][0]:
            final[key] = (order, r)
    newest, lost = {}, set()
    for key, (_, r) in final.items():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            body = None
        if r.status != 200 or not isinstance(body, dict) or not isinstance(body.get("results"), list):
            lost.add(key)
            continue
        for place, s in enumerate(body["results"], 1):
            entry = ((r.fetched_at, r.response_id, place), (r.page - 1) * body["meta"]["limit"] + place, r.fetched_at, s)
            if s.get("id") is not None:
                newest[s["id"]] = max(newest.get(s["id"], entry), entry, key=lambda e: e[0])
    return newest, lost


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_catalogue_equals_reading_the_bodies(spark, data_root, tmp_path, folder):
    table = Tables(spark, f"{data_root}/{folder}").catalog_pages
    newest, lost = expected_stations(table)
    found = pull_catalog(table, str(tmp_path))
    assert found.schema == spark.createDataFrame([], SCHEMAS["station_catalog"]).schema
    rows = found.collect()
    assert len(rows) == len(newest) > 0
    for r in rows:
        _, position, listed_at, s = newest[r.station_id]
        assert (r.list_position, r.listed_at, r.name, r.locality, r.timezone) == (position, listed_at, s["name"], s.get("locality"), s["timezone"])
        assert (r.country_code, r.is_mobile) == (s["country"]["code"], s["isMobile"])
        assert (r.coordinates and r.coordinates.asDict()) == s.get("coordinates")
        assert (r.datetime_last and r.datetime_last.asDict()) == s.get("datetimeLast")
        sensors = [(x["id"], x["name"], x["parameter"]["displayName"]) for x in s["sensors"]] if s.get("sensors") is not None else None
        assert (None if r.sensors is None else [(x.id, x.name, x.parameter.display_name) for x in r.sensors]) == sensors
    pages = spark.read.parquet(str(tmp_path / "unusable_pages")).collect()
    assert {(p.listing_id, p.page) for p in pages} == lost
    with open(tmp_path / "stations.json", encoding="utf-8") as file:
        assert {s["station_id"] for s in json.load(file)} == set(newest)  # any JSON reader can use it


def test_snapshot_replaces_the_one_before(spark, small_dir):
    for _ in range(2):
        catalog_snapshot(spark, small_dir).collect()
    store = Store(spark, os.path.join(checkpoint_root(spark), "airq-tables", "catalogue"))
    stations = Tables(spark, small_dir).station_catalog.select("station_id").distinct().count()
    assert store.read("station_catalog", SCHEMAS["station_catalog"]).count() == stations
