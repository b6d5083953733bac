"""Runnable jobs over long windows of daily values: their history and what is still to be pulled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.severity import month_label
from airq.operators import catalog, history, responses
from airq.sources.store import Store
from airq.sources.tables import Tables
from airq.sources.workspace import new_run_dir

HISTORY_SCHEMA = (
    "location_id bigint, sensor_id bigint, date date, parameter string, unit string, value double, "
    "fetched_at timestamp, response_id bigint, pos int"
)
VERSIONS_SCHEMA = "location_id bigint, sensor_id bigint, date date, value double, valid_from timestamp, valid_to timestamp"
LACKING_SCHEMA = (
    "location_id bigint, sensor_id bigint, date_from date, date_to date, n_pages bigint, "
    "lacks array<struct<from_page:bigint,to_page:bigint>>"
)


def update_history(store: Store, landed: DataFrame) -> None:
    """Bring the history in ``store`` up to date with ``landed`` pages: the newest value of each
    sensor and day, and the windows that lack pages. Only months with new values are written
    again. The newest value is the same however often and in which order pages come in, so a
    repeated update changes nothing."""
    log = store.stage("pages", responses.response_log(landed))
    log = store.read("pages", responses.LOG_SCHEMA, [], log).drop("month")
    windows = history.windows(log)
    values = history.newest_values(history.window_values(log, windows))
    new = store.stage("history", values, month_label(F.col("date")))
    months = {p.month for p in new}
    old = [p for p in store.parts("history") if p.month in months]
    if old:
        both = history.newest_values(store.read("history", HISTORY_SCHEMA, old, new).drop("month"))
        new = store.stage("history", both, month_label(F.col("date")))
    lacking = store.stage("lacking", windows.where("NOT complete").drop("pages", "complete"))
    store.commit({"history": new, "lacking": lacking}, removed={"history": old, "lacking": store.parts("lacking")})


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of each sensor and day from all complete windows, saved as a history by month."""
    store = Store(spark, new_run_dir(spark, "history"))
    update_history(store, Tables(spark, data_dir).history_responses)
    return store.read("history", HISTORY_SCHEMA).drop("month", *history.NEWEST)


def next_requests(spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 10), days: int = 180) -> DataFrame:
    """Sensor lists and windows of daily values that target stations still lack at ``as_of``."""
    t = Tables(spark, data_dir)
    logs = [responses.response_log(landed) for landed in (t.api_responses, t.history_responses)]
    complete = [history.windows(log).where("complete") for log in logs]
    stations = catalog.target_stations(catalog.catalog_current(t.station_catalog))
    return history.next_requests(stations, logs[0], complete[0].unionByName(complete[1]), as_of, days)


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value the source has given for a sensor's day with the time for which it stood, saved
    so that figures published earlier can be worked out again."""
    t = Tables(spark, data_dir)
    stated = [
        history.stated_values(responses.response_log(landed), rank)
        for rank, landed in enumerate((t.api_responses, t.history_responses))
    ]
    store = Store(spark, new_run_dir(spark, "reading-versions"))
    versions = history.value_versions(stated[0].unionByName(stated[1]))
    store.commit({"versions": store.stage("versions", versions, month_label(F.col("date")))})
    return store.read("versions", VERSIONS_SCHEMA).drop("month")
