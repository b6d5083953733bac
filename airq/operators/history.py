"""Long windows of daily values that arrive in pages: which are complete, and what is still to pull.

A window is asked for page by page, and its first page says how many results there are and how
many fit on a page. Only a window whose pages all came in usable counts: half of one would look
like a sensor that stopped.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.config import LOOKBACK_DAYS
from airq.functions.payload import local_day
from airq.operators import responses

WINDOW_KEYS = ["location_id", "sensor_id", "date_from", "date_to"]
SENSOR_DAY = ["location_id", "sensor_id", "date"]
NEWEST = ["fetched_at", "response_id", "pos"]  # of several values for a day the last in this order counts


def windows(log: DataFrame) -> DataFrame:
    """One row per window of daily values in a ``response_log``: ``n_pages``, if its first page
    tells; whether all of these are usable (``complete``); the final responses of those that are
    (``pages``); and the runs of pages that it ``lacks``. Of a window whose first page gives no
    number, that page is lacking, since only a new one can tell how many others there are."""
    days = log.where("endpoint = 'days'").drop("elements")
    pages = responses.request_outcomes(days, keep=("meta", "fetched_at"))
    number = F.max(F.when((F.col("page") == 1) & F.col("usable"), F.ceil(F.try_divide("meta.found", "meta.limit"))))
    page = F.struct(F.col("page").cast("long").alias("page"), F.col("final_response_id").alias("response_id"), "fetched_at")
    found = pages.groupBy(*WINDOW_KEYS).agg(
        F.when(number.isNotNull(), F.greatest(number, F.lit(1))).alias("n_pages"),
        F.array_sort(F.collect_list(F.when(F.col("usable"), page))).alias("pages"),
    )
    last = F.coalesce("n_pages", F.lit(0))
    found = found.withColumn("pages", F.filter("pages", lambda p: p["page"].between(1, last)))
    before = F.concat(F.array(F.lit(0).cast("long")), F.col("pages.page"))
    after = F.concat(F.col("pages.page"), F.array(F.coalesce("n_pages", F.lit(1)) + 1))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("from_page"), (b - 1).alias("to_page")))
    lacks = F.filter(runs, lambda run: run["from_page"] <= run["to_page"])
    return found.withColumn("lacks", lacks).withColumn("complete", F.size("lacks") == 0)


def newest_values(values: DataFrame) -> DataFrame:
    """One row per sensor and day, with the value that came last, NULL included."""
    columns = [c for c in values.columns if c not in SENSOR_DAY]
    newest = values.groupBy(*SENSOR_DAY).agg(F.max_by(F.struct(*columns), F.struct(*NEWEST)).alias("v"))
    return newest.select(*SENSOR_DAY, *(F.col(f"v.{c}").alias(c) for c in columns))


def window_values(log: DataFrame, complete: DataFrame) -> DataFrame:
    """Daily values of complete windows with what tells their age; elements without a day are left out."""
    used = complete.where("complete").select("location_id", "sensor_id", F.inline("pages")).drop("page")
    elements = responses.logged_elements(log.where("endpoint = 'days'")).where("local_date IS NOT NULL")
    return elements.join(used, "response_id").select(
        "location_id", "sensor_id", F.col("local_date").alias("date"), "parameter", "unit", "value", *NEWEST
    )


def stated_values(log: DataFrame, rank: int) -> DataFrame:
    """Every daily value that a usable response gave, whatever became of its window, with the time
    at which it was given. Of values given at one time those of the higher ``rank`` count."""
    elements = log.where("endpoint = 'days'").select(
        "location_id", "sensor_id", "fetched_at", F.lit(rank).alias("rank"), "response_id", F.posexplode("elements").alias("pos", "e")
    )
    day = local_day(F.col("e.period.datetimeFrom.local"))
    return elements.withColumns({"date": day, "value": F.col("e.value")}).where("date IS NOT NULL").drop("e")


def value_versions(stated: DataFrame) -> DataFrame:
    """What each sensor's day was said to be and from when to when: a new version begins where a
    value differs from the one given before it, NULL being a value too."""
    order = F.struct("rank", "response_id", "pos")
    once = stated.groupBy(*SENSOR_DAY, "fetched_at").agg(F.max_by(F.struct("value"), order).alias("said"))
    times = Window.partitionBy(*SENSOR_DAY).orderBy("fetched_at")
    changes = once.withColumn("before", F.lag("said").over(times)).where("NOT said <=> before")
    return changes.select(
        *SENSOR_DAY, "said.value", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(times).alias("valid_to")
    )


def values_at(versions: DataFrame, moment) -> DataFrame:
    """The values as they stood at ``moment``."""
    standing = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(standing).select(*SENSOR_DAY, "value")


def missing_days(needed: DataFrame, fetched: DataFrame, first: date, last: date) -> DataFrame:
    """The longest runs of days from ``first`` to ``last`` that no ``fetched`` window spans, for
    each sensor in ``needed``. The days before and after the period count as fetched, so every
    run lies between two windows."""
    sensor = ["location_id", "sensor_id"]
    needed = needed.select(*sensor).distinct()
    edges = [needed.select(*sensor, F.lit(day).alias("date_from"), F.lit(day).alias("date_to"))
             for day in (first - timedelta(1), last + timedelta(1))]
    spans = fetched.join(needed, sensor, "left_semi").select(*WINDOW_KEYS).where((F.col("date_from") <= last) & (F.col("date_to") >= first))
    before = Window.partitionBy(*sensor).orderBy("date_from", "date_to").rowsBetween(Window.unboundedPreceding, -1)
    runs = spans.unionByName(edges[0]).unionByName(edges[1]).select(
        *sensor, F.date_add(F.max("date_to").over(before), 1).alias("run_from"), F.date_sub("date_from", 1).alias("run_to")
    )
    # A window may begin before the period, ahead of its edge.
    runs = runs.withColumn("run_from", F.greatest("run_from", F.lit(first)))
    return runs.where("run_from <= run_to").select(*sensor, F.col("run_from").alias("date_from"), F.col("run_to").alias("date_to"))


def next_requests(stations: DataFrame, api_log: DataFrame, fetched: DataFrame, as_of: date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Requests still to be made for the given stations: the sensor list of those without a usable
    one, and for every core sensor of the others the runs of days that complete windows lack.

    ``api_log`` holds the sensor lists as a ``response_log``, ``fetched`` the complete windows.
    """
    outcomes = responses.request_outcomes(responses.logged_landings(api_log.where("endpoint = 'sensors'")))
    listed = outcomes.where("usable").select("location_id").distinct()
    targets = stations.select(F.col("station_id").alias("location_id"))
    inventory = responses.sensor_inventory(responses.logged_elements(api_log), outcomes)
    core = inventory.where("core AND sensor_id IS NOT NULL").join(targets, "location_id", "left_semi")
    gaps = missing_days(core, fetched, as_of - timedelta(days), as_of)
    lists = targets.join(listed, "location_id", "left_anti").select(
        F.lit("sensors").alias("endpoint"), "location_id",
        F.lit(None).cast("bigint").alias("sensor_id"), F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return lists.unionByName(gaps.select(F.lit("days").alias("endpoint"), *WINDOW_KEYS))
