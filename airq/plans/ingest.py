"""Runnable ingest jobs: station catalogue, landed API responses and the readings file.

Each function takes a Spark session and the folder holding the tables. Jobs that write keep their
output in a fresh folder below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airq.operators import catalog, readings, responses
from airq.operators.ingest import daily_readings
from airq.sources import files, star
from airq.sources.loads import LoadedTables
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS, Tables
from airq.sources.workspace import checkpoint_root, new_run_dir


READINGS_SCHEMA = (
    "location_id bigint, location_name string, city string, parameter string, date date, value double, unit string"
)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_current(Tables(spark, data_dir).station_catalog)


# Catalogue ---------------------------------------------------------------------------------------

def catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current catalogue entry per station."""
    return _current(spark, data_dir)


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current station's city from its locality or name."""
    return catalog.extract_city(_current(spark, data_dir))


def target_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stations of the target cities in India, New Delhi folded into Delhi."""
    return catalog.target_stations(_current(spark, data_dir))


def search_stations(spark: SparkSession, data_dir: str, text: str = "delhi") -> DataFrame:
    """Current stations whose name or locality contains a text, ignoring case."""
    return catalog.search_stations(_current(spark, data_dir), text)


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, last update and pollutant names per current station."""
    return catalog.catalog_projection(_current(spark, data_dir))


def catalog_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and pollutants per extracted city."""
    return catalog.catalog_city_profile(_current(spark, data_dir)).drop("first_position")


def catalog_sensor_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, sensors and units per parameter name."""
    return catalog.catalog_sensor_census(_current(spark, data_dir))


def stale_stations(spark: SparkSession, data_dir: str,
                   as_of: datetime = datetime(2026, 6, 30, tzinfo=timezone.utc), max_age_days: int = 3) -> DataFrame:
    """Stations silent for more than a few days before an as-of time."""
    return catalog.stale_stations(_current(spark, data_dir), as_of, max_age_days)


def pending_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target stations with no line in the readings file yet."""
    t = Tables(spark, data_dir)
    targets = catalog.target_stations(catalog.catalog_current(t.station_catalog))
    return catalog.pending_stations(targets, readings.completed_stations(t.raw_readings))


def catalog_snapshot(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Save the current catalogue in place of the previous snapshot and report the k cities with
    most stations."""
    store = Store(spark, os.path.join(checkpoint_root(spark), "airq-tables", "catalogue"))
    store.replace("station_catalog", _current(spark, data_dir))
    return catalog.top_cities(store.read("station_catalog", SCHEMAS["station_catalog"]).drop("month"), k)


def pull_catalog(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write the catalogue that landed listing ``pages`` give to ``out_dir``/stations.json, in place
    of the file before, and pages without a usable response to ``out_dir``/unusable_pages; returns
    the stations read back from the file."""
    spark, log_path = pages.sparkSession, os.path.join(out_dir, "listing_log")
    catalog.listing_log(pages).write.mode("overwrite").parquet(log_path)
    log = spark.read.parquet(log_path)
    outcomes = catalog.listing_outcomes(log)
    lost = outcomes.where("NOT usable").select(*catalog.LISTING_KEYS, "attempts", "final_status")
    lost.write.mode("overwrite").parquet(os.path.join(out_dir, "unusable_pages"))
    path = os.path.join(out_dir, "stations.json")
    files.write_catalog_snapshot(catalog.listed_stations(log, outcomes), path)
    return files.read_catalog_snapshot(spark, path)


def catalog_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station catalogue from the landed pages of the listing, saved as one JSON file."""
    return pull_catalog(Tables(spark, data_dir).catalog_pages, new_run_dir(spark, "catalog-pull"))


# API responses -----------------------------------------------------------------------------------

def split_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final outcome of each API request and whether its body is usable."""
    return responses.split_responses(Tables(spark, data_dir).api_responses)


def skipped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests ingest skips, with the reason."""
    return responses.skipped_requests(Tables(spark, data_dir).api_responses)


def malformed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses whose body is not the expected JSON object."""
    return responses.malformed_responses(Tables(spark, data_dir).api_responses)


def response_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, rate limiting and failures per endpoint."""
    return responses.response_retry_stats(Tables(spark, data_dir).api_responses)


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors of each station's final sensor list."""
    outcomes, elements = responses.parsed_responses(Tables(spark, data_dir).api_responses)
    return responses.sensor_inventory(elements, outcomes).drop("pos")


def sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values of every usable final daily-values response."""
    outcomes, elements = responses.parsed_responses(Tables(spark, data_dir).api_responses)
    return responses.sensor_days(elements, outcomes)


def ingest_window(spark: SparkSession, data_dir: str, as_of: date = date(2026, 6, 30), days: int = 180,
                  country: str = "IN") -> DataFrame:
    """Sensor days of one country's stations inside a trailing window."""
    t = Tables(spark, data_dir)
    sd = responses.sensor_days(*reversed(responses.parsed_responses(t.api_responses)))
    return responses.ingest_window(sd, catalog.catalog_current(t.station_catalog), as_of, days, country)


def pilot_pull(spark: SparkSession, data_dir: str, text: str = "delhi", stations: int = 3) -> DataFrame:
    """Every sensor's daily values for the first few stations matching a search text."""
    t = Tables(spark, data_dir)
    found = catalog.search_stations(catalog.catalog_current(t.station_catalog), text)
    first = found.orderBy("list_position").limit(stations).select("station_id", F.col("name").alias("location_name"))
    outcomes, elements = responses.parsed_responses(t.api_responses)
    rows = responses.station_readings(responses.labeled_days(elements, outcomes), first, core_only=False)
    return rows.select("location_id", "location_name", "parameter", "date", "value", "unit")


def run_daily_ingest(spark: SparkSession, catalog_df: DataFrame, responses_df: DataFrame, out_dir: str) -> DataFrame:
    """Append readings of stations that have none yet to ``out_dir``/readings, and replace the
    reports of skipped requests and malformed bodies. Bodies are parsed once into a narrow log
    (``out_dir``/responses) that the three outputs read. Rerunning after a stop resumes: stations
    already written are skipped, and a failed run commits no readings."""
    path = os.path.join(out_dir, "responses")
    responses.response_log(responses_df).write.mode("overwrite").parquet(path)
    log = spark.read.schema(responses.LOG_SCHEMA).parquet(path)
    landed, elements = responses.logged_landings(log), responses.logged_elements(log)
    outcomes = responses.request_outcomes(landed)
    target = os.path.join(out_dir, "readings")
    done = _existing(spark, target)
    daily_readings(catalog_df, outcomes, elements, done).write.mode("append").parquet(target)
    responses.skipped_from_outcomes(outcomes).write.mode("overwrite").parquet(os.path.join(out_dir, "skipped_requests"))
    responses.malformed_from_landed(landed).write.mode("overwrite").parquet(os.path.join(out_dir, "malformed"))
    return spark.read.parquet(target)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(READINGS_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def daily_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses into a fresh readings folder and return its rows."""
    t = Tables(spark, data_dir)
    return run_daily_ingest(spark, t.station_catalog, t.api_responses, new_run_dir(spark, "daily-ingest"))


# Readings file and star load ---------------------------------------------------------------------

def readings_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written as the CSV file that ingest appends to, and read back from it."""
    path = os.path.join(new_run_dir(spark, "readings-file"), "readings")
    files.append_readings_csv(Tables(spark, data_dir).raw_readings, path)
    return files.read_readings_csv(spark, path)


def repeated_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line's content."""
    return readings.repeated_raw_lines(Tables(spark, data_dir).raw_readings)


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with more than one name or city in the readings file."""
    return readings.station_name_conflicts(Tables(spark, data_dir).raw_readings)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines against loaded rows per station and pollutant, where they differ."""
    t = Tables(spark, data_dir)
    return readings.load_reconciliation(t.raw_readings, t.measurements)


def completed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with lines in the readings file."""
    return readings.completed_stations(Tables(spark, data_dir).raw_readings)


def build_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension from the readings file, first name and city per station."""
    return readings.build_locations(Tables(spark, data_dir).raw_readings)


def coerce_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings lines as fact rows with three-decimal values."""
    return readings.coerce_measurements(Tables(spark, data_dir).raw_readings)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings lines that break a table constraint, one row per rule broken."""
    return readings.constraint_violations(Tables(spark, data_dir).raw_readings)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the readings file and the loaded tables."""
    t = Tables(spark, data_dir)
    return readings.load_counts({
        "raw_readings": t.raw_readings,
        "locations": t.locations,
        "measurements": t.measurements,
        "pollutant_thresholds": t.pollutant_thresholds,
    })


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per city and per parameter in the readings file."""
    return readings.value_counts(Tables(spark, data_dir).raw_readings)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first lines of the readings file."""
    return readings.first_rows(Tables(spark, data_dir).raw_readings, n)


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the readings file into fresh star tables; report their row counts."""
    out = new_run_dir(spark, "star-load")
    namespace = "airq_" + os.path.basename(out).replace("-", "_")
    return star.star_load(spark, Tables(spark, data_dir).raw_readings, namespace, out)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings file to the loaded tables; the city-days whose published average changes."""
    t = Tables(spark, data_dir)
    tables = LoadedTables(Store(spark, new_run_dir(spark, "append-load")), t.measurements, t.locations)
    return tables.restated(tables.append(t.raw_readings, t.pollutant_thresholds))


def merge_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the station dimension into a fresh table, merge new stations from the readings file
    into it, and return the merged table."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "merge-locations")
    namespace = "airq_" + os.path.basename(out).replace("-", "_")
    table = star.create_table(spark, namespace, "locations", "location_id BIGINT, location_name STRING, city STRING", out)
    t.locations.write.insertInto(table, overwrite=True)
    return star.merge_into_locations(spark, table, t.raw_readings, out)
