"""Typed readers for the air-quality tables stored as Parquet, one file or folder per table.

Each table is read with a declared schema, so a reader never infers types and a scan reads only
the columns and row groups a query needs (Parquet column pruning and filter pushdown).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airq.sources import places

_SENSOR = "struct<id:bigint,name:string,parameter:struct<id:int,name:string,units:string,display_name:string>>"
_STAMP = "struct<utc:string,local:string>"

SCHEMAS: dict[str, str] = {
    # Station catalogue listings as landed from the locations endpoint.
    "station_catalog": (
        "station_id bigint, name string, locality string, country_code string, timezone string, "
        "coordinates struct<latitude:double,longitude:double>, is_mobile boolean, "
        f"sensors array<{_SENSOR}>, datetime_first {_STAMP}, datetime_last {_STAMP}, "
        "list_position bigint, listed_at timestamp"
    ),
    # Every landed HTTP response of the sensor-list and daily-value endpoints.
    "api_responses": (
        "response_id bigint, endpoint string, location_id bigint, sensor_id bigint, "
        "date_from date, date_to date, page int, attempt int, status int, fetched_at timestamp, body string"
    ),
    # Landed pages of the station listing; of long windows of daily values, as api_responses.
    "catalog_pages": (
        "response_id bigint, listing_id bigint, page int, attempt int, status int, fetched_at timestamp, body string"
    ),
    "history_responses": (
        "response_id bigint, endpoint string, location_id bigint, sensor_id bigint, "
        "date_from date, date_to date, page int, attempt int, status int, fetched_at timestamp, body string"
    ),
    # The appended readings file, one line per sensor-day, with its line order.
    "raw_readings": (
        "location_id bigint, location_name string, city string, parameter string, date date, "
        "value double, unit string, line_no bigint"
    ),
    # Loaded star schema: station dimension, daily reading fact, safety limits.
    "locations": "location_id bigint, location_name string, city string",
    "measurements": "location_id bigint, parameter string, date date, value decimal(10,3), unit string",
    "pollutant_thresholds": "parameter string, who_limit decimal(10,3), cpcb_limit decimal(10,3), unit string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below ``data_dir``: ``<name>.parquet`` or a ``<name>`` folder."""
    single = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(single):
        return single
    return os.path.join(data_dir, name)


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a file stream picks up a table's files. A table named ``<name>.parquet`` may be one file
    or a folder; only a pattern, here of that one name in braces, lets a stream read either."""
    if places.exists(spark, os.path.join(data_dir, f"{name}.parquet")):
        return os.path.join(data_dir, f"{{{name}.parquet}}")
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException as error:  # a remote folder can't be looked up beforehand
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.parquet(os.path.join(data_dir, name))


class Tables:
    """The tables of one data folder, read lazily; each attribute is a fresh DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
