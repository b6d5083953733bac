"""The whole dashboard refresh: landed responses to readings, loaded tables, views and ranking."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators import readings, reports
from airq.plans.ingest import run_daily_ingest
from airq.sources import views
from airq.sources.tables import Tables
from airq.sources.workspace import new_run_dir


def refresh(catalog: DataFrame, landed: DataFrame, thresholds: DataFrame, root: str, namespace: str) -> DataFrame:
    """Turn all ``landed`` responses into readings, load those that break no rule, and publish them
    with the six views in ``namespace``; returns the city ranking that the views give. Each refresh
    has a folder of its own below ``root``, with rejected readings, skipped requests and malformed
    bodies beside the tables. Doing it again with the same responses changes no result."""
    spark, load = landed.sparkSession, os.path.join(root, f"load-{uuid.uuid4().hex}")
    checked = readings.broken_rules(run_daily_ingest(spark, catalog, landed, load))
    paths = {name: os.path.join(load, name) for name in ("locations", "measurements", "pollutant_thresholds")}
    checked.where(F.size("broken_rules") > 0).write.parquet(os.path.join(load, "rejected"))
    # All readings of a station carry its name and city in the catalogue, so any line gives them.
    clean = checked.where(F.size("broken_rules") == 0).withColumn("line_no", F.monotonically_increasing_id())
    readings.build_locations(clean).write.parquet(paths["locations"])
    fact = readings.coerce_measurements(clean).drop("line_no").sortWithinPartitions("parameter", "date")
    fact.write.parquet(paths["measurements"])
    thresholds.write.parquet(paths["pollutant_thresholds"])
    views.publish_tables(spark, namespace, paths)
    views.publish_shared_views(spark, namespace)
    return reports.rank_cities(spark.table(f"{namespace}.city_overall_ranking"))


def dashboard_refresh(spark: SparkSession, data_dir: str, namespace: str = "airq_dashboard") -> DataFrame:
    """Refresh the dashboard's tables and views from the landed responses; cities by severity."""
    t = Tables(spark, data_dir)
    return refresh(t.station_catalog, t.api_responses, t.pollutant_thresholds, new_run_dir(spark, "dashboard"), namespace)
