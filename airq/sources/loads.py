"""Readings files appended to the tables that are already loaded.

A load sets rejected lines aside, adds new stations and readings, notes the file in a ledger and
reports the published city-days that it restates. All of that becomes visible in one step, or
nothing does if the load stops; a file that was loaded before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.functions.decimals import rounded_mean
from airq.functions.severity import month_label, severity_tier
from airq.operators import readings
from airq.operators.daily import sanity_cap, station_day_totals
from airq.sources.store import Store
from airq.sources.tables import SCHEMAS

SIDE_SCHEMA = SCHEMAS["raw_readings"] + ", broken_rules array<string>, file string"
LEDGER_SCHEMA = "file string, lines bigint, loaded_at timestamp"
RESTATED_SCHEMA = (
    "city string, parameter string, date date, old_avg_value decimal(12,2), old_aqi_category string, "
    "avg_value decimal(12,2), aqi_category string, file string"
)


def fingerprint(lines: DataFrame) -> tuple[str, int]:
    """A text that is the same for the same lines, however they are stored, and their number."""
    columns = sorted(lines.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    count, *parts = lines.agg(F.count("*"), *sums).first()
    return "-".join(str(p or 0) for p in [count, *parts]), count


def restated_days(measurements: DataFrame, locations: DataFrame, added: DataFrame, stations: DataFrame,
                  thresholds: DataFrame) -> DataFrame:
    """City pollutant-days whose average is new or changes when ``added`` readings and new
    ``stations`` join the loaded tables, with the values before and after.

    Only days that the load can touch are computed: those of added readings and of earlier readings
    whose station was missing until now. Both averages come from one pass over these days.
    """
    days = ["parameter", "date"]
    fresh = station_day_totals(sanity_cap(added))
    found = sanity_cap(measurements).join(stations.select("location_id"), "location_id", "left_semi")
    touched = fresh.select(*days).union(found.select(*days)).distinct()
    earlier = station_day_totals(sanity_cap(measurements).join(touched, days, "left_semi"))
    cities = locations.select("location_id", "city", F.lit(True).alias("known")).union(
        stations.select("location_id", "city", F.lit(False))
    )
    both = earlier.withColumn("loaded", F.lit(True)).unionByName(fresh.withColumn("loaded", F.lit(False)))
    before = F.col("loaded") & F.col("known")
    sums = both.join(cities, "location_id").groupBy("city", *days).agg(
        F.sum("value_milli").alias("total"), F.sum("readings").alias("readings"),
        F.sum(F.when(before, F.col("value_milli"))).alias("old_total"), F.sum(F.when(before, F.col("readings"))).alias("old_readings"),
    )
    averages = sums.select(
        "city", *days, rounded_mean(F.col("total"), F.col("readings"), 3, 2).alias("avg_value"),
        F.when(F.col("old_readings") > 0, rounded_mean(F.col("old_total"), F.col("old_readings"), 3, 2)).alias("old_avg_value"),
    )
    changed = averages.where(~F.col("avg_value").eqNullSafe(F.col("old_avg_value")))
    old, new, limit = F.col("old_avg_value"), F.col("avg_value"), F.col("cpcb_limit")
    return changed.join(thresholds.select("parameter", "cpcb_limit"), "parameter").select(
        "city", *days, "old_avg_value", F.when(old.isNotNull(), severity_tier(old, limit)).alias("old_aqi_category"),
        "avg_value", severity_tier(new, limit).alias("aqi_category"),
    )


class LoadedTables:
    """The station and reading tables as first loaded, with every file appended since."""

    def __init__(self, store: Store, measurements: DataFrame, locations: DataFrame):
        self.store, self.first = store, {"measurements": measurements, "locations": locations}

    def table(self, name: str) -> DataFrame:
        """``measurements`` or ``locations`` with all that committed loads added."""
        return self.first[name].unionByName(self.store.read(name, SCHEMAS[name]).drop("month"))

    def append(self, lines: DataFrame, thresholds: DataFrame) -> str:
        """Load the readings file ``lines`` unless it was loaded before; returns its fingerprint."""
        file, count = fingerprint(lines)
        if not self.store.read("loads", LEDGER_SCHEMA).where(F.col("file") == file).isEmpty():
            return file
        store, named = self.store, F.lit(file).alias("file")
        checked = readings.broken_rules(lines)
        clean = checked.where(F.size("broken_rules") == 0)
        measurements, locations = self.table("measurements"), self.table("locations")
        new = readings.first_seen_stations(clean).join(locations.select("location_id"), "location_id", "left_anti")
        parts = {
            "rejected": store.stage("rejected", checked.where(F.size("broken_rules") > 0).select("*", named)),
            "locations": store.stage("locations", new),
            "measurements": store.stage("measurements", readings.coerce_measurements(clean).drop("line_no"), month_label(F.col("date"))),
        }
        stations = store.read("locations", SCHEMAS["locations"], [], parts["locations"]).drop("month")
        added = store.read("measurements", SCHEMAS["measurements"], [], parts["measurements"]).drop("month")
        restated = restated_days(measurements, locations, added, stations, thresholds)
        parts["restated"] = store.stage("restated", restated.select("*", named))
        ledger = lines.sparkSession.range(1).select(named, F.lit(count).alias("lines"), F.current_timestamp().alias("loaded_at"))
        parts["loads"] = store.stage("loads", ledger)
        store.commit(parts)
        return file

    def restated(self, file: str) -> DataFrame:
        """The city pollutant-days that the load of a file changed."""
        rows = self.store.read("restated", RESTATED_SCHEMA)
        return rows.where(F.col("file") == file).drop("file", "month")
