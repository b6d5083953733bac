"""The six analytics results as named Spark SQL views for dashboards and ad-hoc SQL clients.

The views are defined by SQL text over the base tables, so Spark re-resolves them on every query
and a later load of the base tables shows up without re-publishing. Their semantics equal the
DataFrame operators in ``airq.operators.daily`` and ``airq.operators.reports``; rounding uses the
same whole-number arithmetic (half away from zero, no intermediate rounding).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.config import SANITY_CAPS, SEVERE_TIER, SEVERITY_TIERS

VIEW_NAMES = (
    "city_daily_avg",
    "city_daily_aqi",
    "city_summary_stats",
    "monthly_trend",
    "weekday_pattern",
    "city_overall_ranking",
)


def _round(n: str, d: str, scale: int, precision: int = 12) -> str:
    """SQL for round(n / d) half away from zero as decimal(precision, scale); NULL when d = 0."""
    n38, d38 = f"CAST({n} AS DECIMAL(38,0))", f"CAST({d} AS DECIMAL(38,0))"
    units = f"((2 * abs({n38}) + abs({d38})) div (2 * abs({d38})))"
    sign = f"(CASE WHEN ({n38} < 0) <> ({d38} < 0) THEN -1 ELSE 1 END)"
    unit = f"CAST({Decimal(1).scaleb(-scale)} AS DECIMAL({scale + 1},{scale}))"
    return f"(CASE WHEN {d38} <> 0 THEN CAST({sign} * {units} * {unit} AS DECIMAL({precision},{scale})) END)"


def _mean2(col: str) -> str:
    """SQL aggregate: exact mean of a decimal(*,2) column rounded to 2 places."""
    return _round(f"SUM(CAST({col} * 100 AS BIGINT))", f"COUNT({col})", 2)


def _pct(part: str, whole: str) -> str:
    return _round(f"({part}) * 1000", whole, 1, precision=5)


def view_sql(measurements: str, locations: str, thresholds: str,
             caps: dict[str, Decimal] | None = None, prefix: str = "") -> dict[str, str]:
    """SQL text of each view, reading the named base tables or views, and other views of these
    under their names after ``prefix``."""
    caps = SANITY_CAPS if caps is None else caps
    cap_terms = " OR ".join(f"(parameter = '{p}' AND value <= {Decimal(c)})" for p, c in caps.items())
    tiers = " ".join(f"WHEN avg_value <= cpcb_limit * {Decimal(m)} THEN '{label}'" for m, label in SEVERITY_TIERS)
    return {
        "city_daily_avg": f"""
            WITH per_station AS (
              SELECT location_id, parameter, date,
                     SUM(CAST(value * 1000 AS BIGINT)) AS value_milli, COUNT(*) AS readings
              FROM {measurements}
              WHERE value IS NOT NULL AND ({cap_terms})
              GROUP BY location_id, parameter, date
            ), stations AS (SELECT location_id, city FROM {locations})
            SELECT s.city, p.parameter, p.date,
                   {_round("SUM(p.value_milli)", "SUM(p.readings) * 10", 2)} AS avg_value,
                   COUNT(*) AS stations_reporting
            FROM per_station p JOIN stations s ON p.location_id = s.location_id
            GROUP BY s.city, p.parameter, p.date""",
        "city_daily_aqi": f"""
            SELECT d.city, d.parameter, d.date, d.avg_value, d.stations_reporting,
                   t.who_limit, t.cpcb_limit,
                   {_round("CAST(d.avg_value * 100 AS BIGINT) * 1000", "CAST(t.who_limit * 1000 AS BIGINT)", 2)}
                     AS times_who_limit,
                   CASE {tiers.replace("avg_value", "d.avg_value").replace("cpcb_limit", "t.cpcb_limit")}
                        ELSE '{SEVERE_TIER}' END AS aqi_category,
                   CASE WHEN d.avg_value > t.who_limit THEN 1 ELSE 0 END AS breaches_who_limit
            FROM {prefix}city_daily_avg d JOIN {thresholds} t ON d.parameter = t.parameter""",
        "city_summary_stats": f"""
            SELECT city, parameter, {_mean2("avg_value")} AS mean_value, MAX(avg_value) AS worst_day_value,
                   SUM(breaches_who_limit) AS days_breached_who, COUNT(*) AS total_days,
                   {_pct("SUM(breaches_who_limit)", "COUNT(*)")} AS pct_days_breached
            FROM {prefix}city_daily_aqi GROUP BY city, parameter""",
        "monthly_trend": f"""
            SELECT city, parameter, date_format(date, 'yyyy-MM') AS month,
                   {_mean2("avg_value")} AS monthly_avg, MAX(avg_value) AS monthly_worst,
                   SUM(breaches_who_limit) AS days_breached_who, COUNT(*) AS days_in_month
            FROM {prefix}city_daily_aqi GROUP BY city, parameter, date_format(date, 'yyyy-MM')""",
        "weekday_pattern": f"""
            SELECT city, parameter, date_format(date, 'EEEE') AS day_of_week,
                   CASE WHEN dayofweek(date) IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
                   {_mean2("avg_value")} AS avg_value
            FROM {prefix}city_daily_aqi
            GROUP BY city, parameter, date_format(date, 'EEEE'),
                     CASE WHEN dayofweek(date) IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END""",
        "city_overall_ranking": f"""
            SELECT city, {_mean2("times_who_limit")} AS avg_times_who_limit,
                   {_pct("SUM(breaches_who_limit)", "COUNT(*)")} AS pct_days_any_breach,
                   COUNT(DISTINCT parameter) AS pollutants_tracked
            FROM {prefix}city_daily_aqi GROUP BY city""",
    }


def register_base_tables(spark: SparkSession, paths: dict[str, str], prefix: str = "") -> dict[str, str]:
    """Expose Parquet tables as SQL views over their paths (re-listed on every query)."""
    names = {}
    for name, path in paths.items():
        view = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.`{path}`")
        names[name] = view
    return names


def publish_tables(spark: SparkSession, namespace: str, paths: dict[str, str]) -> None:
    """Let the names of the base tables stand for the Parquet folders ``paths`` in the catalogue.
    Every reader looks the names up anew, so all sessions see a load once its names are changed;
    the folders of the load before stay for queries that have already begun."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{path}`")


def publish_shared_views(spark: SparkSession, namespace: str) -> None:
    """Create or replace the six views in ``namespace``, over the base tables published there, for
    every session that uses the same catalogue."""
    base = (f"{namespace}.{name}" for name in ("measurements", "locations", "pollutant_thresholds"))
    for name, sql in view_sql(*base, prefix=f"{namespace}.").items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql}")


def publish_views(spark: SparkSession, measurements: str, locations: str, thresholds: str) -> list[str]:
    """Create or replace the six views over the given base tables; returns their names."""
    for name, sql in view_sql(measurements, locations, thresholds).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, views=VIEW_NAMES) -> DataFrame:
    """Rows each view returns, as (view_name, row_count). The daily view every other view reads
    is cached for the count, so the readings are scanned and aggregated once instead of once
    per view; it is uncached afterwards, so later queries read the base tables again."""
    spark.catalog.cacheTable("city_daily_avg")
    try:
        parts = [
            spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
            for v in views
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        counts = [(r.view_name, r.row_count) for r in out.collect()]
    finally:
        spark.catalog.uncacheTable("city_daily_avg")
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
