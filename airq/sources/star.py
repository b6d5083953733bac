"""The star schema as catalog tables: station dimension, reading fact and safety limits.

Tables are Parquet folders registered in a namespace with declared column types. Writes replace
a table's contents as a function of the whole input, so loading the same input twice leaves
every table unchanged, and a replacement becomes visible in one catalog update.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.config import LIMIT_UNIT, SAFETY_LIMITS
from airq.operators import readings

STAR_DDL: dict[str, str] = {
    "locations": "location_id BIGINT, location_name VARCHAR(255), city VARCHAR(100)",
    "measurements": "location_id BIGINT, parameter VARCHAR(20), date DATE, value DECIMAL(10,3), unit VARCHAR(20)",
    "pollutant_thresholds": "parameter VARCHAR(20), who_limit DECIMAL(10,3), cpcb_limit DECIMAL(10,3), unit VARCHAR(20)",
    "quarantine": (
        "line_no BIGINT, location_id BIGINT, location_name STRING, city STRING, parameter STRING, "
        "date DATE, value DOUBLE, unit STRING, broken_rules ARRAY<STRING>"
    ),
}


def _q(path: str) -> str:
    return path.replace("'", "\\'")


def ensure_star_tables(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace and the star tables with declared types if they do not exist, and
    seed the limits table with the six pollutant rows when it is empty."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{_q(root)}'")
    existing = {t.name for t in spark.catalog.listTables(namespace)}
    for name, ddl in STAR_DDL.items():
        if name not in existing:
            location = os.path.join(root, name)
            spark.sql(f"CREATE TABLE {namespace}.{name} ({ddl}) USING parquet LOCATION '{_q(location)}'")
    if spark.table(f"{namespace}.pollutant_thresholds").isEmpty():
        seed = threshold_seed(spark)
        seed.write.insertInto(f"{namespace}.pollutant_thresholds", overwrite=True)


def create_table(spark: SparkSession, namespace: str, name: str, ddl: str, root: str) -> str:
    """Create ``namespace.name`` with the declared columns below ``root`` if missing; return its name."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{_q(root)}'")
    location = os.path.join(root, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({ddl}) USING parquet LOCATION '{_q(location)}'")
    return f"{namespace}.{name}"


def threshold_seed(spark: SparkSession) -> DataFrame:
    """The six safety-limit rows as a DataFrame with decimal limits."""
    rows = [(p, str(who), str(cpcb), LIMIT_UNIT) for p, (who, cpcb) in SAFETY_LIMITS.items()]
    df = spark.createDataFrame(rows, "parameter string, who_limit string, cpcb_limit string, unit string")
    return df.select(
        "parameter",
        F.col("who_limit").cast("decimal(10,3)").alias("who_limit"),
        F.col("cpcb_limit").cast("decimal(10,3)").alias("cpcb_limit"),
        "unit",
    )


def replace_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> None:
    """Write ``df`` to a new folder below ``root`` and point ``table`` at it in one catalog
    update, so readers never see a half-written table and ``df`` may read the table itself."""
    location = os.path.join(root, f"v-{uuid.uuid4().hex}")
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).write.mode("error").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{_q(location)}'")
    spark.catalog.refreshTable(table)


def star_load(spark: SparkSession, raw: DataFrame, namespace: str, root: str) -> DataFrame:
    """Validate every readings line, quarantine those breaking a constraint, then write the
    station dimension and the reading fact from the clean lines; return row counts.

    The first job evaluates the rules on every line and writes the quarantine, before any star
    table is touched. The rules are pure functions of a line, so the later jobs that write the
    dimension and then the fact re-evaluate them on a re-scan and split the lines exactly the
    same way; no copy of the input is written in between.
    """
    ensure_star_tables(spark, namespace, root)
    checked = readings.broken_rules(raw)
    clean = checked.filter(F.size("broken_rules") == 0).drop("broken_rules")
    bad = checked.filter(F.size("broken_rules") > 0)
    quarantine = bad.select("line_no", *readings.CONTENT_COLUMNS, "broken_rules")
    quarantine.write.insertInto(f"{namespace}.quarantine", overwrite=True)
    readings.build_locations(clean).write.insertInto(f"{namespace}.locations", overwrite=True)
    # Sorting each output file by pollutant and day gives tight row-group statistics, so scans
    # filtered on either skip most of the file; it is a local sort, with no shuffle.
    fact = readings.coerce_measurements(clean).drop("line_no").sortWithinPartitions("parameter", "date")
    fact.write.insertInto(f"{namespace}.measurements", overwrite=True)
    return star_counts(spark, namespace)


def star_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows in the written dimension and fact, and lines set aside in quarantine."""
    labels = {"locations": "locations", "measurements": "measurements", "quarantine": "quarantined"}
    parts = [
        spark.table(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(label).alias("table_name"), "rows"
        )
        for t, label in labels.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merge_into_locations(spark: SparkSession, table: str, raw: DataFrame, root: str) -> DataFrame:
    """Upsert new stations from clean readings lines into the dimension table ``table``; known
    stations stay untouched. The table is replaced in one catalog update."""
    merged = readings.merge_locations(spark.table(table), raw)
    replace_table(spark, merged, table, root)
    return spark.table(table)
