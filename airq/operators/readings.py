"""Operations on the appended readings file: resume bookkeeping, validation and the star load.

The readings file has one line per sensor-day with its ``line_no``; ingest appends to it and may
append a station twice when a run is resumed. These operators derive the station dimension and
the reading fact from it, validate lines against the table constraints, and reconcile counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.config import MAX_CITY_CHARS, MAX_CODE_CHARS, MAX_NAME_CHARS
from airq.functions.coerce import to_reading_decimal
from airq.functions.text import code_points
from airq.operators.reports import with_position

CONTENT_COLUMNS = ["location_id", "location_name", "city", "parameter", "date", "value", "unit"]


def repeated_raw_lines(raw: DataFrame) -> DataFrame:
    """Lines whose content (all columns but line_no, NULL equal to NULL) repeats an earlier line,
    with the first line of that content."""
    first = F.min("line_no").over(Window.partitionBy(*CONTENT_COLUMNS))
    return (
        raw.withColumn("first_line_no", first)
        .filter(F.col("line_no") > F.col("first_line_no"))
        .select("line_no", "location_id", "first_line_no")
    )


def station_name_conflicts(raw: DataFrame) -> DataFrame:
    """Stations whose lines carry more than one name or city, with the first and last seen."""
    lines = raw.filter(F.col("location_id").isNotNull())
    named = F.struct("location_name", "city")
    per_station = lines.groupBy("location_id").agg(
        F.array_sort(F.collect_set("location_name")).alias("names"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.min_by(named, F.col("line_no")).alias("first"),
        F.max_by(named, F.col("line_no")).alias("last"),
    )
    return per_station.filter((F.size("names") > 1) | (F.size("cities") > 1)).select(
        "location_id",
        "names",
        "cities",
        F.col("first.location_name").alias("first_name"),
        F.col("first.city").alias("first_city"),
        F.col("last.location_name").alias("last_name"),
        F.col("last.city").alias("last_city"),
    )


def load_reconciliation(raw: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per station and pollutant, file lines against loaded fact rows; only pairs that differ."""
    file_lines = raw.filter(F.col("location_id").isNotNull()).groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("file_lines")
    )
    table_rows = measurements.filter(F.col("location_id").isNotNull()).groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("table_rows")
    )
    both = file_lines.join(table_rows, ["location_id", "parameter"], "full")
    out = both.select(
        "location_id",
        "parameter",
        F.coalesce(F.col("file_lines"), F.lit(0)).alias("file_lines"),
        F.coalesce(F.col("table_rows"), F.lit(0)).alias("table_rows"),
    ).withColumn("difference", F.col("table_rows") - F.col("file_lines"))
    return out.filter(F.col("difference") != 0)


def completed_stations(raw: DataFrame) -> DataFrame:
    """Stations that already have lines in the readings file."""
    return raw.filter(F.col("location_id").isNotNull()).select("location_id").distinct()


def first_seen_stations(lines: DataFrame) -> DataFrame:
    """One row per station with the name and city of its earliest line."""
    first = F.min_by(F.struct("location_name", "city"), F.col("line_no"))
    return (
        lines.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(first.alias("f"))
        .select("location_id", F.col("f.location_name").alias("location_name"), F.col("f.city").alias("city"))
    )


def build_locations(raw: DataFrame) -> DataFrame:
    """The station dimension from the readings file: first name and city seen per station."""
    return first_seen_stations(raw)


def coerce_measurements(raw: DataFrame) -> DataFrame:
    """Lines projected to the fact's columns, the value coerced to decimal(10,3)."""
    return raw.select(
        "line_no", "location_id", "parameter", "date", to_reading_decimal(F.col("value")).alias("value"), "unit"
    )


def constraint_rules() -> list[tuple[str, object]]:
    """(rule name, condition on a readings line that breaks it), in reporting order."""
    value = F.col("value")
    return [
        ("location_id_null", F.col("location_id").isNull()),
        ("parameter_null", F.col("parameter").isNull()),
        ("date_null", F.col("date").isNull()),
        ("name_null", F.col("location_name").isNull()),
        ("name_too_long", code_points(F.col("location_name")) > MAX_NAME_CHARS),
        ("city_null", F.col("city").isNull()),
        ("city_too_long", code_points(F.col("city")) > MAX_CITY_CHARS),
        ("parameter_too_long", code_points(F.col("parameter")) > MAX_CODE_CHARS),
        ("unit_too_long", code_points(F.col("unit")) > MAX_CODE_CHARS),
        ("value_out_of_range", value.isNotNull() & to_reading_decimal(value).isNull()),
    ]


def broken_rules(raw: DataFrame) -> DataFrame:
    """Each line with the array of the rules it breaks (empty for a clean line)."""
    rules = F.array(*[F.when(cond, F.lit(name)) for name, cond in constraint_rules()])
    return raw.withColumn("broken_rules", F.filter(rules, lambda r: r.isNotNull()))


def constraint_violations(raw: DataFrame) -> DataFrame:
    """One row per line and rule it breaks."""
    return broken_rules(raw).select(F.explode("broken_rules").alias("rule"), "line_no", "location_id")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Lines that break no rule."""
    return broken_rules(raw).filter(F.size("broken_rules") == 0).drop("broken_rules")


def merge_locations(existing: DataFrame, raw: DataFrame) -> DataFrame:
    """Existing dimension rows unchanged, plus new stations (first line seen) from clean lines."""
    incoming = first_seen_stations(clean_lines(raw))
    new = incoming.join(existing.select("location_id"), "location_id", "left_anti")
    return existing.select("location_id", "location_name", "city").unionByName(new)


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(raw: DataFrame, columns=("city", "parameter")) -> DataFrame:
    """Lines per distinct value of each column, NULL counted as its own value."""
    parts = [
        raw.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(c).alias("column_name"), "value", "rows"
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The n lines with the smallest line_no, numbered in file order."""
    head = raw.orderBy("line_no").limit(n)
    return with_position(head, F.col("line_no"))
