"""Data-quality checks on the loaded star tables: faulty sensors, duplicates, coverage, units."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.config import MOLAR_MASS, MOLAR_VOLUME_LITRES, PARTS_PER_BILLION, POLLUTANTS, SANITY_CAPS
from airq.functions.decimals import rounded_percent, rounded_quotient, unscaled
from airq.functions.severity import month_label
from airq.functions.text import equals_ignore_case, fold_case, strip_space
from airq.operators.daily import cap_value, sanity_cap
from airq.operators.reports import with_position


def capped_out_readings(measurements: DataFrame, caps: dict[str, Decimal] | None = None) -> DataFrame:
    """Per station and pollutant with at least one NULL or above-cap reading: how many readings,
    NULLs and above-cap values, the worst value, and the first and last above-cap date."""
    caps = SANITY_CAPS if caps is None else caps
    listed = measurements.filter(F.col("parameter").isin(*caps.keys()))
    above = F.col("value") > cap_value(F.col("parameter"), caps)
    stats = listed.groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(above, 1)).alias("above_cap"),
        F.max("value").alias("worst_value"),
        F.min(F.when(above, F.col("date"))).alias("first_above"),
        F.max(F.when(above, F.col("date"))).alias("last_above"),
    )
    return stats.filter((F.col("null_values") > 0) | (F.col("above_cap") > 0))


def duplicate_reading_keys(measurements: DataFrame) -> DataFrame:
    """Station, pollutant and day keys with more than one reading; how many rows are exact
    repeats of another (NULL equal to NULL) and how many distinct non-NULL values there are.

    Equal rows are counted where they are read, before anything crosses the network; the day in
    the key spreads even a station holding a large share of all rows over many partitions.
    """
    pairs = measurements.groupBy("location_id", "parameter", "date", "value", "unit").agg(
        F.count(F.lit(1)).alias("copies")
    )
    keys = pairs.groupBy("location_id", "parameter", "date").agg(
        F.sum("copies").alias("readings"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.size(F.collect_set("value")).cast("long").alias("distinct_values"),
    )
    return keys.filter(F.col("readings") > 1).select(
        "location_id",
        "parameter",
        "date",
        "readings",
        (F.col("readings") - F.col("distinct_pairs")).alias("exact_repeats"),
        "distinct_values",
    )


def unit_mismatch(measurements: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Readings whose unit is NULL or differs from the unit their pollutant's limits use."""
    expected = thresholds.select("parameter", F.col("unit").alias("expected_unit"))
    joined = measurements.select("parameter", "unit").join(expected, "parameter")
    off = F.col("unit").isNull() | (F.col("unit") != F.col("expected_unit"))
    return joined.filter(off).groupBy("parameter", "unit").agg(
        F.count(F.lit(1)).alias("rows"), F.first("expected_unit").alias("expected_unit")
    )


def peer_outliers(measurements: DataFrame, locations: DataFrame, factor: float = 10.0,
                  min_stations: int = 3, pollutants=POLLUTANTS) -> DataFrame:
    """Readings at least ``factor`` times the median of all readings of the same city, pollutant
    and day, where at least ``min_stations`` stations reported and the median is positive.

    One shuffle on (city, pollutant, day) brings each group together; the median and the station
    count are window aggregates over it, so every reading is compared in place without joining
    group statistics back. A group holds one city's readings of one pollutant on one day.
    """
    readings = measurements.filter(F.col("parameter").isin(*pollutants) & F.col("value").isNotNull())
    stations = locations.select("location_id", "location_name", "city")
    joined = readings.join(stations, "location_id").select(
        "location_id", "location_name", "city", "parameter", "date", "value"
    )
    group = Window.partitionBy("city", "parameter", "date")
    by_station = group.orderBy("location_id")
    value = F.col("value").cast("double")
    # The distinct station count is the largest dense rank of location_id in the group, a
    # scalar per row; the median is computed once per group over the unbounded frame.
    ranked = joined.select("*", F.dense_rank().over(by_station).alias("station_rank"))
    scored = ranked.select(
        "*",
        F.median(value).over(group).alias("city_median"),
        F.max("station_rank").over(group).alias("stations"),
    )
    keep = (F.col("stations") >= min_stations) & (F.col("city_median") > 0) & (
        # Whole numbers: readings have three decimals, their median at most four.
        F.round(value * 1000) * 2 >= F.lit(float(factor)) * F.round(F.col("city_median") * 2000)
    )
    return scored.filter(keep).select(
        "location_id",
        "location_name",
        "city",
        "parameter",
        "date",
        "value",
        "city_median",
        (value / F.col("city_median")).alias("ratio"),
    )


def coverage_gaps(measurements: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Runs of at least ``min_gap_days`` missing calendar days inside each station's series per
    pollutant (every row counts as data, NULL values included)."""
    days = measurements.select("location_id", "parameter", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("location_id", "parameter").orderBy("date"))
    steps = days.withColumn("prev_date", prev).filter(F.col("prev_date").isNotNull())
    missing = F.datediff(F.col("date"), F.col("prev_date")) - 1
    return steps.filter(missing >= min_gap_days).select(
        "location_id",
        "parameter",
        F.date_add(F.col("prev_date"), 1).alias("gap_start"),
        F.date_sub(F.col("date"), 1).alias("gap_end"),
        missing.cast("int").alias("gap_days"),
    )


def coverage_check(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Days with data and date range per city and pollutant, on every reading (uncapped)."""
    joined = measurements.select("location_id", "parameter", "date").join(locations.select("location_id", "city"), "location_id"
    )
    return joined.groupBy("city", "parameter").agg(
        F.count_distinct("date").alias("days_with_data"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
    )


def station_comparison(measurements: DataFrame, locations: DataFrame, city: str, parameter: str,
                       dates: list[date]) -> DataFrame:
    """Every raw reading of one city and pollutant (matched ignoring case) on the given dates, by
    date, then value high to low with NULL last, then station name."""
    readings = measurements.filter(F.col("date").isin(*dates) & equals_ignore_case(F.col("parameter"), parameter))
    stations = locations.filter(equals_ignore_case(F.col("city"), city)).select("location_id", "location_name")
    rows = readings.join(stations, "location_id").select("location_name", "date", "value")
    return with_position(rows, F.col("date").asc(), F.col("value").desc_nulls_last(), F.col("location_name").asc())


def orphan_measurements(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings whose station is missing from the station dimension, repeats kept."""
    return measurements.join(locations.select("location_id"), "location_id", "left_anti")


def _station_activity(measurements: DataFrame) -> DataFrame:
    """Rows and non-NULL readings per station; one small row per station."""
    return measurements.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("valued")
    )


def city_station_counts(locations: DataFrame, measurements: DataFrame) -> DataFrame:
    """Stations per city, how many report a non-NULL reading, and their readings."""
    stations = locations.join(_station_activity(measurements), "location_id", "left")
    return stations.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(F.col("valued") > 0, 1)).alias("reporting_stations"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("readings"),
    )


def dataset_overview(locations: DataFrame, measurements: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """One headline row: stations, cities, readings, pollutants present, date span, stations
    with readings."""
    per_station = measurements.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.max(F.when(F.col("parameter") == p, 1)).alias(f"has_{i}") for i, p in enumerate(pollutants)],
    )
    dim = locations.select("location_id", "city").withColumn("listed", F.lit(1))
    both = per_station.join(dim, "location_id", "full")
    return both.agg(
        F.count("listed").alias("stations"),
        F.count_distinct("city").alias("cities"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("readings"),
        sum(F.coalesce(F.max(f"has_{i}"), F.lit(0)) for i in range(len(pollutants))).cast("long").alias("pollutants"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.when(F.col("listed").isNotNull() & F.col("rows").isNotNull(), 1)).alias("stations_with_readings"),
    )


def city_spelling_variants(locations: DataFrame) -> DataFrame:
    """City spellings that differ only in case or surrounding white space."""
    folded = locations.withColumn("folded_city", fold_case(strip_space(F.col("city"))))
    groups = folded.groupBy("folded_city").agg(
        F.array_sort(F.collect_set("city")).alias("spellings"), F.count(F.lit(1)).alias("stations")
    )
    return groups.filter(F.size("spellings") > 1)


def _kept_with_city(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    kept = sanity_cap(measurements)
    return kept.join(locations.select("location_id", "city"), "location_id")


def approx_value_percentiles(measurements: DataFrame, locations: DataFrame,
                             quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plausible readings per city and pollutant, with an exact count.
    Relative rank error is at most 1 / accuracy."""
    joined = _kept_with_city(measurements, locations)
    q = F.percentile_approx(F.col("value").cast("double"), list(quantiles), accuracy)
    stats = joined.groupBy("city", "parameter").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return stats.select(
        "city", "parameter", "readings",
        *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99")[: len(quantiles)])],
    )


def approx_stations_reporting(measurements: DataFrame, locations: DataFrame, lg_size: int = 14) -> DataFrame:
    """Approximate distinct stations with plausible readings per city, pollutant and month, with
    an exact reading count. Each task folds its readings into one HyperLogLog sketch per group
    (of 2^``lg_size`` registers), so only the small sketches are shuffled, never the
    station-level rows."""
    joined = _kept_with_city(measurements, locations)
    return joined.groupBy("city", "parameter", month_label(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("location_id", lg_size)).cast("double").alias("stations_estimate"),
    )


def station_uptime(measurements: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """Per station and pollutant: first and last day with a non-NULL reading, the days between
    them, the days that have one, and that share in percent (a sensor-reliability ranking).

    Station-days are collapsed first (hashed on station, pollutant and day, so a dense station
    spreads over many tasks); the per-series counts then read one row per station-day.
    """
    days = measurements.filter(F.col("parameter").isin(*pollutants) & F.col("value").isNotNull()).groupBy(
        "location_id", "parameter", "date"
    ).agg(F.count(F.lit(1)).alias("readings"))
    series = days.groupBy("location_id", "parameter").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    span = (F.datediff(F.col("last_date"), F.col("first_date")) + 1).cast("long")
    return series.select(
        "location_id",
        "parameter",
        "first_date",
        "last_date",
        span.alias("span_days"),
        "days_reported",
        rounded_percent(F.col("days_reported"), span).alias("uptime_pct"),
    )


def unit_converted_readings(measurements: DataFrame, thresholds: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """Readings of the six pollutants with the value expressed in the unit their limits use.

    Readings already in that unit keep their value; gas readings in ppb or ppm are converted to
    µg/m³ at 25 °C and 1 atm, rounded half away from zero to three places with whole-number
    arithmetic; any other unit (or a NULL unit) gets a NULL converted value, so such readings
    stay visible instead of being silently compared with the limits.
    """
    limits = thresholds.select("parameter", F.col("unit").alias("limit_unit"))
    rows = measurements.filter(F.col("parameter").isin(*pollutants)).join(limits, "parameter", "left")
    # Mass per volume in thousandths: value_milli × M × 10^4 × k × 100 / (24.45 × 10^6), where M
    # is the molar mass with four decimals and k the parts per billion of the unit.
    volume = int(MOLAR_VOLUME_LITRES * 100) * 10**4
    converted = None
    for unit, ppb in PARTS_PER_BILLION.items():
        for gas, mass in MOLAR_MASS.items():
            cond = (F.col("unit") == unit) & (F.col("parameter") == gas)
            numerator = unscaled(F.col("value"), 3).cast("decimal(38,0)") * F.lit(int(mass * 10**4) * ppb * 100)
            expr = rounded_quotient(numerator, F.lit(volume), 3, precision=15)
            converted = F.when(cond, expr) if converted is None else converted.when(cond, expr)
    same = F.col("unit") == F.col("limit_unit")
    method = (
        F.when(same, F.lit("none"))
        .when(F.col("unit").isin(*PARTS_PER_BILLION) & F.col("parameter").isin(*MOLAR_MASS), F.col("unit"))
        .otherwise(F.lit("unknown"))
    )
    return rows.select(
        "location_id", "parameter", "date", "value", "unit",
        F.when(same, F.col("value").cast("decimal(15,3)")).otherwise(converted.otherwise(F.lit(None)))
        .cast("decimal(15,3)").alias("value_converted"),
        F.col("limit_unit").alias("converted_unit"),
        method.alias("conversion"),
    )


def station_drift(measurements: DataFrame, locations: DataFrame, monthly: DataFrame,
                  factor: Decimal = Decimal("1.25"), min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` calendar months in which a station's mean of a pollutant
    stays above ``factor`` times its city's monthly mean ('high'), or the city's above ``factor``
    times the station's ('low'): the mark of a sensor that drifts.

    Means are compared as sums against counts, which is exact. Readings are summed per station
    and month before the join, so windows hold one row per month of a station.
    """
    means = sanity_cap(measurements).groupBy("location_id", "parameter", month_label(F.col("date")).alias("month")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).cast("decimal(12,0)").alias("readings")
    )
    stations = locations.select("location_id", "location_name", "city")
    months = means.join(stations, "location_id").join(
        monthly.select("city", "parameter", "month", F.col("monthly_avg").alias("city_mean")), ["city", "parameter", "month"]
    )
    times = F.lit(factor)
    in_city = F.col("city_mean") * F.col("readings")
    direction = F.when(F.col("total") > times * in_city, "high").when(times * F.col("total") < in_city, "low")
    off = months.where("city_mean > 0").withColumn("direction", direction).where("direction IS NOT NULL")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    order = Window.partitionBy("location_id", "parameter", "direction").orderBy("month")
    ratio = F.col("total").cast("double") / F.col("readings").cast("double") / F.col("city_mean").cast("double")
    runs = off.withColumn("run", number - F.row_number().over(order)).groupBy(
        "location_id", "location_name", "city", "parameter", "direction", "run"
    ).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max_by(ratio, F.col("month")).alias("last_ratio"),
    )
    return runs.where(F.col("months") >= min_months).drop("run")
