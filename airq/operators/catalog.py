"""Station catalogue: current entries, city extraction, target selection, search and profiles."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.config import CITY_ALIASES, TARGET_CITIES, TARGET_COUNTRY
from airq.functions.city import extract_city as city_of
from airq.functions.city import normalize_city
from airq.functions.payload import is_usable_body, parse_envelope
from airq.functions.text import fold_case
from airq.operators.reports import with_position
from airq.operators.responses import request_outcomes
from airq.sources.files import API_STATION, station_fields

LISTING_KEYS = ["listing_id", "page"]


def catalog_current(catalog: DataFrame) -> DataFrame:
    """One entry per station: the latest listing (greatest listed_at, then list_position).
    Exact repeated listings are identical, so either copy serves."""
    cols = catalog.columns
    latest = catalog.groupBy("station_id").agg(
        F.max_by(F.struct(*cols), F.struct("listed_at", "list_position")).alias("e")
    )
    return latest.select(*[F.col(f"e.{c}").alias(c) for c in cols])


def listing_log(pages: DataFrame) -> DataFrame:
    """Landed pages of the station listing without their body texts: every body is parsed once into
    its page limit and its stations."""
    parsed = pages.withColumn("env", parse_envelope(F.col("body"))).withColumn("valid_body", is_usable_body(F.col("env")))
    stations = F.transform("env.results", lambda s: F.from_json(s, f"struct<{API_STATION}>"))
    return parsed.select(
        *LISTING_KEYS, "response_id", "attempt", "status", "fetched_at", "valid_body",
        F.col("env.meta.limit").cast("long").alias("limit"), stations.alias("stations"),
    )


def listing_outcomes(log: DataFrame) -> DataFrame:
    """The final response of every page of every listing, and whether it is usable."""
    return request_outcomes(log.drop("stations"), LISTING_KEYS, keep=["fetched_at"])


def listed_stations(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Catalogue of all stations listed on usable pages, each as it was listed last. A station that
    a newer listing lacks keeps its older entry: listings move while they are read, and leave some out."""
    final = outcomes.where("usable").select(F.col("final_response_id").alias("response_id")).distinct()
    listed = log.join(final, "response_id", "left_semi").select(
        "page", "limit", "response_id", "fetched_at", F.posexplode("stations").alias("pos", "s")
    )
    position = (F.col("page") - 1) * F.col("limit") + F.col("pos") + 1
    entry = F.struct(
        *(field.alias(name) for name, field in station_fields(F.col("s")).items()),
        position.alias("list_position"), F.col("fetched_at").alias("listed_at"),
    )
    newest = F.max_by(entry, F.struct("fetched_at", "response_id", "pos"))
    return listed.where("s.id IS NOT NULL").groupBy(F.col("s.id")).agg(newest.alias("e")).select("e.*")


def with_city(current: DataFrame) -> DataFrame:
    """Current entries with the city extracted from locality or name (no alias folding)."""
    return current.withColumn("city", city_of(F.col("locality"), F.col("name")))


def extract_city(current: DataFrame) -> DataFrame:
    """Station id and extracted city."""
    return with_city(current).select("station_id", "city")


def target_stations(current: DataFrame, cities=TARGET_CITIES, country: str = TARGET_COUNTRY,
                    aliases: dict[str, str] | None = None) -> DataFrame:
    """Stations of the target city names (exact, case-sensitive) in one country, aliases folded."""
    aliases = CITY_ALIASES if aliases is None else aliases
    picked = with_city(current).filter((F.col("country_code") == country) & F.col("city").isin(*cities))
    return picked.select("station_id", "name", "list_position", normalize_city(F.col("city"), aliases).alias("city"))


def search_stations(current: DataFrame, text: str) -> DataFrame:
    """Stations whose name followed by locality (NULL parts empty) contains ``text``, ignoring case."""
    joined = F.concat(F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("locality"), F.lit("")))
    return current.filter(fold_case(joined).contains(fold_case(F.lit(text)))).select(
        "station_id", "name", "locality", "list_position"
    )


def sensor_parameter_names(sensors) -> object:
    """Parameter names of a sensors array in listed order; an empty array for NULL."""
    return F.coalesce(F.transform(sensors, lambda s: s["parameter"]["name"]), F.array().cast("array<string>"))


def catalog_projection(current: DataFrame) -> DataFrame:
    """City, station id, last update text ('N/A' when missing) and pollutant names."""
    return with_city(current).select(
        "city",
        "station_id",
        F.coalesce(F.col("datetime_last.utc"), F.lit("N/A")).alias("last_updated"),
        sensor_parameter_names(F.col("sensors")).alias("sensors"),
    )


def _city_parameters(with_cities: DataFrame) -> DataFrame:
    """Distinct non-NULL parameter names per city, sorted; sets stay as small as the name list."""
    names = with_cities.select("city", F.explode("sensors.parameter.name").alias("p")).filter(F.col("p").isNotNull())
    return names.groupBy("city").agg(F.array_sort(F.collect_set("p")).alias("parameters"))


def catalog_city_profile(current: DataFrame) -> DataFrame:
    """Stations and sorted distinct pollutant names per extracted city."""
    cities = with_city(current)
    counts = cities.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"), F.min("list_position").alias("first_position")
    )
    profile = counts.join(_city_parameters(cities), "city", "left")
    return profile.select(
        "city",
        "stations",
        F.coalesce(F.col("parameters"), F.array().cast("array<string>")).alias("parameters"),
        "first_position",
    )


def top_cities(current: DataFrame, k: int = 15) -> DataFrame:
    """The k cities with most stations; ties go to the city listed first."""
    profile = catalog_city_profile(current)
    top = profile.orderBy(F.col("stations").desc(), F.col("first_position").asc()).limit(k)
    ranked = with_position(top, F.col("stations").desc(), F.col("first_position").asc())
    return ranked.select("city", "stations", "parameters", "position")


def catalog_sensor_census(current: DataFrame) -> DataFrame:
    """Per parameter name: stations and sensors measuring it and the units they report."""
    sensors = current.select("station_id", F.explode("sensors").alias("s")).select(
        "station_id", F.col("s.parameter.name").alias("parameter"), F.col("s.parameter.units").alias("unit")
    )
    return sensors.filter(F.col("parameter").isNotNull()).groupBy("parameter").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("sensors"),
        F.array_sort(F.collect_set("unit")).alias("units"),
    )


def utc_instant(text):
    """An ISO-8601 text as a timestamp, read as UTC when it carries no zone (so the session's
    time zone never shifts it); NULL when unreadable."""
    zoned = text.rlike(r"[T ].*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(zoned, text).when(day, F.concat(text, F.lit("T00:00:00Z"))).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def stale_stations(current: DataFrame, as_of: datetime, max_age_days: int = 3) -> DataFrame:
    """Stations whose last update is missing, unreadable or older than as_of minus max_age_days."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)

    def instant(t: datetime):
        return F.lit(t.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

    stamped = current.withColumn("last_updated", utc_instant(F.col("datetime_last.utc")))
    cutoff = instant(as_of - timedelta(days=max_age_days))
    stale = F.col("last_updated").isNull() | (F.col("last_updated") < cutoff)
    silent_micros = F.unix_micros(instant(as_of)) - F.unix_micros(F.col("last_updated"))
    return stamped.filter(stale).select(
        "station_id",
        "name",
        "last_updated",
        F.floor(silent_micros / F.lit(86_400_000_000)).cast("int").alias("days_silent"),
    )


def pending_stations(targets: DataFrame, completed: DataFrame) -> DataFrame:
    """Target stations with no line in the readings file yet."""
    done = completed.select(F.col("location_id").alias("station_id"))
    return targets.join(done, "station_id", "left_anti").select("station_id", "name", "city")
