"""City of a monitoring station, from its locality or from the 'Site, City - Agency' name pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.config import CITY_ALIASES, UNKNOWN_CITY
from airq.functions.text import strip_space

# The city sits between the last comma-led segment and the agency dash: "Site, City - Agency".
# (?U) makes \s match any Unicode white space, tabs included; the match is the leftmost one.
CITY_IN_NAME = r"(?U),\s*([^-,]+?)\s*-"


def extract_city(locality: Column, name: Column) -> Column:
    """A non-empty locality wins, even a blank one; else the city captured from the name
    pattern with surrounding white space removed; else the whole name; else 'Unknown'."""
    from_name = F.when(
        name.rlike(CITY_IN_NAME), strip_space(F.regexp_extract(name, CITY_IN_NAME, 1))
    ).otherwise(name)
    return (
        F.when(locality.isNotNull() & (locality != ""), locality)
        .when(name.isNull(), F.lit(UNKNOWN_CITY))
        .otherwise(from_name)
    )


def normalize_city(city: Column, aliases: dict[str, str] | None = None) -> Column:
    """Fold alias spellings of a city into its canonical name (exact, case-sensitive match)."""
    aliases = CITY_ALIASES if aliases is None else aliases
    out = city
    for alias, canonical in aliases.items():
        out = F.when(city == alias, F.lit(canonical)).otherwise(out)
    return out
