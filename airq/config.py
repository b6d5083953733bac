"""Domain constants: pollutants, plausibility caps, safety limits, severity tiers, cities.

Every function that uses one of these takes it as an overridable argument; the values here are
only the defaults.
"""

from __future__ import annotations

from decimal import Decimal

# The six criteria pollutants the analytics cover, in their canonical spelling.
POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "so2", "co", "o3")

# Inclusive plausibility cap per pollutant (µg/m³); a reading above it is treated as a sensor fault.
SANITY_CAPS: dict[str, Decimal] = {
    "pm25": Decimal("1000"),
    "pm10": Decimal("1000"),
    "no2": Decimal("1000"),
    "so2": Decimal("2000"),
    "co": Decimal("30000"),
    "o3": Decimal("500"),
}

# Safety limits per pollutant as (WHO 2021 guideline, Indian CPCB standard), in µg/m³.
SAFETY_LIMITS: dict[str, tuple[Decimal, Decimal]] = {
    "pm25": (Decimal("15"), Decimal("60")),
    "pm10": (Decimal("45"), Decimal("100")),
    "no2": (Decimal("25"), Decimal("80")),
    "so2": (Decimal("40"), Decimal("80")),
    "co": (Decimal("4000"), Decimal("4000")),
    "o3": (Decimal("100"), Decimal("100")),
}
LIMIT_UNIT = "µg/m³"

# Severity tiers: (inclusive upper multiple of the CPCB limit, label); above the last is SEVERE_TIER.
SEVERITY_TIERS: tuple[tuple[Decimal, str], ...] = (
    (Decimal("0.5"), "Good"),
    (Decimal("1"), "Satisfactory"),
    (Decimal("1.5"), "Moderate"),
    (Decimal("2"), "Poor"),
    (Decimal("3"), "Very Poor"),
)
SEVERE_TIER = "Severe"

# City names the ingest targets, compared case-sensitively, and the aliases folded afterwards.
TARGET_CITIES: tuple[str, ...] = ("Delhi", "New Delhi", "Mumbai", "Hyderabad", "Bengaluru", "Pune")
CITY_ALIASES: dict[str, str] = {"New Delhi": "Delhi"}
TARGET_COUNTRY = "IN"

# City given to a catalogue station that has neither a locality nor a name.
UNKNOWN_CITY = "Unknown"

# Trailing ingest window, in days, ending at the as-of date (both ends inclusive).
LOOKBACK_DAYS = 180

# Weekday names in the order reports list them, and the two weekend days.
WEEKDAYS: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKEND_DAYS: tuple[str, ...] = ("Saturday", "Sunday")

# Column limits of the star tables (characters) and the fixed-point range of a reading.
MAX_NAME_CHARS = 255
MAX_CITY_CHARS = 100
MAX_CODE_CHARS = 20
READING_TYPE = "decimal(10,3)"

# Molar masses (g/mol) of the gaseous pollutants and the molar volume of an ideal gas at 25 °C and
# 1 atm (litres), used to convert mixing ratios to mass concentrations:
# µg/m³ = ppb × molar mass / molar volume, and 1 ppm = 1000 ppb.
MOLAR_MASS: dict[str, Decimal] = {
    "co": Decimal("28.0100"),
    "no2": Decimal("46.0055"),
    "so2": Decimal("64.0660"),
    "o3": Decimal("47.9980"),
}
MOLAR_VOLUME_LITRES = Decimal("24.45")
PARTS_PER_BILLION: dict[str, int] = {"ppb": 1, "ppm": 1000}
