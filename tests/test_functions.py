"""Column functions: city extraction, exact rounding, fixed-point coercion, text folding."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from airq.functions.city import extract_city, normalize_city
from airq.functions.coerce import to_reading_decimal
from airq.functions.decimals import rounded_quotient
from airq.functions.text import strip_space

# (locality, name, expected city); station names are invented for the test.
CITY_CASES = [
    ("Pune", "A, Mumbai - X", "Pune"),
    (None, "A, Mumbai - X", "Mumbai"),
    ("", "A, New Delhi - X", "New Delhi"),
    (None, "Sector-9, Pune - X", "Pune"),
    (None, "A, B, Pune - X", "Pune"),
    (None, "A, Navi-Mumbai - X", "Navi"),
    (None, "A, Pune", "A, Pune"),
    (None, "A, - X", ""),
    (" ", "A, Pune - X", " "),
    (None, None, "Unknown"),
    ("", None, "Unknown"),
    (None, "Site,\tHyderabad  -  Agency ", "Hyderabad"),
    (None, "Site, Pune - Agency", "Pune"),
    (None, "Site, दिल्ली - Agency", "दिल्ली"),
]


def test_extract_city_cases(spark):
    df = spark.createDataFrame([(loc, name) for loc, name, _ in CITY_CASES], "locality string, name string")
    got = [r.city for r in df.select(extract_city(F.col("locality"), F.col("name")).alias("city")).collect()]
    assert got == [c for _, _, c in CITY_CASES]


def test_normalize_city(spark):
    df = spark.createDataFrame([("New Delhi",), ("Delhi",), ("new delhi",), ("Pune",)], "city string")
    got = [r.c for r in df.select(normalize_city(F.col("city")).alias("c")).collect()]
    assert got == ["Delhi", "Delhi", "new delhi", "Pune"]


def _half_away(n: int, d: int) -> int:
    q = Decimal(n) / Decimal(d)
    return int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_rounded_quotient_matches_exact_decimal(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**15, 10**15), rng.randint(1, 10**7)) for _ in range(400)]
    # Exact ties and values a millionth away from a tie, in large groups.
    cases += [(2 * k + 1, 2) for k in range(-20, 20)] + [(5 * 10**6 + 1, 10**7), (5 * 10**6 - 1, 10**7)]
    cases += [(10**7 * 3 + 5 * 10**6 - 1, 10**7), (-(10**7 * 3 + 5 * 10**6), 10**7)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select("n", "d", rounded_quotient(F.col("n"), F.col("d"), 0, precision=30).alias("q")).collect()
    for r in got:
        assert int(r.q) == _half_away(r.n, r.d), (r.n, r.d, r.q)


def test_rounded_quotient_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0), (5, None)], "n long, d long")
    assert [r.q for r in df.select(rounded_quotient(F.col("n"), F.col("d"), 2).alias("q")).collect()] == [None, None]


def _reference_fixed(v: float):
    if v != v or v in (float("inf"), float("-inf")):
        return None
    q = Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= Decimal(10**7) else q


@pytest.mark.parametrize("seed", [1, 2])
def test_reading_decimal_uses_shortest_text(spark, seed):
    rng = random.Random(seed)
    values = [rng.uniform(-100, 5000) for _ in range(300)]
    values += [round(rng.uniform(0, 500), 4) + 0.0005 for _ in range(100)]
    values += [1.0005, 2.0005, -1.0005, 0.0125, 9999999.9994, 9999999.9995, 1e7, -1e7 - 1, 1e-7,
               float("nan"), float("inf"), float("-inf"), 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    got = [r.fixed for r in df.select(to_reading_decimal(F.col("value")).alias("fixed")).collect()]
    assert got == [_reference_fixed(v) for v in values]


def test_strip_space_unicode(spark):
    df = spark.createDataFrame([("  Pune\t",), ("Pune",), (None,)], "c string")
    assert [r.s for r in df.select(strip_space(F.col("c")).alias("s")).collect()] == ["Pune", "Pune", None]


def test_unit_conversion_matches_exact_decimal(spark):
    from decimal import Decimal as D

    from airq.config import MOLAR_MASS, MOLAR_VOLUME_LITRES
    from airq.operators.quality import unit_converted_readings
    from airq.sources.star import threshold_seed

    # Invented readings: gases in ppb and ppm, one already in µg/m³, one in an unknown unit.
    rows = [(1, "no2", D("100.000"), "ppb"), (2, "co", D("1.000"), "ppm"), (3, "o3", D("-2.345"), "ppb"),
            (4, "so2", D("12.500"), "ppm"), (5, "pm25", D("40.000"), "µg/m³"), (6, "no2", D("7.000"), "%"),
            (7, "co", None, "ppm"), (8, "pm10", D("5.000"), None)]
    df = spark.createDataFrame([(i, p, None, v, u) for i, p, v, u in rows],
                               "location_id bigint, parameter string, date date, value decimal(10,3), unit string")
    got = {r.location_id: (r.value_converted, r.conversion)
           for r in unit_converted_readings(df, threshold_seed(spark)).collect()}

    def expected(p, v, u):
        k = {"ppb": 1, "ppm": 1000}[u]
        return (v * MOLAR_MASS[p] * k / MOLAR_VOLUME_LITRES).quantize(D("0.001"), rounding=ROUND_HALF_UP)

    for i, p, v, u in rows[:4]:
        assert got[i] == (expected(p, v, u), u)
    assert got[5] == (D("40.000"), "none")
    assert got[6] == (None, "unknown")
    assert got[7] == (None, "ppm")
    assert got[8] == (None, "unknown")
