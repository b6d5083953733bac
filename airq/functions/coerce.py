"""Coercion of raw readings to the fact table's fixed-point type."""

from __future__ import annotations

from pyspark.sql import Column

from airq.config import READING_TYPE


def to_reading_decimal(value: Column) -> Column:
    """A double reading as decimal(10,3): Spark converts the double through its shortest decimal
    text and rounds half away from zero; NaN, infinities and magnitudes that round to 10,000,000
    or more become NULL instead of failing the job."""
    return value.try_cast(READING_TYPE)
