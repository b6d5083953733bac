"""Text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character (tabs, no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def fold_case(col: Column) -> Column:
    """Lower-case a text for case-insensitive comparison, one character for one: ``lower`` alone
    gives dotted capital I two characters and capital sigma a form that depends on its place."""
    return F.lower(F.translate(col, "İΣ", "iσ"))


def equals_ignore_case(col: Column, text: str) -> Column:
    """True when ``col`` equals ``text`` ignoring case, with no trimming."""
    return fold_case(col) == fold_case(F.lit(text))


def code_points(col: Column) -> Column:
    """Number of Unicode code points in a text (Spark's ``char_length`` counts code points)."""
    return F.char_length(col)
