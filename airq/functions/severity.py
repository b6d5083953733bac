"""Column expressions that classify a daily average against its safety limits, and calendar labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.config import SEVERE_TIER, SEVERITY_TIERS, WEEKDAYS, WEEKEND_DAYS
from airq.functions.decimals import rounded_quotient, unscaled


def times_limit(avg_value: Column, limit: Column, avg_scale: int = 2, limit_scale: int = 3) -> Column:
    """avg_value / limit rounded half away from zero to 2 places; NULL for a NULL or zero limit."""
    # In hundredths: (a / 10^avg_scale) / (l / 10^limit_scale) * 100.
    shift = limit_scale - avg_scale + 2
    return rounded_quotient(unscaled(avg_value, avg_scale) * F.lit(10**shift), unscaled(limit, limit_scale), 2)


def severity_tier(avg_value: Column, cpcb_limit: Column, tiers=SEVERITY_TIERS, severe: str = SEVERE_TIER) -> Column:
    """First tier whose inclusive multiple of the CPCB limit is not exceeded; 'Severe' otherwise,
    including when the limit is NULL."""
    out = None
    for multiple, label in tiers:
        cond = avg_value <= cpcb_limit * F.lit(Decimal(multiple))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(severe))


def breach_flag(avg_value: Column, who_limit: Column) -> Column:
    """1 when strictly above the WHO limit, else 0 (also for a NULL limit)."""
    return F.when(avg_value > who_limit, F.lit(1)).otherwise(F.lit(0))


def month_label(date: Column) -> Column:
    """Calendar month as 'yyyy-MM' text."""
    return F.date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(date, "EEEE")


def day_type(date: Column) -> Column:
    """'Weekend' on Saturday and Sunday, otherwise 'Weekday'."""
    return F.when(F.dayofweek(date).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def weekday_position(day_name: Column, order=WEEKDAYS) -> Column:
    """1-based position of a weekday name in Monday-to-Sunday order; 0 when absent."""
    return F.coalesce(F.array_position(F.array(*[F.lit(d) for d in order]), day_name).cast("int"), F.lit(0))


def is_weekend(date: Column, weekend=WEEKEND_DAYS) -> Column:
    return weekday_name(date).isin(*weekend)
