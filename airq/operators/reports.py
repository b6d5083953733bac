"""Reports over the classified city-day table (``city_daily_aqi``).

All of these read only the daily table, which holds at most one row per city, pollutant and day,
so their shuffles are small next to the scan of the readings that produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.config import POLLUTANTS, SEVERE_TIER, SEVERITY_TIERS, WEEKDAYS
from airq.functions.decimals import mean_of, rounded_mean, rounded_percent
from airq.functions.severity import day_type, month_label, weekday_name, weekday_position
from airq.functions.text import equals_ignore_case


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order. Only for small, bounded results (one row per city,
    month or weekday), since a global order runs in a single task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def city_summary_stats(aqi: DataFrame) -> DataFrame:
    """Per city and pollutant over all days: mean and worst daily average, breach days, observed
    days and the breach share in percent."""
    return aqi.groupBy("city", "parameter").agg(
        mean_of(F.col("avg_value"), 2, 2).alias("mean_value"),
        F.max("avg_value").alias("worst_day_value"),
        F.sum("breaches_who_limit").cast("long").alias("days_breached_who"),
        F.count(F.lit(1)).alias("total_days"),
    ).withColumn("pct_days_breached", rounded_percent(F.col("days_breached_who"), F.col("total_days")))


def monthly_trend(aqi: DataFrame) -> DataFrame:
    """Per city, pollutant and 'yyyy-MM' month: mean and worst daily average, breach days and
    observed days."""
    return aqi.groupBy("city", "parameter", month_label(F.col("date")).alias("month")).agg(
        mean_of(F.col("avg_value"), 2, 2).alias("monthly_avg"),
        F.max("avg_value").alias("monthly_worst"),
        F.sum("breaches_who_limit").cast("long").alias("days_breached_who"),
        F.count(F.lit(1)).alias("days_in_month"),
    )


def weekday_pattern(aqi: DataFrame) -> DataFrame:
    """Mean daily average per city, pollutant and weekday name, labelled weekday or weekend."""
    return aqi.groupBy(
        "city",
        "parameter",
        weekday_name(F.col("date")).alias("day_of_week"),
        day_type(F.col("date")).alias("day_type"),
    ).agg(mean_of(F.col("avg_value"), 2, 2).alias("avg_value"))


def city_overall_ranking(aqi: DataFrame) -> DataFrame:
    """One row per city: mean WHO multiple, share of pollutant-days in breach, pollutants tracked."""
    return aqi.groupBy("city").agg(
        mean_of(F.col("times_who_limit"), 2, 2).alias("avg_times_who_limit"),
        rounded_percent(F.sum("breaches_who_limit"), F.count(F.lit(1))).alias("pct_days_any_breach"),
        F.count_distinct("parameter").alias("pollutants_tracked"),
    )


def rank_cities(ranking: DataFrame) -> DataFrame:
    """The ranking in severity order (worst first, NULL last, then city) with its position."""
    return with_position(ranking, F.col("avg_times_who_limit").desc_nulls_last(), F.col("city").asc())


def series_slice(df: DataFrame, city: str, parameter: str) -> DataFrame:
    """Rows of one city and pollutant, both matched ignoring case (no trimming)."""
    return df.filter(equals_ignore_case(F.col("city"), city) & equals_ignore_case(F.col("parameter"), parameter))


def monthly_series(monthly: DataFrame, city: str, parameter: str) -> DataFrame:
    """One city's monthly series for one pollutant, in month order."""
    return with_position(series_slice(monthly, city, parameter), F.col("month"), F.col("city"), F.col("parameter"))


def weekday_series(weekday: DataFrame, city: str, parameter: str, order=WEEKDAYS) -> DataFrame:
    """One city's weekday pattern for one pollutant, Monday to Sunday."""
    return with_position(
        series_slice(weekday, city, parameter),
        weekday_position(F.col("day_of_week"), order),
        F.col("city"),
        F.col("parameter"),
    )


def lookup_limit(summary: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Summary rows with the matching limits and unit; NULLs where a pollutant has no limits row."""
    limits = thresholds.select("parameter", "who_limit", "cpcb_limit", "unit")
    return summary.join(limits, "parameter", "left").select(
        *summary.columns, "who_limit", "cpcb_limit", "unit"
    )


def drill_down(aqi: DataFrame) -> DataFrame:
    """Mean WHO multiple and breach share at four levels: everything, city, city and pollutant,
    city, pollutant and month. Grouping columns outside a level are NULL."""
    rolled = aqi.withColumn("month", month_label(F.col("date"))).rollup("city", "parameter", "month").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("days"),
        mean_of(F.col("times_who_limit"), 2, 2).alias("avg_times_who_limit"),
        F.sum("breaches_who_limit").alias("breaches"),
    )
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(
        level.alias("level"),
        "city",
        "parameter",
        "month",
        "days",
        "avg_times_who_limit",
        rounded_percent(F.col("breaches"), F.col("days")).alias("pct_breached"),
    )


def any_breach_days(aqi: DataFrame) -> DataFrame:
    """Share of each city's days with at least one pollutant above its WHO limit."""
    city_days = aqi.groupBy("city", "date").agg(F.max("breaches_who_limit").alias("breached"))
    return city_days.groupBy("city").agg(
        F.count(F.lit(1)).alias("city_days"),
        F.sum("breached").cast("long").alias("breach_days"),
    ).withColumn("pct_city_days_breached", rounded_percent(F.col("breach_days"), F.col("city_days")))


def latest_conditions(aqi: DataFrame) -> DataFrame:
    """Each city and pollutant's most recent daily row, all columns unchanged."""
    cols = aqi.columns
    latest = aqi.groupBy("city", "parameter").agg(F.max_by(F.struct(*cols), F.col("date")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Monthly rows with the previous calendar month's mean and the change from it. The
    previous row of a series counts only when it is the calendar month just before."""
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    order = Window.partitionBy("city", "parameter").orderBy("month")
    prev_month = F.lag("month").over(order)
    prev_avg = F.lag("monthly_avg").over(order)
    expected = F.date_format(F.add_months(month_start, -1), "yyyy-MM")
    with_prev = monthly.select(
        "city", "parameter", "month", "monthly_avg",
        F.when(prev_month == expected, prev_avg).alias("prev_month_avg"),
    )
    return with_prev.withColumn(
        "change", (F.col("monthly_avg") - F.col("prev_month_avg")).cast("decimal(13,2)")
    )


def city_best_month(monthly: DataFrame) -> DataFrame:
    """Each series' month with the lowest mean (earliest on ties) and its breach share."""
    best = monthly.groupBy("city", "parameter").agg(
        F.min_by(
            F.struct("month", "monthly_avg", "days_breached_who", "days_in_month"),
            F.struct("monthly_avg", "month"),
        ).alias("b")
    )
    return best.select(
        "city",
        "parameter",
        F.col("b.month").alias("best_month"),
        F.col("b.monthly_avg").alias("monthly_avg"),
        F.col("b.days_breached_who").alias("days_breached_who"),
        F.col("b.days_in_month").alias("days_in_month"),
        rounded_percent(F.col("b.days_breached_who"), F.col("b.days_in_month")).alias("pct_days_breached"),
    )


def pollutant_comparison_matrix(aqi: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """One row per city with the mean WHO multiple of each pollutant side by side."""
    return aqi.groupBy("city").agg(
        *[
            mean_of(F.when(F.col("parameter") == p, F.col("times_who_limit")), 2, 2).alias(p)
            for p in pollutants
        ]
    )


def weekday_weekend_gap(aqi: DataFrame) -> DataFrame:
    """Weekday and weekend mean of the daily averages per series, and weekend minus weekday."""
    weekend = day_type(F.col("date")) == "Weekend"
    return aqi.groupBy("city", "parameter").agg(
        mean_of(F.when(~weekend, F.col("avg_value")), 2, 2).alias("weekday_avg"),
        mean_of(F.when(weekend, F.col("avg_value")), 2, 2).alias("weekend_avg"),
    ).withColumn("gap", (F.col("weekend_avg") - F.col("weekday_avg")).cast("decimal(13,2)"))


def tier_distribution(aqi: DataFrame) -> DataFrame:
    """Days per severity tier for each series, and their share of the series' observed days."""
    tiers = aqi.groupBy("city", "parameter", "aqi_category").agg(F.count(F.lit(1)).alias("days"))
    series_days = F.sum("days").over(Window.partitionBy("city", "parameter"))
    return tiers.withColumn("pct_of_days", rounded_percent(F.col("days"), series_days))


def worst_days(aqi: DataFrame, k: int = 10) -> DataFrame:
    """Each city's k worst pollutant-days by WHO multiple (ties: earlier date, then parameter)."""
    order = Window.partitionBy("city").orderBy(
        F.col("times_who_limit").desc(), F.col("date").asc(), F.col("parameter").asc()
    )
    ranked = aqi.filter(F.col("times_who_limit").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "city",
        F.col("rank").cast("int"),
        "parameter",
        "date",
        "avg_value",
        "times_who_limit",
        "aqi_category",
    )


def breach_streaks(aqi: DataFrame) -> DataFrame:
    """Longest run of consecutive breach days per series (earliest on ties) and its breach days.

    Rows are numbered by date within (series, flag); on consecutive breach days the date minus
    that number is constant, so it names the run. Every series keeps its rows, so one pass gives
    series without any breach too.
    """
    flag = F.col("breaches_who_limit")
    seq = F.row_number().over(Window.partitionBy("city", "parameter", "breaches_who_limit").orderBy("date"))
    runs = (
        aqi.select("city", "parameter", "date", "breaches_who_limit")
        .withColumn("anchor", F.when(flag == 1, F.date_sub(F.col("date"), seq)))
        .groupBy("city", "parameter", "anchor")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("days"))
    )
    is_run = F.col("anchor").isNotNull()
    longest = runs.groupBy("city", "parameter").agg(
        F.max_by(
            F.when(is_run, F.struct("days", "start", "end")),
            F.when(is_run, F.struct(F.col("days"), F.datediff(F.lit("9999-12-31"), F.col("start")))),
        ).alias("s"),
        F.sum(F.when(is_run, F.col("days"))).alias("breach_days"),
    )
    return longest.select(
        "city",
        "parameter",
        F.coalesce(F.col("s.days"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("s.start").alias("streak_start"),
        F.col("s.end").alias("streak_end"),
        F.coalesce(F.col("breach_days"), F.lit(0)).cast("long").alias("breach_days"),
    )


def trend_slope(aqi: DataFrame, period_days: int = 30) -> DataFrame:
    """Least-squares slope of each series' daily average against the date, per ``period_days``."""
    day = F.datediff(F.col("date"), F.lit("1970-01-01")).cast("double")
    return aqi.groupBy("city", "parameter").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.regr_slope(F.col("avg_value").cast("double"), day) * F.lit(float(period_days))).alias("slope_per_30_days"),
    )


def pollutant_correlation(aqi: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """Pearson correlation of two pollutants' daily averages over the dates a city has both.

    Each city-day becomes one wide row with a column per pollutant, so every pair is one
    aggregate of that row; no per-group pairs of rows are formed.
    """
    names = sorted(pollutants)
    wide = aqi.groupBy("city", "date").agg(
        *[F.max(F.when(F.col("parameter") == p, F.col("avg_value").cast("double"))).alias(p) for p in names]
    )
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.corr(xa, xb).alias(f"r{i}"),
            (F.min(xa) < F.max(xa)).alias(f"va{i}"),
            (F.min(xb) < F.max(xb)).alias(f"vb{i}"),
        ]
    stats = wide.groupBy("city").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("parameter_a"),
            F.lit(b).alias("parameter_b"),
            F.col(f"n{i}").alias("n_days"),
            F.when((F.col(f"n{i}") >= 3) & F.col(f"va{i}") & F.col(f"vb{i}"), F.col(f"r{i}")).alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]))
    return stats.select("city", rows.alias("p")).select("city", "p.*").filter(F.col("n_days") > 0)


def rolling_week_average(aqi: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean of each series' daily averages, for every observed
    day: the exact mean of the rows dated within the window ending that day, rounded half away
    from zero to 2 places, with the number of rows it covers."""
    day = F.datediff(F.col("date"), F.lit("1970-01-01"))
    window = Window.partitionBy("city", "parameter").orderBy(day).rangeBetween(-(days - 1), 0)
    hundredths = F.col("avg_value") * F.lit(100)
    return aqi.select(
        "city",
        "parameter",
        "date",
        "avg_value",
        rounded_mean(F.sum(hundredths.cast("long")).over(window), F.count("avg_value").over(window), 2, 2)
        .alias("rolling_avg"),
        F.count("avg_value").over(window).alias("days_in_window"),
    )


# Indian meteorological seasons by calendar month.
SEASONS: dict[str, tuple[int, ...]] = {
    "Winter": (1, 2),
    "Pre-monsoon": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-monsoon": (10, 11, 12),
}


def season_profile(aqi: DataFrame, seasons: dict[str, tuple[int, ...]] | None = None) -> DataFrame:
    """Mean daily average, observed days and WHO breach share per city, pollutant and season."""
    seasons = SEASONS if seasons is None else seasons
    month = F.month("date")
    season = None
    for name, months in seasons.items():
        cond = month.isin(*months)
        season = F.when(cond, F.lit(name)) if season is None else season.when(cond, F.lit(name))
    return aqi.groupBy("city", "parameter", season.alias("season")).agg(
        F.count(F.lit(1)).alias("days"),
        mean_of(F.col("avg_value"), 2, 2).alias("mean_value"),
        F.sum("breaches_who_limit").cast("long").alias("days_breached_who"),
    ).withColumn("pct_days_breached", rounded_percent(F.col("days_breached_who"), F.col("days")))


def city_daily_overall_tier(aqi: DataFrame) -> DataFrame:
    """Each city's worst severity tier of the day, and the pollutant that sets it: of those in
    the tier the one furthest above its CPCB limit, the first by name on ties. Pollutants
    without a limit come last."""
    tiers = F.array(*[F.lit(label) for _, label in SEVERITY_TIERS], F.lit(SEVERE_TIER))
    multiple = F.when(F.col("cpcb_limit") != 0, F.col("avg_value") / F.col("cpcb_limit"))
    order = F.struct(-F.array_position(tiers, F.col("aqi_category")), multiple.isNull(), -multiple, F.col("parameter"))
    worst = aqi.groupBy("city", "date").agg(F.min_by(F.struct("aqi_category", "parameter", "avg_value"), order).alias("w"))
    return worst.select("city", "date", "w.aqi_category", "w.parameter", "w.avg_value")


def next_day_forecast(daily: DataFrame, recent_days: int = 28, min_days: int = 60, tested_days: int = 28) -> DataFrame:
    """Forecast the daily average after each city and pollutant's latest day, with its error.

    The forecast is the median of the last ``recent_days`` daily averages, which single faulty days
    hardly move. Its mean error over the last ``tested_days`` rows, each forecast from earlier rows only,
    stands beside that of repeating the row before. Series of fewer than ``min_days`` rows are
    left out. A series has one row per day, which bounds its window.
    """
    series = Window.partitionBy("city", "parameter")
    by_day = series.orderBy("date")
    value = F.col("avg_value").cast("double")

    def median_of(first: int, last: int) -> Column:
        ordered = F.sort_array(F.collect_list(value).over(by_day.rowsBetween(first, last)))
        upper = F.floor(F.size(ordered) / 2).cast("int")
        lower = F.floor((F.size(ordered) - 1) / 2).cast("int")
        return F.when(F.size(ordered) > 0, (F.get(ordered, lower) + F.get(ordered, upper)) / 2)

    rows = daily.select(
        "city", "parameter", "date", value.alias("value"),
        F.lag(value).over(by_day).alias("before"),
        median_of(-recent_days, -1).alias("expected"),
        median_of(1 - recent_days, 0).alias("next"),
        (F.count(F.lit(1)).over(series) - F.row_number().over(by_day)).alias("later_rows"),
    )
    tested = F.col("later_rows") < tested_days
    return rows.groupBy("city", "parameter").agg(
        F.date_add(F.max("date"), 1).alias("forecast_date"),
        F.max_by("next", "date").alias("forecast"),
        F.avg(F.when(tested, F.abs(F.col("value") - F.col("expected")))).alias("model_error"),
        F.avg(F.when(tested, F.abs(F.col("value") - F.col("before")))).alias("naive_error"),
        F.count(F.lit(1)).alias("days"),
    ).where(F.col("days") >= min_days).drop("days")
