"""SQL views: same rows as the DataFrame jobs, and later loads show up without re-publishing."""

from __future__ import annotations

import os

from airq.operators import daily, reports
from airq.sources import views
from airq.sources.tables import read_table


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_views_equal_dataframe_jobs_and_follow_new_loads(spark, small_dir, tmp_path):
    m = read_table(spark, small_dir, "measurements")
    loc = read_table(spark, small_dir, "locations")
    t = read_table(spark, small_dir, "pollutant_thresholds")
    folder = str(tmp_path / "measurements")
    m.filter("date < '2026-01-01'").write.parquet(folder)
    paths = {"measurements": folder,
             "locations": os.path.join(small_dir, "locations.parquet"),
             "pollutant_thresholds": os.path.join(small_dir, "pollutant_thresholds.parquet")}
    base = views.register_base_tables(spark, paths, prefix="viewtest_")
    views.publish_views(spark, base["measurements"], base["locations"], base["pollutant_thresholds"])
    before = spark.table("city_daily_avg").count()

    # A later load appends the rest of the readings; the published views pick it up.
    m.filter("date >= '2026-01-01'").write.mode("append").parquet(folder)
    assert spark.table("city_daily_avg").count() > before

    aqi = daily.city_daily_aqi(m, loc, t)
    expected = {
        "city_daily_avg": daily.city_daily_avg(m, loc),
        "city_daily_aqi": aqi,
        "city_summary_stats": reports.city_summary_stats(aqi),
        "monthly_trend": reports.monthly_trend(aqi),
        "weekday_pattern": reports.weekday_pattern(aqi),
        "city_overall_ranking": reports.city_overall_ranking(aqi),
    }
    for name, df in expected.items():
        got = spark.table(name)
        assert got.columns == df.columns, name
        assert _sorted(got) == _sorted(df), name
