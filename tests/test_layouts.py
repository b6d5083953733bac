"""Tables kept as folders of many files work the same as single-file tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from airq.plans import analytics, ingest, streams
from airq.sources.tables import SCHEMAS, read_table


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_folder_tables_give_the_same_results(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    for name in SCHEMAS:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}")
    for job in (analytics.ranked_cities, ingest.daily_readings_ingest, streams.streaming_city_daily_avg):
        assert _sorted(job(spark, folder)) == _sorted(job(spark, small_dir)), job.__name__


def _check_layout(job, spark, data_dir, folder, *names):
    """The same rows from tables that are folders named like single files, and none from empty ones."""
    for name in names:
        table = read_table(spark, data_dir, name)
        table.repartition(3).write.parquet(f"{folder}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    expected = _sorted(job(spark, data_dir))
    assert expected and _sorted(job(spark, f"{folder}/full")) == expected
    assert _sorted(job(spark, f"{folder}/empty")) == []


def test_readings_store_from_a_folder_named_like_a_file(spark, small_dir, tmp_path):
    _check_layout(streams.readings_store, spark, small_dir, tmp_path, "measurements")


def test_incremental_ingest_from_folders_named_like_files(spark, small_dir, tmp_path):
    _check_layout(streams.incremental_ingest_stream, spark, small_dir, tmp_path, "station_catalog", "api_responses")


def test_breach_alerts_from_folders_named_like_files(spark, small_dir, tmp_path):
    _check_layout(streams.streaming_breach_alerts, spark, small_dir, tmp_path, "measurements", "locations", "pollutant_thresholds")


def test_streamed_daily_averages_from_folders_named_like_files(spark, small_dir, tmp_path):
    _check_layout(streams.streaming_city_daily_avg, spark, small_dir, tmp_path, "measurements", "locations")


def _check_no_files(job, spark, data_dir, folder):
    """No rows while the folder of readings is still without files, and an error if there is no such folder."""
    for name in ("locations", "pollutant_thresholds"):
        read_table(spark, data_dir, name).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(AnalysisException, match="measurements"):
        job(spark, str(folder))
    (folder / "measurements.parquet").mkdir()
    assert _sorted(job(spark, str(folder))) == []


def test_breach_alerts_before_any_file(spark, small_dir, tmp_path):
    _check_no_files(streams.streaming_breach_alerts, spark, small_dir, tmp_path)


def test_streamed_daily_averages_before_any_file(spark, small_dir, tmp_path):
    _check_no_files(streams.streaming_city_daily_avg, spark, small_dir, tmp_path)
