"""Tables whose changes become visible together, and readings kept by month from a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airq.sources.store import Store
from airq.sources.tables import read_table
from airq.streaming import store as stream

SCHEMA = "id long, day date"


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def days(spark):
    return spark.range(300).select("id", F.date_add(F.lit("2026-01-01"), (F.col("id") % 60).cast("int")).alias("day"))


def test_staged_rows_are_seen_after_the_commit_only(spark, tmp_path, days):
    store = Store(spark, str(tmp_path / "s"))
    month = F.date_format("day", "yyyy-MM")
    first = {"a": store.stage("a", days, month), "b": store.stage("b", days.limit(0))}
    assert store.read("a", SCHEMA).count() == 0 and first["b"] == []
    store.commit(first, {"job": 1})
    store.stage("a", days, month)  # of a job that stops here
    again = Store(spark, str(tmp_path / "s"))
    assert (again.read("a", SCHEMA).count(), again.read("b", SCHEMA).count(), again.done("job")) == (300, 0, 1)


def test_merging_bounds_files_and_keeps_rows(spark, tmp_path, days):
    store = Store(spark, str(tmp_path / "s"))
    month = F.when(F.col("id") % 7 > 0, F.date_format("day", "yyyy-MM"))  # NULL for some
    for i in range(6):
        store.commit({"a": store.stage("a", days.where(f"id % 6 = {i}").repartition(3), month)})
        store.merge_small("a", SCHEMA, 4, file_rows=100)
    before = store.parts("a")
    unfinished, store.commit = store.commit, lambda *a, **k: 1 / 0
    with pytest.raises(ZeroDivisionError):  # a stop between writing and showing the merged files
        store.merge_small("a", SCHEMA, file_rows=100)
    store.commit = unfinished
    assert store.parts("a") == before and _rows(store.read("a", SCHEMA).drop("month")) == _rows(days)
    store.merge_small("a", SCHEMA, file_rows=100)
    rows = store.read("a", SCHEMA)
    assert _rows(rows.drop("month")) == _rows(days)
    for r in rows.groupBy("month").agg(F.count("*").alias("n"), F.count_distinct("_metadata.file_path").alias("files")).collect():
        assert r["files"] <= 1 + r["n"] // 100
    merged = store.parts("a")
    store.merge_small("a", SCHEMA, file_rows=100)
    assert store.parts("a") == merged  # nothing is left to do


def test_one_month_opens_only_its_files(spark, tmp_path, days):
    store = Store(spark, str(tmp_path / "s"))
    store.commit({"a": store.stage("a", days, F.date_format("day", "yyyy-MM"))})
    january = store.read("a", SCHEMA).where("month = '2026-01'")
    files = january.select("_metadata.file_path").distinct().collect()
    assert files and all("month=2026-01" in f[0] for f in files)
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_stream_in_many_batches_equals_one(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "measurements")
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    table.where("date >= '2025-06-01'").repartition(4).write.parquet(source)
    stream.keep_readings(spark, source, root, max_files_per_trigger=1)
    table.where("date < '2025-06-01'").repartition(3).write.mode("append").parquet(source)
    for _ in range(2):
        kept = stream.keep_readings(spark, source, root, max_files_per_trigger=2)
    assert _rows(stream.readings(kept).drop("month")) == _rows(table)
    assert {r["files"] for r in stream.months(stream.readings(kept)).collect()} == {1}


def test_a_repeated_batch_is_added_once(spark, small_dir, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    table = read_table(spark, small_dir, "measurements").limit(500)
    table.coalesce(1).write.parquet(source)
    stream.keep_readings(spark, source, root)
    # A stop after the rows were shown, but before Spark noted the batch as done.
    commits = os.path.join(root, "progress", "commits")
    for name in os.listdir(commits):
        os.rename(os.path.join(commits, name), os.path.join(str(tmp_path), name))
    assert stream.readings(stream.keep_readings(spark, source, root)).count() == 500
