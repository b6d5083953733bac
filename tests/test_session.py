"""Session sizing: partitions stay near the target size at scale and use every core when small."""

from __future__ import annotations

from airq.session import MB, folder_bytes, sized_conf


def test_large_inputs_use_target_partitions():
    conf = sized_conf(100 * 1024**4, cores=8000)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 128 * MB
    assert 16_000 <= int(conf["spark.sql.shuffle.partitions"]) <= 200_000
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_small_inputs_still_split_for_every_core():
    conf = sized_conf(10 * MB, cores=8)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 1 * MB
    assert int(conf["spark.sql.shuffle.partitions"]) == 16


def test_folder_bytes_counts_named_tables(tmp_path):
    (tmp_path / "a.parquet").write_bytes(b"x" * 10)
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "part-0.parquet").write_bytes(b"y" * 5)
    (tmp_path / "c.parquet").write_bytes(b"z" * 7)
    assert folder_bytes(str(tmp_path), ["a", "b"]) == 15
    assert folder_bytes(str(tmp_path)) == 22
