"""Session settings sized to the data a job reads.

Partitions should hold roughly 64-256 MB each so every task's working set fits in executor
memory, with at least a few partitions per core so all cores work. These settings depend on the
input size, so they are derived from it rather than fixed.
"""

from __future__ import annotations

import os

MB = 1024 * 1024


def folder_bytes(path: str, names=None) -> int:
    """Total size of the files below a local folder, or of the named tables in it (``<name>``
    files or folders, with or without ``.parquet``); 0 if unknown, as for remote paths."""
    if "://" in path and not path.startswith("file:"):
        return 0
    path = path[len("file:"):] if path.startswith("file:") else path
    roots = [path] if names is None else [
        os.path.join(path, n + ext) for n in names for ext in ("", ".parquet")
        if os.path.exists(os.path.join(path, n + ext))
    ]
    total = 0
    for top in roots:
        if os.path.isfile(top):
            total += os.path.getsize(top)
        for root, _, files in os.walk(top):
            total += sum(os.path.getsize(os.path.join(root, f)) for f in files)
    return total


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Spark settings for a job reading about ``input_bytes`` of Parquet on ``cores`` cores.

    * Scan splits: ``target_partition_bytes`` for large inputs, smaller for small ones so that
      every core gets at least two splits (row groups are the smallest unit a split can take).
    * Shuffle partitions: one per ``target_partition_bytes`` of input, at least twice the cores;
      adaptive execution coalesces small ones and splits skewed ones at run time.
    """
    if input_bytes <= 0:  # unknown: Spark's own defaults
        return {"spark.sql.adaptive.enabled": "true", "spark.sql.session.timeZone": "UTC"}
    per_core = max(1, input_bytes // max(1, 2 * cores))
    split = max(1 * MB, min(target_partition_bytes, per_core))
    shuffle = min(200_000, max(2 * cores, input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.files.openCostInBytes": str(min(4 * MB, split)),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_partition_bytes, max(split, 16 * MB))),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
