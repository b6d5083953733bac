from __future__ import annotations

import glob
import os

import numpy as np

from airq.llm.shards import permuted, read_slots, record_bytes, write_shards
from airq.llm.texts import read_corpus
from airq.llm.tokens import Encoder, ranks_path


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 5, 64, 1000, 4097):
        slots = permuted(np.arange(count), count, key=9)
        assert sorted(slots.tolist()) == list(range(count))
    assert not np.array_equal(permuted(np.arange(1000), 1000, 1), permuted(np.arange(1000), 1000, 2))


def test_round_trip(spark, small_dir, tmp_path):
    docs, path = read_corpus(spark, small_dir, "documents"), str(tmp_path / "shards")
    write_shards(docs, path, length=256, per_shard=500)
    rows = read_slots(spark, path, length=256).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    size = record_bytes(256, 2)
    assert sum(os.path.getsize(f) for f in glob.glob(path + "/part-*")) == len(rows) * size
    with open(ranks_path(), "rb") as file:
        encoder = Encoder(file.read())
    want = {r["doc_id"]: np.r_[np.frombuffer(encoder(r["text"]), "<u4"), 0].tolist() for r in docs.collect()}
    left = dict(want)
    for r in rows:  # follow each record through the documents it holds
        ids = np.frombuffer(r["ids"], "<u2").tolist()[: r["n_tokens"]]
        first = want[r["doc_id"]][r["start"] :][: len(ids)]
        assert ids[: len(first)] == first
        left.pop(r["doc_id"], None)
    assert sum(r["n_tokens"] for r in rows) == sum(map(len, want.values()))


def test_odd_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    write_shards(docs, str(tmp_path / "a"))
    assert read_slots(spark, str(tmp_path / "a")).count() >= 1
    write_shards(docs.limit(0), str(tmp_path / "b"))
    assert read_slots(spark, str(tmp_path / "b")).count() == 0
