from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from airq.llm.packing import Layout, ids_crc32, pack_sequences
from airq.llm.texts import read_corpus


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def rebuilt(rows):
    docs = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(docs[r["doc_id"]])
        docs[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    return docs


def test_round_trip(spark, small_dir, encode):
    docs = read_corpus(spark, small_dir, "documents")
    rows = pack_sequences(docs, window=4096).withColumn("ids_crc32", ids_crc32()).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = rebuilt(rows)
    assert found == {i: encode(t) for i, t in texts.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["doc_tokens"] == len(found[r["doc_id"]])
    assert all(ends[s] == 1024 for s in range(len(ends) - 1))


def test_windows_keep_proportions():
    tokens = [0, 50_000, 30_000, 7, 20_000]
    layout = Layout(tokens, None, 1000, 100)
    held, given = defaultdict(Counter), Counter()
    for queue, count in enumerate(tokens):
        for start in range(0, count, 777):
            for _, size, sequence, offset in layout.pieces(queue, start, min(777, count - start)):
                held[(sequence * 100 + offset) // 1000][queue] += size
                given.update(range(sequence * 100 + offset, sequence * 100 + offset + size))
    assert set(given.values()) == {1} and sorted(given) == list(range(sum(tokens)))
    share = 1000 / sum(tokens)
    assert all(abs(n - tokens[q] * share) < 6 for window in list(held)[:-1] for q, n in held[window].items())


def test_mixture_holds_until_a_source_is_used_up():
    layout = Layout([100, 4000, 9000], [0, 1, 1], 100, 10)
    places = {q: [s * 10 + o for _, n, s, o in layout.pieces(q, 0, c)] for q, c in enumerate([100, 4000, 9000])}
    assert max(places[1]) < 8000 <= max(places[2]) and min(places[0]) >= 13000


@pytest.mark.parametrize("each", [1, 2])
def test_small_sources_are_mixed(spark, each):
    """Sources that lie together in the table are spread over all windows, even with a row each."""
    rows = [(i, "some words " * 20, f"s{i // each}") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    if each == 1:  # a large source, so that one row in 1,000 is more than one row
        docs = docs.union(spark.range(2400, 2500).selectExpr("id", "'x'", "'large'"))
    pieces = pack_sequences(docs, length=128, window=4096).collect()
    ends = max(r["sequence_id"] for r in pieces) + 1
    for quarter in range(4):
        held = [r for r in pieces if r["sequence_id"] * 4 // ends == quarter and r["doc_id"] < 2400]
        assert 0.4 < sum(r["length"] for r in held if r["doc_id"] < 1200) / sum(r["length"] for r in held) < 0.6
    given = sorted((r["sequence_id"] * 128 + r["offset"], r["length"]) for r in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(given, given[1:]))


def test_odd_rows(odd_docs, encode):
    rows = pack_sequences(odd_docs.withColumnRenamed("lang", "ids")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["doc_id"]] += r["length"]
    assert sizes[1] == 1 and sizes[2] == 1
    text = odd_docs.where("doc_id = 5").first()["text"]
    assert sizes[5] == 2 * len(encode(text))
    assert pack_sequences(odd_docs.limit(0)).count() == 0


def test_checksums_need_no_second_python_worker(spark):
    rows = spark.createDataFrame([(b"",), (b"123456789",), (None,)], "ids binary")
    found = rows.select(ids_crc32())
    assert "Python" not in found._jdf.queryExecution().toString()
    assert [r[0] for r in found.collect()] == [0, 0xCBF43926, None]
