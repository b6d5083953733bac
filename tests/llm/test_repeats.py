from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from airq.llm.repeats import _shared_stretches, remove_repeats, stretches
from airq.llm.suffixes import repeated_starts


def test_repeated_starts_match_brute_force():
    pick = np.random.default_rng(1)
    for _ in range(150):
        n, length = int(pick.integers(1, 90)), int(pick.integers(1, 12))
        data = pick.integers(97, 97 + pick.integers(1, 5), n).astype(np.uint8)
        around = bytes(np.resize(data, n + length))
        windows = [around[i : i + length] for i in range(n)]
        assert repeated_starts(data, length).tolist() == [windows.count(w) > 1 for w in windows]


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        yield len(d), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("length, crowded", [(100, 5000), (200, 5000), (100, 1), (200, 10)])
def test_matches_brute_force(make_docs, prose, length, crowded):
    pick = random.Random(4)
    passage = prose(80, 7)
    texts = [prose(60, i) + pick.choice(["", passage, passage[20:190], passage + passage]) + prose(9, 100 + i) for i in range(40)]
    texts += [texts[0], texts[1][:150], "a" * 500, "ab" * 300, "é" * 99, "é" * 101, "", None, "x" * 199]
    rows = remove_repeats(make_docs(texts), length, crowded=crowded).select("doc_id", "cut.*").orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == list(brute(texts, length))


def test_a_common_passage_does_not_meet_in_one_group(prose):
    """Each text has other words around the passage, so the stretches at its edges all differ."""
    texts = [f"{prose(60, i)} {prose(80, 999)} {prose(60, 1000 + i)}".encode() for i in range(300)]
    hashes, n = np.unique(stretches(texts, 200)[3], return_counts=True)
    bits, crowded = SimpleNamespace(value=np.full(2**17, 255, np.uint8)), SimpleNamespace(value=hashes[n > 20])
    batch = pa.RecordBatch.from_pydict({"doc_id": range(300), "check": range(300), "text": texts})
    sizes = Counter()
    for rows in _shared_stretches(200, bits, 20, crowded)([batch]):
        for h, stretch in zip(rows["hash"], rows["stretch"]):
            sizes[int(h)] += len(stretch)
    assert n.max() >= 300 and max(sizes.values()) < 20 * 400


def test_odd_rows(odd_docs):
    rows = remove_repeats(odd_docs.withColumnRenamed("lang", "cut")).select("doc_id", "cut.*").collect()
    assert len(rows) == 10
    assert {r["n_removed"] == r["n_bytes"] > 0 for r in rows if r["doc_id"] in (5, 4, None)} == {True}
    assert remove_repeats(odd_docs.limit(0)).count() == 0
