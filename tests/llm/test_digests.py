"""The digest columns of the corpus jobs against plain versions of what they state."""

from __future__ import annotations

import hashlib
import re

import pytest

from airq.llm import jobs
from airq.llm.texts import read_corpus

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] or "" for r in read_corpus(spark, small, "documents").collect()}


def test_secret_scan(spark, small, texts):
    rows = jobs.secret_scan(spark, small).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert row["base_sha256"] == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)))
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(f[1] == k for f in found) for k in range(3)]


def test_exact_copies(spark, small, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    for row in jobs.exact_copies(spark, small).collect():
        group = groups[texts[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), row["doc_id"] == max(group))
        assert row["text_sha256"] == sha(texts[row["doc_id"]])


def test_benchmark_overlap(spark, small, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item in read_corpus(spark, small, "benchmark").collect():
        held = words(item["text"])
        for i in range(max(len(held) - 12, min(len(held), 1))):
            windows.setdefault(tuple(held[i : i + 13]), set()).add(str(item["item_id"]))
    sizes = {len(window) for window in windows}
    for row in jobs.benchmark_overlap(spark, small).collect():
        held, hit, items = words(texts[row["doc_id"]]), set(), set()
        for size in sizes:
            for i in range(len(held) - size + 1):
                if found := windows.get(tuple(held[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(held), len(hit), len(items))
        assert row["items_sha256"] == sha(",".join(sorted(items)))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(held))
