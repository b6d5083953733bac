from __future__ import annotations

import random
import re

from airq.llm.benchmark import benchmark_hits, is_contaminated, n_hit, searches, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(text, items, window):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, passage in items:
        held = WORD.findall(lowered(passage))
        size = min(window, len(held))
        for i in range(len(held) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == held[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_brute_force(spark, make_docs):
    pick = random.Random(3)
    line = lambda n: " ".join(pick.choice(["to", "Be", "or", "not", "É", "x9"]) for _ in range(n))
    items = [(i, line(pick.randint(0, 9))) for i in range(12)] + [(77, None)]
    texts = [line(pick.randint(0, 60)) + pick.choice([".", "-b!", ""]) for _ in range(60)] + [None, ""]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (4_000_000, 60):
        out = benchmark_hits(make_docs(texts), bench, window=5, block_bytes=block_bytes)
        for row in out.select("text", "found.*", n_hit().alias("n")).collect():
            assert (row["n_words"], row["n"], row["items"]) == brute(row["text"], items, 5)


def test_search_shifts_past_foreign_words():
    (search,) = searches([("a", b"one two three four five")], 5)
    words = words_of(b"zero one two three four five six one two three four five")
    assert [start for start, _ in search.find(words)] == [1, 7]


def test_share_that_contaminates(spark, make_docs):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    texts = ["alpha beta gamma " + "x " * 57, "alpha beta gamma " + "x " * 58, "x"]
    out = benchmark_hits(make_docs(texts), bench).select("doc_id", is_contaminated().alias("c")).collect()
    assert {r["doc_id"]: r["c"] for r in out} == {0: True, 1: False, 2: False}


def test_odd_rows(spark, odd_docs):
    bench = spark.createDataFrame([(None, "x"), (1, "")], "item_id long, text string")
    out = benchmark_hits(odd_docs.withColumnRenamed("lang", "found"), bench).select("found.*").collect()
    assert len(out) == 10 and not any(r["hits"] for r in out)
    assert benchmark_hits(odd_docs.limit(0), bench.limit(0)).count() == 0
