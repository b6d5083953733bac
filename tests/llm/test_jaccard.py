from __future__ import annotations

import random
from itertools import combinations

from airq.llm.components import connected_components
from airq.llm.jaccard import similar_groups


def shingles(text, words):
    held = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(held[i : i + words]) for i in range(max(1, len(held) - words + 1))} if held else set()


def labels(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(pick.randint(100, 160), pick.randint(100, 160)) for _ in range(45)]
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = labels({n for l in links for n in l if l[0] != l[1]}, links)
    assert got == want


def test_groups_match_brute_force(make_docs, prose):
    pick, texts = random.Random(2), []
    for group in range(12):
        words = prose(pick.choice([3, 8, 40, 120]), group).split()
        for _ in range(14):  # chains of edits: the ends of a chain may differ a lot
            if pick.random() < 0.8:
                words[pick.randrange(len(words))] = pick.choice(["new", "word"])
            texts.append(" ".join(words).upper() if pick.random() < 0.2 else " ".join(words))
    passage = prose(50, 1000)
    texts += [f"{prose(30, 2000 + i)} {passage}" for i in range(60)] + [None, "", "  "]
    for percent, size in ((85, 4), (80, 5)):
        sets = [shingles(t, size) for t in texts]
        links = [(i, j) for i, j in combinations(range(len(texts)), 2)
                 if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        want = labels(range(len(texts)), links)
        rows = similar_groups(make_docs(texts), percent, size).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
        assert len(rows) == len(texts)


def test_one_template_makes_few_pairs(spark, prose, monkeypatch):
    """2,000 texts that share 90 % of their words, but are too different to be linked."""
    from airq.llm import jaccard

    compared, map_rows = [], jaccard.map_rows

    def counted(df, rows, schema):
        out = map_rows(df, rows, schema)
        if "_candidates" in rows.__qualname__:
            compared.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "map_rows", counted)
    template = prose(270, 1)
    texts = [(i, f"{prose(30, i + 10)} {template}") for i in range(2000)]
    texts += [(5000, texts[7][1] + " end")]
    rows = similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), 90, 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i for i in range(2000)} | {5000: 7}
    assert sum(compared) < 20_000  # not two million


def test_odd_rows(odd_docs):
    rows = similar_groups(odd_docs).collect()
    assert len(rows) == 10
    assert {r["component_id"] for r in rows if r["doc_id"] in (None, 4)} == {4}
    assert similar_groups(odd_docs.limit(0)).count() == 0
