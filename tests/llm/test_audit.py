from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from airq.llm.audit import bit_counts, filter_audit

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 1000])
def test_bit_counts(size):
    words = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    assert bit_counts(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]


def brute_force(rows, labels):
    """Every order applied filter by filter to the list of documents."""
    def fails(letter, doc):
        text = doc[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc[0] is not None and any(o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in rows),
        }[letter]

    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    bad = [{letter for letter in "ABCDE" if fails(letter, doc)} for doc in rows]
    out, removed_by = {}, {}
    for part in {doc[2] or "" for doc in rows}:
        mine = [i for i, doc in enumerate(rows) if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in bad[i]]
                earlier = [i for i in mine if i not in left and letter in bad[i]]
                left = [i for i in left if i not in gone]
                ids = [rows[i][0] for i in gone]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
                out[part, order, step] = (
                    len(left), len(gone), len(earlier), sum(bad[i] == {letter} for i in mine),
                    sum(i in good for i in ids), sum(i in toxic for i in ids),
                )
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_matches_filters_applied_one_by_one(spark, prose):
    pick = random.Random(5)
    texts = [None, "", "A", prose(250, 1), prose(250, 1) + " 5 %", "one two " * 150, "é" * 40 + " AB", prose(210, 2) + "\x85x\x1cy"]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None, ""])) for i in range(60)]
    rows += [rows[7], (8, "a second text under one id", "en"), (None, "", "en"), (None, prose(250, 1), None)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 50, 2)] + [(4, 1, 1), (None, 1, 1), (900, 1, 1)]
    # Extra columns with the names of inner and resulting ones don't disturb.
    docs = spark.createDataFrame([(*r, "x", 1, True) for r in rows], "doc_id long, text string, lang string, part string, fails int, good boolean")
    found = filter_audit(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == brute_force(rows, labels)
    assert len(found) == 3 * 600


def test_no_documents(spark, odd_docs):
    assert filter_audit(odd_docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0
    assert filter_audit(odd_docs, spark.createDataFrame([], LABELS)).count() == 3 * 600
