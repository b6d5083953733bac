from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from airq.llm.exact import exact_copies


@pytest.mark.parametrize("heavy", [1, 2, 1000])
def test_copies_match_grouping_by_text(make_docs, heavy):
    texts = ["same"] * 40 + [f"t{i % 30}" for i in range(90)] + ["", None, "Same", "same "]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    rows = exact_copies(make_docs(texts), heavy=heavy).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = (max(groups[text]), len(groups[text]), row["doc_id"] == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == expected


def test_odd_rows(odd_docs):
    rows = exact_copies(odd_docs).collect()
    assert len(rows) == 10 and sum(r["kept"] for r in rows) == 7  # two empty, two of one text, two repeated rows
    assert sorted(r["kept"] for r in rows if r["doc_id"] == 5) == [False, True]
    assert exact_copies(odd_docs.limit(0)).count() == 0
