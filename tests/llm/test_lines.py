from __future__ import annotations

import random

from airq.llm.lines import drop_repeated_lines


def brute(docs, run, long_line):
    """Kept text by document: later occurrences of a run of full lines, or of fewer with many words, go."""
    seen, gone = set(), {i: set() for i, _ in docs}
    for i, text in docs:
        full = [(n, line.strip(" ")) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        runs = [full[k : k + run] for k in range(len(full) - run + 1)]
        for size in range(1, run):
            fewer = [full[k : k + size] for k in range(len(full) - size + 1)]
            runs += [held for held in fewer if sum(line.count(" ") + 1 for _, line in held) >= long_line]
        for held in sorted(runs, key=lambda r: r[0][0]):
            key = tuple(line for _, line in held)
            if key in seen:
                gone[i].update(range(held[0][0], held[-1][0] + 1))
            seen.add(key)
    return {i: t if not gone[i] else "\n".join(l for n, l in enumerate(t.split("\n")) if n not in gone[i]) for i, t in docs}


def test_matches_brute_force(make_docs):
    pick = random.Random(5)
    lines = ["a", "b", " c ", "d e", "", "f", "one two three four five"]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randint(0, 9))) for _ in range(80)]
    docs = make_docs(texts)
    out = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, run=3, long_line=5).collect()}
    # Repeated texts of other documents are other documents: only equal rows count as one.
    assert out == brute(list(enumerate(texts)), 3, 5)


def test_long_runs_and_passages_go_once(make_docs, prose):
    shared = "\n".join(prose(8, s) for s in range(6))
    passage = prose(60, 99)
    texts = [f"{prose(9, 50)}\n{shared}", f"{passage}\nown", f"x\n{shared}\ny\n{passage}"]
    out = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert out == {0: (texts[0], 0), 1: (texts[1], 0), 2: ("x\ny", 7)}


def test_long_passage_on_two_lines_goes(make_docs, prose):
    passage = f"{prose(30, 1)}\n\n{prose(25, 2)}"
    short = f"{prose(20, 3)}\n{prose(20, 4)}"
    texts = [f"{passage}\nown\n{short}", f"{short}\nother\n{passage}"]
    out = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert out == {0: (texts[0], 0), 1: (f"{short}\nother", 3)}


def test_odd_rows(odd_docs):
    out = drop_repeated_lines(odd_docs.withColumnRenamed("lang", "n_removed_lines"))
    rows = out.collect()
    assert len(rows) == 10 and sorted(out.columns) == ["doc_id", "n_chars", "n_removed_lines", "source", "text"]
    assert [r["text"] for r in rows if r["doc_id"] == 1] == [None]
    assert [r["n_removed_lines"] for r in rows if r["doc_id"] == 5] == [0, 0]
    assert [r["text"] for r in rows if r["doc_id"] == 4] == [""]  # the row without id comes first
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0
