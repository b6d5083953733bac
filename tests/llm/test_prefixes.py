from __future__ import annotations

import random
from hashlib import sha256

import pytest

from airq.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Every prefix of every conversation, with its members listed."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaf = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            len(leaf), saved, sha256(ends.encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matches_listing_all_prefixes(spark, seed):
    pick = random.Random(seed)  # made-up chat turns
    shared = [("user" if i % 2 else "", pick.choice(["a", "é!", ""])) for i in range(40)]
    conversations = {}
    for conv in pick.sample(range(-5, 200_000), 40):
        own = [(pick.choice("us"), pick.choice("xy")) for _ in range(pick.choice([0, 0, 1, 2, 20]))]
        conversations[conv] = shared[: pick.choice([0, 1, 7, 8, 9, 16, 17, 40])] + own
    rows = [(c, i or None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, 1, "u", "lost")]], SCHEMA + ", depth int, node string")
    empty = spark.createDataFrame([(c,) for c, t in conversations.items() if not t] * 2, "conv_id long")
    found = prefix_trie(turns, empty).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == brute_force(conversations)
    assert len(found) == len(brute_force(conversations))


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(3, 1, "u", "a"), (3, 1, "u", "a"), (4, 1, "u", "a")], SCHEMA)
    rows = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(turns).collect()}
    assert rows == {(3, 0): 2, (3, 1): 2, (3, 2): 1}
    assert prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie(turns.limit(0), turns.select("conv_id")).count() == 1


def test_many_conversations_end_at_one_node(spark):
    turns = spark.range(150_000).selectExpr("id * 3 AS conv_id", "1 AS turn", "'u' AS role", "'hello' AS text")
    root, node = prefix_trie(turns).orderBy("depth").collect()
    assert node["ends_sha256"] == sha256(",".join(str(i * 3) for i in range(150_000)).encode()).hexdigest()
    assert (root["n_leaves"], root["saved_tokens"], node["saved_tokens"]) == (1, 149_999 * 5, 149_999 * 5)
