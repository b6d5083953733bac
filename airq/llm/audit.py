"""How quality filters interact: what each removes, in every order in which they can be applied.

A document fails some of five filters, and a subset of them keeps it if it fails none of those.
Its truth table, one bit for each of the 32 subsets, is a 32-bit word. Counting how many words have
each bit set gives the documents that each subset keeps, and whatever a filter removes at some
step of some order is the difference of two such counts: one pass answers for all 120 orders.
"""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.texts import map_rows, text_bytes, written

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTED, MARKED, COPIED = (1 << f for f in range(5))
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = re.compile(rb"[#$%&*|]")

SUBSETS = np.arange(32)
# The word of a document by the filters that it fails: bit s is set if subset s keeps it.
WORDS = np.array([sum(1 << s for s in range(32) if not s & fails) for fails in range(32)], np.uint32)

ORDERS = ["".join(order) for order in permutations(FILTERS)]
FILTER = np.array([FILTERS.index(letter) for order in ORDERS for letter in order])
BEFORE = np.array([sum(1 << FILTERS.index(f) for f in order[:step]) for order in ORDERS for step in range(5)])
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def failed(text: bytes) -> int:
    """The filters that a text fails by itself: A under 200 words, B under half of them distinct,
    C over 3 % capital letters, D any of # $ % & * |."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        SHORT * (len(words) < 200)
        | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
        | SHOUTED * (100 * capitals > 3 * len(text.decode(errors="replace")))
        | MARKED * bool(MARKS.search(text))
    )


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set. Carry-save adders turn three words of
    one weight into one of that weight and one of twice it, for all 32 bits at once, until at most
    two words of each weight are left to be read bit by bit."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (int(word) >> SUBSETS & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _failed(texts: pa.Array) -> pa.Array:
    return pa.array([failed(t.as_py()) for t in texts], pa.int32())


def _survivors(batches):
    """Documents that each subset keeps, by part and labels, for every batch."""
    for batch in batches:
        out = {"part": [], "good": [], "toxic": [], "subset": [], "n": []}
        for (part, good, toxic), rows in batch.to_pandas().groupby(["part", "good", "toxic"]):
            for name, value in zip(out, (part, good, toxic)):
                out[name] += [value] * 32
            out["subset"] += SUBSETS.tolist()
            out["n"] += bit_counts(WORDS[rows["fails"]]).tolist()
        yield out


def steps(kept: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each step of each order from the documents that each subset keeps: all of them,
    those of good quality and toxic ones."""
    after, alone = BEFORE | 1 << FILTER, 1 << FILTER
    removed = kept[BEFORE] - kept[after]
    over_orders = np.zeros(5, np.int64)
    np.add.at(over_orders, FILTER, removed)
    return {
        "kept": kept[after],
        "removed": removed,
        "redundant": kept[0] - kept[alone] - removed,
        "unique_fails": kept[31 ^ alone] - kept[31],
        "good_lost": good[BEFORE] - good[after],
        "toxic_lost": toxic[BEFORE] - toxic[after],
        "shapley": over_orders[FILTER],
    }


def _report(batches):
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array([[s["kept"], s["good"], s["toxic"]] for s in row["subsets"]], np.int64).T
            places = {"part": [row["part"]] * len(FILTER), "filter_order": np.repeat(ORDERS, 5).tolist(), "step": [1, 2, 3, 4, 5] * len(ORDERS)}
            yield places | steps(*counts)


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per value of ``part``, order of the filters A to E and step in it: documents kept
    after the step, removed by it, redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed, with label quality
    or toxic 1) and shapley (removed by that filter, summed over all orders).

    Filters A to D judge a text by itself (see ``failed``); E fails a document whose text a smaller
    key has too, anywhere in ``docs``. NULL texts count as empty and a NULL part as the empty text.
    Equal rows with one key don't make each other fail, and a row without key never fails E and has
    no labels. Of several labels for one key, a 1 counts. No documents give no rows.
    """
    rows = written(
        docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), text_bytes(text).alias("text"))
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.arrow_udf(_failed, "int")("text").alias("fails")),
        "filter-audit",
    )
    # Joined by key, not by text: a text that a third of all documents share stays spread.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copied = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), COPIED).otherwise(0)
    judged = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", *(F.coalesce(F.col(label), F.lit(False)).alias(label) for label in ("good", "toxic")),
        F.col("fails").bitwiseOR(copied).alias("fails"),
    )
    survivors = map_rows(judged, _survivors, "part string, good boolean, toxic boolean, subset int, n long")
    by_part = survivors.groupBy("part", "subset").agg(
        F.sum("n").alias("kept"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    ).groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("subsets"))
    return map_rows(by_part, _report, REPORT)
