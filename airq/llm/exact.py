"""Exact duplicates: frequent texts are settled by broadcast, all others by one shuffle."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.texts import map_rows, written


def _frequent(counters: int):
    """Misra-Gries summary of a partition: every digest held by more than 1/counters of its rows
    is among the at most ``counters`` that remain; the counts are lower bounds."""

    def summary(batches):
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            if len(held) > counters:
                spare = sorted(held.values(), reverse=True)[counters]
                held = Counter({digest: n - spare for digest, n in held.items() if n > spare})
        yield {"digest": list(held), "seen": list(held.values())}

    return summary


def exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", heavy: int = 1000) -> DataFrame:
    """Per row of ``docs``: key, text_sha256, keep_id, group_size and kept.

    Of equal texts the row with the largest key stays (of repeated rows with that key, one). NULL
    texts count as empty. A text held by at least 1/``heavy`` of all rows is a heavy hitter: at
    most ``heavy`` such groups exist, so their winners are broadcast and their rows never shuffle,
    however large the group. Smaller groups meet in an ordinary shuffle of digests.
    """
    digests = written(
        docs.select(
            F.col(key).cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("digest"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "exact-digests",
    )
    rows = digests.count()
    least = max(2, rows / heavy)
    candidates = (
        map_rows(digests.select("digest"), _frequent(2 * heavy), "digest binary, seen long")
        .groupBy("digest").agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= least / 2).select("digest")  # at most 2 * heavy digests
    )
    winner = F.max(F.struct("doc_id", "row")).alias("best")
    winners = written(
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest").agg(winner, F.count("*").alias("group_size"))
        .where(F.col("group_size") >= least),
        "exact-winners",
    )
    hot = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .select("*", F.max(F.struct("doc_id", "row")).over(group).alias("best"),
                F.count("*").over(group).alias("group_size"))
    )
    return hot.unionByName(rest).select(
        F.col("doc_id").alias(key),
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
