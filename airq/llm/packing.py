"""Pack documents into training sequences that keep the sources in proportion.

Every source is a queue of tokens. Deficit round-robin visits the queues in a fixed order, window
after window, and gives each its share of the window; the fraction of a token that a queue could
not be given is its deficit and is carried into the next window. What a queue has been given after
k windows is therefore its share of k windows, rounded down, which any task can work out for
itself: documents are placed where they lie, and deficits carry across partitions as well.
Small sources share a queue, in which each is spread from end to end.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.texts import Remembered, map_rows, written
from airq.llm.tokens import END, Encoder, shared_ranks

OTHER = 0  # the queue that small sources share


class Phase:
    """A stretch of the output in which each queue gives a fixed number of tokens."""

    def __init__(self, tokens: list[int], window: int):
        self.tokens, self.window, self.total = tokens, window, sum(tokens)
        self.windows = Remembered(self._window, 10_000)

    def given(self, queue: int, windows: int) -> int:
        """Tokens that a queue has given after so many windows."""
        return self.tokens[queue] * min(windows * self.window, self.total) // self.total

    def _window(self, number: int) -> tuple[list[int], list[int]]:
        """What each queue gave before this window, and where its part of the window starts."""
        before = [self.given(q, number) for q in range(len(self.tokens))]
        parts = [self.given(q, number + 1) - n for q, n in enumerate(before)]
        return before, list(accumulate(parts, initial=sum(before)))

    def place(self, queue: int, at: int) -> tuple[int, int]:
        """Position in the phase of a queue's token ``at``, and how many tokens follow it there."""
        number = at * self.total // (self.tokens[queue] * self.window)
        while self.given(queue, number + 1) <= at:
            number += 1
        while self.given(queue, number) > at:
            number -= 1
        before, starts = self.windows[number]
        return starts[queue] + at - before[queue], self.given(queue, number + 1) - at


def phases(tokens: list[int], weights: list[float] | None, window: int) -> list[Phase]:
    """Without weights all queues last to the end. With weights each phase keeps to them until a
    queue is empty; the others go on in proportion, and queues without weight come last."""
    if weights is None:
        return [Phase(tokens, window)] if sum(tokens) else []
    left, out = list(tokens), []
    while any(left):
        active = [q for q, n in enumerate(left) if n and weights[q] > 0]
        share = {q: weights[q] for q in active} or {q: n for q, n in enumerate(left) if n}
        last = min(share, key=lambda q: left[q] / share[q])
        take = [min(n, int(left[last] / share[last] * share.get(q, 0))) for q, n in enumerate(left)]
        take[last] = left[last]
        out.append(Phase(take, window))
        left = [n - t for n, t in zip(left, take)]
    return out


class Layout:
    """Where the tokens of every queue go in the sequence of all tokens."""

    def __init__(self, tokens: list[int], weights: list[float] | None, window: int, length: int):
        self.phases, self.length = phases(tokens, weights, window), length
        self.starts = list(accumulate((p.total for p in self.phases), initial=0))
        self.given = [list(accumulate((p.tokens[q] for p in self.phases), initial=0)) for q in range(len(tokens))]

    def pieces(self, queue: int, start: int, count: int):
        """(offset in the document, length, sequence, offset in the sequence) of each piece."""
        done = 0
        while done < count:
            phase = bisect_right(self.given[queue], start + done) - 1
            at, room = self.phases[phase].place(queue, start + done - self.given[queue][phase])
            sequence, offset = divmod(self.starts[phase] + at, self.length)
            size = min(count - done, room, self.length - offset)
            yield done, size, sequence, offset
            done += size


def _encoded(definition, queues):
    def encoded(batches):
        encoder, part, given = Encoder(definition.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            out = {"doc_id": batch.column(0), "part": [part] * len(batch), "queue": [], "small": [], "start": [], "ids": []}
            for source, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                queue = queues.get(source, OTHER)
                small = "" if queue != OTHER or source is None else f"={source}"
                ids = encoder(text.as_py()) + END
                out["queue"].append(queue)
                out["small"].append(small)
                out["start"].append(given.get((queue, small), 0))
                out["ids"].append(ids)
                given[queue, small] = given.get((queue, small), 0) + len(ids) // 4
            yield out

    return encoded


def _placed(layout):
    def placed(batches):
        plan = layout.value
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        for batch in batches:
            rows = []
            for doc, queue, start, ids in zip(*(batch.column(i) for i in range(4))):
                doc, ids = doc.as_py(), ids.as_py()
                for at, size, sequence, offset in plan.pieces(queue.as_py(), start.as_py(), len(ids) // 4):
                    rows.append((doc, at, size, ids[4 * at : 4 * (at + size)], len(ids) // 4, sequence, offset))
            yield dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}

    return placed


def _spread(tokens: DataFrame, offsets: DataFrame) -> DataFrame:
    """Start in the shared queue of each document of a small source (small, part, start).

    Documents are ordered by the share of their source's tokens that lies before them. A point
    inside the document counts, the same for all of a source, so that sources of a few documents
    don't meet at the front."""
    point = F.pmod(F.xxhash64("small"), F.lit(1 << 20)) / (1 << 20)
    ordered = ["at", "small", "part", "start"]
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = written(
        tokens.select("small", "part", "start", (F.length("ids") / 4).cast("long").alias("n"))
        .join(offsets.where(F.col("queue") == OTHER), ["small", "part"])
        .select("small", "part", "start", "n", ((F.col("before") + F.col("start") + point * F.col("n")) / F.col("total")).alias("at"))
        .repartitionByRange(parts, *ordered).withColumn("range", F.spark_partition_id()),
        "packing-ranges",
    )
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = ranges.groupBy("range").agg(F.sum("n").alias("n"))  # a row for each range
    firsts = sums.select("range", earlier(Window.orderBy("range")).alias("first"))
    inside = ranges.withColumn("inside", earlier(Window.partitionBy("range").orderBy(*ordered)))
    return inside.join(F.broadcast(firsts), "range").select("small", "part", "start", (F.col("first") + F.col("inside")).alias("place"))


def pack_sequences(
    docs: DataFrame, length: int = 1024, window: int = 65_536, mixture: dict[str, float] | None = None,
    vocabulary: str | None = None, text: str = "text", source: str = "source", key: str = "doc_id",
) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens: doc_id, start, length, ids,
    doc_tokens, sequence_id, offset. Only the last sequence can be shorter.

    Each ``window`` of tokens holds the sources in the proportions of the corpus, or of
    ``mixture`` (weight by source) for as long as the weighted sources last. Sources with fewer
    than one row in 1,000 share a queue, as do rows without source; it holds each of them in
    proportion, whatever the order of the rows. A document ends with id 0, so
    NULL and empty texts are one token long; repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    counts = rows.groupBy("source").agg(F.count("*").alias("n"))
    least = max(1, (rows.count() + 999) // 1000)
    named = {r["source"] for r in counts.where((F.col("n") >= least) & F.col("source").isNotNull()).collect()}
    queues = {name: i for i, name in enumerate(sorted(named | set(mixture or ())), OTHER + 1)}
    tokens = written(
        map_rows(rows, _encoded(shared_ranks(spark, vocabulary), queues),
                 "doc_id long, part int, queue int, small string, start long, ids binary"),
        "packing-tokens",
    )
    size = F.sum(F.length("ids") / 4).cast("long")
    parts = written(tokens.groupBy("queue", "small", "part").agg(size.alias("n")), "packing-parts")
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    weights = [0.0] + [float(mixture.get(name, 0)) for name in queues] if mixture else None
    layout = Layout([totals.get(q, 0) for q in range(len(queues) + 1)], weights, window, length)
    source_parts = Window.partitionBy("queue", "small")
    earlier = source_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(
        parts.select("queue", "small", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(source_parts).alias("total")),
        "packing-offsets",
    )
    own = tokens.where(F.col("queue") != OTHER).join(offsets.drop("small"), ["queue", "part"])
    located = own.select("doc_id", "queue", F.col("start") + F.col("before"), "ids")
    if totals.get(OTHER):
        small = tokens.where(F.col("queue") == OTHER)
        located = located.union(small.join(_spread(small, offsets), ["small", "part", "start"]).select("doc_id", "queue", "place", "ids"))
    return map_rows(
        located, _placed(spark.sparkContext.broadcast(layout)),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def ids_crc32(column: str = "ids") -> Column:
    """CRC-32 of the ids of a piece as stored."""
    return F.crc32(F.col(column))
