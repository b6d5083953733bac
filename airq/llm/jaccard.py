"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two sets as similar as asked for share one of their rarest shingles, so an index lists for each
such shingle the sets that hold it, ordered by size, with the shingle's position in the set.
Relations between sets keep long lists cheap:

* position: sizes and positions bound what two sets can share, so entries beyond are skipped;
* similarity: a few neighbours in each list are compared first. Sets found to be similar share
  their answer, the group, so that afterwards only entries of different groups are compared.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airq.llm.components import connected_components
from airq.llm.texts import map_rows, text_bytes, written
from airq.llm.words import mixed, shingle_sets

COUNTERS_LOG2 = 28
SEGMENTS_LOG2 = 6
CLASSES_LOG2 = 20
BINS = 64
ROUNDS = [3, 12]  # how many neighbours in a list are compared, before all that is left of it
ENTRY = np.dtype([("shingle", "<u8"), ("node", "<i8"), ("label", "<i8"), ("size", "<i4"), ("at", "<i4"), ("bins", "u1", BINS)])


class Frequencies:
    """What is known of how many documents hold a shingle, from counters of a fixed number that
    shingles share: whether more than one does (never wrongly denied), and a rough class."""

    def __init__(self, several: np.ndarray, classes: np.ndarray):
        self.several, self.classes = several, classes

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        """0 for shingles of a single document, more for more frequent ones."""
        at = (shingles >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)
        several = self.several[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
        return several * (self.classes[at >> (COUNTERS_LOG2 - CLASSES_LOG2)] + 1)


def _frequencies(docs: DataFrame, words: int, flush: int = 4_000_000) -> Frequencies:
    """Count shingle hashes over all documents. Each task sends its hashes cut to the counters'
    number, sorted and as differences, which is about a byte for each."""
    width_log2 = COUNTERS_LOG2 - SEGMENTS_LOG2

    def packed(held: list[np.ndarray]) -> dict:
        places = np.concatenate(held)
        places.sort()
        ends = np.searchsorted(places, np.arange(1, 2**SEGMENTS_LOG2) << width_log2)
        parts = [np.diff(p & (2**width_log2 - 1), prepend=p[:0].dtype.type(0)) for p in np.split(places, ends)]
        return {
            "segment": [i for i, p in enumerate(parts) if len(p)],
            "steps": [p.astype("<u4").view("u1").reshape(-1, 4).T.tobytes() for p in parts if len(p)],
        }

    def send(batches):
        held, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                held.append((shingles >> np.uint64(64 - COUNTERS_LOG2)).astype("<u4"))
                size += len(shingles)
                if size >= flush:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, steps in zip(batch.column(0).to_pylist(), batch.column(1)):
                steps = np.frombuffer(steps.as_buffer(), "u1").reshape(4, -1).T.copy().view("<u4").ravel()
                counts = totals.setdefault(segment, np.zeros(2**width_log2, "<u4"))
                places, n = np.unique(np.cumsum(steps, dtype=np.int64), return_counts=True)
                counts[places] += n.astype("<u4")
        for segment, counts in totals.items():
            sums = counts.reshape(-1, 2 ** (COUNTERS_LOG2 - CLASSES_LOG2)).sum(axis=1, dtype=np.int64)
            classes = np.log2(np.maximum(sums, 1)).astype("u1")
            yield {"segment": [segment], "several": [np.packbits(counts > 1).tobytes()], "classes": [classes.tobytes()]}

    sent = map_rows(docs.select("text"), send, "segment int, steps binary").repartition(2**SEGMENTS_LOG2, "segment")
    several = np.zeros((2**SEGMENTS_LOG2, 2**width_log2 // 8), "u1")
    classes = np.zeros((2**SEGMENTS_LOG2, 2 ** (CLASSES_LOG2 - SEGMENTS_LOG2)), "u1")
    for row in map_rows(sent, add, "segment int, several binary, classes binary").toLocalIterator():  # a row per segment
        several[row["segment"]] = np.frombuffer(row["several"], "u1")
        classes[row["segment"]] = np.frombuffer(row["classes"], "u1")
    return Frequencies(several.reshape(-1), classes.reshape(-1))


def _sketches(frequencies, words: int, percent: int):
    """Per document: size, digest, counts of its shingles by bin, and its rarest shingles in order.
    Those of no other document can't link it and are only counted (``alone``)."""

    def sketches(batches):
        for batch in batches:
            out = {"doc_id": batch.column(0), "size": [], "digest": [], "alone": [], "rarest": [], "bins": []}
            for shingles in shingle_sets(batch.column(1), words):
                n = len(shingles)
                least = -(-percent * n // 100)  # a partner shares at least so many
                ranks = frequencies.value.ranks(shingles)
                rarest = np.argsort(ranks, kind="stable")[: n - least + 1 if n else 0]
                alone = int(np.sum(ranks[rarest] == 0))
                bins = np.bincount((shingles & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
                out["size"].append(n)
                out["digest"].append(xxhash.xxh3_128_digest(shingles.tobytes()))
                out["alone"].append(alone)
                out["rarest"].append(shingles[rarest[alone:]].tobytes())
                out["bins"].append(np.minimum(bins, 255).astype("u1").tobytes())
            yield out

    return sketches


def _dealt(buckets: int):
    """Index entries of a partition, packed by bucket of shingles."""

    def dealt(batches):
        for batch in batches:
            node, label, size = (batch.column(i).to_numpy() for i in range(3))
            alone = batch.column(3).to_numpy()
            rarest = [np.frombuffer(r.as_buffer(), "<u8") for r in batch.column(4)]
            counts = np.array([len(r) for r in rarest], int)
            if not counts.sum():
                continue
            entries = np.empty(counts.sum(), ENTRY)
            entries["shingle"] = np.concatenate(rarest)
            entries["node"], entries["label"], entries["size"] = (np.repeat(x, counts) for x in (node, label, size))
            bins = np.frombuffer(b"".join(batch.column(5).to_pylist()), "u1").reshape(-1, BINS)
            entries["bins"] = np.repeat(bins, counts, axis=0)
            entries["at"] = np.arange(len(entries)) - np.repeat(np.cumsum(counts) - counts - alone, counts)
            bucket = (entries["shingle"] % np.uint64(buckets)).astype(int)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            parts = [(b, entries[order[ends[b] : ends[b + 1]]].tobytes()) for b in range(buckets) if ends[b] < ends[b + 1]]
            yield {"bucket": [b for b, _ in parts], "entries": [e for _, e in parts]}

    return dealt


def _possible(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes, positions and bin counts of two entries of a list allow the similarity. A pair
    need only pass in the list of the rarest shingle that both sets hold: they share none before it."""
    sizes = a["size"].astype(np.int64) + b["size"]
    shared = np.minimum(a["size"] - a["at"], b["size"] - b["at"])
    possible = shared * (100 + percent) >= percent * sizes
    apart = np.abs(a["bins"][possible].astype(np.int16) - b["bins"][possible]).sum(axis=1)
    possible[possible] = apart * (100 + percent) <= (100 - percent) * sizes[possible]
    return possible


def _candidates(percent: int, neighbours: int | None, chunk: int = 50_000):
    """Pairs of entries to compare that aren't known to be of one group: so many ``neighbours`` in
    each list, or all. Memory is taken for ``chunk`` pairs at a time."""

    def pairs(entries: np.ndarray):
        # Neighbours differ from list to list, so that few comparisons connect a large group.
        first = entries["label"] if neighbours is None else mixed(entries["node"].astype("<u8") ^ entries["shingle"])
        entries = entries[np.lexsort((entries["node"], first, entries["shingle"]))]
        n = len(entries)
        shingle = entries["shingle"]
        if neighbours is not None:
            label = entries["label"]
            for apart in range(1, neighbours + 1):
                left = np.flatnonzero((shingle[apart:] == shingle[:-apart]) & (label[apart:] != label[:-apart]))
                for at in range(0, len(left), chunk):
                    yield entries[left[at : at + chunk]], entries[left[at : at + chunk] + apart]
            return
        # Behind the entries of its own group, each entry meets the rest of the list.
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        list_end = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
        runs = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (entries["label"][1:] != entries["label"][:-1])])
        run_end = np.repeat(np.r_[runs[1:], n], np.diff(np.r_[runs, n]))
        others = list_end - run_end
        held = np.flatnonzero(others)
        totals = np.cumsum(others[held])
        at = 0
        while at < len(held):
            upto = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + chunk)))
            some = held[at:upto]
            left = np.repeat(some, others[some])
            step = np.arange(len(left)) - np.repeat(np.cumsum(others[some]) - others[some], others[some])
            yield entries[left], entries[run_end[left] + step]
            at = upto

    def candidates(batches):
        parts: dict[int, list] = {}
        for batch in batches:
            for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.setdefault(bucket, []).append(np.frombuffer(data.as_py(), ENTRY))
        for bucket in list(parts):
            for a, b in pairs(np.concatenate(parts.pop(bucket))):
                near = _possible(a, b, percent)
                found = np.sort(np.column_stack([a["node"][near], b["node"][near]]), axis=1)
                if len(found):
                    found = np.unique(found, axis=0)
                    yield {"a": found[:, 0], "b": found[:, 1]}

    return candidates


def _similar(percent: int):
    """Keep pairs whose sets are as similar as asked for."""

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8")
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            keep = np.array(keep, bool)
            yield {"a": batch.column(0).to_numpy()[keep], "b": batch.column(1).to_numpy()[keep]}

    return similar


def _few(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``df``, a written table of ids, marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df


def similar_groups(
    docs: DataFrame, percent: int = 85, words: int = 4, text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """Per row of ``docs``: key, n_shingles and component_id.

    Documents are linked when at least ``percent`` % of the distinct ``words``-word shingles of
    both are common to both; component_id is the smallest key reachable by links. Texts without
    words (NULL, empty) have no shingles and no links. Repeated rows and other texts with the same
    shingles share a group and enter the index once, so large groups of copies cost nothing there.
    A group in which no row has a key has no component_id. The key is a whole number or a struct,
    which compares field by field.
    """
    spark = docs.sparkSession
    several = isinstance(docs.schema[key].dataType, StructType)
    rows = docs.select((F.col(key) if several else F.col(key).cast("long")).alias("doc_id"), text_bytes(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    frequencies = spark.sparkContext.broadcast(_frequencies(rows, words))
    sketches = written(
        map_rows(rows, _sketches(frequencies, words, percent), f"doc_id {id_type}, size int, digest binary, alone int, rarest binary, bins binary"),
        "jaccard-sketches",
    )
    frequencies.destroy()
    sets = written(
        sketches.where("size > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "alone", "rarest", "bins")))
        .withColumn("node", F.monotonically_increasing_id()),
        "jaccard-sets",
    )
    entries = sets.agg(F.coalesce(F.sum(F.length("rarest") / 8), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(entries // 2_000_000) + 1)

    def links(labels: DataFrame | None, neighbours: int | None) -> DataFrame:
        label: Column = F.col("node") if labels is None else F.coalesce("label", "node")
        listed = (sets if labels is None else sets.join(labels, "node", "left")).select("node", label.alias("label"), "size", "alone", "rarest", "bins")
        index = map_rows(listed, _dealt(buckets), "bucket int, entries binary").repartitionById(buckets, "bucket")
        near = map_rows(index, _candidates(percent, neighbours), "a long, b long").distinct()
        near = written(near, "jaccard-pairs")
        used = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
        used = written(sets.join(used, "node").select("node", "doc_id", "digest"), "jaccard-used")

        def shingles(batches):
            for batch in batches:
                found = [s.tobytes() for s in shingle_sets(batch.column(0), words)]
                yield {"digest": [xxhash.xxh3_128_digest(s) for s in found], "shingles": found}

        again = rows.join(_few(used.select("doc_id").distinct()), rows["doc_id"].eqNullSafe(used["doc_id"]), "left_semi")
        full = map_rows(again.select("text"), shingles, "digest binary, shingles binary").join(used, "digest")
        full = written(full.groupBy("node").agg(F.first("shingles").alias("shingles")), "jaccard-shingles")
        both = (
            near.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        )
        return written(map_rows(both.select("a", "b", "set_a", "set_b"), _similar(percent), "a long, b long"), "jaccard-links")

    found = links(None, ROUNDS[0])
    for neighbours in [*ROUNDS[1:], None]:
        found = found.union(links(connected_components(found), neighbours))
    groups = connected_components(found)
    labelled = sets.join(groups, "node", "left").select("digest", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(smallest, "label").select("digest", "component_id")
    return sketches.select("doc_id", "size", "digest").join(named, "digest", "left").select(
        F.col("doc_id").alias(key), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
