"""Remove the bytes of every passage that occurs more than once in the corpus.

All windows of ``length`` bytes that hold the same smallest hash of ``GRAM`` bytes belong together:
equal windows have equal smallest hashes. Neighbouring windows with the same one form a stretch of
text, and stretches are compared only with those of the same hash. There, the Burrows-Wheeler
transform of the joined stretches shows which windows start more than once (see ``suffixes``).
Where very many stretches have one hash, as around a passage that much of the corpus quotes, their
windows are dealt out by a digest of the whole window instead, so no task gets all of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.benchmark import merged
from airq.llm.suffixes import repeated_starts
from airq.llm.texts import map_rows, text_bytes, written
from airq.llm.words import mixed

GRAM = 64
BLOCK = 120_000  # bytes of text hashed together; their hashes fit a core's cache
SEGMENTS = 64
JOINED = 2_000_000  # bytes of stretches that are searched together
CROWDED = 5_000  # stretches with one hash, beyond which their windows are dealt out
APART = np.frombuffer(b"\xff", np.uint8)  # occurs in no UTF-8 text
CUT = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary,kept_sha256:string>"
_CUT = pa.struct([
    ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()),
    ("kept_sha256", pa.string()),
])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    values, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        values = values[:-size] * np.uint64(factor) + values[size:]
        factor, size = factor * factor % 2**64, size * 2
    return mixed(values)


def stretches(texts: list[bytes], length: int):
    """For the joined texts: index of the text, start and end in it, smallest hash, and whether
    that hash occurs twice close together, of each stretch of windows with the same smallest hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(bool)
    hashes = _gram_hashes(data)
    width = length - GRAM + 1
    least = _sliding(hashes, width, np.minimum)
    filled = np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]
    chosen = np.flatnonzero(_sliding(filled, width, np.maximum) == hashes)
    by = chosen[np.argsort(hashes[chosen], kind="stable")]
    close = (hashes[by[1:]] == hashes[by[:-1]]) & (by[1:] - by[:-1] < 2 * length)
    twice = np.unique(hashes[by[1:][close]])
    text = np.searchsorted(ends, np.arange(len(least)), side="right")
    inside = np.arange(len(least)) + length <= ends[text]
    first = np.flatnonzero(inside & np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    stop = np.flatnonzero(inside & np.r_[(least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], True])
    begin = (ends - np.array([len(t) for t in texts]))[text[first]]
    # Smallest hashes crowd at low values; spread them again for the filter.
    return text[first], first - begin, stop + length - begin, mixed(least[first]), np.isin(least[first], twice)


def _text_blocks(batch: pa.RecordBatch, column: int):
    """Runs of rows with about BLOCK bytes of text, as (first row, texts)."""
    first, texts, size = 0, [], 0
    for i, text in enumerate(batch.column(column)):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= BLOCK:
            yield first, texts
            first, texts, size = i + 1, [], 0
    if texts:
        yield first, texts


def _hash_counts(length: int):
    def counts(batches):
        for batch in batches:
            found = []
            for _, texts in _text_blocks(batch, 0):
                _, _, _, least, twice = stretches(texts, length)
                found += [least, least[twice]]
            values, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield {"hash": values.view(np.int64), "n": n}

    return counts


def _filter_bits(shared: DataFrame, bits_log2: int) -> np.ndarray:
    """A bit for every hash in ``shared`` by its leading bits, put together from segments."""
    size = 1 << (bits_log2 - 6)

    def segment_bits(batches):
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            places = (batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - bits_log2)).astype(np.int64)
            for segment in np.unique(places // size):
                held = segments.setdefault(int(segment), np.zeros(size, bool))
                held[places[places // size == segment] % size] = True
        yield {"segment": list(segments), "bits": [np.packbits(held).tobytes() for held in segments.values()]}

    dealt = shared.select("hash", F.shiftrightunsigned("hash", 58).alias("segment")).repartition(SEGMENTS // 4, "segment")
    out = np.zeros((SEGMENTS, size // 8), np.uint8)
    for row in map_rows(dealt.select("hash"), segment_bits, "segment int, bits binary").collect():  # at most SEGMENTS rows
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _windows(held: list[tuple[bytes, list]], length: int, rows: int = 50_000):
    """The windows of distinct stretches by digest. Those that occur again in ``held`` are settled:
    their places become known spans, and one row without places tells other batches of them."""
    sizes = np.array([len(stretch) - length + 1 for stretch, _ in held])
    digests = b"".join(xxhash.xxh3_128_digest(s[i : i + length]) for s, _ in held for i in range(len(s) - length + 1))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    of = np.repeat(np.arange(len(held)), sizes)
    at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((low, high))
    first = np.flatnonzero(np.r_[True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])
    n = np.add.reduceat(np.array([len(places) for _, places in held])[of[order]], first)
    again = np.zeros(len(of), bool)
    again[order] = np.repeat(n > 1, np.diff(np.r_[first, len(of)]))
    sent = np.sort(order[first])  # every digest once
    for k in range(0, len(sent), rows):
        some = sent[k : k + rows]
        yield {
            "hash": high[some], "twice": again[some], "known": np.zeros(len(some), int),
            "stretch": [digests[16 * i : 16 * i + 16] for i in some.tolist()],
            "places": [
                [] if settled else [held[j][1][0] | {"start": held[j][1][0]["start"] + i}]
                for settled, j, i in zip(again[some].tolist(), of[some].tolist(), at[some].tolist())
            ],
        }
    # Neighbouring settled windows of a stretch are one span.
    follows = np.r_[False, again[:-1] & (of[1:] == of[:-1])]
    begins = np.flatnonzero(again & ~follows)
    ends = np.flatnonzero(again & ~np.r_[follows[1:] & again[1:], False])
    for k in range(0, len(begins), rows):
        spans = [(held[of[a]][1], int(at[a]), int(b - a) + length) for a, b in zip(begins[k : k + rows], ends[k : k + rows])]
        yield {
            "hash": [places[0]["doc_id"] or 0 for places, _, _ in spans], "twice": [False] * len(spans),
            "known": [size for _, _, size in spans], "stretch": [b""] * len(spans),
            "places": [[place | {"start": place["start"] + a} for place in places] for places, a, _ in spans],
        }


def _shared_stretches(length: int, shared, bits_log2: int, crowded):
    """Stretches whose hash may occur again; equal ones of a batch in one row with their places.
    Those with a crowded hash are sent as windows."""

    def found(batches):
        for batch in batches:
            bits, held, many = shared.value, {}, {}
            docs, checks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for row, texts in _text_blocks(batch, 2):
                text, start, end, least, twice = stretches(texts, length)
                place = (least >> np.uint64(64 - bits_log2)).astype(np.int64)
                some = np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                crowd = np.isin(least, crowded.value)
                for i, a, b, h, t, c in zip(*(x[some].tolist() for x in (text, start, end, least.view(np.int64), twice, crowd))):
                    at = {"doc_id": docs[row + i], "check": checks[row + i], "start": a}
                    if c:
                        many.setdefault(texts[i][a:b], []).append(at)
                    else:
                        held.setdefault((h, t, texts[i][a:b]), []).append(at)
            hashes, doubled, parts = zip(*held) if held else ((), (), ())
            yield {"hash": hashes, "twice": doubled, "known": [0] * len(held), "stretch": parts, "places": list(held.values())}
            if many:
                yield from _windows(list(many.items()), length)

    return found


def _repeated_spans(length: int):
    """Byte spans of each document that repeated windows cover; rows come ordered by hash."""

    def search(group: list[tuple[bytes, list]], out: dict) -> None:
        joined = np.concatenate([part for s, _ in group for part in (np.frombuffer(s, np.uint8), APART)])
        repeated = repeated_starts(np.r_[joined, np.repeat(APART, length)], length)
        at = 0
        for stretch, places in group:
            starts = np.flatnonzero(repeated[at : at + len(stretch) - length + 1])
            at += len(stretch) + 1
            report(starts, places, out)

    def report(starts: np.ndarray, places: list, out: dict) -> None:
        if not len(starts):
            return
        breaks = np.flatnonzero(np.diff(starts) > length)
        spans = list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + length).tolist()))
        for place in places:
            for a, b in spans:
                out["doc_id"].append(place["doc_id"])
                out["check"].append(place["check"])
                out["start"].append(place["start"] + a)
                out["end"].append(place["start"] + b)

    def spans(batches):
        fresh = lambda: {"doc_id": [], "check": [], "start": [], "end": []}
        out, waiting, size = fresh(), [], 0
        last, same, doubled, windows = None, {}, False, {}

        def close() -> None:
            nonlocal waiting, size
            several = len(same) > 1
            for stretch, places in same.items():
                if not (several or doubled or len(places) > 1):
                    continue  # alone with its hash, which the filter let through by chance
                if len(places) > 1 and not several:
                    report(np.arange(len(stretch) - length + 1), places, out)
                else:  # equal stretches enter the search twice, as one copy can't repeat itself
                    waiting += [(stretch, places)] + [(stretch, [])] * (len(places) > 1)
                    size += len(stretch) * (1 + (len(places) > 1))
            for places, again in windows.values():
                if again or len(places) > 1:
                    report(np.zeros(1, int), places, out)
            same.clear()
            windows.clear()
            if size >= JOINED:
                search(waiting, out)
                waiting, size = [], 0

        for batch in batches:
            for h, twice, known, stretch, places in zip(*(batch.column(i) for i in range(5))):
                if known.as_py():
                    for place in places.as_py():
                        out["doc_id"].append(place["doc_id"])
                        out["check"].append(place["check"])
                        out["start"].append(place["start"])
                        out["end"].append(place["start"] + known.as_py())
                    continue
                if h.as_py() != last:
                    close()
                    last, doubled = h.as_py(), False
                if len(stretch.as_py()) < length:  # the digest of a window
                    window = windows.setdefault(stretch.as_py(), [[], False])
                    window[0] += places.as_py()
                    window[1] |= twice.as_py()
                    continue
                doubled |= twice.as_py()
                same.setdefault(stretch.as_py(), []).extend(places.as_py())
            yield out
            out = fresh()
        close()
        if waiting:
            search(waiting, out)
        yield out

    return spans


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts, spans):
        text = text.as_py()
        removed = merged([(s["start"], s["end"]) for s in removed.as_py() or ()])
        edges = [0, *(edge for span in removed for edge in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        out.append({
            "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(removed), "kept": kept,
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
        })
    return pa.array(out, type=_CUT)


def remove_repeats(
    docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id", output: str = "cut", most_bits_log2: int = 30,
    crowded: int = CROWDED,
) -> DataFrame:
    """``docs`` with ``output``: sizes, the remaining bytes and their digest after removing every
    byte that belongs to a string of ``length`` bytes which starts anywhere else too.

    All occurrences go, the first as well, and matches never cross documents. NULL texts count as
    empty, texts shorter than ``length`` stay whole, and repeated rows repeat each other. A column
    named ``output`` is replaced. The filter sent to all tasks has one bit for each hash value's
    leading bits and a size that is bounded by ``most_bits_log2``; a fuller filter lets more
    stretches through to the search but never changes the result. Nor does ``crowded``, the number
    of stretches with one hash beyond which their windows are dealt out.
    """
    spark = docs.sparkSession
    check = F.xxhash64(F.col(text)).alias("check")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), check, text_bytes(text).alias("text"))
    shared = written(
        map_rows(rows.select("text"), _hash_counts(length), "hash long, n long")
        .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"),
        "repeat-hashes",
    )
    bits_log2 = min(most_bits_log2, max(20, (64 * shared.count()).bit_length()))
    bits = spark.sparkContext.broadcast(_filter_bits(shared, bits_log2))
    many = [row["hash"] for row in shared.where(F.col("n") > crowded).select("hash").collect()]  # few, as each has many stretches
    many = spark.sparkContext.broadcast(np.array(many, np.int64).view(np.uint64))
    place = "struct<doc_id:long,check:long,start:int>"
    found = map_rows(
        rows, _shared_stretches(length, bits, bits_log2, many), f"hash long, twice boolean, known int, stretch binary, places array<{place}>"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = map_rows(
        found.repartition(parts, "hash").sortWithinPartitions("hash"), _repeated_spans(length),
        "doc_id long, check long, start int, end int",
    )
    spans = written(
        spans.groupBy("doc_id", "check").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeat-spans"
    ).toDF("span_doc", "span_check", "spans")
    names = [name for name in docs.columns if name != output]
    source = docs.select(F.struct(*names).alias("row"), F.col(key).cast("long").alias("doc_id"), check)
    joined = source.join(
        spans, F.col("doc_id").eqNullSafe(F.col("span_doc")) & (F.col("check") == F.col("span_check")), "left"
    )
    cut = F.arrow_udf(_cut, CUT)(F.coalesce(F.col(f"row.{text}").cast("binary"), F.lit(b"")), F.col("spans"))
    return joined.select(*(F.col("row")[name].alias(name) for name in names), cut.alias(output))
