"""Write token sequences to binary shards in a shuffled order that can be resumed anywhere.

A keyed permutation of the numbers below the count of sequences gives each sequence its slot in
the training order, without sorting by random numbers. The shards hold the slots in order, one
record of fixed size after another, so file sizes tell where slot n is and a reader goes on there.

A record is the id of the document that its first token belongs to (int64), that token's position
there and the number of tokens (uint32 each), the token ids, padded with 0, and 8 closing bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.texts import map_rows
from airq.llm.tokens import END, Encoder, shared_ranks

HEADER = "<qII"
CLOSING = "\0" * 8
NO_DOCUMENT = -1


def permuted(numbers: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """Each of ``numbers`` (below ``count``) under a keyed permutation of 0 .. count - 1.

    A Feistel network permutes the next power of four; results beyond ``count`` are permuted again
    until they fall below it, which keeps the mapping one to one."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, rounds, dtype=np.uint64)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mix = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def record_bytes(length: int, width: int) -> int:
    """Size of a record of ``length`` token ids of ``width`` bytes."""
    return struct.calcsize(HEADER) + length * width + len(CLOSING)


def _records(vocabulary, firsts, domain, length, per_shard, width, key):
    def records(batches):
        encoder, part = Encoder(vocabulary.value), TaskContext.get().partitionId()
        number, end = firsts.value.get(part, (0, 0))
        held, origins, done = bytearray(), [], 0

        def cut(final: bool) -> dict:
            nonlocal number, origins, done
            whole = len(held) // (4 * length) + (final and len(held) % (4 * length) > 0)
            if number + whole > end:
                raise RuntimeError("the documents are dealt out differently than when measured; write them to a table first")
            places = permuted(np.arange(number, number + whole), domain, key)
            out, at = [], 0
            for i in range(whole):
                first = done + i * length
                while at + 1 < len(origins) and origins[at + 1][0] <= first:
                    at += 1
                begin, doc = origins[at]
                ids = np.frombuffer(bytes(held[4 * i * length : 4 * (i + 1) * length]), "<u4").astype(f"<u{width}")
                header = struct.pack(HEADER, doc, first - begin, len(ids))
                out.append(header + ids.tobytes().ljust(length * width, b"\0"))
            del held[: 4 * whole * length]
            number, done, origins = number + whole, done + whole * length, origins[at:]
            return {"shard": places // per_shard, "place": places, "record": out}

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc = doc.as_py()
                origins.append((done + len(held) // 4, NO_DOCUMENT if doc is None else doc))
                held += encoder(text.as_py()) + END
            yield cut(final=False)
        yield cut(final=True)

    return records


def write_shards(
    docs: DataFrame, path: str, length: int = 1024, per_shard: int = 16_384, key: int = 1, vocabulary: str | None = None,
    text: str = "text", doc: str = "doc_id", width: int = 2,
) -> None:
    """Write all documents to binary shards below ``path``, a new folder.

    The documents of a partition follow each other, each closed by id 0; only a partition's last
    sequence is padded. A text has at most as many ids as bytes, so measuring the texts gives each
    partition a range of numbers for its sequences. The permutation of all these numbers gives
    every sequence its place; ``per_shard`` places make a shard, and places without a sequence
    take no room. Ids are thus made once, and cross the network once.

    NULL and empty texts are the closing id alone, rows without id count as document -1, and
    repeated rows are written as often as they occur. ``docs`` must be a stored table or a
    projection of one, since it is read twice. ``width`` is 2 for vocabularies below 65,536 ids,
    else 4. Lost tasks are repeated with the same result, and files appear only when complete.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc).cast("long"), F.col(text))
    most = F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)
    measured = rows.groupBy(F.spark_partition_id().alias("part")).agg(most.alias("ids")).orderBy("part").collect()  # a row per task
    firsts, domain = {}, 0
    for row in measured:
        firsts[row["part"]] = (domain, domain + row["ids"] // length + 1)
        domain = firsts[row["part"]][1]
    records = _records(
        shared_ranks(docs.sparkSession, vocabulary), context.broadcast(firsts), domain, length, per_shard, width, key
    )
    (
        map_rows(rows, records, "shard int, place long, record binary")
        .repartitionById(max(1, -(-domain // per_shard)), "shard").sortWithinPartitions("place")
        .select(F.col("record").cast("string")).write.option("lineSep", CLOSING).text(path)
    )


def read_slots(spark: SparkSession, path: str, length: int = 1024, width: int = 2) -> DataFrame:
    """The records of all shards: slot, shard, byte_offset, doc_id, start, n_tokens, ids, ids_crc32.

    Slots count the sequences through all shards, in training order."""
    size = record_bytes(length, width)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard")
    firsts, total = {}, 0
    for row in files.select(number, "length").orderBy("shard").collect():  # a row per file
        firsts[row["shard"]] = total
        total += row["length"] // size

    def records(batches):
        names = ("slot", "shard", "byte_offset", "doc_id", "start", "n_tokens", "ids", "ids_crc32")
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                for first in range(0, len(data), 512 * size):
                    rows = []
                    for at in range(first, min(first + 512 * size, len(data)), size):
                        doc, start, n = struct.unpack_from(HEADER, data, at)
                        ids = bytes(data[at + struct.calcsize(HEADER) :][: n * width])
                        doc = None if doc == NO_DOCUMENT else doc
                        rows.append((firsts[shard] + at // size, shard, at, doc, start, n, ids, zlib.crc32(ids)))
                    yield dict(zip(names, zip(*rows)))

    return map_rows(
        files.select(number, "content"), records,
        "slot long, shard int, byte_offset long, doc_id long, start long, n_tokens int, ids binary, ids_crc32 long",
    )
