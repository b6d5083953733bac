"""Find benchmark passages in documents with a shift-table search for many patterns at once.

Patterns are runs of words. The last two words of the current position index a table of safe
shifts: most word pairs occur in no pattern, so the search jumps almost a whole pattern ahead.
Where the pair ends a pattern, its bucket holds the patterns to compare directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.texts import text_bytes, written

FOUND = "struct<n_words:long,hits:array<struct<start:int,end:int>>,items:array<string>>"
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", _RUNS), ("items", pa.list_(pa.string()))])

# A-Z to a-z; letters, digits and bytes of non-ASCII characters stay; all else parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class PassageSearch:
    """Shift tables and suffix buckets for patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.width = min(2, length)  # words in a block
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[str]]] = defaultdict(dict)

    def add(self, pattern: tuple, item: str) -> None:
        for end in range(self.width, self.length + 1):
            block, shift = pattern[end - self.width : end], self.length - end
            self.shifts[block] = min(shift, self.shifts.get(block, shift))
        items = self.buckets[pattern[-self.width :]].setdefault(pattern, [])
        if item not in items:
            items.append(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start of each occurrence of a pattern, and the items that hold the pattern."""
        length, width, shifts, far = self.length, self.width, self.shifts, self.length - self.width + 1
        end, last = length, len(words)
        while end <= last:
            block = tuple(words[end - width : end])
            shift = shifts.get(block, far)
            if shift:
                end += shift
                continue
            items = self.buckets[block].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def searches(items: Iterable[tuple[str, bytes]], window: int) -> list[PassageSearch]:
    """One search per pattern length: every window of an item, or the whole of a shorter item."""
    by_length: dict[int, PassageSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, PassageSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start : start + length]), item)
    return list(by_length.values())


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(patterns):
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, before):
            words, found = words_of(text.as_py()), found.as_py()
            runs = [(r["start"], r["end"]) for r in found["hits"]] if found else []
            items = set(found["items"]) if found else set()
            for search in patterns.value:
                for start, held in search.find(words):
                    runs.append((start, start + search.length))
                    items.update(held)
            out.append({
                "n_words": len(words),
                "hits": [{"start": s, "end": e} for s, e in merged(runs)],
                "items": sorted(items),
            })
        return pa.array(out, type=_FOUND)

    return F.arrow_udf(scan, FOUND)


def blocks(benchmark: DataFrame, text: str, item: str, size: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of about ``size`` bytes of text; items without id or text are left out."""
    block, held = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), text_bytes(text).alias("text"))
    for row in rows.where("item IS NOT NULL AND length(text) > 0").toLocalIterator():
        block.append((row["item"], bytes(row["text"])))
        held += len(row["text"])
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item: str = "item_id",
    output: str = "found", block_bytes: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``output``: the number of words, the word runs covered by benchmark windows
    and the items those windows come from.

    The benchmark is a query set: it is read in blocks of bounded size, each of which is broadcast
    and searched against all documents in one scan without a shuffle. NULL and empty texts have no
    words; repeated rows each get their own result. A column named ``output`` is replaced.
    """
    found = F.lit(None).cast(FOUND)
    for number, block in enumerate(blocks(benchmark, text, item, block_bytes)):
        if number:  # free the tables of one block before the next is loaded
            docs = written(docs.withColumn(output, found), "benchmark-hits")
            found = F.col(output)
        patterns = docs.sparkSession.sparkContext.broadcast(searches(block, window))
        found = _scan(patterns)(text_bytes(text), found)
    return docs.withColumn(output, found)


def n_hit(output: str = "found"):
    """Number of words covered by the runs of ``benchmark_hits``."""
    return F.aggregate(f"{output}.hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def is_contaminated(output: str = "found", one_in: int = 20):
    """Whether benchmark windows cover at least one word in ``one_in``."""
    return (n_hit(output) > 0) & (n_hit(output) * one_in >= F.col(f"{output}.n_words"))
