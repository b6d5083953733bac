"""Delete runs of lines that an earlier document, or an earlier place in the same one, has too.

Each window of consecutive lines selects its smallest line hash as a fingerprint, so two equal
runs always select equal fingerprints. Only where a fingerprint occurs again are the windows
around it, before and after, compared; all later occurrences of a window are deleted. Everything
is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.texts import written


def _full_lines(text: Column) -> Column:
    """Hash, place and number of words of each line that isn't blank."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    spaces = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    hashed = F.transform(trimmed, lambda line, i: F.struct(
        F.xxhash64(line).alias("hash"), F.when(line != "", i).alias("at"), (spaces(line) + 1).alias("words")
    ))
    return F.filter(hashed, lambda line: line["at"].isNotNull())


def _runs(lines: str, run: int, long_line: int) -> Column:
    """The runs of a document as (fingerprint, hash, first, last): each window of ``run`` lines,
    and each of fewer lines that has ``long_line`` words."""

    def windows(size: int) -> Column:
        count = F.greatest(F.size(lines) - size + 1, F.lit(0))
        held = F.arrays_zip(*(F.slice(lines, k + 1, count).alias(f"l{k}") for k in range(size)))
        if size < run:
            held = F.filter(held, lambda w: sum((w[f"l{k}"]["words"] for k in range(1, size)), w["l0"]["words"]) >= long_line)
        return F.transform(held, window(size))

    def window(size: int):
        def found(held: Column) -> Column:
            hashes = [held[f"l{k}"]["hash"] for k in range(size)]
            return F.struct(
                (F.least(*hashes) if size > 1 else hashes[0]).alias("fingerprint"), F.xxhash64(*hashes).alias("hash"),
                held["l0"]["at"].alias("first"), held[f"l{size - 1}"]["at"].alias("last"),
            )

        return found

    return F.concat(*(windows(size) for size in range(1, run + 1)))


def drop_repeated_lines(
    docs: DataFrame, run: int = 3, long_line: int = 50, text: str = "text", key: str = "doc_id",
    removed: str = "n_removed_lines",
) -> DataFrame:
    """``docs`` without the later occurrences of repeated runs of lines, and how many lines went.

    A run is ``run`` consecutive lines, blank ones between them not counted, or fewer lines with
    ``long_line`` words together, so a repeat of that many words goes however it is broken into
    lines; longer repeats are covered by overlapping runs. Lines compare without the
    space around them. The occurrence with the smallest key, then nearest the top, stays. NULL
    texts stay NULL and empty ones empty. Rows with equal key and text are one document and get
    the same result; other columns pass through, except that one named ``removed`` is replaced.
    """
    names = [name for name in docs.columns if name != removed]
    identity = F.struct(F.col(key).alias("key"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("digest"))
    runs = written(
        docs.select(identity.alias("doc"), _full_lines(F.col(text)).alias("lines"))
        .select("doc", F.explode(_runs("lines", run, long_line)).alias("run"))
        .select("doc", "run.*"),
        "line-runs",
    )
    # The windows of a repeated run share a fingerprint, so one seen once has no repeats around it.
    again = (
        runs.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    )
    near = runs.join(again, "fingerprint", "left_semi")
    firsts = (
        near.groupBy("hash").agg(F.min(F.struct("doc", "first")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("hash", "kept")
    )
    gone = (
        near.join(firsts, "hash").where(~F.struct("doc", "first").eqNullSafe(F.col("kept")))
        .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone"))
        .select(F.col("doc.key").alias("gone_key"), F.col("doc.digest").alias("gone_digest"), "gone")
    )
    source = docs.select(identity.alias("doc"), F.struct(*names).alias("row"))
    joined = source.join(
        gone, F.col("doc.key").eqNullSafe(F.col("gone_key")) & (F.col("doc.digest") == F.col("gone_digest")), "left"
    ).select("row", "gone", F.split(F.col(f"row.{text}"), "\n").alias("lines"))  # after the join, which moves texts once
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col(f"row.{text}")).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get("lines", i)), "\n")
    )
    columns = [kept.alias(text) if name == text else F.col("row")[name].alias(name) for name in names]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(removed))
