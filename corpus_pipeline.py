"""Prepare a document corpus for training: drop toxic texts, repeated lines, near copies and
benchmark passages, then pack what is left into sequences.

Each stage takes (spark, docs, data folder) and returns the documents for the next one with the
same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.benchmark import benchmark_hits, is_contaminated
from airq.llm.jaccard import similar_groups
from airq.llm.lines import drop_repeated_lines
from airq.llm.packing import ids_crc32, pack_sequences
from airq.llm.texts import read_corpus, written
from airq.llm.toxicity import TOXIC, fit_toxicity, grade_toxicity


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with an expected toxicity grade below that of toxic texts. NULL and empty texts
    stay; repeated rows stay or go together."""
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    severity = _unused(docs, "severity")
    return grade_toxicity(docs, model, output=severity).where(F.col(severity) < TOXIC).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents have; every document stays, with NULL and
    empty texts as they are. Rows with equal id and text are one document and keep the same lines."""
    rest = drop_repeated_lines(docs, removed=_unused(docs, "removed"))
    return rest.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the
    smallest id, no id counting as smaller than any. Rows are told apart by their place, so of
    repeated rows one stays, and different texts with one id are judged each by itself. Texts
    without words are in no group and stay."""
    place = _unused(docs, "place")
    order = F.struct(F.col("doc_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row"))
    placed = written(docs.withColumn(place, order), "corpus-places")
    groups = similar_groups(placed, percent=80, words=5, key=place)
    copies = groups.where(F.col(place) != F.col("component_id")).select(F.col(f"{place}.row").alias("copy"))
    return placed.join(copies, F.col(f"{place}.row") == F.col("copy"), "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than one word in 20. NULL and empty texts
    stay; repeated rows stay or go together."""
    hits = _unused(docs, "hits")
    found = benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark"), output=hits)
    return found.where(~is_contaminated(hits)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens with the sources in proportion. NULL and
    empty texts are a single end token; each of several equal rows is packed."""
    return pack_sequences(docs).withColumn("ids_crc32", ids_crc32())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
