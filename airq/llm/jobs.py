"""Jobs over the corpus tables, each taking (spark, data folder) and covering the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import audit
from airq.llm import benchmark as passages
from airq.llm.exact import exact_copies as copies
from airq.llm.jaccard import similar_groups
from airq.llm.lines import drop_repeated_lines
from airq.llm.packing import ids_crc32, pack_sequences
from airq.llm.pages import extract_text
from airq.llm.repeats import remove_repeats
from airq.llm.secrets import secret_spans
from airq.llm.shards import read_slots, write_shards
from airq.llm.subwords import decode_words, encode_words
from airq.llm.texts import read_corpus
from airq.llm.toxicity import TOXIC, fit_toxicity, grade_toxicity
from airq.sources.workspace import new_run_dir

PATTERN_KINDS = ("assign", "access", "hex")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern matches, all spans."""
    docs = secret_spans(read_corpus(spark, data_dir, "documents"))
    by_pattern = _of_kind(*PATTERN_KINDS)
    count = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return docs.select("doc_id", *count, F.sha2(_joined(by_pattern), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary shards of all documents in training order, and where each sequence lies in them."""
    path = os.path.join(new_run_dir(spark, "token-shards"), "shards")
    write_shards(read_corpus(spark, data_dir, "documents"), path)
    return read_slots(spark, path).drop("ids")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that earlier documents have, and how many lines went."""
    return drop_repeated_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays of those with the same text."""
    return copies(read_corpus(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of each document, and whether it counts as toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    graded = grade_toxicity(docs, fit_toxicity(docs, read_corpus(spark, data_dir, "labels")))
    return graded.select("doc_id", "severity", (F.col("severity") >= TOXIC).alias("toxic"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_corpus(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark passages cover, and whether they contaminate it."""
    docs = passages.benchmark_hits(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return docs.select(
        "doc_id", "found.n_words", passages.n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), passages.is_contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_sequences(read_corpus(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    docs = remove_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return audit.filter_audit(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_words(encode_words(docs).drop("text"))
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
