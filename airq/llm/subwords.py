"""Token ids of texts for a vocabulary whose words are parted before they are encoded.

A text is first written as its words with spaces between them. The vocabulary's mark of a word's end
is read as the space after the word, so the ids of all words of a text come from one call, whether or
not the same words were seen before.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airq.llm.texts import Remembered

VOCABULARY = "word_bpe_49k.json"
LONG = 200  # characters; longer fragments seldom come again and are not remembered

# Stretches of Latin letters and common signs, which normalization only lower-cases, each on its own;
# then fragments, up to the next space, that hold anything else.
STRETCHES = re.compile("([ -~\xa1-\u024f\u2010-\u2027]*(?: |\\Z))|([^ ]+)")

# Vocabularies write bytes as characters: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
SPACE = "\u0120"


def inner_pairs(vocabulary, suffix: str) -> set[str]:
    """All pairs of neighbouring bytes inside the tokens, without the mark of a word's end."""
    return {a + b for token in vocabulary for a, b in zip(token.removesuffix(suffix), token.removesuffix(suffix)[1:])}


def spaced_token(token: str, suffix: str) -> bytes:
    """The bytes of a token, with a space for the mark of a word's end if there is one."""
    end = b" " if suffix and token.endswith(suffix) else b""
    return bytes([BYTES[c] for c in token.removesuffix(suffix)]) + end


class Subwords:
    """Encodes texts as the tokenizer of a definition does, and joins tokens again. The ids must be in
    the order of the merges, and each token what the merges make of its own text, as training leaves them."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.names = {i: name for name, i in (vocabulary | self.special).items()}

        if any(SPACE in pair for pair in inner_pairs(vocabulary, suffix)):
            raise ValueError("The vocabulary has tokens that reach across spaces")
        ranks = {spaced_token(t, suffix): i for t, i in vocabulary.items() if t not in self.special}
        word = "[^ ]+ " if suffix else "[^ ]+"
        self.encoding = tiktoken.Encoding("subwords", pat_str=word, mergeable_ranks=ranks, special_tokens=self.special)

        split = parts["pre_tokenizer"]["pretokenizers"][0]
        # The words that are no runs of letters; those are what is left between them.
        self.signs = regex.compile(rf"(?=[^\s\p{{L}}])(?:{split['pattern']['Regex']})")
        parts["model"] |= {"vocab": {}, "merges": []}
        self.parting = Tokenizer.from_str(json.dumps(parts | {"pre_tokenizer": split, "added_tokens": []}))
        self.fragments = Remembered(self._fragment)

    def _fragment(self, fragment: str) -> str:
        """The words of a stretch of any text, with spaces around them."""
        words = self.parting.pre_tokenizer.pre_tokenize_str(self.parting.normalizer.normalize_str(fragment))
        return "".join([f" {word} " for word, _ in words])

    def _other(self, fragment: str) -> str:
        return self.fragments[fragment] if len(fragment) <= LONG else self._fragment(fragment)

    def _plain(self, text: str) -> bytes:
        stretches = STRETCHES.findall(text.replace("\n", " ").replace("\r", " ").replace("\t", " "))
        words = "".join([self._other(other) if other else self.signs.sub(r" \g<0> ", latin.lower()) for latin, other in stretches])
        return self.encoding.encode_to_numpy(words + " ", disallowed_special=()).astype("<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; a NULL text has none."""
        ids, start = [], 0
        for mark in self.marks.finditer(text or ""):
            ids += [self._plain(text[start : mark.start()]), np.array([self.special[mark[0]]], "<u4").tobytes()]
            start = mark.end()
        return b"".join([*ids, self._plain((text or "")[start:])])

    def decode(self, ids: bytes | None) -> str:
        """The tokens of the ids, special ones included, with a space between them."""
        return " ".join([self.names[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


@lru_cache(maxsize=2)
def load(definition: str) -> Subwords:
    """One encoder per worker process, however many batches it reads."""
    return Subwords(definition)


def shared_definition(spark: SparkSession, path: str | None = None):
    """The tokenizer's JSON file as a broadcast variable, by default that in the folder which the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_words(docs: DataFrame, path: str | None = None, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``output``, as little-endian unsigned 32-bit
    numbers without special tokens around them. NULL and empty texts have no ids; repeated rows
    each get their own. A column named ``output`` is replaced."""
    shared = shared_definition(docs.sparkSession, path)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = load(shared.value)
        return pa.array([encoder.encode(t.as_py()) for t in texts], pa.binary())

    return docs.withColumn(output, F.arrow_udf(encode, "binary")(F.col(text)))


def decode_words(docs: DataFrame, path: str | None = None, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that the tokenizer makes of ``ids`` in ``output``; NULL counts as no ids."""
    shared = shared_definition(docs.sparkSession, path)

    def decode(batch: pa.Array) -> pa.Array:
        encoder = load(shared.value)
        return pa.array([encoder.decode(i.as_py()) for i in batch], pa.string())

    return docs.withColumn(output, F.arrow_udf(decode, "string")(F.col(ids)))
