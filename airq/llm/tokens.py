"""Token ids of texts, made with a vocabulary file that is read once and sent to every task."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
END = np.array([0], "<u4").tobytes()  # id 0 ends each document

# How the vocabulary's tokenizer parts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def shared_ranks(spark: SparkSession, path: str | None):
    """The vocabulary file as a broadcast variable, so that workers need no such file."""
    with open(path or ranks_path(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.parts = {"mergeable_ranks": ranks, "special_tokens": SPECIAL}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, **self.parts)

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """For long white space only, which few corpora have; it takes as much memory again."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", **self.parts)

    def __call__(self, text: str | None) -> bytes:
        text, ids, start = text or "", [], 0
        # White space before a word is a piece but for its last character. The pattern looks ahead
        # for that from every one, which long runs are too much for; they are cut out here instead.
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [self._ids(self.encoding, text[start : run.start()]), self._ids(self.spaces, text[run.start() : end])]
            start = end
        return b"".join([*ids, self._ids(self.encoding, text[start:])])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
        return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4").tobytes()
