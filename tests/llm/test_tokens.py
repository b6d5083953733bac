from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from airq.llm.tokens import Encoder, ranks_path


@pytest.fixture(scope="module")
def encoders():
    with open(ranks_path(), "rb") as file:
        return Encoder(file.read()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("space", [" ", "\t", "\n", "　", " \n", "\x1c"])
@pytest.mark.parametrize("text", ["{}a", "word{}", "{}", "x.{} 7<|endoftext|>{}'s", "{}\x1c{}b"])
def test_long_white_space(encoders, space, text):
    own, library = encoders
    for length in (998, 1000, 1001, 300_000):
        filled = text.replace("{}", space * length)
        assert own(filled) == np.array(library.encode(filled, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "a" * 300_000, "é" * 300_000, ".," * 300_000, "1" * 300_000])
def test_long_runs(encoders, text):
    own, library = encoders
    assert own(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
