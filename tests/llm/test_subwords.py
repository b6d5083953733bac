from __future__ import annotations

import json
import os
import random
import time
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airq.llm.subwords import VOCABULARY, Subwords, decode_words, encode_words, inner_pairs


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(path())


@pytest.fixture(scope="module")
def subwords():
    with open(path(), encoding="utf-8") as file:
        return Subwords(file.read())


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


def test_inner_pairs():
    assert inner_pairs(["abc", "a</w>", "bd</w>"], "</w>") == {"ab", "bc", "bd"}


PARTS = st.sampled_from(["<|endoftext|>", "<|startoftext|>", "'s", "'LL", "?'s", "''s", "qzx", "́", "İ", "ΑΣ", "漢字", "\x85", "\x1c", " ", "12"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS | st.text(max_size=6), max_size=12).map("".join))
def test_equals_the_tokenizer(library, subwords, text):
    ids = subwords.encode(text)
    assert (ids, subwords.decode(ids)) == expected(library, text)


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "\n\t" * 300_000, "ab" * 300_000, "qz" * 300_000, "é" * 300_000])
def test_long_runs(library, subwords, text):
    assert subwords.encode(text) == expected(library, text)[0]


def seconds(function, texts):
    times = []
    for text in texts:
        start = time.process_time()
        function(text)
        times.append(time.process_time() - start)
    return min(times)


def test_words_not_seen_before_are_fast(library, subwords):
    pick = random.Random(1)
    texts = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30_000)) for _ in range(4)]
    assert 3 * seconds(subwords.encode, texts) < seconds(lambda text: library.encode(text, add_special_tokens=False), texts)


def test_every_character_of_latin_texts(library, subwords):
    characters = map(chr, chain(range(0x250), range(0x2000, 0x2030)))
    text = " ".join(f"a{c}B{c}{c} .{c}'s{c}" for c in characters)
    assert subwords.encode(text) == expected(library, text)[0]


def test_each_token_is_made_by_its_merges(subwords):
    with open(path(), encoding="utf-8") as file:
        definition = json.load(file)
    ended = Tokenizer.from_str(json.dumps(definition)).model
    definition["model"]["end_of_word_suffix"] = None
    inner = Tokenizer.from_str(json.dumps(definition)).model
    for token, i in definition["model"]["vocab"].items():
        if token not in subwords.special:
            made = ended.tokenize(token.removesuffix("</w>")) if token.endswith("</w>") else inner.tokenize(token)
            assert [t.id for t in made] == [i]


def test_tokens_across_spaces_are_an_error():
    with open(path(), encoding="utf-8") as file:
        definition = json.load(file)
    definition["model"]["vocab"]["a\u0120b"] = 50_000
    with pytest.raises(ValueError, match="across spaces"):
        Subwords(json.dumps(definition))


def test_whole_tables(library, odd_docs):
    docs = odd_docs.withColumn("ids", odd_docs["n_chars"])  # replaced
    rows = decode_words(encode_words(docs)).collect()
    assert len(rows) == 10
    for row in rows:
        assert (bytes(row["ids"]), row["decoded"]) == expected(library, row["text"])
    assert encode_words(odd_docs.limit(0)).count() == 0
