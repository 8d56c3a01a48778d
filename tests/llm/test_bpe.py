"""The encoder against the tokenizers library on odd and random texts."""

import os
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessioncast.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def both():
    import json

    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    with open(PATH, encoding="utf-8") as file:
        return library, bpe.Encoder(json.load(file))


def same(both, text):
    library, own = both
    expected = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text)
    assert ids.tolist() == expected, repr(text[:200])
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


# Texts made up for the test.
@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n\t ",
        "I'll say it's ΟΔΟΣ Σ İstanbul ẞ 2024½ don't",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|endof text|> <|ENDOFTEXT|>",
        "éà 각 Å x̣́",
        "\x1c\x1d\x85  　a​b﻿\x00c",
        "naïve café 日本語 \U0001f600\U0001f469‍\U0001f4bb",
        "abracadabra" * 400,
        "!" * 5000 + "?!" * 300,
    ],
)
def test_odd_texts(both, text):
    same(both, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=80) | st.text("abehintor'sdl .,!<|>ΣσİÄ\n1́", max_size=200))
def test_random_texts(both, text):
    same(both, text)


def test_every_assigned_character(both):
    # Characters newer than Python's Unicode tables may count as letters in one of the two only.
    for start in range(0, 0x30000, 64):
        same(both, " ".join(f"a{chr(c)}b{chr(c)}" for c in range(start, start + 64) if unicodedata.category(chr(c)) not in ("Cs", "Cn")))


def test_null_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "hello world", "y"), (2, "hello world", "y")], "doc_id long, text string, ids string")
    vocabulary = bpe.Vocabulary(spark, PATH)
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [(r.doc_id, len(r.ids), r.decoded) for r in rows] == [(1, 0, ""), (2, 2, "hello</w> world</w>"), (2, 2, "hello</w> world</w>")]
