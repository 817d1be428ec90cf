"""Byte-level BPE against tiktoken, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import byte_bpe as B


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], B.VOCABULARY)


@pytest.fixture(scope="module")
def coders(path):
    tokens = B.read_ranks(path)
    other = tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return B.ByteBpe(tokens), other


def test_ids_equal_tiktoken(coders):
    own, other = coders

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]), max_size=80))
    def same(text):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode_ordinary(text)

    same()
    for text in ("aaaaaaaaaaaaaaaaaaaa" * 50, " \n\n  x", "<|endoftext|>", "don't", "schön été 123 ▁ 漢字 🙂"):
        same.hypothesis.inner_test(text)


def test_odd_rows_round_trip(spark, path):
    rows = [(1, "Grüße, 世界!", 7), (2, None, None), (3, "", 7), (3, "word " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = B.decode(B.encode(docs, path), path).collect()
    assert [bytes(r.decoded).decode() for r in found] == [r[1] or "" for r in rows]
    assert B.round_trip(docs, path).collect() == found
    assert B.encode(docs.limit(0), path).count() == 0
