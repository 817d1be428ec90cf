"""Speculative BPE against the tokenizers library, exact merging and round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlens.llm import speculative_bpe as S

#: Made-up texts with runs of one letter, control characters, unusual spaces and the tokenizer's own mark.
ODD = (
    "aaaaaaaaaaaaaaaaaaaa" * 50, " \n\n  x", "a\x1cb !\x1c\x1d c", "x  　y\x85z", "don't WE'LL 's", "schön été 123 漢字かな 🙂👩‍👩‍👧",
    "<|endoftext|>", "x <|endoftext|>  <|endoftext|>y  ", "<|endoftext|", "\t\t", "", "ab" * 3000 + " " * 200, "﻿Ā\u0000",
)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], S.VOCABULARY)


@pytest.fixture(scope="module")
def coders(path):
    with open(path, encoding="utf-8") as file:
        return S.SpeculativeBpe(S.parse_vocabulary(file.read())), Tokenizer.from_file(path)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_and_texts_equal_the_library(coders):
    own, other = coders

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("ab c\n'slte", max_size=60), max_size=4))
    def same(texts):
        packed = own.encode(texts)
        expected = [other.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids_of(p) for p in packed] == expected
        assert own.decode(packed) == [other.decode(i, skip_special_tokens=False) for i in expected]

    same()
    same.hypothesis.inner_test(list(ODD))


def test_guesses_and_exact_merging_agree(coders):
    """Random letter strings fail the guess often, so that both ways meet the same words."""
    own, other = coders
    rng = np.random.default_rng(5)
    words = sorted({bytes(rng.choice(list(b"etaoinshrdlu"), rng.integers(1, 14)).tolist()) for _ in range(3000)})
    merged = [own.merges.merge([own.bytes[b] for b in w]) for w in words]
    assert [ids_of(p) for p in own.encode_words(words)] == merged
    assert merged == [own.merges._merge_long([own.bytes[b] for b in w]) for w in words]
    assert merged == [other.encode(w.decode(), add_special_tokens=False).ids for w in words]


def test_invalid_bytes_decode_like_the_library(coders):
    own, other = coders
    rows = [[own.bytes[b] for b in data] for data in (b"\xe4\xb8", b"a\xff\xc3b", b"\xf0\x9f\x99 \x80", b"\xed\xa0\x80")]
    assert own.decode([np.array(r, "<u4").tobytes() for r in rows]) == [other.decode(r, skip_special_tokens=False) for r in rows]


def test_forgetting_words_changes_nothing(coders, monkeypatch):
    own, _ = coders
    texts = [f"word{i} <|endoftext|> and {i * 7919} more" for i in range(300)]
    expected = own.encode(texts)
    monkeypatch.setattr(S, "REMEMBERED", 5000)
    assert [own.encode([t])[0] for t in texts] == expected


def test_odd_rows_round_trip(spark, path):
    rows = [(1, "Grüße, 世界!", 7), (2, None, None), (None, "", 7), (3, "word " * 50_000, 7), (3, "word " * 50_000, 7), (4, "漢字" * 20_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = S.decode(S.encode(docs, path), path).collect()
    assert [r.decoded for r in found] == [r[1] or "" for r in rows]
    digests = S.token_digests(docs.withColumn("decoded", docs.doc_id), path).collect()
    assert [r.n_tokens for r in digests] == [len(r.token_ids) // 4 for r in found]
    assert S.encode(docs.limit(0), path).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        S.parse_vocabulary('{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null, "added_tokens": []}')
