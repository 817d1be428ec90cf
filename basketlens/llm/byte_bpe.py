"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists each token's bytes with its rank.  The model is serialised straight from it: every byte is
written as one printable character, a token's score is its negative rank, so that the best-ranked pair merges
first, and the text is not normalised.  A text is cut into pre-tokens by the split pattern, and each one is
encoded on its own.  Token ids are packed as little-endian unsigned 32-bit integers, the form in which
training shards are stored.  Decoding maps the ids back to bytes.

A null text is encoded as an empty one.  Special tokens are not recognised: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a task remembers; it starts anew beyond them.
REMEMBERED = 200_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks of {path} have gaps")
    return tuple(ranks[i] for i in range(len(ranks)))


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: its own in Latin-1 if that is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One protobuf field: a varint, a float, or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value & (1 << 64) - 1)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def serialise_model(tokens: tuple[bytes, ...]) -> bytes:
    """A sentencepiece BPE model whose piece i is token i, with the unknown piece after the last."""
    names = byte_characters()
    pieces = [_field(1, "".join(map(names.__getitem__, t))) + _field(2, float(-i)) for i, t in enumerate(tokens)]
    unknown = _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(40, len(tokens)) + _field(41, -1) + _field(42, -1) + _field(43, -1)
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes texts to packed ids, remembering the pre-tokens that it has met."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.names = byte_characters()
        self.whole = {t: struct.pack("<I", i) for i, t in enumerate(tokens)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        parts = self.split(text or "")
        new = set(parts).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set(parts)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))

    def _learn(self, parts: set[str]) -> None:
        merged = []
        for part in parts:
            data = part.encode("utf-8")
            # A pre-token that is a token itself needs no merges.
            if (own := self.whole.get(data)) is not None:
                self.known[part] = own
            else:
                merged.append((part, data.decode("latin-1").translate(self.names)))
        for (part, _), ids in zip(merged, self.model.encode([m for _, m in merged], num_threads=1)):
            self.known[part] = struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> ByteBpe:
    """One encoder for all tasks that a Python worker runs."""
    return ByteBpe(tokens)


def _mapped(docs: DataFrame, *steps: tuple) -> DataFrame:
    """``docs`` with a binary column for each of ``steps`` (column, out, make), in one pass through Python.

    ``out`` is what the function that ``make()`` returns gives for ``column``, which may be an earlier step's ``out``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [(column, out, make()) for column, out, make in steps]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for column, out, change in made:
                    values = pa.array([change(v.as_py()) for v in part.column(column)], pa.binary())
                    kept = [name for name in part.schema.names if name != out]
                    part = pa.RecordBatch.from_arrays([*map(part.column, kept), values], [*kept, out])
                yield part

    outs = [out for _, out, _ in steps]
    schema = docs.drop(*outs).schema
    for out in outs:
        schema = schema.add(out, "binary")
    return docs.mapInArrow(run, schema)


def _encoding(vocabulary: str, text: str, out: str) -> tuple:
    tokens = read_ranks(vocabulary)
    return text, out, lambda: _encoder(tokens).encode


def _decoding(vocabulary: str, ids: str, out: str) -> tuple:
    tokens = read_ranks(vocabulary)

    def make():
        return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))

    return ids, out, make


def encode(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the packed token ids of ``text`` as ``out``, replacing a column of that name.

    ``vocabulary`` is the path of a rank file that the submitting program can read.
    """
    return _mapped(docs, _encoding(vocabulary, text, out))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for as ``out``; null ids stand for none."""
    return _mapped(docs, _decoding(vocabulary, ids, out))


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """:func:`encode` and then :func:`decode` in the same Python workers, which takes half as many of them."""
    return _mapped(docs, _encoding(vocabulary, text, ids), _decoding(vocabulary, ids, out))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count and digest of each document's tokens, and the digest of the text decoded from them."""
    return round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary in the folder TOKENIZER_DIR, and decode it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(read(spark, base_dir, "documents"), path)
