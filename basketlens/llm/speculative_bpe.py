"""BPE encoding and decoding by speculation: guess a word's tokens, test the guess, and merge only where it is wrong.

A tokenizer file lists a vocabulary and its merges in order.  For each new word, the longest token that fits is
taken again and again.  That guess is right if no two neighbours would have merged across their border before
they were whole, which is tested for all neighbours of all new words at once.  The few words that fail are
merged pair by pair, best merge first.

Texts are first cut at the tokenizer's added tokens (such as an end-of-text mark), which are encoded as such.
Token ids are packed as little-endian unsigned 32-bit integers.  A null text is encoded as an empty one; every row is
encoded on its own, so repeated rows get equal ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import PATTERN, byte_characters
from .text import read

VOCABULARY = "byte_bpe_50k.json"
#: All white space of Unicode.  No word has a border inside a run of it followed by other characters, but at its start.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Bytes, by a rough count, that a task spends on remembering words; it starts anew beyond them.
REMEMBERED = 50_000_000
#: A character that stands for no byte, put between words.
BORDER = "\u0100"
NEVER = 1 << 40
#: Bytes of a word from which on its merges are queued.
LONG = 100


class Vocabulary(NamedTuple):
    """Tokens by id (added ones included), the merges as id triples (left, right, merged), and the added tokens."""

    tokens: tuple[bytes, ...]
    merges: np.ndarray
    added: dict[str, int]


def parse_vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a tokenizer file with byte-level BPE; raises ValueError for any other kind."""
    spec = json.loads(text)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    plain_added = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    options = any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    byte_level = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if model["type"] != "BPE" or spec["normalizer"] or options or not byte_level or not plain_added:
        raise ValueError("not a plain byte-level BPE tokenizer")
    data = {name: byte for byte, name in byte_characters().items()}
    ids = model["vocab"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(map(data.__getitem__, name)) for name, i in ids.items()} | {i: s.encode() for s, i in added.items()}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("the ids of the vocabulary have gaps")
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    return Vocabulary(tuple(tokens[i] for i in range(len(tokens))), merges, added)


class Merges:
    """When each token is made, from which parts, and which neighbours keep apart."""

    def __init__(self, vocabulary: Vocabulary):
        n, (left, right, made) = len(vocabulary.tokens), vocabulary.merges.T
        turn = np.arange(1, len(made) + 1)
        self.n = n
        self.left, self.right, self.born = np.arange(n), np.arange(n), np.zeros(n, np.int64)
        self.left[made], self.right[made], self.born[made] = left, right, turn
        order = np.argsort(left * n + right)
        self.pairs, self.turns = (left * n + right)[order], turn[order]
        self.turn_of = dict(zip(zip(left.tolist(), right.tolist()), turn.tolist()))
        self.made = [-1, *made.tolist()]
        #: Tokens that their own text is encoded to.  Parts are older than what they make, so one pass per depth settles it.
        self.sound = self.apart(self.left, self.right, self.born) | (self.born == 0)
        self.sound[made[turn != self.born[made]]] = False
        while (worse := self.sound & ~(self.sound[self.left] & self.sound[self.right])).any():
            self.sound &= ~worse

    def turn(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The turn in which ``a`` and ``b`` merge, NEVER if they do not."""
        if not len(self.pairs):
            return np.full(len(a), NEVER)
        key = a * self.n + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.turns[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours ``a`` and ``b`` are made without a merge across their border before turn ``until``.

        The token made last is taken back into its parts, and so on down to single bytes.  Whatever then touches
        the border stood there until that turn; a merge of the two with an earlier turn would have come first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if until is None else until.copy()
        good, left = np.ones(len(a), bool), np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            crossed = self.turn(x, y) < limit[left]
            good[left[crossed]] = False
            first, second = self.born[x], self.born[y]
            undo_a = first > second
            a[left] = np.where(undo_a, self.right[x], x)
            b[left] = np.where(undo_a, y, self.left[y])
            # Of equal merges the leftmost comes first: before the one inside b, after the one inside a.
            limit[left] = np.where(undo_a, first, second + 1)
            left = left[~crossed & ((first > 0) | (second > 0))]
        return good

    def merge(self, parts: list[int]) -> list[int]:
        """The exact encoding of a word given as the ids of its bytes: the earliest merge first, leftmost of equal ones.

        Long words keep their possible merges in a queue; for others it is faster to look for the earliest in a list.
        """
        if len(parts) > LONG:
            return self._merge_long(parts)
        turn_of = self.turn_of.get
        turns = [turn_of(pair, NEVER) for pair in pairwise(parts)]
        while turns and (best := min(turns)) < NEVER:
            i = turns.index(best)
            parts[i : i + 2] = [self.made[best]]
            del turns[i]
            if i < len(turns):
                turns[i] = turn_of((parts[i], parts[i + 1]), NEVER)
            if i:
                turns[i - 1] = turn_of((parts[i - 1], parts[i]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < len(parts) and (turn := self.turn_of.get((parts[i], parts[j]))):
                heapq.heappush(queue, (turn, i, parts[i], parts[j]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            turn, i, x, y = heapq.heappop(queue)
            j = after[i]
            if parts[i] != x or j >= len(parts) or parts[j] != y:
                continue
            parts[i], parts[j], after[i] = self.made[turn], -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p >= 0]


class SpeculativeBpe:
    """Encodes texts to packed ids, remembering the words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = Merges(vocabulary)
        self.tokens, self.sizes = vocabulary.tokens, np.array([len(t) for t in vocabulary.tokens])
        self.longest = ahocorasick.Automaton()
        special = set(vocabulary.added.values())
        for i, token in enumerate(self.tokens):
            if i not in special:
                self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        self.bytes = {t[0]: i for i, t in enumerate(self.tokens) if len(t) == 1 and i not in special}
        self.added = {s: np.array(i, "<u4").tobytes() for s, i in vocabulary.added.items()}
        self.cut = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.pieces = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
        self.words = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The packed ids of each text.

        A text is cut before each run of white space first.  No word crosses such a border, and most of these pieces
        are known, so that few need the slower split into words.
        """
        cut = [self._pieces(text or "") for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            size = sum(200 + 5 * len(piece) for piece in new)
            if self.held + size > REMEMBERED:
                self.known, self.held = dict(self.added), 0
                new = set(chain.from_iterable(cut)).difference(self.known)
            self.held += size
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _pieces(self, text: str) -> list[str]:
        if not any(s in text for s in self.added):
            return self.pieces(text)
        self.known |= self.added
        parts = [p for p in self.cut.split(text) if p]
        return list(chain.from_iterable([p] if p in self.added else self.pieces(p) for p in parts))

    def _learn(self, pieces: set[str]) -> None:
        cut = {piece: self.words(piece) for piece in pieces}
        words = list(set(chain.from_iterable(cut.values())))
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        for piece, parts in cut.items():
            self.known[piece] = b"".join(map(ids.__getitem__, parts))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words, each encoded on its own: guessed, tested, and merged exactly where the guess fails."""
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        found = self.longest.iter_long(BORDER.join(w.decode("latin-1") for w in words))
        ends, tokens = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        word = np.searchsorted(starts, ends, "right") - 1
        wrong = np.bincount(word, self.sizes[tokens], len(words)) != sizes
        wrong[word[~self.merges.sound[tokens]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong[word[inside[~self.merges.apart(tokens[inside], tokens[inside + 1])]]] = True
        packed, bounds = tokens.astype("<u4").tobytes(), (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        out = [packed[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(wrong).tolist():
            out[i] = np.array(self.merges.merge([self.bytes[b] for b in words[i]]), "<u4").tobytes()
        return out

    def decode(self, ids: Iterable[bytes | None]) -> list[str]:
        """The text of each row of packed ids; bytes that are no UTF-8 become replacement characters."""
        rows = (np.frombuffer(packed or b"", "<u4").tolist() for packed in ids)
        return [b"".join(map(self.tokens.__getitem__, row)).decode("utf-8", "replace") for row in rows]


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> SpeculativeBpe:
    """One coder for all tasks that a Python worker runs."""
    return SpeculativeBpe(parse_vocabulary(vocabulary))


def _mapped(docs: DataFrame, path: str, column: str, out: str, kind: str, change) -> DataFrame:
    """``docs`` with column ``out``: what ``change(coder, values)`` gives for the values of ``column``."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    parse_vocabulary(vocabulary)  # a wrong file fails here, not in the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = pa.array(change(coder, part.column(column).to_pylist()), pa.binary() if kind == "binary" else pa.string())
                kept = [i for i, name in enumerate(part.schema.names) if name != out]
                names = [part.schema.names[i] for i in kept]
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], values], [*names, out])

    return docs.mapInArrow(run, docs.drop(out).schema.add(out, kind))


def encode(docs: DataFrame, path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the packed token ids of ``text`` as ``out``, replacing a column of that name.

    ``path`` is a tokenizer file that the submitting program can read.
    """
    return _mapped(docs, path, text, out, "binary", SpeculativeBpe.encode)


def decode(docs: DataFrame, path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for as ``out``, added tokens included; null ids stand for none."""
    return _mapped(docs, path, ids, out, "string", SpeculativeBpe.decode)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Count and digest of each document's tokens, and the digest of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in the folder TOKENIZER_DIR, and decode it again."""
    return token_digests(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
