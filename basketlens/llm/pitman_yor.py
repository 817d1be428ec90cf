"""Word language model of the Pitman-Yor kind, trained and applied in distributed passes.

Each word is a context, a restaurant in which the training tokens that follow it sit.  All context restaurants
share one parent, the restaurant of words regardless of context, whose customers are the tables of its children; the
parent's own base is uniform over the vocabulary.  Gibbs sweeps seat each word's customers anew, given all other
tables.  The model is linear in the seat counts, so the counts averaged over several sweeps give averaged
predictive probabilities.

The work moves in packed arrays.  Tasks cut documents into blocks and count each block's distinct (word, context)
pairs.  The pairs go to shards by a hash of both words, so that neither a frequent word nor a frequent context is
heavy.  What all shards know of a word, as a word and as a context, is added up in a second table, in parts by
the word's hash: before the sweeps the numbers of its distinct neighbours, after them its tables.  A block gets back
the values of the pairs and of the words that it holds.  Nothing that grows with the vocabulary is broadcast or collected.

A null text is an empty one, and has only its end token.  Words are known by 48 bits of hash.  Repeated rows are
scored each, and train the model as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import cut
from .text import fold, read

#: Tokens in a block, and bytes of text for each shard.
BLOCK_TOKENS = 3_000_000
SHARD_BYTES = 16 << 20
REMEMBERED_WORDS = 500_000
#: Discount and strength of the context restaurants and of their parent.
CHILD, PARENT = (0.7, 5.0), (0.6, 50.0)
BURN_IN, SAMPLES = 4, 4
#: Bytes of a word's id.
ID = 6


class WordIds(dict):
    """48-bit hashes of words.  0 is the end of a text, and as a context its start."""

    def __missing__(self, word: bytes) -> int:
        own = self[word] = max(1, xxhash.xxh3_64_intdigest(word) >> 16)
        return own


_PACKER, _UNPACKER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """The lowest ``width`` bytes of whole numbers, compressed: all first bytes, then all second ones."""
    return _PACKER.compress(np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def packed_size(data: bytes, width: int = 4) -> int:
    """How many numbers ``data`` holds."""
    return zstandard.frame_content_size(data) // width


def unpack(rows: list[dict], name: str, width: int = 4) -> np.ndarray:
    """The numbers packed in column ``name`` of all ``rows``, one row after another."""
    parts = [np.frombuffer(_UNPACKER.decompress(r[name]), np.uint8).reshape(width, -1).T for r in rows]
    out = np.zeros((sum(map(len, parts)), 8), np.uint8)
    if parts:
        np.concatenate(parts, out=out[:, :width])
    return out.view("<i8").ravel()


def pack_ids(ids: np.ndarray) -> bytes:
    """Sorted ids of words, each as its distance from the one before."""
    return pack(np.diff(ids, prepend=0), ID)


def unpack_ids(rows: list[dict]) -> np.ndarray:
    """The ids in column ``words`` of all ``rows``, one row after another."""
    return np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpack([r], "words", ID)) for r in rows)])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and the place of each value among them; fast where most values repeat."""
    found, values = pd.factorize(values)
    order = np.argsort(values)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return values[order], place[found]


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def _parts(words: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The slice of the sorted ``words`` that lies in each part of the word table."""
    cuts = np.searchsorted(words, [(i << 8 * ID) // parts for i in range(parts)] + [1 << 8 * ID])
    return enumerate(map(slice, cuts[:-1], cuts[1:]))


class Block:
    """Documents whose tokens are numbered by the block's sorted distinct words."""

    def __init__(self, docs: list[tuple], words: list[np.ndarray]):
        self.doc_ids, self.held_out = [d for d, _ in docs], [h for _, h in docs]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.words, self.token = distinct(np.concatenate(words))
        self.trains = np.repeat(~np.array(self.held_out, bool), self.lengths)
        seen = self.words.tobytes() + self.token.tobytes() + self.lengths.tobytes() + repr(self.doc_ids).encode()
        self.name = xxhash.xxh3_64_intdigest(seen) >> 1

    def pair_requests(self, shards: int) -> Iterator[dict]:
        """The distinct pairs that each shard holds, by word, with their training counts."""
        word, context, first, pair = pairs_of(self.words, self.token, shards)
        counts = np.bincount(pair[self.trains], minlength=len(word))
        for shard, own in enumerate(map(slice, first[:-1], first[1:])):
            if own.start < own.stop:
                # Contexts are sent as places among the words, which come once each with the number of their pairs.
                words, at = distinct(np.concatenate((word[own], context[own])))
                n = own.stop - own.start
                yield {
                    "block": self.name, "shard": shard, "words": pack_ids(self.words[words]),
                    "sizes": pack(np.bincount(at[:n], minlength=len(words))), "contexts": pack(at[n:]), "counts": pack(counts[own]),
                }

    def word_requests(self, parts: int) -> Iterator[dict]:
        """The distinct words in each part of the word table, with their training counts."""
        counts = np.bincount(self.token[self.trains], minlength=len(self.words))
        for part, own in _parts(self.words, parts):
            yield {"block": self.name, "at": part, "words": pack_ids(self.words[own]), "counts": pack(counts[own])}

    def tokens(self, _: int) -> Iterator[dict]:
        yield {
            "block": self.name, "doc_ids": self.doc_ids, "held_out": self.held_out, "lengths": self.lengths,
            "words": pack_ids(self.words), "token": pack(self.token, 3),
        }


def pairs_of(words: np.ndarray, token: np.ndarray, shards: int) -> tuple:
    """Distinct (word, context) pairs of a block, sorted by shard and word.

    Returns their words and contexts as places in ``words``, the first pair of each shard, and the pair of each token.
    A text's first token follows the end of the text before it, which is the same word as a start.
    """
    pairs, pair = np.unique(token << 32 | np.concatenate(([0], token[:-1])), return_inverse=True)
    word, context = pairs >> 32, pairs & 0xFFFFFFFF
    ids = words.astype(np.uint64)
    mixed = (ids[word] * np.uint64(0x9E3779B97F4A7C15) ^ ids[context]) * np.uint64(0xD6E8FEB86659FD93)
    # Short numbers are sorted faster.
    shard = ((mixed >> np.uint64(33)) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return word[order], context[order], np.searchsorted(shard[order], np.arange(shards + 1)), place[pair]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    ids, docs, words, size = WordIds(), [], [], 0
    for batch in batches:
        for doc_id, text, held_out in zip(*batch.columns):
            split = (text.as_py() or "").encode("utf-8").lower().split()
            own = np.zeros(len(split) + 1, np.int64)
            own[:-1] = np.fromiter(map(ids.__getitem__, split), np.int64, len(split))
            docs.append((doc_id.as_py(), held_out.as_py()))
            words.append(own)
            size += len(own)
            if size >= BLOCK_TOKENS:
                yield Block(docs, words)
                docs, words, size = [], [], 0
            if len(ids) > REMEMBERED_WORDS:
                ids.clear()
    if docs:
        yield Block(docs, words)


def _seat(customers: np.ndarray, opening: np.ndarray | float, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers one after another; ``opening`` is the weight of a new table.

    The first eight take their seats singly, later ones in groups of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    at = np.flatnonzero(customers > 1)
    opening = np.broadcast_to(opening, customers.shape)
    seated = 1
    while len(at):
        group = np.minimum(max(1, seated // 8), customers[at] - seated)
        chance = opening[at] / (opening[at] + seated - discount * tables[at])
        tables[at] += draw.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        at = at[customers[at] > seated]
    return tables


def seat_pairs(
    word: np.ndarray, context: np.ndarray, count: np.ndarray, before: np.ndarray, after: np.ndarray,
    types: float, pairs: float, seed: int,
) -> np.ndarray:
    """Gibbs sweeps over a shard's pairs; the sum of each pair's tables over SAMPLES sweeps.

    ``word`` and ``context`` are places in ``before`` and ``after``: how many distinct words occur before and after each
    word in all shards.  ``types`` and ``pairs`` count all trained words and pairs.  Pairs are spread by hash, so a
    restaurant's tables in all shards are its distinct pairs there times the tables that a pair has here.
    """
    draw, n = np.random.default_rng(seed), len(before)
    (d1, s1), (d0, s0) = CHILD, PARENT
    tables, total = np.minimum(count, 1), np.zeros(len(count), np.int64)
    here = np.bincount(word, tables, n)
    as_word, as_context = before / np.maximum(here, 1), after / np.maximum(np.bincount(context, tables, n), 1)
    scale = pairs / max(1, tables.sum())
    parent = np.minimum(before, 1)
    for sweep in range(BURN_IN + SAMPLES):
        customers = np.rint(np.bincount(word, tables, n) * as_word).astype(np.int64)
        # Each pair stands for its part of the word's tables in the parent.
        heads = scale * (here * parent / np.maximum(before, 1)).sum()
        base = (s0 + d0 * heads) / max(1, types)
        parent = _seat(customers, base, d0, draw)
        chance = (customers - d0 * parent + base) / (s0 + scale * tables.sum())
        weight = s1 + d1 * np.bincount(context, tables, n) * as_context
        tables = _seat(count, weight[context] * chance[word], d1, draw)
        if sweep >= BURN_IN:
            total += tables
    return total


def _merged(rows: list[dict]) -> tuple:
    """The distinct words of a shard, its distinct pairs (word, context, training count), and the pair of each request."""
    ids, at = distinct(unpack_ids(rows))
    first = np.cumsum([0, *(packed_size(r["words"], ID) for r in rows)])[:-1]
    contexts = unpack(rows, "contexts") + np.repeat(first, [packed_size(r["contexts"]) for r in rows])
    pairs, pair = np.unique(np.repeat(at, unpack(rows, "sizes")) << 32 | at[contexts], return_inverse=True)
    count = np.bincount(pair, unpack(rows, "counts"), len(pairs)).astype(np.int64)
    return ids, pairs >> 32, pairs & 0xFFFFFFFF, count, pair


_PAIRS = "block long, shard int, words binary, sizes binary, contexts binary, counts binary"
_WORDS = "block long, at int, words binary, counts binary"
_TOKENS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, token binary"
_NEIGHBOURS = "shard int, part int, words binary, before binary, after binary, totals array<double>"
_ANSWER = "block long, at int, words binary, counts binary, tables binary, after binary, heads binary, totals array<double>"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def _neighbours(parts: int):
    """A shard tells each part of the word table how many distinct words it has before and after each word."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids, word, context, count, _ = _merged(rows)
        before, after = (np.bincount(x, count > 0, len(ids)).astype(np.int64) for x in (word, context))
        return _table([
            {"shard": rows[0]["shard"], "part": part, "words": pack_ids(ids[own]), "before": pack(before[own]), "after": pack(after[own])}
            for part, own in _parts(ids, parts)
        ], _schema(_NEIGHBOURS))

    return run


def _add_neighbours(table: pa.Table) -> pa.Table:
    """A part of the word table adds up what the shards told it, and answers each."""
    rows = table.to_pylist()
    ids, at = distinct(unpack_ids(rows))
    before, after = (np.bincount(at, unpack(rows, c), len(ids)).astype(np.int64) for c in ("before", "after"))
    totals, first, out = [float(np.count_nonzero(before)), float(before.sum())], 0, []
    for r in rows:
        own = at[first : first + packed_size(r["words"], ID)]
        first += len(own)
        out.append({"shard": r["shard"], "part": r["part"], "before": pack(before[own]), "after": pack(after[own]), "totals": totals})
    return _table(out, _schema(_NEIGHBOURS))


def _seat_shard(parts: int):
    """A shard seats its pairs.  Blocks get the pairs that they asked for, the word table the tables of each word."""

    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = asked.to_pylist(), sorted(known.to_pylist(), key=lambda r: r["part"])
        ids, word, context, count, pair = _merged(rows)
        types, pairs = np.sum([r["totals"] for r in known], axis=0)
        tables = seat_pairs(word, context, count, unpack(known, "before"), unpack(known, "after"), types, pairs, rows[0]["shard"])
        first, out = 0, []
        for r in rows:
            own = pair[first : first + packed_size(r["contexts"])]
            first += len(own)
            out.append({"block": r["block"], "at": r["shard"], "counts": pack(count[own]), "tables": pack(tables[own])})
        as_word, as_context = (np.bincount(x, tables, len(ids)).astype(np.int64) for x in (word, context))
        for part, own in _parts(ids, parts):
            out.append({"at": part, "words": pack_ids(ids[own]), "tables": pack(as_word[own], 8), "after": pack(as_context[own], 8)})
        return _table(out, _schema(_ANSWER))

    return run


def _seat_words(parts: int):
    """A part of the word table adds up the tables of its words, seats them in the parent, and answers the blocks."""

    def run(seated: pa.Table, asked: pa.Table) -> pa.Table:
        seated, asked = seated.to_pylist(), asked.to_pylist()
        told = unpack_ids(seated)
        ids, at = distinct(np.concatenate((told, unpack_ids(asked))))
        tables, after = (np.bincount(at[: len(told)], unpack(seated, c, 8), len(ids)).astype(np.int64) for c in ("tables", "after"))
        at = at[len(told) :]
        counts = np.bincount(at, unpack(asked, "counts"), len(ids)).astype(np.int64)
        (d0, s0), types = PARENT, max(1, np.count_nonzero(counts))
        draw, whole = np.random.default_rng(len(ids)), np.rint(tables / SAMPLES).astype(np.int64)
        heads, parent = np.zeros(len(ids), np.int64), np.minimum(whole, 1)
        for sweep in range(BURN_IN + SAMPLES):
            parent = _seat(whole, (s0 / parts + d0 * parent.sum()) / types, d0, draw)
            heads += parent * (sweep >= BURN_IN)
        totals = [float(x) for x in (tables.sum() / SAMPLES, heads.sum() / SAMPLES, counts.sum(), np.count_nonzero(counts))]
        first, out = 0, []
        for r in asked:
            own = at[first : first + packed_size(r["words"], ID)]
            first += len(own)
            out.append({
                "block": r["block"], "at": r["at"], "counts": pack(counts[own], 8), "totals": totals,
                "tables": pack(tables[own], 8), "after": pack(after[own], 8), "heads": pack(heads[own], 8),
            })
        return _table(out, _schema(_ANSWER))

    return run


def _score(shards: int):
    """The function that scores a block with the answers to its requests."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = sorted(answers.to_pylist(), key=lambda r: r["at"])
        by_pair, by_word = [r for r in rows if r["totals"] is None], [r for r in rows if r["totals"] is not None]
        (d1, s1), (d0, s0) = CHILD, PARENT
        seats = unpack(by_pair, "counts") - d1 / SAMPLES * unpack(by_pair, "tables")
        counts, after = unpack(by_word, "counts", 8), unpack(by_word, "after", 8) / SAMPLES
        parent = (unpack(by_word, "tables", 8) - d0 * unpack(by_word, "heads", 8)) / SAMPLES
        customers, heads, n, v = np.sum([r["totals"] for r in by_word], axis=0)
        done = []
        for block in blocks.to_pylist():
            words, token = unpack_ids([block]), unpack([block], "token", 3)
            word, context, _, pair = pairs_of(words, token, shards)
            if len(seats) != len(word) or len(counts) != len(words):
                raise ValueError("the documents changed between two reads")
            chance = (parent + (s0 + d0 * heads) / (v + 1)) / (s0 + customers)
            # A word is followed by a token as often as it occurs.
            chance = (seats + (s1 + d1 * after[context]) * chance[word]) / (s1 + counts[context])
            lengths = np.array(block["lengths"])
            starts = np.cumsum(lengths) - lengths
            add = lambda values: np.add.reduceat(values, starts)
            base, known = np.log10((counts + 1) / (n + v + 1)), (counts > 0).astype(np.int64)
            columns = [
                block["doc_ids"], block["held_out"], lengths, add(known[token]), np.full(len(lengths), int(n)),
                add(base[token]), add(np.log10(chance)[pair]),
            ]
            schema = _schema(_SCORES)
            done.append(pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema))
        return pa.concat_tables(done) if done else _schema(_SCORES).empty_table()

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Score (doc_id, text, held_out); rows that are not held out train the model.

    Returns for each row its tokens, how many of them training met, the number of training tokens, and two log10
    probabilities: ``base_score`` by word counts with one added, and ``score`` by the model.  ``docs`` is read
    several times and must give the same rows each time; a stored table does.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4, -(-size // SHARD_BYTES))

    def each_block(rows, ddl: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                for row in rows(block, shards):
                    yield pa.RecordBatch.from_pylist([row], _schema(ddl))

        return docs.mapInArrow(run, ddl)

    # Both readers of the pairs use the same shuffle.
    asked = each_block(Block.pair_requests, _PAIRS).repartition("shard")
    known = asked.groupBy("shard").applyInArrow(_neighbours(shards), _NEIGHBOURS)
    known = known.groupBy("part").applyInArrow(_add_neighbours, _NEIGHBOURS)
    seated = cut(asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_seat_shard(shards), _ANSWER))
    words = seated.filter("block IS NULL").groupBy("at").cogroup(each_block(Block.word_requests, _WORDS).groupBy("at"))
    answers = seated.filter("block IS NOT NULL").unionByName(words.applyInArrow(_seat_words(shards), _ANSWER))
    return each_block(Block.tokens, _TOKENS).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(shards), _SCORES)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model that learns from six sevenths of them."""
    held_out = (fold("doc_id", 7) == 2).alias("held_out")
    return score_documents(read(spark, base_dir, "documents").select("doc_id", "text", held_out))
