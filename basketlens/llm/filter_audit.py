"""What each text filter removes, alone and in every order: the table that shows which filters overlap or cost good documents.

Five filters judge a document: too few words, too few different words, too many capitals, forbidden symbols, and a
text that an earlier document has.  When filters run one after another, each gets the credit only for what the ones before
it left.  The audit therefore counts every order, and each filter's total over all orders is its fair share.

Words, capitals, code points and symbols come from one pass of a byte transducer over the UTF-8 text.  Its table gives for
each state and byte what begins or counts there.  The word spans that it finds go into a hash table that compares
the bytes of words in the same slot, so equal hashes never make two words one.

A null text counts as empty.  Repeated rows, and rows that share a doc_id, count each; of equal texts, all rows with the
smallest doc_id count as first.  Rows without a doc_id are never copies, nor does a copy refer to them.  A document is
good or toxic if any of its labels says so.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .text import read

#: Too few words, too few different words, too many capitals, forbidden symbols, copies.
FILTERS = "ABCDE"
#: Bytes of text that are counted at once, or a whole text if it is longer.
STRETCH = 1 << 20

# What the transducer reports for a byte.
WORD_BEGINS, WORD_ENDS, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8, 16


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """``after[byte]``, the next state (0 between words, 1 within one), and ``reports[state, byte]``.

    Every byte leads to the same state from either one, so that the states of a whole text can be looked up at once.
    """
    code = np.arange(256)
    white = (code == 0x20) | ((code >= 0x09) & (code <= 0x0D))
    each = np.where((code >= 0x41) & (code <= 0x5A), CAPITAL, 0) | np.where(np.isin(code, list(b"#$%&*|")), SYMBOL, 0)
    each |= np.where(code & 0xC0 != 0x80, CODE_POINT, 0)
    reports = np.stack([each | np.where(white, 0, WORD_BEGINS), each | np.where(white, WORD_ENDS, 0)])
    return (~white).astype(np.uint8), reports.astype(np.uint8)


AFTER, REPORTS = transducer()


def _eight(data: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first eight bytes from each position as a number, or fewer where ``length`` is less."""
    every = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    held = np.clip(length, 0, 8).astype(np.uint64)
    return np.where(held > 0, every[at] << (np.uint64(8) * (np.uint64(8) - np.maximum(held, 1).astype(np.uint64))), 0)


def different_words(data: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray, texts: int) -> np.ndarray:
    """Number of different words in each text, given the words' texts, starts and lengths in ``data``.

    ``data`` has at least sixteen bytes after the last word.  All words look for their slot at once: a slot takes one of those
    that ask for it, words equal to it are done, and the others try the next slot.
    """
    head, tail = _eight(data, start, length), _eight(data, np.where(length > 8, start + 8, start), length - 8)
    long = {i: data[start[i] + 16 : start[i] + length[i]].tobytes() for i in np.flatnonzero(length > 16).tolist()}
    rest = np.zeros(len(start), np.int64)
    rest[list(long)] = [hash(v) for v in long.values()]
    odd = np.uint64(0x9E3779B97F4A7C15)
    key = ((head * odd ^ tail) * odd ^ rest.view(np.uint64) ^ (text.astype(np.uint64) << np.uint64(8)) ^ length.astype(np.uint64)) * odd
    bits = max(int(2 * len(start)).bit_length(), 1)
    slot = (key >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1, np.int64)
    left = np.arange(len(start))
    while len(left):
        asked = slot[left]
        free = table[asked] < 0
        table[asked[free]] = left[free]
        held = table[asked]
        same = (head[held] == head[left]) & (tail[held] == tail[left]) & (length[held] == length[left]) & (text[held] == text[left])
        for i in np.flatnonzero(same & (length[left] > 16)).tolist():
            same[i] = long[int(held[i])] == long[int(left[i])]
        left = left[~same]
        slot[left] = (slot[left] + 1) & (len(table) - 1)
    return np.bincount(text[table[table >= 0]], minlength=texts)


def measure(texts: list[bytes]) -> np.ndarray:
    """Columns of (words, different words, capitals, symbols, code points), one row for each text."""
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    data = np.frombuffer(b" ".join(texts) + b" " * 17, np.uint8)
    within = AFTER[data]
    reports = REPORTS[np.concatenate([[0], within[:-1]]), data]

    def count(what: int) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(reports & what > 0)])[bounds])

    start, end = np.flatnonzero(reports & WORD_BEGINS), np.flatnonzero(reports & WORD_ENDS)
    text = np.searchsorted(bounds, start, "right") - 1
    # The blank after each text is not part of it.
    return np.stack([
        np.bincount(text, minlength=len(texts)), different_words(data, text, start, end - start, len(texts)),
        count(CAPITAL), count(SYMBOL), count(CODE_POINT) - 1,
    ], axis=1)


MEASURES = ("n_words", "n_different_words", "n_capitals", "n_symbols", "n_code_points")


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns as a struct ``row``, the measures of ``text``, and the SHA-256 ``digest`` of its UTF-8 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            found, at = [np.zeros((0, len(MEASURES)), np.int64)], 0
            while at < len(texts):
                end, size = at + 1, len(texts[at])
                while end < len(texts) and size + len(texts[end]) <= STRETCH:
                    size, end = size + len(texts[end]), end + 1
                found.append(measure(texts[at:end]))
                at = end
            columns = [pa.array(c, pa.int64()) for c in np.concatenate(found).T]
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, digests], ["row", *MEASURES, "digest"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema.add("digest", "binary"))


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, n_good, n_toxic)``: documents of each source by the set of filters that they fail, one bit a filter.

    Copies are found from counts by text and document, so that a text which a third of all rows share is one small group.
    """
    fails = (
        F.when(F.col("n_words") < 200, 1).otherwise(0)
        + F.when(100 * F.col("n_different_words") < 50 * F.col("n_words"), 2).otherwise(0)
        + F.when(100 * F.col("n_capitals") > 2 * F.col("n_code_points"), 4).otherwise(0)
        + F.when(F.col("n_symbols") > 0, 8).otherwise(0)
    )
    judged = measured(docs, ["doc_id", "source"]).select(
        "row.doc_id", F.coalesce(F.col("row.source").cast("string"), F.lit("")).alias("part"), fails.alias("fails"), "digest"
    )
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "fails", "good", "toxic"]
    rows = judged.join(marked, "doc_id", "left").groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_id").isNotNull()
    texts = rows.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unnumbered"),
    )
    # A text now has one row for each part and kind of label, however often it occurs.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0) + F.col("unnumbered")
    split = texts.withColumn("firsts", firsts).groupBy(*kind).agg(F.sum("firsts").alias("firsts"), F.sum(F.col("n") - F.col("firsts")).alias("copies"))
    both = F.inline(F.array(*[F.struct((F.col("fails") + copy).alias("fails"), F.col(n).alias("n")) for n, copy in (("firsts", 0), ("copies", 16))]))
    return split.select("part", "good", "toxic", both).filter("n > 0").groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"),
    )


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the ``filters`` and step: what the step's filter removes, and what that costs.

    ``failed`` has ``fails`` with bit i set where filter i fails, as :func:`failures` gives it.  All orders are worked out from
    these counts, at most one for each set of filters and part.
    """
    orders = ["".join(p) for p in permutations(filters)]
    counts = failed.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "n_good", "n_toxic")).alias("sets"))
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    place = {letter: F.instr("filter_order", letter) for letter in filters}

    def bits(which) -> Column:
        return sum((F.when(which(at), 1 << i).otherwise(0) for i, at in enumerate(place.values())), F.lit(0))

    steps = steps.withColumn("own", bits(lambda at: at == F.col("step"))).withColumn("earlier", bits(lambda at: at < F.col("step")))

    def total(field: str, which) -> Column:
        return F.aggregate(F.filter("sets", which), F.lit(0).cast("long"), lambda n, s: n + s[field])

    def fails(s: Column, what: str) -> Column:
        return s["fails"].bitwiseAND(F.col(what)) != 0

    def removed(s: Column) -> Column:
        return fails(s, "own") & ~fails(s, "earlier")

    found = steps.select(
        "part", "filter_order", "step", "own",
        total("n", lambda s: ~fails(s, "own") & ~fails(s, "earlier")).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda s: fails(s, "own") & fails(s, "earlier")).alias("redundant"),
        total("n", lambda s: s["fails"] == F.col("own")).alias("unique_fails"),
        total("n_good", removed).alias("good_lost"),
        total("n_toxic", removed).alias("toxic_lost"),
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents by source, with the labels that some of them have."""
    return audit(failures(read(spark, base_dir, "documents"), read(spark, base_dir, "labels")))
