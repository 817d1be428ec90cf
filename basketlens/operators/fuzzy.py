"""Fuzzy matching of typed cart items to rule product names.

score(t, v) is the matching-block ratio 2M / (len(t) + len(v)) of lower-cased
texts: Python's ``difflib.SequenceMatcher`` with the name as first sequence, the
typed item as second, and no junk heuristic.  A term's match is the name with
the highest score (ties to the greater name) when that reaches the cutoff, and
its score is the best over every name.

Blocks of distinct terms meet chunks of names, one row for each block and chunk, and
Spark chooses by size how the chunks travel.  Two upper bounds keep the full ratio for the few
names that may still win: matching blocks never hold more characters than the texts share, nor more
than their longest common subsequence.  The first is computed for a whole chunk at once and gives the order in
which names are tried, so a good score is found early.  The result is exact.
"""

from __future__ import annotations

import difflib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import cut

#: Names in a chunk and terms in a block, on average.
CHUNK, BLOCK = 2048, 64
#: Characters are counted in this many classes, by code point; sharing a class only loosens the bound.
CLASSES = 64


def _profiles(texts: list[str]) -> np.ndarray:
    """How many characters of each class each text has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    at = np.repeat(np.arange(len(texts)) * CLASSES, lengths) + codes % CLASSES
    return np.bincount(at, minlength=len(texts) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def _common_subsequence(places: dict[str, int], length: int, text: str) -> int:
    """Length of the longest common subsequence of ``text`` and a term, given as a bit set of places for each character."""
    whole = free = (1 << length) - 1
    for c in text:
        taken = free & places.get(c, 0)
        free = (free + taken | free - taken) & whole
    return length - free.bit_count()


def best_names(terms: list[str], names: list[str], lowered: list[str]) -> Iterator[tuple[float | None, str | None]]:
    """The best (score, name) of each lower-cased term, ties to the greater name."""
    if not names:
        yield from [(None, None)] * len(terms)
        return
    profiles, lengths = _profiles(lowered), np.array([len(name) for name in lowered])
    matcher = difflib.SequenceMatcher(autojunk=False)
    for term, own in zip(terms, _profiles(terms)):
        matcher.set_seq2(term)
        both = lengths + len(term)
        bounds = np.where(both > 0, 2.0 * np.minimum(profiles, own).sum(axis=1) / np.maximum(both, 1), 1.0)
        places: dict[str, int] = {}
        for at, c in enumerate(term):
            places[c] = places.get(c, 0) | 1 << at
        best = (-1.0, "")
        for i in np.argsort(-bounds, kind="stable").tolist():
            if bounds[i] < best[0]:
                break
            if both[i] and 2.0 * _common_subsequence(places, len(term), lowered[i]) / both[i] < best[0]:
                continue
            matcher.set_seq1(lowered[i])
            best = max(best, (matcher.ratio(), names[i]))
        yield best


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, names, lowered in zip(*(column.to_pylist() for column in batch.columns)):
            scores, found = zip(*best_names(terms, names, lowered))
            columns = [pa.array(terms, pa.string()), pa.array(scores, pa.float64()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["_lt", "score", "name"])


def match_items(terms: DataFrame, vocabulary: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """``(item, matched, score, is_match)`` for every distinct ``item`` of ``terms``
    against the distinct ``name`` of ``vocabulary``."""
    items = cut(terms.select("item").distinct().withColumn("_lt", F.lower("item")))
    names = cut(vocabulary.select("name").distinct())

    def group(size: int, rows: int) -> int:
        return max(1, -(-rows // size))

    # Scores depend on the lower-cased text only.  A fixed number of partitions keeps small tables spread out.
    tasks = max(8, 4 * terms.sparkSession.sparkContext.defaultParallelism)
    by_hash = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    blocks = (
        items.select("_lt", by_hash("_lt", group(BLOCK, items.count())).alias("_block"))
        .repartition(tasks, "_block").groupBy("_block").agg(F.collect_set("_lt").alias("_terms"))
    )
    chunks = names.groupBy(by_hash("name", group(CHUNK, names.count())).alias("_chunk")).agg(F.collect_list("name").alias("_names"))
    pairs = blocks.crossJoin(chunks).select("_terms", "_names", F.transform("_names", F.lower))
    scored = pairs.mapInArrow(_match_blocks, "_lt string, score double, name string")
    best = scored.groupBy("_lt").agg(F.max(F.struct("score", "name")).alias("_best"))
    found = items.join(best, "_lt", "left")
    hit = F.coalesce(F.col("_best.score") >= F.lit(cutoff), F.lit(False))
    return found.select(
        "item",
        F.when(hit, F.col("_best.name")).otherwise(F.col("item")).alias("matched"),
        F.col("_best.score").alias("score"),
        hit.alias("is_match"),
    )
