"""Near-duplicate documents by SimHash fingerprints, found with the pigeonring principle.

A fingerprint has 64 bits; each is 1 if over half of the text's shingle hashes have it set.  Two
fingerprints link when at most 3 bits differ.  Cut them into 16 segments on a ring.  If the whole
distance is at most 3, then some segment starts a chain in which the first n segments together differ in
at most 3n/16 bits, for every n.  So the first five segments of that chain are equal, ten differ in at most
one bit and fifteen in at most two.

Fingerprints meet in a bucket when the first five segments from the same start are equal, and one half of
the next five.  Inside a bucket the chain's longer budgets prune pairs before the full distance is counted.
Equal fingerprints are one entry.  A bucket emits only the links that connect its members, never all pairs, and
is read as a stream in sorted order.

A text without words has fingerprint zero, and one with fewer words than a shingle is one shingle.  Repeated rows
get equal results.  A document without an id takes part, but cannot name a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import cut
from .components import connected_components
from .text import read

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 16
WIDTH = 64 // SEGMENTS


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included, A-Z lower-cased."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, print) of every document; ``print`` holds the fingerprint's bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string"))
    return columns.mapInArrow(run, "doc_id long, print long")


def _bucket_keys() -> str:
    """SQL for the array of bucket keys of ``print``: for each start, two halves of the next five segments."""
    keys = []
    for start in range(SEGMENTS):
        by = start * WIDTH
        ring = f"(shiftleft(print, {by}) | shiftrightunsigned(print, {64 - by}))" if by else "print"
        for half in (0, 1):
            name = 2 * start + half
            after = f"(shiftrightunsigned({ring}, {34 - 10 * half}) & 1023L)"
            keys.append(f"({name}L | shiftleft(shiftrightunsigned({ring}, 44), 5) | shiftleft({after}, 25))")
    return f"array({', '.join(keys)})"


def _near(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Which pairs are within ``max_bits``, after the chain from segment ``start`` has kept its budgets."""
    by = np.uint64(WIDTH) * np.asarray(start, np.uint64)
    apart = a ^ b
    ring = (apart << by) | (apart >> (np.uint64(64) - by) % np.uint64(64))
    near = np.ones(ring.shape, bool)
    for n in range(1, SEGMENTS + 1):
        if n == SEGMENTS or (n + 1) * max_bits // SEGMENTS > n * max_bits // SEGMENTS:
            near &= np.bitwise_count(ring >> np.uint64(64 - n * WIDTH)) <= n * max_bits // SEGMENTS
    return near


def _links(key: np.ndarray, bits: np.ndarray, doc: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect near members of each bucket; rows come sorted by bucket."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    found = []
    small = np.repeat(sizes <= 8, sizes)
    for step in range(1, min(8, int(sizes.max(initial=0)))):
        at = np.flatnonzero(small[:-step] & (key[step:] == key[:-step]))
        at = at[_near(bits[at], bits[at + step], (key[at] & 31) >> 1, max_bits)]
        found.append((doc[at], doc[at + step]))
    for begin, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        own, ids, group = bits[begin : begin + size], doc[begin : begin + size], np.arange(size)
        start = int(key[begin] & 31) >> 1
        for i in range(size - 1):
            near = i + 1 + np.flatnonzero(_near(own[i + 1 :], own[i], start, max_bits))
            groups, first = np.unique(group[near], return_index=True)
            new = groups != group[i]
            if new.any():  # one link for each group that joins
                found.append((np.repeat(ids[i], new.sum()), ids[near[first[new]]]))
                group[np.isin(group, groups[new])] = group[i]
    return found


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all near fingerprints of ``classes``: (print, doc_id), one row for each fingerprint."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"buckets are complete for distances of up to {MAX_BITS} bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        for batch in _ended(batches):
            if batch is not None:
                held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            if not len(held[0]):
                continue
            # The last bucket may go on in the next batch.
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            if not whole:
                continue
            key, bits, doc = (h[:whole] for h in held)
            held = [h[whole:] for h in held]
            for a, b in _links(key, bits.view(np.uint64), doc, max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = classes.select(F.explode(F.expr(_bucket_keys())).alias("key"), "print", "doc_id")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; a component is named by its smallest doc_id."""
    prints = cut(fingerprints(docs, doc_id, text, shingle))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(near_links(classes.filter("doc_id IS NOT NULL"), max_bits))
    named = classes.join(linked, classes["doc_id"] == linked["node"], "left").select(
        F.col("print"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    return near_duplicates(read(spark, base_dir, "documents"))
