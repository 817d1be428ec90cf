"""Find benchmark items inside documents: MinHash containment search, then an exact check.

Items are short and documents long, so whole-document similarity says little; what counts is the share
of an item's five-word shingles that a document holds.  Items are partitioned by size.  An item's sketch
is its smallest shingle hashes, one more than the shingles that it may miss at the partition's upper size
and still be contained.  So a document that contains the item always holds a hash of its sketch, and the
search loses nothing.  Documents that hold such a hash are compared with the item's shingles themselves.

Documents stay where they are: the sketches go to them, in blocks of bounded size, and only a text with
a sketch hash is looked at again.  Everything is built from SQL functions.

Words are runs of letters and digits, lower-cased; in scripts that put no spaces between words, each letter is one.
An item of fewer than five words is a single shingle of all its words, so a document holds it whole or not at all.  Null
texts hold nothing.  Repeated documents are reported once for each row, repeated equal items once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import bind, packed, read

SHINGLE = 5
THRESHOLD = 0.8
#: Letters of scripts without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Shingles of items that one block may hold; their sketches and texts are sent to every task.
BLOCK_SHINGLES = 200_000


def _words(text: Column) -> Column:
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.filter(F.split(apart, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, join, width: int) -> Column:
    """``join`` of every run of ``width`` neighbours in the array ``words``; an empty array if there is none."""

    def joined(w: Column) -> Column:
        at = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: join(*[F.get(w, i + k) for k in range(width)]))

    return F.array_distinct(bind(words, joined))


def _shingles(text: Column, width: int) -> Column:
    return _runs(_words(text), lambda *w: F.concat_ws(" ", *w), width)


def _hashes(text: Column, width: int) -> Column:
    return _runs(F.transform(_words(text), lambda w: F.xxhash64(w)), F.xxhash64, width)


def _width(text: str) -> Column:
    """Words in a shingle of an item: SHINGLE, or all that the item has."""
    return F.least(F.lit(SHINGLE), F.size(_words(F.col(text))))


def item_sketches(items: DataFrame, item_id: str, text: str, threshold: float = THRESHOLD, width: int = SHINGLE) -> DataFrame:
    """(item_id, shingles, sketch) of every item with shingles of ``width`` words; a sketch is a sorted array of hashes."""
    body = F.col(text)
    frame = items.filter(_width(text) == width).select(
        F.col(item_id).alias("item_id"), _shingles(body, width).alias("shingles"), _hashes(body, width).alias("hashes")
    )
    frame = frame.distinct().filter(F.size("shingles") > 0)
    # Partition p holds the items of up to 2^p shingles.
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    length = F.floor((1 - threshold) * upper + 1e-9).cast("int") + 1
    smallest = F.slice(F.sort_array("hashes"), F.lit(1), length)
    return frame.select("item_id", "shingles", smallest.alias("sketch"))


def contained_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row for each document and item that it contains: ``row`` (the document's own columns as a
    struct), ``item_id``, ``n_shingles`` of the item and ``containment``, the share that the document holds."""
    whole = packed(docs, F.col(text).alias("body"))
    widths = {r[0] for r in items.select(_width(item_text)).distinct().collect()} - {0}
    found = None
    for width in sorted(widths) or [SHINGLE]:
        sketches = item_sketches(items, item_id, item_text, threshold, width)
        held = sketches.agg(F.sum(F.size("shingles"))).first()[0] or 0
        blocks = -(-held // BLOCK_SHINGLES) or 1
        for block in range(blocks):
            own = sketches.filter(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block)
            part = _search(whole, own, threshold, width)
            found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, sketches: DataFrame, threshold: float, width: int) -> DataFrame:
    by_hash = sketches.select("item_id", "shingles", "sketch", F.posexplode("sketch").alias("at", "hash"))
    every = by_hash.agg(F.coalesce(F.collect_set("hash"), F.array().cast("array<bigint>"))).scalar()
    hits = docs.withColumn("hits", F.array_intersect(_hashes(F.col("body"), width), every)).filter(F.size("hits") > 0)
    hits = hits.select("row", _shingles(F.col("body"), width).alias("held"), "hits", F.explode("hits").alias("hash"))
    # An item is compared once: at the first hash of its sketch that the document holds.
    first = ~F.arrays_overlap(F.slice("sketch", F.lit(1), F.col("at")), F.col("hits"))
    pairs = hits.join(F.broadcast(by_hash), "hash").filter(first)
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return pairs.select(
        "row", "item_id", F.size("shingles").cast("long").alias("n_shingles"), share.alias("containment")
    ).filter(F.col("containment") >= threshold)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = contained_items(docs, read(spark, base_dir, "benchmark"))
    return found.select("row.doc_id", "item_id", "n_shingles", "containment")
