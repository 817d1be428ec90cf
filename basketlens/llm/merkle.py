"""Merkle manifest of a document table: one digest for the whole, one for each language, and a proof for each document.

Each document is a leaf.  The leaves of a language, in order of doc_id, form a tree in which every node covers up to
eight neighbours; the languages' top nodes, in order of language, form one more.  A document's proof is the list of
its sibling nodes on the way up, with which anyone can compute the root again from the document alone.

The trees are built in blocks of neighbouring nodes.  Each block is first reduced to its top node, and the tops are
nodes of a much smaller tree, which is treated in the same way.  Then each block meets the way from its own top to the
root, and one function finishes its subtree, joins the proofs and folds them.  No task holds more than a block.

Nulls in any column have a digest of their own.  Rows without a doc_id come first in their language, and rows that share
one are in order of their digests.  Repeated rows are leaves of their own.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.lineage import cut, ensure_checkpoint_dir
from .text import read

#: Children of a node.
FAN = 8
#: Levels of a tree that one block covers: a task holds up to 8 ** 4 leaves at once.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64


def digest(data: bytes) -> bytes:
    """SHA-256 as lower-case hexadecimal text."""
    return hashlib.sha256(data).hexdigest().encode()


def leaf_digest(values: list) -> bytes:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a dash for null."""
    texts = (None if v is None else v if isinstance(v, bytes) else str(v).encode() for v in values)
    return digest(b"".join(b"-" if t is None else b"%d:%b" % (len(t), t) for t in texts))


def lower_text(values: list) -> list:
    """The row with the ASCII letters of its text in lower case, for a third of all ids; otherwise as it is."""
    if values[0] is None or values[-1] is None or zlib.crc32(str(values[0]).encode()) % 3:
        return values
    return [*values[:-1], values[-1].lower()]


def leaves(docs: DataFrame, change: Callable[[list], list] | None = None) -> DataFrame:
    """``(doc_id, lang, leaf, shown)`` of each row.  ``shown`` is the leaf after ``change``, a stand-in for a row that someone
    altered; without one it equals ``leaf``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(len(FIELDS))]
            found, shown = [], []
            for at in range(batch.num_rows):
                values = [c[at].as_py() for c in columns]
                found.append(leaf_digest(values))
                changed = change(values) if change else values
                shown.append(found[-1] if changed is values else leaf_digest(changed))
            yield pa.RecordBatch.from_arrays(
                [columns[0], columns[2], pa.array(found, pa.binary()), pa.array(shown, pa.binary())], ["doc_id", "lang", "leaf", "shown"]
            )

    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    rows = docs.select(*[F.encode("text", "UTF-8").alias("text") if c == "text" else F.col(c) for c in FIELDS])
    return rows.mapInArrow(run, f"doc_id {types['doc_id']}, lang {types['lang']}, leaf binary, shown binary")


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's 0-based ``position`` in its ``tree`` by ``order``, and the tree's ``size``.

    The nodes are written in ranges of (tree, order).  A small table of how many nodes of a tree lie in each range then
    gives every range its first position, so that no task sees a whole tree.
    """
    path = f"{ensure_checkpoint_dir(nodes.sparkSession)}/ordered-{uuid.uuid4().hex}"
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def parents(nodes: list[bytes]) -> list[bytes]:
    return [digest(b"".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]


def subtree(nodes: list[bytes], size: int, deepest: int) -> list[list[bytes]]:
    """The levels of a block, from its nodes to its top: ``deepest`` above the nodes, or fewer if the whole tree, of ``size``
    nodes, ends before."""
    levels = [nodes]
    while size > 1 and len(levels) <= deepest:
        levels.append(parents(levels[-1]))
        size = -(-size // FAN)
    return levels


def proofs(levels: list[list[bytes]], siblings: bytes, turns: bytes) -> list[tuple[bytes, bytes]]:
    """The way from each node of a block to the root, given the way from the block's top.

    A way is the sibling nodes from the bottom up, and for each level two bytes: the place among the siblings, and their number.
    """
    ways = [(siblings, turns)]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            place, start = i % FAN, i - i % FAN
            others = nodes[start:i] + nodes[i + 1 : start + FAN]
            above = ways[i // FAN]
            below.append((b"".join(others) + above[0], bytes([place, len(others)]) + above[1]))
        ways = below
    return ways


def fold(node: bytes, siblings: bytes, turns: bytes) -> bytes:
    """The root that follows from a node and its way."""
    at = 0
    for place, others in zip(turns[::2], turns[1::2]):
        mine, end = at + DIGEST * place, at + DIGEST * others
        node = digest(siblings[at:mine] + node + siblings[mine:end])
        at = end
    return node


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / FAN**levels).cast("long"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each block, as a node of a smaller tree."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        first, size = block.iloc[0], int(block["size"].iloc[0])
        top = subtree(block.sort_values("position")["node"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]], "size": [-(-size // FAN**levels)], "node": [top]})

    blocks = _in_blocks(nodes.select("tree", "position", "size", "node"), levels)
    return cut(blocks.groupBy("tree", "block").applyInPandas(reduce, "tree string, position long, size long, node binary"))


WAY = "tree string, position long, siblings binary, turns binary, subroot binary, root binary"


def _ways(block: pd.DataFrame, ways: list[tuple[bytes, bytes]], top: pd.Series) -> pd.DataFrame:
    """Nodes of a block with their ways to the root."""
    siblings, turns = zip(*ways)
    return pd.DataFrame({
        "tree": block["tree"], "position": block["position"], "siblings": siblings, "turns": turns,
        "subroot": [top["subroot"]] * len(block), "root": [top["root"]] * len(block),
    })


def climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int, finish=_ways, schema: str = WAY) -> DataFrame:
    """``finish(block, ways, top)`` for each block of ``nodes``, the ways of its nodes to the root, and that of its top.

    ``above`` gives the ways of the trees' own top nodes.
    """
    tops = _tops(nodes, levels)
    several = tops.filter("size > 1").limit(1).count() > 0
    outer = (climb(tops, above, levels) if several else above(tops)).withColumnRenamed("position", "block")

    def join(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position"), way.iloc[0]
        inner = subtree(block["node"].tolist(), int(block["size"].iloc[0]), levels)
        return finish(block, proofs(inner, top["siblings"], top["turns"]), top)

    blocks = _in_blocks(nodes, levels).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _root(tops: DataFrame) -> DataFrame:
    nothing = F.lit(b"")
    return tops.select("tree", "position", nothing.alias("siblings"), nothing.alias("turns"), F.col("node").alias("subroot"), F.col("node").alias("root"))


def _over_languages(tops: DataFrame, levels: int) -> DataFrame:
    """The ways of the languages' top nodes, which form a tree of their own."""
    languages = cut(in_order(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name"))
    ways = climb(languages, _root, levels).drop("tree", "subroot")
    return ways.join(languages, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "siblings", "turns", F.col("node").alias("subroot"), "root"
    )


def _verdicts(block: pd.DataFrame, ways: list[tuple[bytes, bytes]], top: pd.Series) -> pd.DataFrame:
    """Leaves of a block with the digests of their proofs, and the root that each row leads to as it is shown."""
    root = top["root"].decode()
    folded = [fold(shown, *way).decode() for shown, way in zip(block["shown"], ways)]
    return pd.DataFrame({
        "doc_id": block["doc_id"], "leaf": [n.decode() for n in block["node"]], "subroot": top["subroot"].decode(), "root": root,
        "proof_sha256": [digest(siblings).decode() for siblings, _ in ways], "folded_root": folded, "verified": [f == root for f in folded],
    })


def manifest(docs: DataFrame, change: Callable[[list], list] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row for each document: its leaf, its language's top node, the root, its proof's digest, and whether the row, after
    ``change`` if given, still leads to the root.  A task reduces ``levels`` levels of a tree at once."""
    tree: Column = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))
    found = cut(leaves(docs, change).select("doc_id", tree.alias("tree"), F.col("leaf").alias("node"), "shown"))
    kind = found.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return climb(in_order(found, "doc_id", "node"), lambda tops: _over_languages(tops, levels), levels, _verdicts, columns)


def tampered_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a third of the texts were put in lower case."""
    return manifest(read(spark, base_dir, "documents"), lower_text)
