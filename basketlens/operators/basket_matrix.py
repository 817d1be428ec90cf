"""Baskets as a one-hot matrix: a row for each basket, a column for each product name, 1 where the basket holds it.

The matrix is stored sparse, in blocks of whole rows, beside a vocabulary table that names the columns.  How often two
products are bought together is an entry of the matrix's product with itself.  Each block is multiplied on its own,
and the blocks' counts are added up, so neither the vocabulary nor all baskets of a popular product are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import running_total
from ..functions.partitions import dealt

#: Baskets in a block, on average.
BLOCK = 16_384
#: Pairs that a task holds at once.
PAIRS = 4_000_000
#: Blocks that a task multiplies.  It adds up their counts, so its memory grows with them.
BLOCKS = 16


def vocabulary(items: DataFrame) -> DataFrame:
    """``(column, item)``: the distinct items, numbered from 0 in order of their code points."""
    names = items.filter(F.col("item").isNotNull()).select("item").distinct()
    return running_total(names, [("item", True)], "column", inclusive=False).select("column", "item")


def one_hot(items: DataFrame, words: DataFrame, block: int = BLOCK) -> DataFrame:
    """The matrix of long-form baskets ``(order_id, item)`` over the vocabulary ``words``, as ``(block, order_ids, columns)``.

    The two arrays hold the places of a block's ones, in order of basket and column.  Repeated lines give a single one.
    """
    baskets, rows = items.agg(F.approx_count_distinct("order_id"), F.count(F.lit(1))).first()
    blocks = max(1, -(-baskets // block))
    ones = items.join(words, "item").select(F.pmod(F.xxhash64("order_id"), F.lit(blocks)).alias("block"), "order_id", "column")
    gathered = dealt(ones, "block", rows).groupBy("block").agg(F.array_sort(F.collect_set(F.struct("order_id", "column"))).alias("ones"))
    return gathered.select("block", F.col("ones.order_id").alias("order_ids"), F.col("ones.column").alias("columns"))


def _products(order_ids: np.ndarray, columns: np.ndarray, pairs: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns a <= b and the number of a block's rows with a one in both, for at most about ``pairs`` row pairs at a time."""
    at, size = np.arange(len(columns)), int(columns.max(initial=0)) + 1
    width = np.searchsorted(order_ids, order_ids, "right") - at
    upto = np.concatenate([[0], np.cumsum(width)])
    start = 0
    while start < len(columns):
        end = max(start + 1, int(np.searchsorted(upto, upto[start] + pairs, "right")) - 1)
        left = np.repeat(at[start:end], width[start:end])
        right = left + np.arange(len(left)) - np.repeat(upto[start:end] - upto[start], width[start:end])
        both, counts = np.unique(columns[left] * size + columns[right], return_counts=True)
        yield both // size, both % size, counts
        start = end


def spread(matrix: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The matrix with about ``blocks`` blocks in each partition, however large the files are that it was read from."""
    return matrix.select("order_ids", "columns").repartition(max(1, -(-matrix.count() // blocks)))


def pair_counts(matrix: DataFrame, words: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """``(item_a, item_b, baskets)`` for every two items, item_a <= item_b, that some basket holds together.

    With item_a = item_b it is the number of baskets that hold the item.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for orders, columns in zip(*batch.columns):
                for found in _products(orders.values.to_numpy(), columns.values.to_numpy(), pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["a", "b", "baskets"])

    products = spread(matrix).mapInArrow(multiply, "a long, b long, baskets long")
    counts = products.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
    first, second = (words.select(F.col("column").alias(key), F.col("item").alias(f"item_{key}")) for key in "ab")
    return counts.join(first, "a").join(second, "b").select("item_a", "item_b", "baskets")
