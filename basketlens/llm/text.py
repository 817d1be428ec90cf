"""Tables and text expressions shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space between words: the space and the five ASCII controls from tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def fold(key: str, folds: int) -> Column:
    """Fold 0 .. folds - 1 of a row: crc32 of its key as text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)), F.lit(0))


def split_words(text: Column) -> Column:
    """Array of the words between white space; empty for null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one struct column ``row`` beside copies of ``columns``, so that an operator's own
    columns cannot clash with any that the table has.  ``select("row.*")`` gives the table back."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    Functions over arrays call their lambda for every element.  A column named inside the lambda may be
    replaced by its defining expression when the optimizer merges steps, and is then computed for every
    element again.  A lambda's own variable never is.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
