"""Column expressions shared by the operators.

All are built-in Spark SQL functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key: str | Column, seed: int = 42) -> Column:
    """Deterministic draw in [0, 1): the first 8 hex digits of md5('<seed>:<key>') / 2^32.

    It depends only on the key, never on row order or partitioning, so every
    engine and every re-run gets the same value.
    """
    return hash_key(key, seed) / F.lit(2.0**32)


def hash_key(key: str | Column, seed: int = 42) -> Column:
    """The integer behind :func:`unit_hash`: md5('<seed>:<key>')[:8] read as hexadecimal."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def similar_names(a: str | Column, b: str | Column) -> Column:
    """True when either lower-cased name contains the other."""
    la, lb = F.lower(col(a)), F.lower(col(b))
    return la.contains(lb) | lb.contains(la)


def item_label(items: str | Column) -> Column:
    """Sorted item array as display text: items joined by ', '."""
    return F.array_join(col(items), ", ")


def sorted_set(items: str | Column) -> Column:
    """Distinct items sorted ascending by code point."""
    return F.array_sort(F.array_distinct(col(items)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode raises on a zero divisor)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))
