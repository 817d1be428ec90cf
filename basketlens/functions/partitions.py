"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task takes, about.
ROWS = 1_000_000


def parts(rows: int) -> int:
    """The number of partitions for a table of ``rows`` rows: it grows with the table, so that a task's memory does not.

    Tables of a few tasks' rows are spread wider, and small ones stay in one piece.
    """
    return max(1, -(-rows // ROWS), min(8, -(-4 * rows // ROWS)))


def dealt(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with all rows of a ``key`` in one partition.  Jobs that group by the key need no further shuffle."""
    return df.repartition(parts(rows), key)
