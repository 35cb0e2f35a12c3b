"""Dense surrogate keys that continue from a dimension's current maximum.

Keys follow the order in which rows would be loaded one snapshot date at a
time: first by the date a natural key was first seen, then by the natural key
itself.  The rows are numbered across tasks in that order, so a backfill whose
first date introduces most of a dimension does not number them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.operators.reshape import ranked


def current_max_key(dim: DataFrame, key: str) -> int:
    """Largest key of a dimension, 0 when it is empty (a missing table counts as empty)."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value or 0)


def number_by_first_seen(
    new_rows: DataFrame, group_col: str, order_cols: list[str], key: str, start_after: int
) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... ordered by (``group_col``, ``order_cols``).

    ``new_rows`` must hold each natural key once.  Strings order by code
    point, the binary order of Spark's default collation.
    """
    order = [F.col(group_col).asc(), *[F.col(c).asc() for c in order_cols]]
    return ranked(new_rows, order, "_number").withColumn(key, F.lit(start_after) + F.col("_number")).drop("_number")
