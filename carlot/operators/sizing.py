"""Broadcast only what is proven small.

A broadcast copies a relation to every executor, so it is only safe for a
relation whose size does not grow with the fact data.  :func:`bounded_broadcast`
counts such a relation first (a cheap job on a small table) and falls back to a
shuffled join, chosen by Catalyst, when the bound does not hold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without asking Catalyst: well below executor memory
# for the narrow reference rows used here (a few hundred bytes each).
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows that one task groups by their whole content: some hundred bytes each, in memory at once.
GROUPED_ROWS = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def is_small_scan(df: DataFrame) -> bool:
    """True when a scan yields fewer partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A large input already arrives in many splits and is returned unchanged;
    a small one (for example one Parquet row group) would otherwise run all
    of its per-row work in a single task.
    """
    if is_small_scan(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def spread_by_keys(df: DataFrame, keys: list[str], n_rows: int | None = None) -> DataFrame:
    """Bring equal ``keys`` together, for a grouping that combines few rows.

    Adaptive execution merges partitions until there is one per core, however large these get.  With ``n_rows``, the
    size of the input, a large one keeps as many partitions as tasks of bounded memory need.
    """
    partitions = math.ceil((n_rows or 0) / GROUPED_ROWS)
    if partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)
