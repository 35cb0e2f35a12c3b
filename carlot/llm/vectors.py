"""Search a query set against all vectors, block by block.

Vectors travel as packed floats.  Each belongs to a region (a node of an index over the
whole table); crowded regions are cut into parts.  A query is sent to every part of the
regions it must visit, a task loads one part at a time and streams its queries past it, and
only the best few results per query and part are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 8192
QUERIES_PER_PART = 65536
Search = Callable[[object, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def packed(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vec`` (packed doubles) of every usable vector.

    Null vectors, vectors with null or non-finite components, empty vectors and those whose
    length is not the table's most common one take no part; nor do rows without an id.
    """
    lengths = df.filter(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = np.asarray(vectors.flatten().cast(pa.float64())).reshape(-1, width)
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    whole = ~F.exists(F.col(vector_col).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = df.filter(F.col(id_col).isNotNull() & (F.size(vector_col) == width) & (F.size(vector_col) > 0) & whole)
    return usable.select(F.col(id_col).alias("id"), pack(vector_col).alias("vec"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of packed vectors as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 0))
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``rows`` rows, the same ones in every run."""
    table = vectors.orderBy(F.xxhash64("id"), "id", "vec").limit(rows).toArrow()
    return table["id"].to_numpy(), matrix(table["vec"])


def search_parts(placed: DataFrame, queries: DataFrame, index: Callable, search: Search, k: int) -> DataFrame:
    """Best results of every query: ``query_id``, ``rank``, ``id``, ``score``.

    ``placed`` has ``id``, ``vec``, ``region``; ``queries`` has ``id``, ``vec``, ``bound`` and
    the array ``regions``.  In each part ``index(ids, vectors)`` prepares the data and
    ``search(index, ids, vectors, bounds)`` returns query positions, ids and scores, at least
    each query's ``k`` best above its bound.  Higher scores win, then smaller ids.
    """
    sizes = {r["region"]: r["count"] for r in placed.groupBy("region").count().collect()}
    parts = F.create_map(*[F.lit(x) for r, n in sizes.items() for x in (r, -(-n // PART_ROWS))]) if sizes else None
    if parts is None:
        return queries.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    shares = -(-queries.count() // QUERIES_PER_PART) or 1
    data = placed.select(
        "region", F.pmod(F.xxhash64("id"), parts[F.col("region")]).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.lit(False).alias("asks"), "id", "vec", F.lit(0.0).alias("bound"))
    asked = queries.select("id", "vec", "bound", F.explode("regions").alias("region")).filter(parts[F.col("region")].isNotNull())
    asked = asked.select(
        "region", F.explode(F.sequence(F.lit(0), parts[F.col("region")] - 1)).alias("part"),
        F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"),
        F.lit(True).alias("asks"), "id", "vec", "bound")
    cell = ["region", "part", "share"]
    found = (
        data.unionByName(asked).repartition(*cell).sortWithinPartitions(*cell, "asks", "id")
        .mapInArrow(_part_search(index, search), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _part_search(index: Callable, search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in ("region", "part", "share")], axis=1)
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *changes], [*changes, batch.num_rows]):
                if stop == start:
                    continue
                if cell != tuple(keys[start]):
                    cell, held, ready = tuple(keys[start]), [], None
                piece = batch.slice(start, stop - start)
                ids, vectors = piece["id"].to_numpy(), matrix(piece["vec"])
                if not asks[start]:
                    held.append((ids, vectors))
                    continue
                if not held:
                    continue
                if ready is None:
                    ready = index(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                at, found, scores = search(ready, ids, vectors, piece["bound"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(found), pa.array(scores, pa.float64())], ["query_id", "id", "score"])

    return run


def first_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions that keep, of each group of equal vectors, all that can be among a query's ``k`` best.

    Equal vectors score alike and smaller ids win.  A query leaves out the rows of its own id,
    so at most ``k`` rows of one id are kept, and of those the first ``2 * k``.
    """
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, group = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(group[order]) != 0))
    order = order[np.arange(len(order)) - np.flatnonzero(starts)[np.cumsum(starts) - 1] < k]
    sorted_group = group[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    return np.sort(order[place < 2 * k])


def best_of(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries per query position: higher score first, then smaller id."""
    order = np.lexsort((ids, -scores, at))
    at = at[order]
    keep = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[keep], ids[order][keep], scores[order][keep]
