"""Exact top-k by inner product with a dual-tree cover-tree search.

The upper level of the tree is a net of centres over the whole table; every vector belongs
to its nearest centre, and the centre's covering radius is measured over all of them.  Each
part of a region gets a cover tree of its own, and so does each batch of queries, from nested
nets that halve in spacing.  The search walks pairs of a query node and a data node.  From the
centres and covering radii follows the highest inner product any member pair can reach; where
it stays below the worst k-th score in the query node, the whole pair of nodes is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.vectors import best_of, first_copies, matrix, packed, sample, search_parts
from carlot.session import shared_dir
from carlot.sources.tables import read_table

TOP = 20
SCALE = 64
SAMPLE_ROWS = 4096
REGIONS = 32
NETS = (1, 8, 64)
QUERY_NETS = (1, 4, 16)


def greedy_net(points: np.ndarray, size: int) -> np.ndarray:
    """Positions of centres, each the point farthest from those before it; every prefix is a net."""
    chosen = [0]
    gap = np.square(points - points[0]).sum(axis=1)
    while len(chosen) < min(size, len(points)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.square(points - points[chosen[-1]]).sum(axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of the nearest centre of each point."""
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class CoverTree:
    """Nested nets over a set of points; node i of a level has a centre, a covering radius and a parent."""

    def __init__(self, points: np.ndarray, nets: tuple[int, ...]):
        net = greedy_net(points, nets[-1])
        self.points = points
        self.leaf_of = nearest(points, points[net])
        self.order = np.argsort(self.leaf_of, kind="stable")
        self.bounds = np.searchsorted(self.leaf_of[self.order], np.arange(len(net) + 1))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        member = self.leaf_of
        for size in reversed(nets):
            centres = points[net[:size]]
            if self.levels:
                parent = nearest(self.levels[0][0], centres)
                self.levels[0] = (*self.levels[0][:2], parent)
                member = parent[member]
            radius = np.zeros(len(centres))
            np.maximum.at(radius, member, np.sqrt(np.square(points - centres[member]).sum(axis=1)))
            self.levels.insert(0, (centres, radius, np.zeros(len(centres), int)))

    def members(self, leaf: int) -> np.ndarray:
        return self.order[self.bounds[leaf] : self.bounds[leaf + 1]]


def highest(qc: np.ndarray, qr: np.ndarray, dc: np.ndarray, dr: np.ndarray) -> np.ndarray:
    """The largest inner product any member of a query node and of a data node can have."""
    qn, dn = np.sqrt(np.square(qc).sum(axis=-1)), np.sqrt(np.square(dc).sum(axis=-1))
    reach = np.einsum("ij,ij->i", qc, dc) + qn * dr + dn * qr + qr * dr
    return reach + 1e-9 * (1 + (qn + qr) * (dn + dr))


def leaf_pairs(queries: CoverTree, data: CoverTree, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaf pairs that may hold a result, with their highest score, from a joint walk down both trees."""
    q, d = np.zeros(1, int), np.zeros(1, int)
    for depth in range(len(queries.levels)):
        (qc, qr, qp), (dc, dr, dp) = queries.levels[depth], data.levels[depth]
        if depth:
            open_pairs = np.zeros((len(queries.levels[depth - 1][0]), len(data.levels[depth - 1][0])), bool)
            open_pairs[q, d] = True
            q, d = np.nonzero(open_pairs[qp[:, None], dp[None, :]])
        node_worst = np.full(len(qc), np.inf)
        member = queries.leaf_of
        for lower in range(len(queries.levels) - 1, depth, -1):
            member = queries.levels[lower][2][member]
        np.minimum.at(node_worst, member, worst)
        reach = highest(qc[q], qr[q], dc[d], dr[d])
        keep = reach >= node_worst[q]
        q, d, reach = q[keep], d[keep], reach[keep]
    return q, d, reach


def dual_search(data: tuple[np.ndarray, CoverTree], ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int):
    """The ``k`` best data rows of every query that score at least its bound, the query's own id left out."""
    data_ids, tree = data
    queries = CoverTree(vectors, QUERY_NETS)
    worst = bounds.copy()
    q, d, reach = leaf_pairs(queries, tree, worst)
    found = []
    for leaf in np.unique(q):
        asking = queries.members(leaf)
        here = q == leaf
        order = np.argsort(-reach[here])
        leaves, limits = d[here][order], reach[here][order]
        sizes = np.cumsum([tree.bounds[x + 1] - tree.bounds[x] for x in leaves])
        first = int(np.searchsorted(sizes, 8 * k)) + 1
        for group, limit in ((leaves[:first], limits[:first]), (leaves[first:], limits[first:])):
            group = group[limit >= worst[asking].min()]
            if not len(group):
                continue
            rows = np.concatenate([tree.members(x) for x in group])
            scores = vectors[asking] @ tree.points[rows].T
            scores[ids[asking][:, None] == data_ids[rows][None, :]] = -np.inf
            if len(rows) > k:
                kth = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k]
                worst[asking] = np.maximum(worst[asking], kth)
            a, b = np.nonzero((scores >= worst[asking][:, None]) & (scores > -np.inf))
            found.append((asking[a], data_ids[rows[b]], scores[a, b]))
    if not found:
        return np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
    return best_of(*(np.concatenate(x) for x in zip(*found)), k)


def top_inner_products(
    df: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = TOP, scale: float = SCALE
) -> DataFrame:
    """Each query's ``k`` rows with the largest integer inner product: ``query_id``, ``rank``, ``id``, ``score``.

    Components are ``floor(scale * x)``.  Ties go to the smaller id; a query's own id is left
    out.  Vectors that are null, hold null or non-finite components or have an unusual length
    take no part, as data or as queries.  Fewer rows than ``k`` are all returned.  Repeated rows
    count as one another's equals, and a repeated query is answered once.  Other columns are ignored; empty tables give empty results.
    Scores are exact while they stay below 2**53.
    """
    shared_dir(df.sparkSession)
    data = _scaled(packed(df, id_col, vector_col), scale).checkpoint()
    asking = _scaled(packed(queries, id_col, vector_col), scale).dropDuplicates(["id", "vec"])
    sample_ids, points = sample(data, SAMPLE_ROWS)
    if not len(points):
        return asking.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score")).limit(0)
    centres = points[greedy_net(points, REGIONS)]
    placed = data.mapInArrow(_place(centres), "id long, vec binary, region int, distance double").checkpoint()
    radius = np.full(len(centres), -np.inf)
    for row in placed.groupBy("region").agg(F.max("distance").alias("radius")).collect():
        radius[row["region"]] = row["radius"]
    visits = asking.mapInArrow(_visit(centres, radius, sample_ids, points, k), "id long, vec binary, bound double, regions array<int>")
    results = search_parts(placed.drop("distance"), visits, _grow(k), lambda *a: dual_search(*a, k), k)
    return results.withColumn("score", F.col("score").cast("long"))


def _scaled(vectors: DataFrame, scale: float) -> DataFrame:
    @F.arrow_udf("binary")
    def integers(vecs: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in np.floor(matrix(vecs) * scale)], pa.binary())

    return vectors.select("id", integers("vec").alias("vec"))


def _place(centres: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch["vec"])
                region = nearest(points, centres)
                distance = np.sqrt(np.square(points - centres[region]).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vec"], pa.array(region.astype(np.int32)), pa.array(distance)],
                    ["id", "vec", "region", "distance"])

    return place


def _visit(centres: np.ndarray, radius: np.ndarray, sample_ids: np.ndarray, points: np.ndarray, k: int):
    """The regions each query must visit, given the k-th score it already reaches in the sample."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, ids = matrix(batch["vec"]), batch["id"].to_numpy()
            bound = np.full(len(ids), -np.inf)
            for at in range(0, len(ids) if len(points) > k else 0, 1024):
                scores = vectors[at : at + 1024] @ points.T
                scores[ids[at : at + 1024, None] == sample_ids[None, :]] = -np.inf
                bound[at : at + 1024] = np.partition(scores, len(points) - k, axis=1)[:, len(points) - k]
            norm = np.sqrt(np.square(vectors).sum(axis=1))
            reach = vectors @ centres.T + norm[:, None] * radius + 1e-9 * (1 + norm[:, None] * np.abs(radius))
            needed = (reach >= bound[:, None]) & np.isfinite(radius)
            regions = [np.flatnonzero(row).astype(np.int32) for row in needed]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vec"], pa.array(bound), pa.array(regions, pa.list_(pa.int32()))],
                ["id", "vec", "bound", "regions"])

    return visit


def _grow(k: int):
    def grow(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, CoverTree]:
        kept = first_copies(ids, vectors, k)
        return ids[kept], CoverTree(vectors[kept], NETS)

    return grow


def embedding_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding against all others."""
    rows = read_table(spark, data_dir, "embeddings")
    found = top_inner_products(rows, rows.filter("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
