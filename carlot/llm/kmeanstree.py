"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then places every vector of the table in a leaf.
A query walks the tree best bin first: it descends to the nearest leaf, keeps the branches
it passed in a priority queue and goes on with the nearest of them.  How many leaves a query
visits is calibrated: the count is widened until sample queries find the wanted share of
their true neighbours.  A query whose leaves hold too few rows goes on to further ones.  The
tree gets deeper as the table grows, so that large tables are searched in smaller shares.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.vectors import best_of, first_copies, matrix, packed, sample, search_parts
from carlot.session import shared_dir
from carlot.sources.tables import read_table

NEIGHBOURS = 5
SAMPLE_ROWS = 16384
CALIBRATION_QUERIES = 512
BRANCHES = 8
LEAST_DEPTH = 2
LEAF_ROWS = 1024
LEAST_POINTS = 64
TARGET_RECALL = 0.96


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _gaps(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in used])
    return centres


def _gaps(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre, less the point's own square."""
    return np.square(centres).sum(axis=1) - 2 * points @ centres.T


class KMeansTree:
    """Clusters split into clusters; ``children`` of a node are positions in ``centres``, none for a leaf.

    ``points`` are a sample of a table of ``rows`` rows.  Below the first levels only clusters
    that stand for ``LEAF_ROWS`` rows or more are split, and none with too few points to tell how.
    """

    def __init__(self, points: np.ndarray, rows: int):
        self.centres = points.mean(axis=0, keepdims=True)
        self.children: list[np.ndarray] = [np.zeros(0, int)]
        todo = [(0, points, 0)]
        while todo:
            node, inside, depth = todo.pop()
            small = len(inside) * rows < LEAF_ROWS * len(points)
            if len(inside) < LEAST_POINTS or (depth >= LEAST_DEPTH and small):
                continue
            centres = k_means(inside, BRANCHES)
            if len(centres) < 2:
                continue
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(centres))
            self.centres = np.concatenate([self.centres, centres])
            self.children += [np.zeros(0, int)] * len(centres)
            nearest = _gaps(inside, centres).argmin(axis=1)
            todo += [(int(c), inside[nearest == i], depth + 1) for i, c in enumerate(self.children[node])]

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point: the nearest child at each level."""
        at = np.zeros(len(points), np.int32)
        moving = np.arange(len(points)) if len(self.children[0]) else np.zeros(0, int)
        while len(moving):
            for node in np.unique(at[moving]):
                rows = moving[at[moving] == node]
                children = self.children[node]
                at[rows] = children[_gaps(points[rows], self.centres[children]).argmin(axis=1)]
            moving = moving[[len(self.children[n]) > 0 for n in at[moving]]]
        return at

    def leaves(self, points: np.ndarray, visits: int, sizes: np.ndarray, wanted: np.ndarray) -> list[list[int]]:
        """The first ``visits`` leaves each point meets, best bin first, and more until they hold its ``wanted`` rows."""
        found = []
        for gaps, missing in zip(_gaps(points, self.centres).tolist(), wanted.tolist()):
            queue, met = [(0.0, 0)], []
            while queue and (len(met) < visits or missing > 0):
                node = heapq.heappop(queue)[1]
                while len(children := self.children[node]):
                    branches = sorted((gaps[c], int(c)) for c in children)
                    node = branches[0][1]
                    for branch in branches[1:]:
                        heapq.heappush(queue, branch)
                met.append(node)
                missing -= sizes[node]
            found.append(met)
        return found

    def visits_for(self, points: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that sample queries find the share ``recall`` of their ``k`` nearest."""
        leaf_count = sum(1 for c in self.children if not len(c))
        asking = points[:CALIBRATION_QUERIES]
        scores = asking @ points.T
        scores[np.arange(len(asking)), np.arange(len(asking))] = -np.inf
        k = min(k, len(points) - 1)
        if k < 1:
            return leaf_count
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        home = self.place(points)
        order = self.leaves(asking, leaf_count, np.zeros(len(self.centres), int), np.zeros(len(asking), int))
        needed = [met.index(leaf) + 1 for met, row in zip(order, true) for leaf in home[row].tolist()]
        return int(np.sort(needed)[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    k: int = NEIGHBOURS, recall: float = TARGET_RECALL,
) -> DataFrame:
    """Each query's ``k`` nearest rows found by cosine: ``query_id``, ``rank``, ``id``, ``score``.

    Scores are computed in double precision on the original vectors.  Ties go to the smaller
    id; a query's own id is left out.  Vectors that are null, zero, hold null or non-finite
    components or have an unusual length take no part.  A repeated query is answered once.  A query
    returns fewer than ``k`` rows only if there are no more.  Other columns are ignored; empty tables
    give empty results.
    """
    shared_dir(df.sparkSession)
    nonzero = F.exists(F.col(vector_col), lambda x: x != 0)
    data = packed(df.filter(nonzero), id_col, vector_col).checkpoint()
    asking = packed(queries.filter(nonzero), id_col, vector_col).dropDuplicates(["id", "vec"])
    _, points = sample(data, SAMPLE_ROWS)
    if not len(points):
        return asking.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    points = unit(points)
    tree = KMeansTree(points, data.count())
    visits = tree.visits_for(points, k, recall)

    @F.arrow_udf("int")
    def leaf(vecs: pa.Array) -> pa.Array:
        return pa.array(tree.place(unit(matrix(vecs))), pa.int32())

    placed = data.select("id", "vec", leaf("vec").alias("region"))
    sizes = np.zeros(len(tree.centres), int)
    for row in placed.groupBy("region").count().collect():
        sizes[row["region"]] = row["count"]

    @F.arrow_udf("array<int>")
    def leaves(vecs: pa.Array, own_rows: pa.Array) -> pa.Array:
        wanted = own_rows.to_numpy(zero_copy_only=False) + k
        return pa.array(tree.leaves(unit(matrix(vecs)), visits, sizes, wanted), pa.list_(pa.int32()))

    # Rows with the query's own id are no candidates, so its leaves must hold k rows besides them.
    own = data.groupBy("id").agg(F.count("*").alias("own_rows"))
    visiting = asking.join(own, "id", "left").select(
        "id", "vec", F.lit(0.0).alias("bound"), leaves("vec", F.coalesce("own_rows", F.lit(0))).alias("regions"))

    def prepare(ids: np.ndarray, vectors: np.ndarray):
        kept = first_copies(ids, vectors, k)
        return ids[kept], vectors[kept], unit(vectors[kept])

    return search_parts(placed, visiting, prepare, lambda *a: _by_cosine(*a[:3], k), k)


def _by_cosine(data, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The ``k`` nearest data rows of every query, scored pair by pair so that equal vectors tie exactly."""
    data_ids, data_vectors, units = data
    found = []
    for at in range(0, len(ids), 512):
        rows = slice(at, at + 512)
        rough = unit(vectors[rows]) @ units.T
        rough[ids[rows][:, None] == data_ids[None, :]] = -np.inf
        kth = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -2.0)
        a, b = np.nonzero((rough >= kth[:, None] - 1e-9) & (rough > -np.inf))
        found.append((a + at, data_ids[b], cosine(vectors[rows][a], data_vectors[b])))
    return best_of(*(np.concatenate(x) for x in zip(*found)), k)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt(np.square(a).sum(axis=1)) * np.sqrt(np.square(b).sum(axis=1)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    found = nearest_neighbours(rows, rows.filter("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
