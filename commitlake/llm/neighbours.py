"""Nearest neighbours by inner product through a forest of random-projection trees.

The trees are fitted on a bounded sample and then index every row.  A tree
splits at the median along a random direction until its leaves are small.  A
query descends all trees through one priority queue that always continues where
it lies nearest to a split, and the vectors in the leaves it reaches are ranked
by their exact scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.session import cut_lineage

SAMPLE_ROWS = 20_000
QUERY_ROWS = 50_000  # distinct query vectors a task handles at most, about


@dataclass
class Forest:
    """Complete binary trees: node i has children 2i + 1 and 2i + 2."""

    planes: np.ndarray  # tree, node, dimension
    splits: np.ndarray  # tree, node
    depth: int
    norm: float  # largest norm of an indexed vector

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, trees: int, depth: int, seed: int) -> Forest:
        rng = np.random.default_rng(seed)
        nodes = (1 << depth) - 1
        planes = rng.standard_normal((trees, nodes, sample.shape[1] + 1)).astype(np.float32)
        planes /= np.linalg.norm(planes, axis=2, keepdims=True)
        forest = cls(planes, np.zeros((trees, nodes), np.float32), depth, norm)
        points = forest.lifted(sample)
        for tree in range(trees):
            inside = {0: np.arange(len(points))}
            for node in range(nodes):
                rows = inside.pop(node)
                along = points[rows] @ planes[tree, node]
                split = np.median(along) if len(rows) else 0.0
                forest.splits[tree, node] = split
                inside[2 * node + 1], inside[2 * node + 2] = rows[along <= split], rows[along > split]
        return forest

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more dimension gives all rows equal norms: the largest product is then nearest."""
        rest = self.norm ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every row in every tree."""
        points, found = self.lifted(vectors), []
        for planes, splits in zip(self.planes, self.splits):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", points, planes[node])
                node = 2 * node + 1 + (along > splits[node])
            found.append(node - len(splits))
        return np.column_stack(found)

    def search(self, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The first ``visits`` leaves, as (tree, leaf), that the shared queue reaches."""
        scale = np.float32(self.norm / (np.linalg.norm(query) or 1.0))
        away = self.planes[:, :, :-1] @ (query * scale).astype(np.float32) - self.splits
        sides = away.tolist()
        queue, found, inner = [(0.0, t, 0) for t in range(len(sides))], [], len(sides[0])
        while queue and len(found) < visits:
            cost, tree, node = heapq.heappop(queue)
            while node < inner:
                side = sides[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if side > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (cost + side * side, tree, far))
                node = near
            found.append((tree, node - inner))
        return found


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield per query its k best (score, id); exact scores decide, ties go to smaller ids."""
    for at in range(0, len(queries), 2000):
        some = queries[at:at + 2000]
        rough = some @ vectors.T
        least = np.full(len(some), -np.inf)
        if len(ids) > k:
            least = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
            least -= 1e-9 * (1 + np.abs(least))
        for query, row, enough in zip(some, rough, least):
            near = np.flatnonzero(row >= enough)
            score = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -score))[:k]
            yield score[order], ids[near][order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4,
                       leaf_rows: int = 800, visited: float = 1.0, seed: int = 7) -> DataFrame:
    """Each query's ``k`` nearest found: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds its own id.
    Nulls, zero vectors and those with null or non-finite components take no
    part, and repeated rows count once.  Among equal scores the smaller vec_id comes first.  ``visited`` is the
    number of leaves a query reaches as a share of one tree's leaves: near 1
    suits vectors without any structure, far less does for clustered ones.

    Of equal vectors only the k + 1 smallest ids can be in a result, so no more
    are indexed, and equal queries are searched once.  Leaves are handled in
    branches of a tree, and a query's vector is sent once per branch.  Where the
    sample allows no deeper trees a branch is dealt into portions, and many
    queries into blocks, so a task holds a bounded number of both.
    """
    def usable(df: DataFrame) -> DataFrame:
        parts = F.transform("embedding", lambda x: x.cast("double"))
        return (df.select(F.col("vec_id").cast("long"), parts.alias("embedding"))
                .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                       & F.forall("embedding", lambda x: F.coalesce(
                           ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
                       & F.exists("embedding", lambda x: x != 0)))

    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = cut_lineage(usable(vectors).distinct().withColumn("copy", F.row_number().over(same))
                          .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    rows, norm = indexed.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.embedding for r in indexed.orderBy(F.xxhash64("vec_id")).select("embedding")
                       .limit(SAMPLE_ROWS).collect()])
    depth = max(0, int(np.ceil(np.log2(min(rows / leaf_rows, len(sample) / 8 + 1)))))
    forest = spark.sparkContext.broadcast(Forest.fit(sample, norm, trees, depth, seed))
    visits = max(trees, round(visited * (1 << depth)))
    within = min(depth, 4)  # levels of a tree below a branch
    asks = cut_lineage(usable(queries).select("embedding").distinct()
                       .withColumn("ask", F.monotonically_increasing_id()), "asked")
    portions = max(1, -(-rows // (leaf_rows << depth)))
    blocks = max(1, -(-asks.count() // QUERY_ROWS))

    group = ["tree", "branch", "block", "portion"]

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = forest.value.leaves(np.stack(batch["embedding"]))
            for tree, block in product(range(trees), range(blocks)):
                yield batch.assign(tree=tree, branch=leaves[:, tree] >> within, block=block,
                                   portion=batch["vec_id"] % portions, leaf=leaves[:, tree])

    def to_branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked: list[tuple] = []
            for ask, vector in zip(batch["ask"], batch["embedding"]):
                reached: dict[tuple[int, int], list[int]] = {}
                for tree, leaf in forest.value.search(vector, visits):
                    reached.setdefault((tree, leaf >> within), []).append(leaf)
                asked += [(ask, vector, *key, ask % blocks, portion, leaves)
                          for key, leaves in reached.items() for portion in range(portions)]
            yield pd.DataFrame(asked, columns=["ask", "embedding", *group, "leaves"])

    def rank(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"ask": [], "near": []})
        queries = np.stack(asked["embedding"])
        found: list[list[tuple[float, int]]] = [[] for _ in queries]
        askers: dict[int, list[int]] = {}
        for i, leaves in enumerate(asked["leaves"]):
            for leaf in leaves:
                askers.setdefault(leaf, []).append(i)
        for leaf, members in held.groupby("leaf"):
            who = np.array(askers.get(leaf, []), int)
            if len(who):
                ids = members["vec_id"].to_numpy()
                best = _best(queries[who], np.stack(members["embedding"]), ids, k + 1)
                for i, (score, near) in zip(who, best):
                    found[i] += zip((-score).tolist(), near.tolist())
        near = [[{"away": a, "vec_id": v} for a, v in sorted(f)[:k + 1]] for f in found]
        return pd.DataFrame({"ask": asked["ask"], "near": near})

    def nearest(count: int) -> Column:
        return F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, count)

    place = "tree int, branch long, block long, portion long"
    held = indexed.mapInPandas(to_leaves, f"vec_id long, embedding array<double>, {place}, leaf long")
    asked = asks.mapInPandas(
        to_branches, f"ask long, embedding array<double>, {place}, leaves array<long>")
    found = (held.groupBy(group).cogroup(asked.groupBy(group))
             .applyInPandas(rank, "ask long, near array<struct<away: double, vec_id: long>>")
             .groupBy("ask").agg(nearest(k + 1).alias("near")))
    return (usable(queries).withColumnRenamed("vec_id", "query_id").join(asks, "embedding")
            .select("query_id", "ask").join(found, "ask")
            .select("query_id", F.filter("near", lambda n: n["vec_id"] != F.col("query_id")).alias("near"))
            .groupBy("query_id").agg(nearest(k).alias("near"))
            .select("query_id", F.posexplode("near").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.away")).alias("score")))
