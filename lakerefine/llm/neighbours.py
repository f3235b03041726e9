"""Approximate nearest neighbours with a hierarchical k-means tree.

Vectors are split by k-means into a few clusters, each cluster again, and so on down to small
leaves. A query goes down to the leaf of the nearest centres and keeps every branch
that it passed in a priority queue; the nearest open branch is searched next, and so on. How
many leaves a query must visit is calibrated: for some queries the true
neighbours are found by reading all vectors, and leaves are added until the wanted share
of these neighbours lies in a visited leaf.

The tree is fitted on a bounded sample and is small; all vectors are then dealt to its
leaves, which Spark keeps as blocks. Visits meet the blocks of their leaf in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm import vectors as vx
from lakerefine.session import checkpoint_root

SAMPLE_ROWS = 20_000  # vectors that the tree is fitted on
LEAF_ROWS = 200       # vectors a leaf should hold, as long as the sample can tell so many leaves apart
LEAST_SAMPLED = 10    # sampled vectors a leaf needs
BRANCHES = 8
CALIBRATION_QUERIES = 200
RECALL = 0.97
_BLOCK = 1000
_QUERIES_TOGETHER = 250


@dataclass
class Tree:
    """Centres of all nodes; node 0 is the root. Children of a node have successive numbers."""

    centres: np.ndarray
    children: dict[int, range]
    leaf: dict[int, int]
    held: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # vectors in each leaf

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        found = np.zeros(len(points), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, members = todo.pop()
            if node in self.leaf:
                found[members] = self.leaf[node]
                continue
            inner = self.children[node]
            nearest = _nearest_centre(points[members], self.centres[inner.start:inner.stop])
            todo += [(child, members[nearest == i]) for i, child in enumerate(inner) if (nearest == i).any()]
        return found

    def visits(self, point: np.ndarray, leaves: int, rows: int = 0) -> list[int]:
        """The best ``leaves`` leaves, best first, and more until they hold ``rows`` vectors."""
        queue, visited, seen = [(0.0, 0)], [], 0
        while queue and (len(visited) < leaves or seen < rows):
            node = heappop(queue)[1]
            while node not in self.leaf:
                inner = self.children[node]
                away = ((self.centres[inner.start:inner.stop] - point) ** 2).sum(axis=1)
                nearest = int(away.argmin())
                for i, child in enumerate(inner):
                    if i != nearest:
                        heappush(queue, (float(away[i]), child))
                node = inner[nearest]
            visited.append(self.leaf[node])
            seen += int(self.held[self.leaf[node]]) if len(self.held) else 0
        return visited


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, leaf_rows: int, seed: int = 11) -> Tree:
    """Split the sample by k-means until no leaf has more than ``leaf_rows`` of it."""
    rng = np.random.default_rng(seed)
    centres, children, leaf = [sample.mean(axis=0)], {}, {}
    todo = [(0, sample)]
    while todo:
        node, points = todo.pop()
        seeds = np.unique(points[rng.permutation(len(points))[:BRANCHES * 4]], axis=0) if len(points) > leaf_rows else []
        if len(seeds) < 2:  # small enough, or all the same
            leaf[node] = len(leaf)
            continue
        means = rng.permutation(seeds)[:BRANCHES]
        for _ in range(10):
            nearest = _nearest_centre(points, means)
            means = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else means[i]
                              for i in range(len(means))])
        nearest = _nearest_centre(points, means)
        used = np.unique(nearest)
        if len(used) < 2:
            leaf[node] = len(leaf)
            continue
        children[node] = range(len(centres), len(centres) + len(used))
        centres += list(means[used])
        todo += [(child, points[nearest == i]) for child, i in zip(children[node], used)]
    return Tree(np.stack(centres), children, leaf)


def _fitted(known: DataFrame, count: int) -> tuple[Tree, int]:
    """A tree for the most frequent vector length, and that length."""
    length = known.groupBy("length").count().orderBy(F.desc("count"), "length").first()["length"]
    sample = (known.where(F.col("length") == length).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS)
              .select("vector").toPandas()["vector"])
    rows = np.stack(sample.to_list()).astype(np.float64)
    return fit_tree(rows, max(LEAST_SAMPLED, LEAF_ROWS * len(rows) // count)), length


def _leaf(tree: Tree, length: int) -> Column:
    """The leaf of a vector; vectors of other lengths share a leaf for each length, below zero."""
    @F.pandas_udf("long")
    def find(vectors: pd.Series) -> pd.Series:
        sizes = vectors.map(len).to_numpy()
        leaves = -sizes.astype(np.int64)
        usual = sizes == length
        if usual.any():
            leaves[usual] = tree.leaf_of(np.stack(vectors[usual].to_list()).astype(np.float64))
        return pd.Series(leaves)

    return find("vector")


def _visits(tree: Tree, length: int, leaves: int, rows: int) -> Column:
    @F.pandas_udf("array<long>")
    def find(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: tree.visits(np.asarray(v, np.float64), leaves, rows)
                           if len(v) == length else [-len(v)])

    return find("vector")


def _nearest_in(blocks: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """``key, id, score, leaf``: the ``count`` nearest rows of every query in the leaves it visits.

    ``asked``: ``key, vector, leaf``, one row per visit.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_key, asked_values, ids, values, leaf in zip(*batch.columns):
                keys = vx.numbers(asked_key)
                queries, (copies, line) = vx.matrix(asked_values, len(keys)), vx.every_copy(ids)
                held = vx.matrix(values, len(ids))
                sizes = (held ** 2).sum(axis=1)
                rough = (2 * queries @ held.T - sizes)[:, line]  # rises as the distance falls
                slack = 1e-9 * ((queries ** 2).sum(axis=1) + sizes.max())
                row, col = vx.at_least_the_best(rough, count, slack)
                score = np.sqrt(((queries[row] - held[line[col]]) ** 2).sum(axis=1))
                best = vx.first_of_each(row, np.lexsort((copies[col], score, row)), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row[best]]), pa.array(copies[col[best]]), pa.array(score[best]),
                     pa.array(np.full(len(best), leaf.as_py()))], ["key", "id", "score", "leaf"])

    met = (vx.in_blocks(asked, "leaf", _QUERIES_TOGETHER, "key")
           .select("leaf", F.col("key").alias("asked"), F.col("values").alias("asked_values"))
           .join(blocks, "leaf").select("asked", "asked_values", "ids", "values", "leaf"))
    found = met.mapInArrow(compare, "key long, id long, score double, leaf long")
    place = F.row_number().over(Window.partitionBy("key").orderBy("score", "id"))
    return found.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id, rank, id_col, score``: the nearest rows found for every query, nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. ``is_query``
    chooses the queries among the rows; every row but those with the query's own id is a
    candidate. Vectors that are null, empty, zero, or hold a null or non-finite
    component take no part, nor do rows without an id; vectors of different lengths are never neighbours.
    Repeated rows are neighbours like any other, and repeated queries answer once each. An
    empty table gives an empty result. About ``recall`` of the true neighbours are found.
    """
    checkpoint_root(vectors.sparkSession)
    exact = F.transform(vector_col, lambda x: x + F.lit(0).cast("float"))  # no negative zero
    rows = (vectors.where(vx.is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
                          & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), exact.alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"))
            .withColumn("same", vx.same_values("vector")))
    known = vx.without_copies(rows, ["vector"], count + 1).withColumn("length", F.size("vector"))
    total = known.count()
    if total == 0:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col),
                           F.lit(0.0).alias("score")).limit(0)
    tree, length = _fitted(known, total)
    blocks = (vx.in_blocks(known.withColumn("leaf", _leaf(tree, length)), "leaf", _BLOCK, "key", "ids")
              .select("leaf", "ids", "values").checkpoint(eager=True))
    held = {r["leaf"]: r["n"] for r in blocks.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n"))
            .where("leaf >= 0").collect()}
    tree.held = np.array([held.get(i, 0) for i in range(len(tree.leaf))])

    queries = rows.where("asks").join(known.select("same", "key"), "same").select("id", "key").checkpoint(eager=True)
    asked = known.join(queries.select("key").distinct(), "key", "left_semi").select("key", "vector", "length")
    some = asked.where(F.col("length") == length).orderBy(F.xxhash64("key"), "key").limit(CALIBRATION_QUERIES)
    needed = _leaves_needed(tree, blocks, some, count + 1, recall)
    visits = asked.select("key", "vector", F.explode(_visits(tree, length, needed, count + 1)).alias("leaf"))
    nearest = _nearest_in(blocks, visits, count + 1).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("score", "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, count)
    return (queries.join(nearest, "key").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "f"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias(id_col), "f.score"))


def _leaves_needed(tree: Tree, blocks: DataFrame, queries: DataFrame, count: int, recall: float) -> int:
    """How many leaves a query must visit to find that share of its true neighbours."""
    points = {r["key"]: np.array(r["vector"], np.float64) for r in queries.select("key", "vector").collect()}
    if not points:
        return 1
    everywhere = queries.withColumn("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(len(tree.leaf) - 1).cast("long"))))
    place = {key: {leaf: i for i, leaf in enumerate(tree.visits(point, len(tree.leaf)))}
             for key, point in points.items()}
    true = _nearest_in(blocks, everywhere.select("key", "vector", "leaf"), count).select("key", "leaf").collect()
    after = np.sort([place[r["key"]][r["leaf"]] for r in true])
    return int(after[int(np.ceil(recall * len(after))) - 1]) + 1
