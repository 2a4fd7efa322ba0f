"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks, queries too, and each pair of blocks is one task's work.
There, both sides are indexed by a cover tree: every node has a centre and a radius that
covers its points. For two nodes, centres and radii bound every inner product between
their points; if the bound is below the worst k-th score in the node of queries, the pair
can hold no result and is skipped with all that lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import written

LEAF = 256
MOST_CHILDREN = 16


@dataclass
class Node:
    """Points ``members`` within ``radius`` of ``centre``; a leaf has no children."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf  # for queries: the lowest k-th score among them so far

    @property
    def norm(self) -> float:
        return float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, members: np.ndarray, centre: int | None = None) -> Node:
    """Centres of a level are points that lie apart by more than half the parent's radius, and
    each point joins the nearest one. Where many points lie that far apart, the first
    ``MOST_CHILDREN`` centres share them, and their measured radii stay true."""
    centre = members[0] if centre is None else centre
    away = np.linalg.norm(points[members] - points[centre], axis=1)
    node = Node(members, points[centre], float(away.max()))
    if len(members) <= LEAF or node.radius == 0:
        return node
    nearest, owner, centres = away, np.zeros(len(members), int), [centre]
    while len(centres) < MOST_CHILDREN and nearest.max() > node.radius / 2:
        centres.append(members[nearest.argmax()])
        distance = np.linalg.norm(points[members] - points[centres[-1]], axis=1)
        owner[distance < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, distance)
    node.children = [cover_tree(points, members[owner == k], c) for k, c in enumerate(centres) if (owner == k).any()]
    return node


class DualTreeSearch:
    """The k best points for each query; equal scores go to the smaller id."""

    def __init__(self, queries: pd.DataFrame, points: pd.DataFrame, k: int):
        self.k = k
        self.query_rows, self.point_rows = queries["row"].to_numpy(), points["row"].to_numpy()
        self.ids = points["vec_id"].to_numpy()
        width = max(max(map(len, queries["vector"])), max(map(len, points["vector"])))
        self.queries, self.points = self.matrix(queries, width), self.matrix(points, width)
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)  # positions in points
        self.visit(cover_tree(self.queries, np.arange(len(queries))), [cover_tree(self.points, np.arange(len(points)))])

    @staticmethod
    def matrix(table: pd.DataFrame, width: int) -> np.ndarray:
        return np.array([np.pad(v, (0, width - len(v))) for v in table["vector"]], float)

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Compares all of ``query`` with all of ``nodes``, likeliest first."""
        def bound(node: Node) -> float:
            return (float(query.centre @ node.centre) + query.radius * node.norm
                    + node.radius * query.norm + query.radius * node.radius) * (1 + 1e-12) + 1e-6

        for limit, _, node in sorted(((bound(n), k, n) for k, n in enumerate(nodes)), reverse=True):
            if limit < query.worst:  # an equal score could still win by its id
                break
            if query.children and (not node.children or query.radius > node.radius):
                for child in query.children:
                    self.visit(child, [node])
                query.worst = min(c.worst for c in query.children)
            elif node.children:
                self.visit(query, node.children)
            else:
                self.compare(query, node)

    def compare(self, query: Node, node: Node) -> None:
        at, candidates = query.members, node.members
        score = self.queries[at] @ self.points[candidates].T
        score[self.query_rows[at][:, None] == self.point_rows[candidates][None, :]] = -np.inf
        # Only what reaches a query's k-th score so far is merged with its results
        asks, gives = np.nonzero(score >= self.score[at, -1:])
        if len(asks):
            rows = np.unique(asks)
            owner = np.concatenate([np.repeat(rows, self.k), asks])
            scores = np.concatenate([self.score[at[rows]].ravel(), score[asks, gives]])
            found = np.concatenate([self.found[at[rows]].ravel(), candidates[gives]])
            order = np.lexsort((self.ids[found], -scores, owner))
            best = order[np.searchsorted(owner[order], rows)[:, None] + np.arange(self.k)]
            self.score[at[rows]], self.found[at[rows]] = scores[best], found[best]
        query.worst = float(self.score[at, -1].min())

    def results(self) -> Iterator[tuple[int, int, int]]:
        """(the query's row, vec_id, score)"""
        for row, found, scores in zip(self.query_rows, self.found, self.score, strict=True):
            for at, score in zip(found, scores, strict=True):
                if score > -np.inf:
                    yield row, self.ids[at], int(score)


def quantised(vectors: DataFrame, steps: int) -> DataFrame:
    """row, vec_id and the vector with each component x as floor(steps * x)."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(x.isNotNull() & F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * steps).cast("long")).alias("vector"))
            .withColumn("row", F.monotonically_increasing_id()))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, steps: int = 64,
                    query_block: int = 16384, block: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row of ``vectors``.

    Works on integers, floor(steps * x) for each component x, so scores are exact. ``is_query``
    is a condition on vec_id. Vectors without an id, null, or holding null or non-finite
    components take no part; shorter ones count as ending in zeros. Rows that repeat an id
    are rows of their own, both as queries and as results.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    rows = written(quantised(vectors, steps), "vectors")
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    blocks, query_blocks = max(1, -(-n_rows // block)), max(1, -(-n_queries // query_block))
    number = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", number(query_blocks, 1)).withColumn("block", every(blocks))
    right = rows.withColumn("block", number(blocks, 2)).withColumn("query_block", every(query_blocks))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = DualTreeSearch(asked, given, k).results() if len(asked) and len(given) else []
        return pd.DataFrame(found, columns=["row", "vec_id", "score"]).astype("int64")

    key = ["query_block", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "row long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(queries.select("row", F.col("vec_id").alias("query_id")), "row")
            .select("query_id", "rank", "vec_id", "score"))
