"""Exact search for the largest inner products with two cover trees.

Queries and candidates are both arranged in trees whose nodes know their centre
and covering radius. No member of one node can score higher with a member of
another than centres and radii allow, so a pair of nodes is dropped if that
bound is below the worst k-th score within the query node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.session import ship_package

LEAF = 256
#: Candidates and queries that meet in one task.
BLOCK = 8192


@dataclass
class Node:
    """Rows of a matrix around a centre; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover rows by balls of half the radius, again and again, down to small leaves."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows].mean(0)
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max()), [])
    if len(rows) <= LEAF or node.radius == 0:
        return node
    near, owner = np.full(len(rows), np.inf), np.zeros(len(rows), int)
    for k in range(16):  # the farthest row founds the next ball
        far = int(np.argmax(near if k else distance))
        if k and near[far] <= node.radius / 2:
            break
        reach = np.linalg.norm(vectors[rows] - vectors[rows[far]], axis=1)
        owner[reach < near] = k
        near = np.minimum(near, reach)
    parts = [rows[owner == k] for k in np.unique(owner)]
    if len(parts) > 1:
        node.children = [cover_tree(vectors, part) for part in parts]
    return node


def dual_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best candidates (-inf where there are fewer).

    Higher scores come first, then smaller ids; a query is not its own candidate.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    waiting = [(cover_tree(queries), cover_tree(vectors))]
    while waiting:
        q, c = waiting.pop()
        length = float(np.linalg.norm(q.centre))
        bound = (q.centre @ c.centre + length * c.radius + q.radius * np.linalg.norm(c.centre)
                 + q.radius * c.radius)
        if bound * (1 + 1e-9) + 1e-6 < scores[q.rows, -1].min():
            continue
        if q.children and (q.radius >= c.radius or not c.children):
            waiting += [(child, c) for child in q.children]
        elif c.children:  # the most promising child is popped first
            waiting += [(q, child) for child in sorted(c.children, key=lambda n: q.centre @ n.centre)]
        else:
            for i in range(0, len(c.rows), 4 * LEAF):
                rows = c.rows[i:i + 4 * LEAF]
                new = queries[q.rows] @ vectors[rows].T
                new[query_ids[q.rows][:, None] == ids[rows]] = -np.inf
                better = new.max(1) >= scores[q.rows, -1]
                at = q.rows[better]
                every = np.hstack([scores[at], new[better]])
                names = np.hstack([found[at], np.broadcast_to(ids[rows], new[better].shape)])
                best = np.lexsort((names, -every), axis=1)[:, :k]
                scores[at] = np.take_along_axis(every, best, 1)
                found[at] = np.take_along_axis(names, best, 1)
    return scores, found


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: components times ``scale``, rounded down.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, are left out. Shorter vectors count as filled up with zeros.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)
                                          .cast("double")).alias("v")))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5,
                             scale: int = 256) -> DataFrame:
    """Each query's k best candidates: query_id, rank, vec_id, score.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not used.
    Candidates and queries are dealt into blocks of bounded size by a hash of
    the id, so copies of one vector don't gather in one task. Each pair of
    blocks is searched with its own trees; the best of all blocks remain.
    """
    ship_package(vectors.sparkSession)
    plain = whole_vectors(vectors, scale)
    counts = plain.agg(F.count("*"), F.count_if(is_query)).first()
    parts, query_parts = counts[0] // BLOCK + 1, counts[1] // BLOCK + 1
    deal = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = plain.select("*", F.pmod(deal, F.lit(parts)).cast("int").alias("part"),
                              every(query_parts).alias("query_part"))
    queries = plain.where(is_query).select("*", every(parts).alias("part"),
                                           F.pmod(deal, F.lit(query_parts)).cast("int").alias("query_part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table, width: int) -> np.ndarray:
            return np.array([v + [0.0] * (width - len(v)) for v in table["v"].to_pylist()]).reshape(-1, width)

        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        width = max(len(v) for t in (left, right) for v in t["v"])
        names = left["vec_id"].to_numpy()
        scores, found = dual_search(matrix(left, width), names, matrix(right, width),
                                    right["vec_id"].to_numpy(), k)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(names, real.sum(1)), "vec_id": found[real],
                         "score": scores[real].astype(np.int64)})

    found = (queries.groupBy("part", "query_part").cogroup(candidates.groupBy("part", "query_part"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
