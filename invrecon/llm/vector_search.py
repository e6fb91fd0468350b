"""Exact search for the vectors with the largest inner products, by dual cover trees.

A cover tree groups vectors into balls within balls of shrinking radius.
Queries and data are both indexed this way and searched together: for a query
ball and a data ball, centres and radii bound every inner product between
them, and where the bound is below the worst of the best scores so far of every
query in the ball, the pair is dropped with all that is in it.

Data are spread over blocks and queries over groups of bounded size, and each
pair of block and group is one task's work. Every query starts with its best
scores against a small sample of the data, so that blocks prune from the
beginning. The best scores of all blocks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.session import saved, ship_package
from invrecon.sources.tables import read_table

K = 5
BLOCK_ROWS = 5_000         # data vectors in a block, on average
GROUP_ROWS = 5_000         # queries in a group, on average
SAMPLE_ROWS = 1_000
LEAF_ROWS = 128
CHILDREN = 8
SCALE = 256
_EXACT = float(1 << 53)


@dataclass
class Ball:
    """A node of a cover tree: the rows within ``radius`` of ``centre``."""
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree over ``points[rows]``; children's centres are chosen far from each other."""
    centre = points[rows].mean(axis=0)
    away = np.linalg.norm(points[rows] - centre, axis=1)
    ball = Ball(rows, centre, float(away.max(initial=0.0)), float(np.linalg.norm(centre)))
    if len(rows) <= LEAF_ROWS:
        return ball
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), int)
    pick = int(away.argmax())
    for child in range(CHILDREN):
        distance = np.linalg.norm(points[rows] - points[rows[pick]], axis=1)
        closer = distance < nearest
        owner[closer], nearest[closer] = child, distance[closer]
        pick = int(nearest.argmax())
        if nearest[pick] <= ball.radius / 2:
            break
    if owner.any():
        ball.children = [cover_tree(points, rows[owner == child]) for child in np.unique(owner)]
    else:   # equal vectors, whose mean may be off by rounding: nothing to tell them apart by
        ball.children = [Ball(part, centre, ball.radius, ball.length) for part in
                         np.array_split(rows, -(-len(rows) // LEAF_ROWS))]
    return ball


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued rows, exact while they fit 64 bits."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= _EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray,
           floor: np.ndarray, k: int = K) -> list[tuple[int, int, int]]:
    """``(query, data row, score)`` of each query's ``k`` best; equal scores go to the smaller id.

    Scores below a query's ``floor`` may be left out.
    """
    worst = floor.astype(float)                       # of each query's best k so far
    best: list[list[tuple[int, int, int]]] = [[] for _ in queries]

    def bound(q: Ball, x: Ball) -> float:
        most = q.centre @ x.centre + q.length * x.radius + q.radius * (x.length + x.radius)
        return float(most) + 1e-9 * (q.length + q.radius) * (x.length + x.radius) + 1e-6

    def compare(q: Ball, x: Ball) -> None:
        scores = products(queries[q.rows], data[x.rows])
        for i, row in enumerate(q.rows):
            good = np.flatnonzero((scores[i] >= worst[row]) & (ids[x.rows] != query_ids[row]))
            if len(good):
                order = good[np.lexsort((ids[x.rows[good]], -scores[i][good]))[:k]]
                found = best[row] + [(-int(scores[i][j]), int(ids[x.rows[j]]), int(x.rows[j])) for j in order]
                best[row] = sorted(found)[:k]
                if len(best[row]) == k:
                    worst[row] = max(worst[row], -best[row][-1][0])

    if len(queries) and len(data):
        roots = cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data)))
        open_pairs = [(bound(*roots), *roots)]
        while open_pairs:
            most, q, x = open_pairs.pop()
            if most < worst[q.rows].min():
                continue
            if not q.children and not x.children:
                compare(q, x)
            elif x.children and (not q.children or x.radius >= q.radius):
                open_pairs += sorted(((bound(q, child), q, child) for child in x.children), key=lambda p: p[0])
            else:
                open_pairs += [(bound(child, x), child, x) for child in q.children]
    return [(row, at, -score) for row, found in enumerate(best) for score, _, at in found]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float) if len(column) else np.zeros((0, 0))


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors in integer steps; without those that are null or hold nulls, NaN or infinities."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(scale * v.cast("double")).cast("double"))
        .alias("v"), F.size(x).alias("size"))


def top_products(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best partners of each query.

    Components are rounded down to steps of ``1 / scale``, and ``score`` is the
    integer inner product. Partners are all vectors of the query's length with
    another ``vec_id``; equal scores go to the smaller one. Vectors that are null
    or hold a null or non-finite component take no part. Repeated rows of a
    query count once, repeated rows of a partner too.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    data = saved(_whole_vectors(vectors, scale).dropDuplicates(["vec_id"]), "vectors")
    queries = data.where(is_query)
    rows, asked = data.count(), queries.count()
    blocks, groups = -(-max(rows, 1) // BLOCK_ROWS), -(-max(asked, 1) // GROUP_ROWS)
    sample = data.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()   # a bounded number of rows
    shared = spark.sparkContext.broadcast(sample)

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {size: (part["vec_id"].to_numpy(), _matrix(part["v"])) for size, part in shared.value.groupby("size")}
        for batch in batches:
            floors = np.full(len(batch), -np.inf)
            for at, (vec_id, v, size) in enumerate(batch[["vec_id", "v", "size"]].itertuples(index=False)):
                if size in known and size:
                    ids, points = known[size]
                    scores = products(np.array([v], float), points[ids != vec_id])[0]
                    if len(scores) >= k:
                        floors[at] = np.partition(scores, -k)[-k]
            yield batch.assign(floor=floors)

    def of_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids = held["vec_id"].to_numpy()
        query_ids = asked["vec_id"].to_numpy()
        found = search(_matrix(asked["v"]), query_ids, _matrix(held["v"]), ids, asked["floor"].to_numpy(), k)
        return pd.DataFrame([(query_ids[q], ids[x], score) for q, x, score in found],
                            columns=["query_id", "vec_id", "score"]).astype("int64")

    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    asked_rows = queries.mapInPandas(with_floor, "vec_id long, v array<double>, size int, floor double")
    pairs = (asked_rows.select("*", own(groups, "group"), every(blocks, "block")).groupBy("size", "block", "group")
             .cogroup(data.select("*", own(blocks, "block"), every(groups, "group")).groupBy("size", "block", "group")))
    found = pairs.applyInPandas(of_block, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    return top_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
