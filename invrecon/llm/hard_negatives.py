"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative is a row of another label that scores almost as high as one of
the anchor's positives. Scores are inner products, so for every dimension a
block of rows keeps a list sorted by that component. An anchor reads each list
from the end that its own component's sign favours, and scores the rows it
meets. Rows it has not met yet can't score more than the sum of what the lists
have come down to. Once that threshold is strictly below the worst score still
of use, the rest of the block is left unread.

Rows are spread over blocks and anchors over groups of bounded size, and each
pair of block and group is one task's work, first for the positives and then,
with the positives' scores at hand, for the negatives. The best of all blocks
are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invrecon.session import saved, ship_package

POSITIVES = 5
NEGATIVES = 3
MARGIN = (50, 95)           # a negative's score as a percentage of the positive's
SCALE = 256
BLOCK_ROWS = 8_192          # rows in a block, on average
GROUP_ROWS = 2_048          # anchors in a group, on average
FIRST_DEPTH = 16            # entries read from each list before the first look at the threshold; then twice as many
_EXACT = float(1 << 53)
_LIMIT = float(1 << 62)
_NONE, _ALL = -(1 << 63), (1 << 63) - 1


@dataclass
class SortedBlock:
    """Rows with their ids and labels, and for every dimension their order by that component."""
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray          # whole numbers, as floats while sums of products are exact in them
    order: np.ndarray           # a row of row numbers for every dimension, the smallest component first
    columns: np.ndarray         # the components in that order

    @classmethod
    def of(cls, rows: pd.DataFrame) -> SortedBlock:
        points = np.array(rows["v"].tolist(), float).reshape(len(rows), -1)
        order = np.argsort(points, axis=0, kind="stable").T
        columns = np.take_along_axis(points.T, order, axis=1)
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), points, order, columns)


def _scores(points: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers."""
    if len(points) and np.abs(points).max() * np.abs(anchor).sum() >= _EXACT:
        return points.astype(np.int64) @ anchor.astype(np.int64)
    return (points @ anchor).astype(np.int64)


def search(block: SortedBlock, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]],
           k: int) -> tuple[list[list[tuple[int, int]]], int]:
    """For every window of scores, ``(score, id)`` of the ``k`` best ``wanted`` rows in it; and how many were scored.

    Equal scores go to the smaller id.
    """
    left = wanted.copy()                  # rows of use that haven't been met yet
    dims = np.flatnonzero(anchor)
    size, scored, start, depth = len(left), 0, 0, FIRST_DEPTH
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    going = set(range(len(windows)))
    if not len(dims):                     # every score is zero; there is nothing to read in order
        depth = size
    up = anchor[dims] > 0
    while going and start < size:
        if depth * max(len(dims), 1) >= size:   # the lists together reach most rows by now
            depth = size
            met = np.flatnonzero(left)
        else:
            read = np.concatenate([block.order[dims[up], size - depth:size - start].ravel(),
                                   block.order[dims[~up], start:depth].ravel()])
            met = np.unique(read[left[read]])
        left[met] = False
        scores, ids = _scores(block.points[met], anchor), block.ids[met]
        scored += len(met)
        threshold = -np.inf
        if depth < size:
            ends = np.where(up, block.columns[dims, size - depth], block.columns[dims, depth - 1]) * anchor[dims]
            threshold = ends.sum() + 1e-12 * np.abs(ends).sum()
        for window in list(going):
            low, high = windows[window]
            worst = best[window][-1][0] if len(best[window]) == k else low
            good = np.flatnonzero((scores >= worst) & (scores <= high))
            if len(good):
                first = good[np.lexsort((ids[good], -scores[good]))[:k]]
                found = best[window] + [(int(scores[i]), int(ids[i])) for i in first]
                best[window] = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
            if threshold < (best[window][-1][0] if len(best[window]) == k else low):
                going.discard(window)
        start, depth = depth, min(2 * depth, size)
    return best, scored


def _sound_rows(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(scale * v.cast("double")).cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    square = F.aggregate("v", F.lit(0.0), lambda total, v: total + v * v)
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & sound)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), whole.alias("v"),
                    F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(square < _LIMIT))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
            .select("vec_id", "row.*", F.size("row.v").alias("size")))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         margin: tuple[int, int] = MARGIN, scale: int = SCALE) -> DataFrame:
    """The best negatives of every anchor within ``margin`` of each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are
    rounded down to steps of ``1 / scale``, and scores are whole inner products;
    equal scores go to the smaller ``vec_id``. An anchor's positives are its
    ``positives`` best other rows of the same label. For each, the ``negatives``
    best rows of other labels whose score is at least ``margin[0]`` and at most
    ``margin[1]`` percent of the positive's are returned, as ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive with a score below zero has none.

    Rows take no part if their id, label or vector is null, if the vector holds
    a null or non-finite component, or if it is so long (2**31 steps) that
    products leave 64 bits. Vectors are compared with those of their own length.
    Of rows that share a ``vec_id``, the one with the smallest label and vector
    counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = saved(_sound_rows(vectors, is_anchor, scale), "labelled_vectors")
    anchors = rows.where("anchor").select("vec_id", "label", "v", "size")
    blocks, groups = -(-max(rows.count(), 1) // BLOCK_ROWS), -(-max(anchors.count(), 1) // GROUP_ROWS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))   # fixed: the work is far larger than the rows
    pair = ["size", "block", "group"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def of_all_blocks(asked: DataFrame, of_block, schema: str) -> DataFrame:
        asked = asked.withColumn("group", own(groups)).withColumn("block", every(blocks)).repartition(tasks, *pair)
        held = (rows.select("vec_id", "label", "v", "size", own(blocks).alias("block"))
                .withColumn("group", every(groups)).repartition(tasks, *pair))
        return asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(of_block, schema)

    def positives_in(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            block = SortedBlock.of(held)
            same = {label: block.labels == label for label in asked["label"].unique()}
            for vec_id, label, v in asked[["vec_id", "label", "v"]].itertuples(index=False):
                wanted = same[label] & (block.ids != vec_id)
                (best,), _ = search(block, np.asarray(v, float), wanted, [(_NONE, _ALL)], positives)
                found += [(vec_id, other, score) for score, other in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"]).astype("int64")

    def negatives_in(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            block = SortedBlock.of(held)
            other_label = {label: block.labels != label for label in asked["label"].unique()}
            for vec_id, label, v, near in asked[["vec_id", "label", "v", "positives"]].itertuples(index=False):
                windows = [(-(-margin[0] * p["positive_score"] // 100), margin[1] * p["positive_score"] // 100)
                           for p in near]
                best, _ = search(block, np.asarray(v, float), other_label[label], windows, negatives)
                found += [(vec_id, p["positive_id"], other, p["positive_score"], score)
                          for p, window in zip(near, best) for score, other in window]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score",
                                            "negative_score"]).astype("int64")

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = first(of_all_blocks(anchors, positives_in, "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    found = of_all_blocks(saved(anchors.join(windows, "vec_id"), "anchors"), negatives_in,
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
