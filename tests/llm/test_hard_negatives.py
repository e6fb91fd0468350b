"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from invrecon.llm import hard_negatives
from invrecon.llm.hard_negatives import SortedBlock, mine, search

SCHEMA = "vec_id long, embedding array<double>, label string, v int, block string"   # the last two only clash


def by_brute_force(rows: list[tuple], scale: int = 256) -> set[tuple]:
    whole = {vec_id: np.floor(scale * np.array(v)).astype(int) for vec_id, v, *_ in rows}
    label = {vec_id: of for vec_id, _, of, *_ in rows}
    expected = set()
    for anchor in (i for i in whole if i % 10 == 0):
        score = {i: int(whole[i] @ whole[anchor]) for i in whole if i != anchor and len(whole[i]) == len(whole[anchor])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            best = score[positive]
            fit = [i for i in order if label[i] != label[anchor] and 50 * best <= 100 * score[i] <= 95 * best][:3]
            expected |= {(anchor, positive, rank, i, best, score[i]) for rank, i in enumerate(fit, 1)}
    return expected


def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)    # several blocks and groups
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 15)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(250, 3)), np.repeat(rng.normal(size=(1, 3)), 60, axis=0)])
    rows = [(i, [float(x) for x in p], "ab"[int(rng.random() < 0.3)], 1, "x") for i, p in enumerate(points)]
    rows += [(400 + i, [float(i), 1.0], "a" if i % 2 else "b", 1, "x") for i in range(12)]   # shorter vectors
    rows += [(500, [0.0, 0.0, 0.0], "a", 1, "x"), (510, [2e6, 1.0, 0.0], "b", 1, "x")]
    odd = [(600, None, "a", 1, "x"), (610, [1.0, None, 0.0], "a", 1, "x"), (620, [float("nan")] * 3, "a", 1, "x"),
           (630, [float("inf")] * 3, "b", 1, "x"), (640, [1.0, 1.0, 1.0], None, 1, "x"), (None, [1.0, 1.0, 1.0], "a", 1, "x"),
           (650, [1e300, 0.0, 0.0], "a", 1, "x"), rows[3], rows[10]]
    found = mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == by_brute_force(rows)


def test_no_rows_give_no_negatives(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("windows", [[(-(1 << 63), (1 << 63) - 1)], [(100_000, 1 << 40), (500, 900)]])
def test_the_threshold_spares_rows(windows):
    import pandas as pd
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(4_000, 2)) * 256)
    block = SortedBlock.of(pd.DataFrame({"vec_id": range(4_000), "label": "a", "v": list(points)}))
    anchor = np.array([200.0, -300.0])
    best, scored = search(block, anchor, np.ones(4_000, bool), windows, 3)
    scores = (points @ anchor).astype(int)
    for (low, high), found in zip(windows, best):
        fit = [i for i in np.lexsort((np.arange(4_000), -scores)) if low <= scores[i] <= high][:3]
        assert found == [(scores[i], i) for i in fit]
    if len(windows) == 1:
        assert scored < 1_000
