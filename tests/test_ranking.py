"""Fuzzy ranking jobs against a brute-force ranking built from the score's definition."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from invrecon.plans import controller_jobs


def test_ranking_does_not_depend_on_the_size_of_blocks(spark, small_dir, monkeypatch):
    from invrecon.operators import matching
    want = {(r.label, r.rank): (r.device_type_id, r.score)
            for r in controller_jobs.top_k_candidates(spark, small_dir, k=5).collect()}
    monkeypatch.setattr(matching, "BLOCK_TYPES", 7)
    monkeypatch.setattr(matching, "BLOCK_LABELS", 5)
    got = {(r.label, r.rank): (r.device_type_id, r.score)
           for r in controller_jobs.top_k_candidates(spark, small_dir, k=5).collect()}
    assert got == want


def test_blocked_search_finds_contained_values_of_any_length(spark):
    from invrecon.operators import matching
    labels = spark.createDataFrame([("X2",), ("WS-X2-48",)], "label string")
    catalog = spark.createDataFrame([(1, "a", "WS-X2-48"), (2, "b", "X2"), (3, "c", "Q")],
                                    "id long, model string, target string")
    got = {(r.label, r.device_type_id, r.score) for r in matching.blocked_candidates(labels, catalog).collect()}
    assert got == {("X2", 1, 100), ("X2", 2, 100), ("WS-X2-48", 1, 100), ("WS-X2-48", 2, 100)}


def test_blocked_search_recalls_the_exhaustive_top_ten(spark, mid_dir):
    exhaustive = {(r.label, r.device_type_id)
                  for r in controller_jobs.top_k_candidates(spark, mid_dir, k=10).collect()}
    blocked = {(r.label, r.device_type_id)
               for r in controller_jobs.blocked_candidate_search(spark, mid_dir, k=10).collect()}
    assert len(exhaustive & blocked) / len(exhaustive) >= 0.95


def test_types_that_share_a_value_are_scored_once_and_ranked_each(spark, monkeypatch):
    from invrecon.operators import matching
    scored = []
    score = matching.score_matrix
    monkeypatch.setattr(matching, "score_matrix", lambda labels, values: scored.append(len(values)) or score(labels, values))
    types = pd.DataFrame({"id": range(600), "model": [f"m{i % 3}" for i in range(600)], "target": ["AB-1", "AB-2", None] * 200})
    best = matching._best_of_block(["AB-2"], types, 4, matching.score_matrix)
    assert scored == [3] and best["device_type_id"].tolist() == [1, 4, 7, 10] and best["score"].tolist() == [100] * 4

    catalog = spark.createDataFrame(types.astype({"target": object}).where(types.notna(), None))
    labels = spark.createDataFrame([("AB-2",), ("B",)], "label string")
    assert matching._first_types(catalog, 4).count() == 12
    assert {tuple(row) for row in matching.auto_match(labels, catalog).select("label", "device_type_id", "n_perfect").collect()} == {
        ("AB-2", 1, 200), ("B", 0, 400)}
    assert matching._contained_values(labels, catalog).count() == 3


def test_types_of_one_score_come_as_one_row_for_each_label(monkeypatch):
    from invrecon.operators import matching
    held = pa.table({"id": [5, 2, 3, 4, 1], "model": ["b", "a", None, "a", "c"], "target": ["AB", "AB", "ABC", "", "AB"]})
    for pairs in (1, 1000):
        monkeypatch.setattr(matching, "SORTED_PAIRS", pairs)
        rows = [row for runs, _, _ in matching._by_score(pa.table({"label": ["AB", "", "XB"]}), held, equal_first=True)
                for row in runs.to_pylist()]
        assert [(row["label"], row["score"], row["ids"]) for row in rows] == [
            ("AB", 101, [2, 5, 1]), ("AB", 100, [3]), ("AB", 0, [4]), ("", 0, [3, 2, 4, 5, 1]),
            ("XB", 50, [3, 2, 5, 1]), ("XB", 0, [4])]


def test_blocks_hold_more_labels_where_only_the_best_are_kept(spark, monkeypatch):
    from invrecon.operators import matching
    monkeypatch.setattr(matching, "BLOCK_LABELS", 5)
    labels = spark.range(20).selectExpr("concat('L', id) AS label")
    types = spark.createDataFrame([(1, 0)], "id long, _type_block int")
    for most, blocks in ((1, 4), (4, 1)):
        sizes = [r.n for r in matching._of_block_pairs(labels, types, 1, most).applyInPandas(
            lambda asked, held: pd.DataFrame({"n": [len(asked)]}), "n long").collect()]
        assert sum(sizes) == 20 and len(sizes) == blocks
