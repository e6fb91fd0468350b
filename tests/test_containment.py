"""Contained strings against a comparison of all pairs."""

from __future__ import annotations

import random

from invrecon.operators import matching


def test_contained_strings_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(matching, "AUTOMATON_STRINGS", 40)   # several blocks on both sides
    rng = random.Random(1)
    text = lambda: "".join(rng.choices("abé-", k=rng.randrange(7)))
    labels = sorted({text() for _ in range(200)}) + ["a" * 5_000]
    types = [(i, f"m{i % 7}", text()) for i in range(150)] + [(900, "m", None), (901, "m", "b" + "a" * 5_001)]
    found = matching.containment_pairs(
        spark.createDataFrame([(label,) for label in [*labels, None]], "label string"),
        spark.createDataFrame(types, "id long, model string, target string")).collect()
    expected = {(label, i, model, target) for label in labels for i, model, target in types
                if label and target and (label in target or target in label)}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
