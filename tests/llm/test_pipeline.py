"""The stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from invrecon.session import saved


@pytest.fixture(scope="module", params=["rows", "table"])
def unnamed(spark, request):
    """Different texts without an id or under one id, and copies of one of them."""
    rng = random.Random(8)
    prose = lambda: "\n".join(" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30)) for _ in range(3))
    rows = [(None, prose()) for _ in range(6)] + [(1, prose()) for _ in range(3)] + [(3, prose())]
    rows += [(2, rows[-1][1]), (None, rows[-1][1])]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    return saved(docs, "unnamed") if request.param == "table" else docs


def test_stages_keep_different_texts_without_an_id_of_their_own(spark, unnamed):
    texts = {row.text for row in unnamed.collect()}
    assert sorted(row.text for row in corpus_pipeline.quality_stage(spark, unnamed, "").collect()) == sorted(
        row.text for row in unnamed.collect())
    near = corpus_pipeline.near_duplicate_stage(spark, unnamed, "").collect()
    assert len(near) == len(texts) == 10 and {row.text for row in near} == texts
    assert 2 in {row.doc_id for row in near} and 3 not in {row.doc_id for row in near}
    mixed = corpus_pipeline.mixing_stage(spark, unnamed, "")
    assert mixed.columns == unnamed.columns and mixed.count() == unnamed.count()


def test_lines_are_removed_only_where_they_repeat(spark, unnamed):
    lines = corpus_pipeline.line_stage(spark, unnamed, "")
    assert lines.columns == unnamed.columns
    found = [(row.doc_id, row.text) for row in lines.collect()]
    assert {text for _, text in found} == {row.text for row in unnamed.collect()} | {""}
    assert sorted((i or 0) for i, text in found if not text) == [0, 3]
