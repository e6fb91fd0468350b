"""Declared dimension records: which are created, and that a second run creates none."""

from __future__ import annotations

from collections import Counter

from invrecon.plans import seed_records
from invrecon.session import fresh_dir


def test_parents_decide_in_any_order(spark):
    rows = [(1, "region", "city", {"parent": "state"}), (2, "region", "state", {"parent": "land", "note": "x"}),
            (3, "region", "land", {"parent": ""}), (4, "region", "a", {"parent": "b"}), (5, "region", "b", {"parent": "a"}),
            (6, "region", "below", {"parent": "a"}), (7, "site", "hq", {"region": "city", "tenant": "t", "group": None}),
            (8, "tenant", "t", {"group": "nowhere"}), (9, "tenant", "u", {"group": "g"}), (10, "tenant_group", "g", {}),
            (11, "region", "city", None), (12, "region", None, {}), (13, "region", "", {}), (14, "rack", "r", {}),
            (15, None, "n", {}), (16, "region", "known", {"parent": "nowhere"}), (17, "region", "c", {"parent": "known"})]
    declared = spark.createDataFrame(rows, "seed_id long, dimension string, name string, fields map<string,string>")
    known = spark.createDataFrame([("region", "known")], "dimension string, name string")
    outcomes = {row.seed_id: row.outcome for row in seed_records.judge(declared, known).collect()}
    created = {1, 2, 3, 9, 10, 17}
    assert outcomes == {i: "created" if i in created else "rejected" for i in range(1, 18)} | {
        11: "skipped_duplicate", 12: "skipped_unnamed", 13: "skipped_unnamed", 16: "skipped_existing"}


def test_a_second_load_creates_nothing(spark, mid_dir):
    path = fresh_dir(spark, "seeds")
    first = seed_records.load_seed_records(spark, mid_dir, path).collect()
    created = spark.read.parquet(path)
    fields = sum(max(len(row.fields or {}), 1) for row in created.collect())
    assert Counter(row.outcome for row in first)["created"] == fields > 0
    assert "created" not in {row.outcome for row in seed_records.load_seed_records(spark, mid_dir, path).collect()}
    assert spark.read.parquet(path).count() == created.count()
