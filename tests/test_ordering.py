"""Global positions computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import functions as F

from invrecon.operators.ordering import ordinal


def test_ordinal_matches_sorted_positions(spark):
    # Made-up distinct labels, out of order, spread over several partitions.
    rows = [(f"L{(i * 7919) % 1000:04d}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "label string, k int").repartition(7)
    got = {r.label: r.pos for r in ordinal(df, ["label"], "pos").collect()}
    want = {label: i + 1 for i, label in enumerate(sorted(label for label, _ in rows))}
    assert got == want


def test_ordinal_start_and_empty(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "label string")
    got = sorted((r.label, r.seq) for r in ordinal(df, ["label"], "seq", start=41).collect())
    assert got == [("a", 41), ("b", 42), ("c", 43)]
    empty = df.where(F.lit(False))
    assert ordinal(empty, ["label"], "seq").count() == 0
