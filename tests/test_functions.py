"""Column expressions and the fuzzy scorer."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F

from invrecon.functions.ids import stable_id
from invrecon.functions.text import (NA_TOKENS, device_key, host_cidr, na_to_null, series, slug,
                                     trimmed_whole_number)

# Candidate lists and scores of a recorded model review sheet.
GOLDEN = [
    ("C9KV-UADP-8P", [("C9KV-UADP-8P", 100), ("CDB-8P", 67), ("WS-C2960CPD-8PT", 50),
                      ("CDB-8U", 50), ("C891FW-A-K9", 45), ("C9300-48P-E", 45),
                      ("C9200-24P", 44), ("C9200-48P", 44), ("C9300-24P", 44), ("C9300-24U", 44)]),
    ("C9136", [("C9130AXI-B", 80), ("C9130AXI-E", 80), ("CW9162", 80), ("CW9164", 80),
               ("CW9166", 80), ("N9K-C9316D-GX", 80), ("N9K-C9336C-FX2", 80),
               ("N9K-C9336PQ", 80), ("N9K-C93600CD-GX", 80), ("N9K-C9364C", 80)]),
]


strings = st.text(alphabet="AB-9xé", max_size=14)


def test_slug_rules(spark):
    rows = [("Café Crossing Hall",), ("Øster Bay Center",), ("1,000 Oaks, Suite 2",), ("--",),
            ("Étage 2",), (None,)]
    df = spark.createDataFrame(rows, "name string").select(slug("name").alias("s"))
    assert [r.s for r in df.collect()] == ["cafe-crossing-hall", "ster-bay-center",
                                          "1000-oaks-suite-2", "", "etage-2", None]


def test_slug_matches_catalog_slugs(spark, mid_dir):
    sites = spark.read.parquet(f"{mid_dir}/sites.parquet")
    locs = spark.read.parquet(f"{mid_dir}/site_locations.parquet")
    for df in (sites, locs):
        assert df.where(slug("name") != F.col("slug")).count() == 0


def test_na_tokens_and_keys(spark):
    rows = [(t,) for t in NA_TOKENS] + [(" NA",), ("0012",)]
    df = spark.createDataFrame(rows, "v string").select(na_to_null("v").alias("v"))
    assert [r.v for r in df.collect()] == [None] * len(NA_TOKENS) + [" NA", "0012"]
    keys = spark.createDataFrame([("sw1", "10.0.0.1"), ("sw1", None), (None, "10.0.0.1")],
                                 "h string, ip string")
    got = keys.select(device_key("h", "ip").alias("k"), host_cidr("ip").alias("c")).collect()
    assert [r.k for r in got] == ["sw1/10.0.0.1", None, None]
    assert got[0].c == "10.0.0.1/32"


def test_series_and_whole_numbers(spark):
    df = spark.createDataFrame([("AW8130I-B",), ("CW81627E-Z",), ("AP-1",), (None,)], "l string")
    assert [r.s for r in df.select(series("l").alias("s")).collect()] == ["8130", "8162", None, None]
    vals = spark.createDataFrame([(" 3",), ("03",), ("abc",), ("",), ("99999",), ("1.5",)], "v string")
    got = [r.n for r in vals.select(trimmed_whole_number("v").alias("n")).collect()]
    assert got == [3, 3, None, None, 99999, None]


def test_stable_ids_are_positive_and_repeatable(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x string, y string")
    ids = [r.i for r in df.select(stable_id("sites", "x", "y").alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(0 < i < 2 ** 60 for i in ids)


def test_containment_finds_targets_inside_long_labels(spark):
    from invrecon.operators.matching import auto_match
    # Made-up catalog values and labels; one label is a long free-text line.
    catalog = spark.createDataFrame(
        [(1, "m-a", "SX7300-48P"), (2, "m-b", "SX7300-48P-E"), (3, "m-c", ""), (4, "m-d", None)],
        "id bigint, model string, target string")
    long_label = "spare switch " * 30 + "SX7300-48P-E in rack 4"
    labels = spark.createDataFrame([(long_label,), ("7300-48",), ("nothing",)], "label string")
    got = {r.label: (r.device_type_id, r.n_perfect, r.is_equal)
           for r in auto_match(labels, catalog).collect()}
    assert got == {long_label: (1, 2, False), "7300-48": (1, 2, False)}
